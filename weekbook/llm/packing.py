"""Packs pieces of documents into as few training sequences as it can.

The pieces are dealt by length into pools of bounded size, so that every pool has the same mix of
lengths as the corpus. Several islands, each a group of its own, evolve packings of one pool. After
each era every island sends its best packing to the next, and in the end the pool's best is used.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekbook.llm.bin_genetics import Island
from weekbook.llm.frames import (
    shuffle_hash_join,
    materialize,
    columns_by_name,
    get_shuffle_partitions,
    unwrap_row,
    wrap_row,
)
from weekbook.llm.sharding import with_prefix_sums

POPULATION_SCHEMA = (
    "pool long, island int, lengths array<int>, packing array<int>, cost array<long>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """The effort spent on each pool of ``pool_size`` pieces; ``births`` is per island and era."""

    pool_size: int = 4096
    islands: int = 3
    population: int = 4
    eras: int = 3
    births: int = 24
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.pool_size, self.islands, self.population, self.eras) < 1:
            raise ValueError(
                "pool size, islands, population and eras must be at least 1"
            )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` there, gapless from 0.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``, as ``cut_into_pieces`` gives them; a length
    that is null or outside 1 to ``capacity`` is an error. No pool takes more sequences than best
    fit in decreasing order would, and the result doesn't depend on the partitioning.

    Pieces of equal length are told apart by id and number. Every row gets a place of its own, even
    if its id is null or it is repeated. No rows give no rows. Other columns are passed on, unless
    they have one of the names above; the search itself sees lengths alone.
    """
    size = F.col("size")
    rows = wrap_row(
        pieces, key=F.struct("length", "doc_id", "piece"), size=F.col("length")
    )
    numbered = materialize(rows.withColumn("row_id", F.monotonically_increasing_id()))
    ranked = materialize(
        with_prefix_sums(numbered.drop("row")).select("row_id", "rank", "size")
    )
    n_short, n_unfit = ranked.agg(
        F.count_if(size < capacity),
        F.count("*") - F.count_if(size.between(1, capacity)),
    ).first()
    if n_unfit:
        raise ValueError(f"{n_unfit} pieces don't have a length from 1 to {capacity}")

    n_pools = max(1, math.ceil(n_short / evolution.pool_size))
    pools = materialize(
        ranked.where(size < capacity)
        .groupBy((F.col("rank") % n_pools).alias("pool"))
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "row_id", "size"))).alias(
                "item"
            )
        )
    )
    same_bin = Window.partitionBy("pool", "packing").orderBy("item.rank")
    shared = (
        pools.join(_find_best_packings(pools, n_pools, capacity, evolution), "pool")
        .select("pool", F.inline(F.arrays_zip("item", "packing")))
        .select(
            "item.row_id",
            F.first("item.rank").over(same_bin).alias("sequence_id"),
            (F.sum("item.size").over(same_bin) - F.col("item.size")).alias("offset"),
        )
    )
    alone = ranked.where(size == capacity).select("row_id", "rank", F.lit(0))
    placed = shuffle_hash_join(
        numbered, materialize(shared.union(alone)), "row_id", "inner"
    )
    return unwrap_row(placed, **columns_by_name("sequence_id", "offset"))


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence: its ``ids``, its ``length``, and the ``pieces`` that it is made of."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda so_far, more: F.concat(so_far, more)
    )
    pieces = F.transform("parts", lambda part: part.dropFields("ids"))
    return (
        placed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select("sequence_id", "length", ids.alias("ids"), pieces.alias("pieces"))
    )


def _find_best_packings(
    pools: DataFrame, n_pools: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """The best ``packing`` that any island has found for each pool."""
    # The rows are small and the work is not, so the number of tasks isn't left to their bytes.
    tasks = min(n_pools * evolution.islands, get_shuffle_partitions(pools))

    def live_through(population: DataFrame, era: int) -> DataFrame:
        return (
            population.repartition(tasks, "pool", "island")
            .groupBy("pool", "island")
            .applyInArrow(
                lambda rows: _evolve_island(rows, era, capacity, evolution),
                POPULATION_SCHEMA,
            )
        )

    population = pools.select(
        "pool",
        F.explode(F.lit(list(range(evolution.islands)))).alias("island"),
        F.col("item.size").cast("array<int>").alias("lengths"),
    )
    for era in range(evolution.eras):
        population = live_through(population, era)
    best = F.min(F.struct("cost", "packing"))["packing"]
    return population.groupBy("pool").agg(best.alias("packing"))


def _evolve_island(
    rows: pa.Table, era: int, capacity: int, evolution: EvolutionConfig
) -> pa.Table:
    """An island's next population, and a copy of its best packing for the next island.

    The outcome depends neither on the order of the rows nor on the attempt, so a lost task can be
    run again.
    """
    pool = rows["pool"][0].as_py()
    number = rows["island"][0].as_py()
    lengths = rows["lengths"][0].values.to_numpy()
    island = Island(
        lengths, capacity, np.random.default_rng([evolution.seed, pool, number, era])
    )
    if era == 0:
        population = island.founders(evolution.population)
    else:
        population = sorted(
            (each.values.to_numpy() for each in rows["packing"]), key=bytes
        )
    population = island.evolve(population, evolution.population, evolution.births)
    homes = [number] * len(population) + [(number + 1) % evolution.islands]
    population.append(population[0])
    numbers = pa.list_(pa.int32())
    return pa.table(
        {
            "pool": [pool] * len(homes),
            "island": pa.array(homes, pa.int32()),
            "lengths": pa.array([lengths] * len(homes), numbers),
            "packing": pa.array(
                [each.astype(np.int32) for each in population], numbers
            ),
            "cost": [island.cost(each) for each in population],
        }
    )
