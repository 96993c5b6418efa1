"""Set similarity self-join that co-locates candidate documents and clusters the matching pairs.

The filters never drop a true match. Elements and texts are identified by 64-bit hashes, and sets by
128-bit digests.

1. Prune sets that have too many unique elements to reach the threshold. Checking a fixed third of
   the hash space rules out most documents while shuffling only a third of the elements.
2. Deduplicate identical sets into one node, and sort each node's elements by ascending frequency.
3. Prefix filter: matching sets share an element of their prefixes in that order. Each element maps
   to a join key (``label``) shared by most elements of a near-duplicate cluster, and each node is
   replicated to the labels of its prefix.
4. Positional filter: the overlap of two sets is bounded by their suffixes from the first common
   element. This drops nodes that are too large to match even the label's best candidate, the hub.
5. Compare the remaining nodes in blocks of bounded size. A skewed label is hash-partitioned into
   blocks twice, with the hub replicated to each block of the first partitioning, which connects a
   cluster of any size in linear time. Only the nodes left outside the label's largest group are
   then compared against all of its blocks.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.llm.batches import (
    Hashes,
    Texts,
    counts_to_offsets,
    mix64,
    struct_array,
    make_text_udf,
)
from weekbook.llm.components import connected_components
from weekbook.llm.frames import (
    shuffle_hash_join,
    materialize,
    integer_divide,
    expand_struct,
)
from weekbook.llm.set_blocks import PairBlock, SetBlock, Threshold

SetExtractor = Callable[[pa.Array], Hashes]
BlockLinker = Callable[[SetBlock, Threshold], None]

LOOKED_UP_ONE_IN = 3

# A block holds about ``block_sets`` sets of up to this many elements, or as few as two larger sets.
TYPICAL_SET_SIZE = 1000

MERGES_SCHEMA = "node long, parent long"
PAIRS_SCHEMA = "doc_id long, other_id long, similarity double"


class SimilarSets:
    """Document sets prepared for a similarity self-join that finds every matching pair.

    Args:
        extract_sets: Returns the sorted element set of each text in a batch.
        link_block: Finds all matching pairs within a block.
        size_partitions: Maps a set size to an array of partition keys. Only sets that share a key
            are compared.
    """

    def __init__(
        self,
        docs: DataFrame,
        extract_sets: SetExtractor,
        link_block: BlockLinker,
        threshold: Threshold,
        block_sets: int,
        size_partitions: Callable[[Column], Column] = lambda size: F.array(F.lit(0)),
    ):
        self._link_block = partial(link_block, threshold=threshold)
        self._block_weight = block_sets * TYPICAL_SET_SIZE
        self._sets = _extract_sets(docs, extract_sets, threshold)
        self._linkable = self._sets.where(
            F.col("doc_id").isNotNull() & (F.col("size") > 0)
        )
        self._nodes = _order_elements(self._linkable, threshold)
        members = _explode_join_keys(
            self._nodes, size_partitions, threshold, self._block_weight
        )
        self._labels = materialize(
            members.groupBy("label")
            .agg(
                F.ceil(F.sum("weight") / self._block_weight).alias("blocks"),
                F.count("*").alias("nodes"),
                F.max("surplus").alias("hub_surplus"),
                F.max_by("node", "surplus").alias("hub"),
            )
            .where((F.col("nodes") > 1) & (F.col("hub_surplus") >= 0))
        )
        is_candidate = F.col("surplus") + F.col("hub_surplus") >= 0
        self._members = members.join(self._labels, "label").where(is_candidate)

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, set ``size``, and the lowest id in its component."""
        skewed_labels = self._labels.where(F.col("blocks") > 1)
        cells = _assign_initial_cells(self._members).union(
            _replicate_hubs(skewed_labels)
        )
        parents = connected_components(
            self._compare(cells, _merge_cell_groups, MERGES_SCHEMA)
        )
        if not skewed_labels.isEmpty():
            skewed_members = self._members.where(F.col("blocks") > 1).join(
                parents, "node", "left"
            )
            cells = _assign_outsider_cells(skewed_members, self._block_weight)
            missed_edges = materialize(
                self._compare(cells, _merge_cell_groups, MERGES_SCHEMA)
            )
            if not missed_edges.isEmpty():
                parents = connected_components(parents.unionByName(missed_edges))
        return self._per_row(
            self._classes().join(parents, "node", "left"), F.col("parent")
        )

    def representatives(self) -> DataFrame:
        """Return each row's ``doc_id``, set ``size``, and the lowest id with an identical set."""
        return self._per_row(self._classes(), F.lit(None))

    def links(self) -> DataFrame:
        """Return the distinct matching pairs of :meth:`representatives` with ``similarity``."""
        return self._compare(
            _assign_all_pairs_cells(self._members), _find_cell_pairs, PAIRS_SCHEMA
        ).distinct()

    def _compare(
        self, cells: DataFrame, process_cell: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        link_block = self._link_block
        grouped = shuffle_hash_join(
            self._nodes.drop("labels"), cells, "node", "inner"
        ).groupBy("label", "cell")
        return grouped.applyInArrow(lambda cell: process_cell(cell, link_block), schema)

    def _classes(self) -> DataFrame:
        by_digest = self._linkable.groupBy("digest")
        return by_digest.agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )

    def _per_row(self, distinct_sets: DataFrame, parent: Column) -> DataFrame:
        matched_sets = distinct_sets.where((F.col("copies") > 1) | parent.isNotNull())
        min_ids = materialize(
            matched_sets.select("digest", F.coalesce(parent, "node").alias("least"))
        )
        group_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
        return self._sets.join(min_ids, "digest", "left").select(
            "doc_id", "size", group_id
        )


def _extract_sets(
    docs: DataFrame, extract_sets: SetExtractor, threshold: Threshold
) -> DataFrame:
    """Return each row's set ``size`` and ``digest``, plus its ``elements`` if it may match."""

    def sample_elements(texts: pa.Array) -> pa.Array:
        sets = extract_sets(texts)
        return sets.where(sets.values < 2**64 // LOOKED_UP_ONE_IN).to_arrow()

    def summarize_sets(texts: pa.Array, unique_counts: pa.Array) -> pa.Array:
        sets = extract_sets(texts)
        sizes = np.diff(sets.offsets)
        prefix_sums = [
            counts_to_offsets(hashes)[sets.offsets]
            for hashes in (sets.values, mix64(sets.values))
        ]
        digests = np.diff(np.stack(prefix_sums, axis=1), axis=0).view(np.uint8)
        is_candidate = unique_counts.fill_null(0).to_numpy() <= threshold.spare(sizes)
        return struct_array(
            size=sizes,
            digest=Texts(digests.ravel(), 16 * np.arange(len(sizes) + 1)).to_arrow(),
            elements=sets.where(np.repeat(is_candidate, sizes)).to_arrow(),
        )

    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")
    )
    sampled_elements = F.explode(make_text_udf(sample_elements, "array<long>")("text"))
    unique_counts = materialize(
        texts.select("text_key", sampled_elements.alias("element"))
        .groupBy("element")
        .agg(F.min("text_key").alias("text_key"), F.max("text_key").alias("last_key"))
        .where(F.col("text_key") == F.col("last_key"))
        .groupBy("text_key")
        .count()
    )
    summarize_udf = make_text_udf(
        summarize_sets, "size long, digest binary, elements array<long>"
    )
    sets = expand_struct(
        shuffle_hash_join(texts, unique_counts, "text_key", "left"),
        summarize_udf("text", "count"),
    )
    return materialize(sets.select("doc_id", "size", "digest", "elements"))


def _order_elements(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Return one ``node`` per distinct set with sorted shared ``elements`` and prefix ``labels``.

    Elements unique to a node sort first and are counted but not stored. Different texts with the
    same id are kept as separate variants of one node. Each label includes its first position in
    the prefix (``place``).
    """
    postings = (
        sets.where(F.size("elements") > 0)
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("node"), F.first("elements").alias("elements"))
        .withColumns({"least": F.get("elements", 0), "variant": F.hash("digest")})
        .select(
            "node", "variant", "size", "least", F.explode("elements").alias("element")
        )
    )
    shared_elements = materialize(
        postings.groupBy("element")
        .agg(F.count("*").alias("holders"), F.min("least").alias("label"))
        .where(F.col("holders") > 1)
    )
    numerator, denominator = threshold
    min_overlap = integer_divide(
        F.col("size") * numerator + denominator - 1, denominator
    )
    prefix_length = (F.size("ordered") - min_overlap + 1).cast("int")
    label_positions = F.transform(
        F.slice("ordered.label", 1, prefix_length),
        lambda label, position: F.struct(label.alias("label"), position.alias("place")),
    )
    distinct_labels = F.filter(
        "placed",
        lambda entry, i: ~entry["label"].eqNullSafe(F.get("placed", i - 1)["label"]),
    )
    return materialize(
        postings.join(shared_elements, "element")
        .repartition("node")
        .groupBy("node", "variant", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "element", "label"))).alias(
                "ordered"
            )
        )
        .where(prefix_length > 0)
        .withColumn("placed", F.sort_array(label_positions))
        .select(
            "node",
            "size",
            F.col("ordered.holders").alias("holders"),
            F.col("ordered.element").alias("elements"),
            distinct_labels.alias("labels"),
        )
    )


def _explode_join_keys(
    nodes: DataFrame,
    size_partitions: Callable[[Column], Column],
    threshold: Threshold,
    block_weight: int,
) -> DataFrame:
    """Return one row per node and join key (``label``) with its block ``weight`` and ``surplus``.

    The surplus measures how far the node's suffix length, from the label's position onward, exceeds
    the overlap required to match a set of the same size. The surpluses of two matching nodes sum
    to at least 0.
    """
    numerator, denominator = threshold
    suffix_length = (F.size("elements") - F.col("place")).cast("long")
    weight = F.greatest(F.size("elements"), F.lit(TYPICAL_SET_SIZE))
    return (
        nodes.select("*", F.explode(size_partitions(F.col("size"))).alias("partition"))
        .select("*", F.inline("labels"))
        .select(
            "node",
            F.xxhash64("label", "partition").alias("label"),
            F.least(weight, F.lit(block_weight // 2)).alias("weight"),
            (
                (numerator + denominator) * suffix_length
                - 2 * numerator * F.col("size")
            ).alias("surplus"),
        )
    )


def _replicate_hubs(skewed_labels: DataFrame) -> DataFrame:
    """Replicate each label's hub to every cell of the label's first hash partitioning."""
    cell = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("cell")
    return skewed_labels.select(
        F.col("hub").alias("node"), F.col("hub").alias("group"), "label", cell
    )


def _assign_initial_cells(members: DataFrame) -> DataFrame:
    """Hash each node to one ``cell`` of its label, or to two if the label spans multiple blocks."""
    num_blocks = F.col("blocks")
    first_cell, second_cell = (
        salt * num_blocks + F.pmod(F.xxhash64("node", "label", F.lit(salt)), num_blocks)
        for salt in (0, 1)
    )
    cells = F.when(num_blocks > 1, F.array(first_cell, second_cell)).otherwise(
        F.array(first_cell)
    )
    return members.select(
        "node", F.col("node").alias("group"), "label", F.explode(cells).alias("cell")
    )


def _assign_outsider_cells(skewed_members: DataFrame, block_weight: int) -> DataFrame:
    """Assign cells that pair each node outside its label's largest group with all other nodes.

    Each cell is a pair of blocks. Within a label, blocks of nodes outside the largest group are
    numbered first.
    """
    skewed_members = materialize(
        skewed_members.withColumn("group", F.coalesce("parent", "node"))
    )
    block_counts = materialize(
        skewed_members.groupBy("label", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("label")
        .agg(
            F.max(F.struct("weight", "group"))["group"].alias("largest"),
            F.ceil(F.max("weight") / block_weight).alias("inner"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer"),
        )
        .where(F.col("outer") > 0)
    )
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    in_largest_group = F.col("group") == F.col("largest")
    node_hash = F.xxhash64("node", "label")
    block = F.when(
        in_largest_group, num_outer + F.pmod(node_hash, num_inner)
    ).otherwise(F.pmod(node_hash, num_outer))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest_group, num_outer).otherwise(num_outer + num_inner) - 1,
    )
    return (
        skewed_members.join(block_counts, "label")
        .select("*", F.explode(partner_blocks).alias("partner"))
        .select("node", "group", "label", _cell_id(block, num_outer + num_inner))
    )


def _assign_all_pairs_cells(members: DataFrame) -> DataFrame:
    """Assign a cell to each pair of a label's blocks. Two distinct blocks form one group each."""
    num_blocks = F.col("blocks")
    block = F.pmod(F.xxhash64("node", "label"), num_blocks)
    group = F.when(block == F.col("partner"), F.col("node")).otherwise(block)
    replicated = members.select(
        "*", F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("partner")
    )
    return replicated.select(
        "node", group.alias("group"), "label", _cell_id(block, num_blocks)
    )


def _cell_id(block: Column, num_blocks: Column) -> Column:
    return (
        F.least(block, "partner") * num_blocks + F.greatest(block, "partner")
    ).alias("cell")


def _merge_cell_groups(
    cell: pa.Table, link_block: Callable[[SetBlock], None]
) -> pa.Table:
    """Merge the cell's matching groups and return an edge for each group merged into a lower id."""
    block = _load_cell_block(cell, SetBlock)
    old_ids, first_indices = np.unique(block.groups, return_index=True)
    link_block(block)
    new_ids = block.groups[first_indices]
    return pa.table(
        {"node": old_ids[new_ids < old_ids], "parent": new_ids[new_ids < old_ids]}
    )


def _find_cell_pairs(
    cell: pa.Table, link_block: Callable[[SetBlock], None]
) -> pa.Table:
    """Return all matching pairs across the cell's groups, with the lower id first."""
    block = _load_cell_block(cell, PairBlock)
    link_block(block)
    pairs = np.concatenate(block.pairs)
    set_indices, overlaps = pairs[:, :2], pairs[:, 2]
    ids, first_indices = np.unique(
        np.sort(cell["node"].to_numpy()[set_indices]), axis=0, return_index=True
    )
    similarity = overlaps / (block.sizes[set_indices].sum(axis=1) - overlaps)
    return pa.table(
        {
            "doc_id": ids[:, 0],
            "other_id": ids[:, 1],
            "similarity": similarity[first_indices],
        }
    )


def _load_cell_block(cell: pa.Table, block_cls: type[SetBlock]) -> SetBlock:
    elements, doc_freqs = (
        cell[name].combine_chunks() for name in ("elements", "holders")
    )
    sets = Hashes(
        elements.flatten().to_numpy(),
        counts_to_offsets(elements.value_lengths().to_numpy()),
    )
    sizes = cell["size"].to_numpy()
    groups = cell["group"].to_numpy()
    return block_cls(sets, doc_freqs.flatten().to_numpy(), sizes, groups)
