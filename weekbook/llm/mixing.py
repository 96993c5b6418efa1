"""Mixes sources by temperature sampling: small sources are upsampled and large ones downsampled.

A source with the fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An
exponent of 1 keeps the original distribution, and 0 weights all sources equally.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from weekbook.llm.frames import (
    shuffle_hash_join,
    materialize,
    columns_by_name,
    unwrap_row,
    wrap_row,
)
from weekbook.operators.skew import assign_range_blocks, add_running_sum

# Each pass over the sources evaluates every exponent reachable in this many bisection steps.
BISECTIONS_PER_PASS = 7
BISECTION_PASSES = 3

SAMPLE_COLUMNS = ("n_tokens", "source_weight", "epoch", "block_no", "position")

# Sort key for sampling documents within a source.
SAMPLING_ORDER = ("epoch", "block_turn", "turn", "document")

# Estimated size of one source in a broadcast table, excluding its name.
SOURCE_BYTES = 256


@dataclass(frozen=True)
class MixConfig:
    """Targets and constraints for a data mixture.

    ``budget`` is the number of tokens to sample, as a multiple of the corpus size. The weights are
    flattened until they reach ``target_entropy`` (in bits), or as far as possible without repeating
    any source more than ``max_epochs`` times. If no target is set, it is interpolated by
    ``evenness`` between the entropy of the corpus and that of uniform weights.
    """

    budget: float = 1.0
    max_epochs: float = 4.0
    target_entropy: float | None = None
    evenness: float = 0.75
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must be above 0 and within max_epochs")


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), tokens: Column | None = None
) -> DataFrame:
    """Resample ``docs`` to the target mixture. Each row appears zero or more times.

    A source's documents are hashed into blocks. Each ``epoch`` reads the blocks in a new
    permutation, until the source has contributed its ``source_weight`` of the budget, to the nearest
    document. ``position`` is a row's progress through that quota, from 0 to 1; sorting by it gives
    every slice of the mixture the same weights. ``n_tokens`` and ``block_no`` are also added.

    ``tokens`` defaults to the word count of the full text. Every document counts as at least one
    token, so null and empty texts are sampled like any other. A null ``source`` is treated as a
    separate source. Rows with the same source and id, including nulls, are sampled together as one
    document. Empty input gives empty output. Existing columns with the output names are
    overwritten; all others are preserved.
    """
    samples = materialize(
        _plan_mixture(docs, config, tokens).select("document", *SAMPLE_COLUMNS)
    )
    sampled_docs = shuffle_hash_join(
        wrap_row(docs, document=_document_key()), samples, "document", "inner"
    )
    return unwrap_row(sampled_docs, **columns_by_name(*SAMPLE_COLUMNS))


def resample_to_mixture(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    tokens: Column | None = None,
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return the same rows as :func:`mix_sources`, including edge cases, without adding columns.

    Each row can compute its own sort key, so it only needs its source's cutoff. If the cutoffs fit
    in ``max_broadcast_bytes``, they are broadcast and no text is shuffled. Otherwise a shuffle hash
    join is used, and adaptive query execution splits skewed sources.
    """
    sort_key = F.struct(*SAMPLING_ORDER)
    samples = _plan_mixture(docs, config, tokens)
    cutoffs = materialize(
        samples.groupBy("origin", "supply", "quota").agg(F.max(sort_key).alias("stop"))
    )
    name_bytes = F.octet_length(F.col("origin").cast("string"))
    (estimated_bytes,) = cutoffs.agg(
        F.sum(SOURCE_BYTES + 3 * name_bytes.cast("long"))
    ).first()
    cutoffs = cutoffs.hint(
        "broadcast" if (estimated_bytes or 0) <= max_broadcast_bytes else "shuffle_hash"
    )
    joined = wrap_row(docs, document=_document_key(), origin=F.struct("source")).join(
        cutoffs, "origin"
    )
    return unwrap_row(_explode_epochs(joined, config).where(sort_key <= F.col("stop")))


def _document_key() -> Column:
    return F.struct("source", "doc_id")


def _plan_mixture(
    docs: DataFrame, config: MixConfig, tokens: Column | None
) -> DataFrame:
    """Compute the sampling plan from one narrow row per document."""
    tokens = F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens
    documents = materialize(
        docs.select(
            _document_key().alias("document"),
            F.greatest(tokens, F.lit(1)).alias("n_tokens"),
        )
        .groupBy("document")
        .agg(F.sum("n_tokens").cast("long").alias("n_tokens"))
        .withColumn("origin", F.struct("document.source"))
    )
    sources = materialize(
        documents.groupBy("origin").agg(F.sum("n_tokens").alias("supply"))
    )
    return _sample_to_quota(
        documents.join(_compute_source_weights(sources, config), "origin"), config
    )


def _compute_source_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``source_weight`` and token ``quota``."""
    best_trial = _bisect_exponent(sources, config)
    weight = F.pow("supply", best_trial.exponent) / best_trial.total_weight
    quota = F.round(weight * (config.budget * best_trial.tokens)).cast("long")
    return sources.withColumns({"source_weight": weight, "quota": quota}).where(
        F.col("quota") > 0
    )


def _bisect_exponent(sources: DataFrame, config: MixConfig) -> Row:
    """Return the trial with the smallest exponent that satisfies the entropy and epoch limits.

    Entropy and repetition both decrease as the exponent increases. If the corpus entropy already
    exceeds the target, the exponent stays at 1.
    """
    low, high, target_entropy = 0.0, 1.0, config.target_entropy
    steps = 2**BISECTIONS_PER_PASS
    for _ in range(BISECTION_PASSES):
        trials = _evaluate_exponents(
            sources, [low + (high - low) * k / steps for k in range(steps + 1)]
        )
        if not trials:
            return Row(exponent=1.0, total_weight=1.0, tokens=0)
        if target_entropy is None:
            uniform_entropy = trials[0].entropy
            corpus_entropy = trials[-1].entropy
            target_entropy = corpus_entropy + config.evenness * (
                uniform_entropy - corpus_entropy
            )
        low_idx, high_idx = -1, steps
        while high_idx - low_idx > 1:
            mid_idx = (low_idx + high_idx) // 2
            epochs = trials[mid_idx].boost * config.budget
            within_limits = (
                trials[mid_idx].entropy <= target_entropy
                and epochs <= config.max_epochs
            )
            low_idx, high_idx = (
                (low_idx, mid_idx) if within_limits else (mid_idx, high_idx)
            )
        if high_idx == 0:
            break
        low, high = trials[low_idx].exponent, trials[high_idx].exponent
    return trials[high_idx]


def _evaluate_exponents(sources: DataFrame, exponents: list[float]) -> list[Row]:
    """Return each exponent's weight ``entropy`` and ``boost``, the smallest source's upsampling factor."""
    weight = F.pow("supply", "exponent")
    total_weight = F.sum(weight)
    total_tokens = F.sum("supply")
    trials = (
        sources.select("supply", F.explode(F.lit(exponents)).alias("exponent"))
        .groupBy("exponent")
        .agg(
            total_weight.alias("total_weight"),
            total_tokens.alias("tokens"),
            (
                F.log2(total_weight) - F.sum(weight * F.log2(weight)) / total_weight
            ).alias("entropy"),
            (F.max(weight / F.col("supply")) * total_tokens / total_weight).alias(
                "boost"
            ),
        )
    )
    return sorted(trials.collect())


def _explode_epochs(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row for every full or partial epoch of its source, adding per-epoch sort keys."""
    seed = F.lit(config.seed)
    n_blocks = F.ceil(F.col("supply") / config.block_tokens)
    n_epochs = F.ceil(F.col("quota") / F.col("supply")).cast("int")
    return (
        documents.withColumn("block_no", F.pmod(F.xxhash64(seed, "document"), n_blocks))
        .select("*", F.explode(F.sequence(F.lit(0), n_epochs - 1)).alias("epoch"))
        .withColumn("block_turn", F.xxhash64(seed, "origin", "epoch", "block_no"))
        .withColumn("turn", F.xxhash64(seed, "document", "epoch"))
    )


def _sample_to_quota(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per (document, epoch) whose token midpoint falls within the source's quota."""
    candidates = assign_range_blocks(
        _explode_epochs(documents, config), "origin", *SAMPLING_ORDER
    )
    with_running_sum = add_running_sum(
        candidates, ["origin"], SAMPLING_ORDER, F.col("n_tokens")
    )
    position = (F.col("running") - F.col("n_tokens") / 2) / F.col("quota")
    return with_running_sum.withColumn("position", position).where(
        F.col("position") < 1
    )
