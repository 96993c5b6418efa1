"""Detect toxic passages as maximal-scoring segments of token log-odds.

Each token is scored by its log-odds of occurring in toxic versus clean documents. A single linear
scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean text, segment scores follow an
extreme-value distribution (Karlin and Altschul, 1990), which identifies the passages that are
significant given the text's length. Their evidence is summed and calibrated into a probability.
"""

import math
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.llm.batches import (
    Texts,
    Tokens,
    byte_to_char_offsets,
    list_array,
    get_parent_indices,
    tokenize_alphanumeric,
    mix64,
    struct_array,
    make_text_udf,
)
from weekbook.llm.frames import materialize, sample_balanced_classes

SCAN_SCHEMA = """
    n_tokens long,
    segments array<struct<start: long, end: long, log_odds: double, surprise: double>>
"""

# Shingle size in tokens. Training texts with the same MinHash are treated as near-duplicates.
COPY_SHINGLE_TOKENS = 5

# Stem (prefix) lengths in bytes. A token missing from the lexicon falls back to its longest stem
# in the lexicon, which covers inflections and compounds absent from the labelled texts.
STEM_BYTES = (4, 6, 8)
MAX_STEM_COUNT_PER_TEXT = 3

# Terms with lower log-odds reflect a text's language or topic more than its tone.
MIN_LOG_ODDS = 2.0


class Lexicon(NamedTuple):
    """Log-odds of toxic terms (tokens and stems), sorted by hash, and a default for all others."""

    forms: np.ndarray
    log_odds: np.ndarray
    other: float

    def scores(self, tokens: Tokens) -> np.ndarray:
        """Return the log-odds of each token."""
        scores = np.full(len(tokens.spans.starts), self.other)
        for term_hashes in _hash_terms(tokens):
            indices = pc.index_in(term_hashes.view(np.int64), pa.array(self.forms))
            scores[np.asarray(indices.is_valid())] = self.log_odds[
                indices.drop_null().to_numpy()
            ]
        return scores


class NullDistribution(NamedTuple):
    """Expects ``n * rate * exp(-decay * s)`` segments scoring above ``s`` in ``n`` clean tokens."""

    rate: float = 1.0
    decay: float = 1.0

    def surprise(self, log_odds: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Return the negative log E-value (the expected number of segments scoring as high)."""
        return self.decay * log_odds - np.log(self.rate * n_tokens)


class ToxicityModel(NamedTuple):
    """Fitted scoring parameters; ``intercept`` and ``slope`` map evidence to log-odds."""

    lexicon: Lexicon
    chance: NullDistribution
    significance: float
    intercept: float
    slope: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 40_000,
    max_terms: int = 100_000,
    prior_count: float = 1.0,
    significance: float = 0.05,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, and ``toxic`` as 0 or 1) and the matching documents.

    Draws a class-balanced sample of at most ``max_documents`` documents and removes its
    near-duplicates. The lexicon holds at most ``max_terms`` entries. The Dirichlet prior gives each
    term a pseudocount of ``prior_count``, split in proportion to class size. A passage is
    significant if its E-value within its text is below ``significance``.

    Other label values and unknown ids are ignored. If either class is missing, the lexicon is empty
    and every text scores the smoothed share of toxic labels, which is below 0.5 if there are none.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample_df = materialize(
        sample_balanced_classes(
            docs, labels.where(F.col("label").isin(0, 1)), max_documents
        )
        .withColumn(
            "family", F.array_min(make_text_udf(_hash_shingles, "array<long>")("text"))
        )
        .groupBy("label", "class_size", "family")
        .agg(F.min("text").alias("text"))
    )
    lexicon = _fit_lexicon(sample_df, max_terms, prior_count)
    null_dist = _fit_null_distribution(sample_df.where(F.col("label") == 0), lexicon)
    _, evidence = _score_passages(_scan(lexicon, null_dist), significance)
    rows = np.array(
        sorted(sample_df.select("label", "class_size", evidence).collect()), float
    )
    return ToxicityModel(
        lexicon, null_dist, significance, *_fit_logistic(*rows.reshape(-1, 3).T)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (toxicity probability), ``predicted`` (1 if at least 0.5) and ``passages``.

    ``passages`` lists the significant segments as zero-based character ranges with their log-odds.
    Each row is scored from its full text alone, without a shuffle, so duplicate rows get identical
    results and nulls in other columns have no effect. A null or empty text scores like any text
    with no passages. Empty input gives empty output. Other columns are preserved unless they share
    a name with an output column.
    """
    passages, evidence = _score_passages(
        _scan(model.lexicon, model.chance), model.significance
    )
    score = 1 / (1 + F.exp(-(model.intercept + model.slope * evidence)))
    return docs.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int"), "passages": passages}
    )


def find_maximal_segments(
    positives: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of every maximal-scoring segment of a sequence.

    ``positives`` yields each positive score's index and the cumulative sum before and after it.
    Each stacked segment links to the nearest one with a lower starting sum, keeping the scan linear.
    """
    stack: list[tuple[int, int, float, float, int]] = []
    for index, low, high in positives:
        first, link = index, len(stack) - 1
        while link >= 0:
            prev_first, _, prev_low, prev_high, prev_link = stack[link]
            if prev_low < low:
                if prev_high >= high:
                    break
                first, low = prev_first, prev_low
                del stack[link:]
            link = prev_link
        stack.append((first, index, low, high, link))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def _hash_terms(tokens: Tokens) -> list[np.ndarray]:
    """Hash each token's stems, then the token. Stem hashes are inverted to keep them distinct."""
    return [
        *(~tokens.hashes(length).values for length in STEM_BYTES),
        tokens.hashes().values,
    ]


def _count_terms(texts: pa.Array) -> pa.Array:
    """Return each text's term hashes, with the number of distinct tokens that yield each term."""
    tokens = tokenize_alphanumeric(texts)
    doc_idx = get_parent_indices(tokens.spans.offsets)
    terms = np.column_stack(_hash_terms(tokens))
    keys = terms + mix64(doc_idx.view(np.uint64))[:, None]
    unique_idx = np.sort(np.unique(keys[:, -1], return_index=True)[1])
    _, first_idx, counts = np.unique(
        keys[unique_idx], return_index=True, return_counts=True
    )
    order = np.argsort(first_idx)
    rows, columns = np.divmod(first_idx[order], terms.shape[1])
    term_counts = struct_array(
        form=terms[unique_idx[rows], columns].view(np.int64), tokens=counts[order]
    )
    return list_array(term_counts, unique_idx[rows].searchsorted(tokens.spans.offsets))


def _hash_shingles(texts: pa.Array) -> pa.Array:
    return (
        tokenize_alphanumeric(texts).hashes().shingles(COPY_SHINGLE_TOKENS).to_arrow()
    )


def _scan(lexicon: Lexicon, null_dist: NullDistribution) -> Column:
    """Return a struct column with the token count and all maximal segments of ``text``."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        tokens = tokenize_alphanumeric(texts)
        spans = tokens.spans
        scores = lexicon.scores(tokens)
        rows = []
        for i, (start, end) in enumerate(pairwise(spans.offsets.tolist())):
            positive_idx = np.flatnonzero(scores[start:end] > 0)
            if len(positive_idx):
                cumsum = np.append(0, np.cumsum(scores[start:end]))
                positives = (
                    (start + positive_idx).tolist(),
                    cumsum[positive_idx].tolist(),
                    cumsum[positive_idx + 1].tolist(),
                )
                rows += [
                    (i, *segment) for segment in find_maximal_segments(zip(*positives))
                ]
        table = np.array(rows, float).reshape(-1, 4)
        (doc_idx, first, last), log_odds = table[:, :3].astype(np.int64).T, table[:, 3]
        raw = Texts.of(texts)
        starts, ends = byte_to_char_offsets(
            raw, doc_idx, spans.starts[first], spans.ends[last]
        )
        n_tokens = np.diff(spans.offsets)
        surprise = null_dist.surprise(log_odds, n_tokens[doc_idx])
        segments = struct_array(
            start=starts, end=ends, log_odds=log_odds, surprise=surprise
        )
        doc_offsets = np.searchsorted(first, spans.offsets)
        return struct_array(
            n_tokens=n_tokens, segments=list_array(segments, doc_offsets)
        )

    return make_text_udf(scan_batch, SCAN_SCHEMA)("text")


def _score_passages(scan: Column, significance: float) -> tuple[Column, Column]:
    """Return the significant segments and the log-scaled total evidence over all segments.

    Each segment contributes the softplus of its surprise, which is near zero for chance matches.
    """
    passages = F.filter(
        scan["segments"], lambda seg: seg["surprise"] > -math.log(significance)
    )
    contributions = F.transform(
        scan["segments"]["surprise"],
        lambda surprise: F.greatest(surprise, F.lit(0))
        + F.log1p(F.exp(-F.abs(surprise))),
    )
    return passages, F.log1p(_array_sum(contributions))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _fit_lexicon(sample_df: DataFrame, max_terms: int, prior_count: float) -> Lexicon:
    """Estimate log-odds for significantly toxic terms, correcting for the vocabulary size.

    Per text, a token counts once and stem counts are capped, so no single document can dominate.
    """
    count_terms_udf = make_text_udf(
        _count_terms, "array<struct<form: long, tokens: long>>"
    )
    label = F.col("label")
    toxic = F.col("toxic")
    clean = F.col("clean")
    capped_count = F.least("tokens", F.lit(MAX_STEM_COUNT_PER_TEXT))
    counts_df = materialize(
        sample_df.select("label", F.inline(count_terms_udf("text")))
        .groupBy("form")
        .agg(
            F.sum(label * capped_count).alias("toxic"),
            F.sum((1 - label) * capped_count).alias("clean"),
        )
    )
    vocab_size, total_toxic, total_clean = counts_df.agg(
        F.count("*"), F.sum(toxic), F.sum(clean)
    ).first()
    if not (total_toxic and total_clean):
        return Lexicon(np.empty(0, np.int64), np.empty(0), 0.0)

    toxic_share = total_toxic / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / ((toxic + clean) * share))
        ).otherwise(0.0)
        for observed, share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    odds = (toxic + prior_count * toxic_share) / (
        clean + prior_count * (1 - toxic_share)
    )
    log_odds = F.log(odds * total_clean / total_toxic).alias("log_odds")
    lexicon_df = (
        counts_df.where(
            (log_likelihood_ratio > math.log(vocab_size)) & (log_odds >= MIN_LOG_ODDS)
        )
        .orderBy(log_likelihood_ratio.desc(), "form")
        .limit(max_terms)
        .select("form", log_odds, toxic, clean)
    )
    terms, scores, toxic_counts, clean_counts = map(
        np.array, lexicon_df.toArrow().sort_by("form").columns
    )
    # Lexicon terms take up more probability mass in toxic text, so all other tokens are rarer
    # there. Their score is therefore negative, which is what terminates a passage.
    default_odds = (1 - toxic_counts.sum() / (total_toxic + 1)) / (
        1 - clean_counts.sum() / (total_clean + 1)
    )
    return Lexicon(terms, scores, math.log(default_odds))


def _fit_null_distribution(clean_df: DataFrame, lexicon: Lexicon) -> NullDistribution:
    """Fit the null distribution on clean texts, with add-one smoothing in case of no segments."""
    totals_df = clean_df.select(_scan(lexicon, NullDistribution()).alias("scan")).agg(
        F.sum("scan.n_tokens"),
        F.sum(F.size("scan.segments")),
        F.sum(_array_sum(F.col("scan.segments.log_odds")).cast("decimal(24, 6)")),
    )
    n_tokens, n_segments, total_log_odds = (
        float(value or 0) + 1 for value in totals_df.first()
    )
    return NullDistribution(n_segments / n_tokens, n_segments / total_log_odds)


def _fit_logistic(
    labels: np.ndarray, class_sizes: np.ndarray, evidence: np.ndarray
) -> tuple[float, float]:
    """Return a logistic regression's intercept and slope, reweighted to the original class sizes.

    A synthetic clean example with zero evidence and a small L2 penalty keep both finite.
    """
    weights = (
        class_sizes / np.bincount(labels.astype(int), minlength=2)[labels.astype(int)]
    )
    weights = np.append(weights * len(labels) / max(weights.sum(), 1), 1)
    labels = np.append(labels, 0)
    features = np.column_stack((np.ones(len(labels)), np.append(evidence, 0)))
    coefs, l2_penalty = np.zeros(2), 0.1
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (weights * (probs - labels)) + l2_penalty * coefs
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max() / 2)
    return float(coefs[0]), float(coefs[1])
