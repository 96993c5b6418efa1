"""Language identification with a byte-level convolutional network trained on the corpus."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.llm.batches import (
    Texts,
    list_array,
    counts_to_offsets,
    get_parent_indices,
    get_relative_positions,
    struct_array,
    make_text_udf,
)
from weekbook.llm.byte_network import (
    FILTER_WIDTHS,
    PADDING_ID,
    ByteNetwork,
    train_network,
)
from weekbook.llm.frames import sample_balanced_classes, expand_struct

UNDETERMINED = "und"

# Windows overlap just enough for the widest filter to cover every byte n-gram.
WINDOW_BYTES = 64
WINDOW_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1


class LanguageModel(NamedTuple):
    """A network and its class labels. ``network`` is None if there was no training data."""

    languages: list[str]
    network: ByteNetwork | None


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 4000,
    windows_per_document: int = 8,
    steps: int = 600,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, on a sample balanced across languages.

    Up to ``max_documents`` documents are sampled, with up to ``windows_per_document`` evenly spaced
    windows from each; only these windows are collected to the driver. Rows with a null id, a null
    language or no letters are ignored. A model with no training data labels every text ``und``.
    """

    def sample_windows(texts: pa.Array) -> pa.Array:
        windows, offsets = _extract_windows(texts)
        counts = np.diff(offsets)
        sample_offsets = counts_to_offsets(np.minimum(counts, windows_per_document))
        text_idx = get_parent_indices(sample_offsets)
        window_idx = (
            offsets[text_idx]
            + get_relative_positions(sample_offsets)
            * counts[text_idx]
            // np.diff(sample_offsets)[text_idx]
        )
        return list_array(windows[window_idx].ravel(), sample_offsets * WINDOW_BYTES)

    labels = docs.select("doc_id", F.col("lang").alias("label"))
    symbols = make_text_udf(sample_windows, "array<short>")("text").alias("symbols")
    sample = sample_balanced_classes(docs, labels, max_documents).select(
        "doc_id", "label", symbols
    )
    table = sample.toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    counts = pc.list_value_length(table["symbols"]).to_numpy() // WINDOW_BYTES
    if not counts.any():
        return LanguageModel([], None)
    languages, class_ids = np.unique(
        table["label"].to_numpy().repeat(counts), return_inverse=True
    )
    windows = pc.list_flatten(table["symbols"]).to_numpy().reshape(-1, WINDOW_BYTES)
    return LanguageModel(languages.tolist(), train_network(windows, class_ids, steps))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's mean probability over the full text.

    A text split evenly between two languages therefore scores about 0.5. Each row is scored from
    its text alone, without a shuffle, so duplicate rows get identical results and nulls in other
    columns have no effect. A text that is null or has no letters gets ``und`` with a score of 0.
    Ties go to the language that sorts first. Empty input gives empty output. Existing columns with
    these names are overwritten; all others are preserved.
    """
    return expand_struct(docs, _predict_language(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows, unchanged, that score at least ``min_score`` for one of the model's languages."""
    prediction = _predict_language(model)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), 1 + len(model.languages)))
        if model.network is not None:
            windows, offsets = _extract_windows(texts)
            weighted_probs = (
                model.network.probabilities(windows)
                * (windows != PADDING_ID).sum(axis=1)[:, None]
            )
            has_windows = np.diff(offsets) > 0
            totals = np.add.reduceat(weighted_probs, offsets[:-1][has_windows])
            scores[has_windows, 1:] = totals / totals.sum(axis=1, keepdims=True)
        labels = pa.array([UNDETERMINED, *model.languages])
        return struct_array(
            lang_pred=labels.take(scores.argmax(axis=1)), score=scores.max(axis=1)
        )

    return make_text_udf(predict, "lang_pred string, score double")("text")


def _extract_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased byte windows and their per-text offsets; texts without letters get none."""
    lowercased = Texts.of(pc.utf8_lower(texts))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    remaining_bytes = np.maximum(np.diff(lowercased.offsets) - WINDOW_BYTES, 0)
    offsets = counts_to_offsets(has_letter * (1 + -(-remaining_bytes // WINDOW_STRIDE)))
    text_idx = get_parent_indices(offsets)
    starts = lowercased.offsets[text_idx] + WINDOW_STRIDE * get_relative_positions(
        offsets
    )
    padded = np.append(lowercased.data, np.zeros(WINDOW_BYTES, np.uint8))
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts].astype(np.int16)
    windows[
        np.arange(WINDOW_BYTES) >= (lowercased.offsets[text_idx + 1] - starts)[:, None]
    ] = PADDING_ID
    return windows, offsets
