"""Quality filters for within-document repetition, measured with a word-level suffix array."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekbook.llm.batches import (
    Texts,
    byte_to_char_offsets,
    list_array,
    find_masked_spans,
    counts_to_offsets,
    get_parent_indices,
    struct_array,
    make_text_udf,
)
from weekbook.llm.frames import expand_struct

# Characters that are rare in prose and common in markup and spam.
SYMBOL_CHARS = b"#*$%&|<>"

METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    repeat_chars long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


def apply_repetition_rules(
    docs: DataFrame,
    min_repeat_words: int = 8,
    max_covered_fraction: float = 0.25,
    max_repeat_words: int = 100,
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag that is false for overly repetitive texts.

    Words are delimited by ASCII whitespace. A repeat is a sequence of at least ``min_repeat_words``
    words that occurs more than once in the same text, including overlapping occurrences.

    * ``n_words`` and ``word_chars``: number of words and their total character count.
    * ``n_symbols``: number of characters from ``#*$%&|<>``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``repeat_spans``: union of all repeat occurrences, as zero-based character ranges.
    * ``n_repeat_words`` and ``repeat_chars``: number of words in those spans and their total
      character count.
    * ``longest_repeat``: length of the longest repeat, in words.
    * ``kept``: true if repeats cover at most ``max_covered_fraction`` of ``word_chars`` and none is
      longer than ``max_repeat_words``.

    Each row is evaluated independently on its full text, without a shuffle, so duplicate rows get
    identical results and nulls in other columns have no effect. Null or empty texts have zero
    counts and are kept. Empty input produces empty output. Other columns are preserved unless
    their names collide with those above.
    """
    if min_repeat_words < 1:
        raise ValueError("a repeat has at least one word")
    metrics_udf = make_text_udf(
        lambda texts: _compute_repetition_metrics(texts, min_repeat_words),
        METRICS_SCHEMA,
    )
    return expand_struct(docs, metrics_udf("text")).withColumn(
        "kept",
        (F.col("repeat_chars") <= max_covered_fraction * F.col("word_chars"))
        & (F.col("longest_repeat") <= max_repeat_words),
    )


def _compute_repetition_metrics(texts: pa.Array, min_repeat_words: int) -> pa.Array:
    batch = Texts.of(texts)
    word_mask = batch.in_words()
    word_spans = find_masked_spans(word_mask, batch.offsets)
    text_indices = get_parent_indices(word_spans.offsets)
    words = Texts(
        batch.data[word_mask], counts_to_offsets(word_spans.ends - word_spans.starts)
    )
    encoded_words = words.to_arrow().dictionary_encode()
    char_offsets = counts_to_offsets(~words.continuing())[words.offsets]

    # Give each text a disjoint range of word ids, so one suffix array covers the whole batch and
    # no match crosses a text boundary.
    word_ids = (
        text_indices * len(encoded_words.dictionary) + encoded_words.indices.to_numpy()
    )
    starts, lengths = find_maximal_repeats(word_ids, min_repeat_words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], lengths)

    ends = starts + lengths
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
        text_indices[starts[1:]] != text_indices[starts[:-1]]
    )
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    span_offsets = np.searchsorted(starts, word_spans.offsets)
    char_starts, char_ends = byte_to_char_offsets(
        batch,
        text_indices[starts],
        word_spans.starts[starts],
        word_spans.ends[ends - 1],
    )

    is_symbol = np.logical_or.reduce([batch.data == symbol for symbol in SYMBOL_CHARS])
    return struct_array(
        n_words=np.diff(word_spans.offsets),
        word_chars=np.diff(char_offsets[word_spans.offsets]),
        n_symbols=np.diff(np.searchsorted(np.flatnonzero(is_symbol), batch.offsets)),
        n_dup_lines=np.fromiter(
            map(_count_duplicate_lines, batch.to_arrow().to_pylist()), np.int64
        ),
        n_repeat_words=np.diff(counts_to_offsets(ends - starts)[span_offsets]),
        repeat_chars=np.diff(
            counts_to_offsets(char_offsets[ends] - char_offsets[starts])[span_offsets]
        ),
        longest_repeat=longest_repeat,
        repeat_spans=list_array(
            struct_array(start=char_starts, end=char_ends), span_offsets
        ),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeat occurrences not contained in a longer repeat.

    Suffixes with a common prefix form an LCP interval of the suffix array. The depth of a suffix's
    innermost interval is the larger of its LCPs with its two neighbours, which is the length of the
    longest repeat starting there. That repeat is maximal unless the repeat at the previous position
    contains it.
    """
    symbols = np.append(symbols, -1)
    suffix_array = build_suffix_array(symbols)
    lcp = np.append(build_lcp_array(symbols, suffix_array), 0)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    starts = np.flatnonzero(
        (repeat_lengths >= min_length) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, repeat_lengths[starts]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied after each pass.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    keys, prefix_length = symbols, 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied][sort_order]
        keys = keys[sort_order]
        suffix_array[tied] = suffixes
        is_boundary = np.ones(len(tied) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    If both suffixes are preceded by the same symbol, their LCP is reducible: it is one less than
    that of the suffixes starting one position earlier. Only the irreducible pairs are compared, in
    windows that double in size.
    """
    suffixes, predecessors = suffix_array[1:], suffix_array[:-1]
    is_irreducible = symbols[suffixes - 1] != symbols[predecessors - 1]
    suffixes, predecessors = suffixes[is_irreducible], predecessors[is_irreducible]
    match_ends = np.arange(len(symbols))
    n_compared = 0
    while len(suffixes):
        window = np.arange(n_compared, 2 * n_compared + 1)[:, None]
        left, right = (
            symbols.take(starts + window, mode="clip")
            for starts in (suffixes, predecessors)
        )
        is_match = np.logical_and.accumulate(left == right)
        match_ends[suffixes] += is_match.sum(axis=0)
        suffixes, predecessors, n_compared = (
            suffixes[is_match[-1]],
            predecessors[is_match[-1]],
            2 * n_compared + 1,
        )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array
