"""Removes passages that an earlier document already holds, by content-defined chunking.

A gear hash rolls over the bytes, and a text is cut at the word with the least hash in every window
of words. A cut depends only on the text around it, so an insertion moves no distant cut, and a
passage falls into the same chunks wherever it stands. Chunks are then compared by digest.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekbook.llm.batches import (
    GOLDEN_GAMMA,
    Hashes,
    Spans,
    Texts,
    byte_to_char_offsets,
    get_end_offsets,
    list_array,
    find_masked_spans,
    counts_to_offsets,
    get_parent_indices,
    mix64,
    struct_array,
    make_text_udf,
)
from weekbook.llm.frames import (
    shuffle_hash_join,
    materialize,
    columns_by_name,
    unwrap_row,
    expand_struct,
    wrap_row,
)

# Each step shifts the hash by one bit, so it forgets a byte after as many steps as it has bits.
GEAR_BITS = 16
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)

RESULT_SCHEMA = """
    rewritten string, n_chunks long, n_removed_chars long,
    removed_spans array<struct<start: long, end: long>>
"""


class Chunks(NamedTuple):
    """The chunks that some texts fall into, with the digest and the word count of each."""

    spans: Spans
    digests: Hashes
    words: np.ndarray


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 20, max_chunk_words: int = 12
) -> DataFrame:
    """Rewrite ``text`` without the runs of chunks that documents with lower ids hold.

    A run goes if it has ``min_words`` words. A shared passage is certain to lose its middle once
    it has ``min_words + 2 * max_chunk_words + 7`` words, 51 by default; the words beyond its
    outermost cuts stay. In a script without spaces every character counts as a word. Added are
    ``n_chunks``, ``n_removed_chars`` and ``removed_spans``, ranges of characters from 0.

    Whole texts count, however long, and a text that only repeats itself is left alone. Null and
    empty texts stay as they are. Rows that share an id count as one document and are all returned.
    A row without an id neither loses nor claims a passage. No rows give no rows. Other columns are
    passed on, unless they have one of the names above.
    """
    if max_chunk_words < 1:
        raise ValueError("a chunk has at least one word")
    digests_of = make_text_udf(
        lambda texts: chunk_texts(Texts.of(texts), max_chunk_words)
        .digests.distinct()
        .to_arrow(),
        "array<long>",
    )
    digested = materialize(docs.select("doc_id", digests_of("text").alias("digests")))
    chunks = digested.select("doc_id", F.explode("digests").alias("digest"))
    shared = materialize(
        chunks.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where(F.col("first") < F.col("last"))
        .drop("last")
    )
    borrowed = materialize(
        chunks.join(shared, "digest")
        .where(F.col("doc_id") > F.col("first"))
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias("borrowed"))
    )
    remove = make_text_udf(
        lambda texts, digests: _remove_duplicate_runs(
            texts, digests, min_words, max_chunk_words
        ),
        RESULT_SCHEMA,
    )
    rows = shuffle_hash_join(
        wrap_row(docs, **columns_by_name("doc_id")), borrowed, "doc_id", "left"
    )
    return unwrap_row(
        expand_struct(rows, remove("row.text", "borrowed")),
        text=F.coalesce("rewritten", "row.text"),
        **columns_by_name("n_chunks", "n_removed_chars", "removed_spans"),
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """The value of ``hash = (hash << 1) + GEAR[byte]`` after each byte, summed by doubling."""
    hashes = GEAR_TABLE.take(data)
    reach = 1
    while reach < GEAR_BITS:
        hashes[reach:] += hashes[:-reach] << np.uint16(reach)
        reach *= 2
    return hashes


def chunk_texts(texts: Texts, max_chunk_words: int) -> Chunks:
    """Cut the texts into chunks of 1 to ``max_chunk_words`` words that cover them entirely.

    A short chunk is digested together with the words that follow it, up to two thirds of the
    longest chunk, so that a stock phrase isn't taken for a copy.
    """
    starts = _find_candidate_boundaries(texts)
    words = np.searchsorted(starts, texts.offsets)
    numbers = np.arange(len(starts))
    text_ends = get_end_offsets(words)

    # Near the start of a text the hash still holds bytes of the text before it.
    unsettled = starts - texts.offsets[get_parent_indices(words)] < GEAR_BITS
    hashes = np.where(
        unsettled,
        1 << GEAR_BITS,
        compute_gear_hashes(texts.data)[starts - 1].astype(int),
    )
    keys = hashes << 32 | numbers
    least = keys.copy()
    for distance in range(1, max_chunk_words):
        np.minimum(least[:-distance], keys[distance:], out=least[:-distance])
    is_cut = np.zeros(len(starts) + 1, bool)
    is_cut[least[numbers + max_chunk_words <= text_ends] & 0xFFFFFFFF] = True
    is_cut[words] = True

    cuts = np.flatnonzero(is_cut)
    places = np.append(starts, len(texts.data))
    first = cuts[:-1]
    after = cuts[1:]
    per_text = np.searchsorted(cuts, words)
    digested_to = np.clip(first + 2 * max_chunk_words // 3, after, text_ends[first])
    digests = texts.hashes(Spans(places[first], places[digested_to], per_text)).values
    return Chunks(
        Spans(places[first], places[after], per_text),
        Hashes(digests + (after - first).view(np.uint64), per_text),
        after - first,
    )


def _find_candidate_boundaries(texts: Texts) -> np.ndarray:
    """Where a cut may fall: before a text, a word, or a character far from the last space."""
    in_words = texts.in_words()
    unbroken, reach = in_words.copy(), 1
    while reach < 2 * GEAR_BITS:
        unbroken[reach:] &= unbroken[:-reach].copy()
        reach *= 2
    allowed = np.append(unbroken & ~texts.continuing(), np.zeros(reach, bool))
    allowed[texts.offsets[:, None] + np.arange(reach - 1)] = False
    allowed[1 : len(in_words)] |= in_words[1:] & ~in_words[:-1]
    allowed[texts.offsets] = True
    return np.flatnonzero(allowed[: len(in_words)])


def _remove_duplicate_runs(
    texts: pa.Array, borrowed: pa.Array, min_words: int, max_chunk_words: int
) -> pa.Array:
    raw = Texts.of(texts)
    spans, digests, words = chunk_texts(raw, max_chunk_words)
    owners = get_parent_indices(spans.offsets)
    borrowers = get_parent_indices(
        counts_to_offsets(borrowed.value_lengths().fill_null(0).to_numpy())
    )
    copied = np.isin(
        digests.values ^ mix64(owners.view(np.uint64)),
        borrowed.flatten().to_numpy().view(np.uint64)
        ^ mix64(borrowers.view(np.uint64)),
    )
    first, after, _ = find_masked_spans(copied, spans.offsets)
    words_before = counts_to_offsets(words)
    long_enough = words_before[after] - words_before[first] >= min_words
    first = first[long_enough]
    after = after[long_enough]
    starts = spans.starts[first]
    ends = spans.ends[after - 1]
    per_text = np.searchsorted(first, spans.offsets)

    # Only the texts that change are sent back.
    changed = np.diff(per_text) > 0
    stays = np.repeat(changed, np.diff(raw.offsets))
    for start, end in zip(starts.tolist(), ends.tolist()):
        stays[start:end] = False
    sizes = np.diff(raw.offsets - counts_to_offsets(ends - starts)[per_text]) * changed
    rewritten = (
        Texts(raw.data[stays], counts_to_offsets(sizes)).to_arrow().cast(pa.string())
    )

    starts, ends = byte_to_char_offsets(raw, owners[first], starts, ends)
    return struct_array(
        rewritten=rewritten.take(pa.array(np.arange(len(texts)), mask=~changed)),
        n_chunks=np.diff(spans.offsets),
        n_removed_chars=np.diff(counts_to_offsets(ends - starts)[per_text]),
        removed_spans=list_array(struct_array(start=starts, end=ends), per_text),
    )
