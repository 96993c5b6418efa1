"""Vectorized text processing for Arrow UDFs, with bytes, tokens and hashes as flat NumPy arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Batches are processed in slices of about this size to bound a task's memory usage. A longer
# text is never split.
SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func(texts, *other_columns)``, which operates on Arrow arrays, as a Spark UDF.

    ``func`` receives null texts as empty strings, and invalid UTF-8 bytes as U+FFFD.
    """

    def apply_in_slices(texts, *other_cols):
        columns = (texts.fill_null(""), *other_cols)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in _slice_batch(columns[0])
            ]
        )

    udf = F.arrow_udf(apply_in_slices, return_type)
    return lambda text, *other_cols: udf(F.make_valid_utf8(text), *other_cols)


def _slice_batch(texts: pa.Array) -> Iterator[slice]:
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from NumPy or Arrow arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, then the end of the last one."""
    offsets = np.zeros(
        len(counts) + 1, np.uint64 if counts.dtype == np.uint64 else np.int64
    )
    np.cumsum(counts, out=offsets[1:])
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_relative_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def get_end_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return the end offset of the list that contains each element."""
    return np.repeat(offsets[1:], np.diff(offsets))


class Spans(NamedTuple):
    """Sorted ranges; those of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_masked_spans(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of true values in ``mask`` within each text given by ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Spans(starts, ends, np.searchsorted(starts, offsets))


class Hashes(NamedTuple):
    """A list of 64-bit hashes for each text."""

    values: np.ndarray
    offsets: np.ndarray

    def where(self, mask: np.ndarray) -> "Hashes":
        """Filter the hashes by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Hashes(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Hashes":
        """Sort and deduplicate each list."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Hashes(values, self.offsets).where(is_first[:-1])

    def chains(self, starts: np.ndarray, length: int, step: int = 1) -> "Hashes":
        """Hash an n-gram of ``length`` values, ``step`` apart, at each of the sorted ``starts``.

        N-grams are truncated at the end of their text.
        """
        remaining = get_end_offsets(self.offsets)[starts] - starts
        combined = self.values[starts]
        for distance in range(step, length * step, step):
            extended = combined * GOLDEN_GAMMA + self.values.take(
                starts + distance, mode="clip"
            )
            combined = np.where(distance < remaining, extended, combined)
        return Hashes(mix64(combined), np.searchsorted(starts, self.offsets))

    def shingles(self, length: int) -> "Hashes":
        """Hash every shingle of ``length`` values; a shorter list gives one, an empty list none."""
        is_start = np.arange(len(self.values)) + length <= get_end_offsets(self.offsets)
        is_start[self.offsets[self.offsets < len(is_start)]] = True
        return self.chains(np.flatnonzero(is_start), length)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array matching Spark's ``array<bigint>``."""
        return list_array(self.values.view(np.int64), self.offsets)


class Texts(NamedTuple):
    """The concatenated UTF-8 bytes of a batch of texts, with their offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Create a view of an Arrow array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def in_words(self) -> np.ndarray:
        """Marks the bytes other than the space and the controls from tab to carriage return."""
        return (self.data != ord(" ")) & ~self.between("\t", "\r")

    def continuing(self) -> np.ndarray:
        """Return a mask of UTF-8 continuation bytes."""
        return self.between("\x80", "\xbf")

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of bytes from ``low`` to ``high``, inclusive."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def hashes(self, spans: Spans) -> Hashes:
        """Hash the bytes of each span, reading them in 8-byte chunks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        chunk_offsets = counts_to_offsets((spans.ends - spans.starts + 7) >> 3)
        span_indices = get_parent_indices(chunk_offsets)
        positions = (spans.starts - 8 * chunk_offsets[:-1])[
            span_indices
        ] + 8 * np.arange(chunk_offsets[-1])
        remaining = spans.ends[span_indices] - positions
        chunks = (
            uint64_view[positions] & LOW_BYTE_MASKS.take(remaining, mode="clip")
        ) + remaining.view(np.uint64) * GOLDEN_GAMMA
        return Hashes(
            np.diff(counts_to_offsets(mix64(chunks))[chunk_offsets]), spans.offsets
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every bit affects all others."""
    values = (values ^ (values >> np.uint64(30))) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


class Tokens(NamedTuple):
    """Token spans, excluding punctuation, in the original texts and in a lowercased copy."""

    spans: Spans
    lowered: Texts
    lowered_spans: Spans

    def hashes(self, max_bytes: int | None = None) -> Hashes:
        """Hash each token case-insensitively, using only its first ``max_bytes`` bytes if given."""
        starts, ends, offsets = self.lowered_spans
        ends = ends if max_bytes is None else np.minimum(ends, starts + max_bytes)
        return self.lowered.hashes(Spans(starts, ends, offsets))


def tokenize_alphanumeric(texts: pa.Array) -> Tokens:
    """Split the texts into tokens of consecutive letters and digits."""
    raw = Texts.of(texts)
    token_mask = raw.between("a", "z") | raw.between("A", "Z") | raw.between("0", "9")
    token_mask |= raw.data >= 0x80
    # In UTF-8, C2 is the lead byte of the two-byte Latin-1 symbols and spaces, and E2 of the
    # three-byte dashes, quotes and symbols.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        token_mask[
            np.flatnonzero(raw.data == lead_byte)[:, None] + np.arange(width)
        ] = False
    spans = find_masked_spans(token_mask, raw.offsets)
    lowered = Texts.of(pc.utf8_lower(texts))
    if np.array_equal(lowered.continuing(), raw.continuing()):
        return Tokens(spans, lowered, spans)
    # Lowercasing changes the byte length of a few letters, so remap the spans by character
    # index.
    raw_bounds, lowered_bounds = (
        np.flatnonzero(np.append(~batch.continuing(), True)) for batch in (raw, lowered)
    )
    starts, ends = (
        lowered_bounds[np.searchsorted(raw_bounds, positions)]
        for positions in (spans.starts, spans.ends)
    )
    return Tokens(spans, lowered, Spans(starts, ends, spans.offsets))


def byte_to_char_offsets(
    texts: Texts, text_indices: np.ndarray, *byte_offsets: np.ndarray
) -> list:
    """Convert byte offsets in ``texts.data`` to character offsets within their own texts."""
    continuation_positions = np.flatnonzero(texts.continuing())

    def count_chars_before(positions: np.ndarray) -> np.ndarray:
        return positions - np.searchsorted(continuation_positions, positions)

    text_starts = count_chars_before(texts.offsets)[text_indices]
    return [count_chars_before(positions) - text_starts for positions in byte_offsets]
