"""Turns documents into token ids, cut into pieces that fit a training sequence."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weekbook.llm.batches import (
    Spans,
    Texts,
    list_array,
    counts_to_offsets,
    get_parent_indices,
    get_relative_positions,
    struct_array,
    make_text_udf,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token ids are stored end to end as little-endian unsigned 32-bit numbers.
ID_TYPE = np.dtype("<u4")

# What a worker remembers takes at most 16 bytes a slot and 4 an id, unless one text needs more.
WORD_SLOTS = 1 << 22
REMEMBERED_IDS = 1 << 24

WORDS_PER_TEXT = 64


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document is the ids of its whole text and then ``end_id``, which is all that a null or empty
    text has. Only one of more than ``capacity`` ids is cut: into full pieces, after a first piece
    that holds the remainder. ``start`` counts the document's ids before the piece.

    ``tokenizer_file`` is a file of the ``tokenizers`` library on the submitting machine, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. Every row is cut on its own,
    whether its id is null or repeated. No rows give no rows, and other columns are left out.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    shared = docs.sparkSession.sparkContext.broadcast(
        {"file": path.read_text(encoding="utf-8")}
    )

    def cut(texts: pa.Array) -> pa.Array:
        # A worker keeps a broadcast value from task to task, and in it the words that it has met.
        if "encoder" not in shared.value:
            shared.value["encoder"] = CachingEncoder(shared.value["file"])
        ids, offsets = shared.value["encoder"].encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        totals = np.diff(offsets) + 1
        per_text = counts_to_offsets(-(-totals // capacity))
        numbers = get_relative_positions(per_text)
        ends = ((totals - 1) % capacity + 1)[
            get_parent_indices(per_text)
        ] + capacity * numbers
        lengths = np.minimum(ends, capacity)
        pieces = struct_array(
            piece=numbers.astype(np.int32),
            start=ends - lengths,
            length=lengths,
            ids=Texts(
                ids.view(np.uint8), ID_TYPE.itemsize * counts_to_offsets(lengths)
            ).to_arrow(),
        )
        return list_array(pieces, per_text)

    pieces = make_text_udf(
        cut, "array<struct<piece: int, start: long, length: long, ids: binary>>"
    )
    return docs.select("doc_id", F.inline(pieces("text")))


class CachingEncoder:
    """A tokenizer that remembers the ids of the words that it has met, by their 64-bit hashes.

    A plain byte-level tokenizer never merges a visible character with a space after it, so it
    gives a text the ids that it gives the text's words. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        settings = json.loads(definition)
        splitter = settings.get("pre_tokenizer") or {}
        self._by_words = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not settings.get("normalizer")
            and all(map(_is_plain_token, settings.get("added_tokens", [])))
        )
        # A task has one core, so the library must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._forget(REMEMBERED_IDS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where those of each text start."""
        if not self._by_words:
            return self._tokenize(texts)

        raw = Texts.of(texts)
        is_cut = _mark_word_boundaries(raw)
        is_cut[raw.offsets] = True
        cuts = np.flatnonzero(is_cut)
        entries = self._look_up(Texts(raw.data, cuts))
        offsets = counts_to_offsets(entries["count"])
        places = np.repeat(entries["start"] - offsets[:-1], entries["count"])
        return (
            self._ids[places + np.arange(offsets[-1])],
            offsets[cuts.searchsorted(raw.offsets)],
        )

    def _forget(self, room: int) -> None:
        self._slots = np.zeros(
            WORD_SLOTS, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._ids, self._used = np.empty(room, ID_TYPE), 0

    def _look_up(self, words: Texts) -> np.ndarray:
        """Where each word's ids are among the remembered ones, after adding those of new words."""
        if self._used + len(words.data) > len(self._ids):
            self._forget(max(REMEMBERED_IDS, len(words.data)))
        hashes = words.hashes(
            Spans(words.offsets[:-1], words.offsets[1:], words.offsets)
        ).values
        slots = (hashes % WORD_SLOTS).view(np.int64)
        entries = self._slots.take(slots)
        missed = np.flatnonzero(entries["hash"] != hashes)
        _, first, which = np.unique(
            hashes[missed], return_index=True, return_inverse=True
        )
        first = missed[first]

        ids, offsets = self._tokenize_words(Texts.of(words.to_arrow().take(first)))
        new = entries.take(first)
        new["hash"], new["count"] = hashes[first], np.diff(offsets)
        new["start"] = self._used + offsets[:-1]
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        self._slots[slots[first]] = new
        entries[missed] = new.take(which)
        return entries

    def _tokenize_words(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_tokenize`, but faster: words that can't merge go in as one text."""
        apart = ~_mark_word_boundaries(words)[words.offsets]
        apart[::WORDS_PER_TEXT] = True
        ids, _ = self._tokenize(Texts(words.data, words.offsets[apart]).to_arrow())
        return ids, counts_to_offsets(self._token_bytes[ids]).searchsorted(
            words.offsets
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        counts = np.fromiter(map(len, parts), np.int64)
        return np.fromiter(chain.from_iterable(parts), ID_TYPE), counts_to_offsets(
            counts
        )


def _mark_word_boundaries(texts: Texts) -> np.ndarray:
    """Marks the places between a visible ASCII character and a space."""
    between = np.zeros(len(texts.data) + 1, bool)
    between[1:-1] = texts.between("!", "~")[:-1] & (texts.data[1:] == ord(" "))
    return between


def _is_plain_token(added_token: dict) -> bool:
    """Whether an added token stands for just its own ASCII characters, with no space among them."""
    content = added_token["content"]
    strips = added_token.get("lstrip") or added_token.get("rstrip")
    return content.isascii() and " " not in content and not strips
