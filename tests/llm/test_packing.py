"""Tests for tokenization and sequence packing: lossless round trips and sequence counts."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_corpus,
    generate_text,
    with_conflicting_columns,
)
from weekbook.llm import queries, tokenizing
from weekbook.llm.bin_genetics import Island
from weekbook.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from weekbook.llm.tokenizing import (
    DEFAULT_TOKENIZER,
    ID_TYPE,
    CachingEncoder,
    tokenize_into_pieces,
)

WHITESPACE = [" ", "  ", "\n", "\t", "\N{NO-BREAK SPACE}", "\N{EM SPACE}"]
FRAGMENTS = [*WHITESPACE, "a", "the", "'s", "é", "12", "!", "😀", "汉"]
TEXTS = st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=25).map(
    "".join
)


def read_tokenizer_json(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return CachingEncoder(read_tokenizer_json(request.param)), Tokenizer.from_str(
        read_tokenizer_json(request.param)
    )


def assert_contiguous_offsets(rows: list, capacity: int) -> None:
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS | st.text(max_size=20), max_size=5))
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_cache_overflow_and_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "WORD_SLOTS", 7)
    monkeypatch.setattr(tokenizing, "REMEMBERED_IDS", 500)
    encoder = CachingEncoder(read_tokenizer_json())
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    for n_words in (5, 10, 30, 200, 30, 5):
        text = generate_text(0, n_words, "bb")
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def test_genetic_algorithm_improves_on_suboptimal_best_fit():
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, 40)
    second = rng.integers(250, 260, 40)
    lengths = np.concatenate([first, second, 1000 - first - second])
    island = Island(lengths, 1000, rng)
    initial_population = island.founders(8)
    best = island.evolve(initial_population, 8, 1500)[0]
    assert np.bincount(best, lengths).max() <= 1000
    assert 40 <= island.cost(best)[0] < island.cost(initial_population[0])[0]


def test_documents_round_trip_through_packed_sequences(spark):
    texts = {n: generate_text(n, n % 70, "bb") for n in range(300)}
    pieces_df = tokenize_into_pieces(create_corpus(spark, texts.items()), capacity=128)
    packed_df = pack_pieces(pieces_df, 128, EvolutionConfig(pool_size=100))
    rows = packed_df.collect()
    assert_contiguous_offsets(rows, 128)
    assert all(row.length == 128 for row in rows if row.piece > 0)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        assert row.start == len(restored[row.doc_id])
        ids = np.frombuffer(sequences[row.sequence_id], ID_TYPE)
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    assert restored == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in texts.items()
    }

    repacked_df = pack_pieces(
        pieces_df.repartition(5), 128, EvolutionConfig(pool_size=100)
    )
    assert sorted(repacked_df.collect()) == sorted(rows)


def test_job_uses_no_more_sequences_than_best_fit_decreasing(spark, medium_dir):
    rows = queries.packed_pieces(spark, medium_dir).collect()
    assert_contiguous_offsets(rows, 1024)
    free_capacities = []
    for length in sorted((row.length for row in rows), reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_fit is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or 1024) - length)
    assert len({row.sequence_id for row in rows}) <= len(free_capacities)


def test_handles_edge_case_rows(odd_docs, no_docs):
    packed_df = pack_pieces(with_conflicting_columns(tokenize_into_pieces(odd_docs)))
    rows = packed_df.collect()
    assert_contiguous_offsets(rows, 1024)
    assert Counter(row.doc_id for row in rows if not row.piece) == Counter(
        r[0] for r in EDGE_CASE_ROWS
    )
    assert {row.ids for row in rows if row.doc_id in (1, 2)} == {b"\x02\x00\x00\x00"}
    assert_columns_preserved(packed_df)
    assert pack_pieces(tokenize_into_pieces(no_docs)).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_piece_length(spark, length):
    pieces_df = spark.createDataFrame(
        [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="length"):
        pack_pieces(pieces_df)
