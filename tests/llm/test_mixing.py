"""Tests for source mixture weights and weighted sampling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, assert_columns_preserved, create_corpus
from weekbook.llm.mixing import MixConfig, resample_to_mixture, mix_sources

WORDS_PER_DOCUMENT = 10
DOCUMENTS_PER_SOURCE = {"web": 900, "books": 90, None: 10}
TOTAL_TOKENS = WORDS_PER_DOCUMENT * sum(DOCUMENTS_PER_SOURCE.values())


@pytest.fixture(scope="module")
def docs(spark):
    sources = [
        source for source, count in DOCUMENTS_PER_SOURCE.items() for _ in range(count)
    ]
    return create_corpus(
        spark,
        [
            (n, "word " * WORDS_PER_DOCUMENT, "aa", source)
            for n, source in enumerate(sources)
        ],
    )


def get_source_weights(rows: list) -> dict:
    return {row.source: row.source_weight for row in rows}


def test_weights_are_temperature_scaled_to_target_entropy(docs):
    config = MixConfig(budget=1.5, max_epochs=50, target_entropy=1.2, block_tokens=200)
    rows = mix_sources(docs, config).collect()
    weights = get_source_weights(rows)
    assert sum(weights.values()) == pytest.approx(1)
    assert -sum(w * math.log2(w) for w in weights.values()) == pytest.approx(
        1.2, abs=1e-5
    )
    exponent = math.log(weights["web"] / weights["books"], 10)
    assert weights["books"] / weights[None] == pytest.approx(9**exponent)

    for source, weight in weights.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(WORDS_PER_DOCUMENT * len(source_rows) - 1.5 * weight * TOTAL_TOKENS)
            <= WORDS_PER_DOCUMENT / 2 + 1
        )
        assert sum(row.position < 0.25 for row in source_rows) == pytest.approx(
            len(source_rows) / 4, abs=1
        )
        sample_counts = Counter(row.doc_id for row in source_rows).values()
        assert max(sample_counts) - min(sample_counts) <= 1

    def get_block_order(epoch: int) -> list[int]:
        epoch_rows = (
            row for row in rows if (row.source, row.epoch) == ("books", epoch)
        )
        blocks = [
            row.block_no for row in sorted(epoch_rows, key=lambda row: row.position)
        ]
        return [
            block
            for block, previous in zip(blocks, [None, *blocks])
            if block != previous
        ]

    assert sorted(get_block_order(0)) == sorted(get_block_order(1)) == list(range(5))
    assert get_block_order(0) != get_block_order(1)

    repartitioned_rows = mix_sources(docs.repartition(7), config).collect()
    assert {(row.doc_id, row.position) for row in repartitioned_rows} == {
        (r.doc_id, r.position) for r in rows
    }


def test_max_epochs_overrides_entropy_target(docs):
    rows = mix_sources(docs, MixConfig(max_epochs=3, evenness=1)).collect()
    assert get_source_weights(rows)[None] == pytest.approx(0.03, rel=1e-4)
    assert max(Counter(row.doc_id for row in rows).values()) == 3


@pytest.mark.parametrize("budget, room, shuffles", [(0.6, 1 << 20, 0), (1.7, 0, 2)])
def test_resampling_matches_mix_sources_with_and_without_broadcast(
    spark, capsys, budget, room, shuffles
):
    sources = ["web"] * 7 + ["books", "books", None]
    rows = [
        (n % 290 or None, "word " * (n % 23), "aa", sources[n % 10]) for n in range(300)
    ]
    docs = create_corpus(spark, rows)
    config = MixConfig(budget=budget, block_tokens=200)
    resampled_df = resample_to_mixture(docs, config, max_broadcast_bytes=room)
    resampled_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == shuffles
    expected_df = mix_sources(docs, config).select(*docs.columns)
    assert Counter(resampled_df.collect()) == Counter(expected_df.collect())


def test_resampling_preserves_edge_case_rows(odd_docs, no_docs):
    resampled_df = resample_to_mixture(odd_docs, MixConfig(budget=2, max_epochs=2))
    assert resampled_df.dtypes == odd_docs.dtypes
    assert Counter(resampled_df.collect()) == Counter(odd_docs.collect() * 2)
    assert resample_to_mixture(no_docs).isEmpty()


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixConfig(budget=2, max_epochs=1)


def test_handles_edge_case_rows(odd_docs, no_docs):
    result = mix_sources(
        odd_docs, MixConfig(budget=2, max_epochs=2), tokens=F.col("n_chars")
    )
    assert Counter(row.doc_id for row in result.collect()) == Counter(
        r[0] for r in EDGE_CASE_ROWS * 2
    )
    assert_columns_preserved(result, "epoch", "n_tokens")
    assert mix_sources(no_docs).isEmpty()
