"""Tests for toxicity scoring: segment search versus brute force, and held-out accuracy."""

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import generated_tables
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_by_id,
    create_corpus,
    generate_text,
)
from weekbook.llm import queries
from weekbook.llm.toxicity import (
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)

# Made-up words used as placeholders for insults.
TOXIC_WORDS = ["grolk", "snerd", "blügh"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for index in rng.sample(range(n_words), n_words // 10):
        words[index] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def brute_force_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring segment, preferring the shortest on ties, and recurse on both sides."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    total, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0] * 4
    )
    if total <= 0:
        return []
    return [
        *brute_force_maximal_segments(scores, start, a),
        (a, b - 1, total),
        *brute_force_maximal_segments(scores, b, end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = create_corpus(
        spark,
        [
            (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 60))
            for n in range(200)
        ],
    )
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    return fit_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_steps = [
        (k, prefix_sums[k], prefix_sums[k + 1])
        for k, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(positive_steps) == brute_force_maximal_segments(
        scores, 0, len(scores)
    )


def test_detects_toxic_passages_anywhere_in_long_text(spark, model):
    first = "Grolk, you “snerd” and BLÜGH"
    second = "snerd grolk snerd"
    text = f"İ {generate_text('a', 5000, 'cc')} {first}! {generate_text('b', 5000)} {second}"
    rows_by_id = collect_by_id(
        score_toxicity(
            create_corpus(spark, [(1, text), (2, generate_text("c", 10_000))]), model
        )
    )
    assert [
        text[passage.start : passage.end] for passage in rows_by_id[1].passages
    ] == [first, second]
    assert (
        rows_by_id[1].predicted,
        rows_by_id[2].predicted,
        rows_by_id[2].passages,
    ) == (1, 0, [])


def test_detects_unseen_inflections_by_stem(spark, model):
    docs = create_corpus(
        spark,
        [(1, f"{generate_text(1, 20)} grolkish snerdy grolks {generate_text(2, 20)}")],
    )
    assert score_toxicity(docs, model).first().predicted == 1


def test_held_out_recall_and_specificity_meet_thresholds(spark):
    data_dir = generated_tables("sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    outcomes = [(row.toxic, row.predicted) for row in held_out_df.collect()]
    assert outcomes.count((1, 1)) >= 9 * outcomes.count((1, 0))
    assert outcomes.count((0, 0)) >= 100 * outcomes.count((0, 1))
    assert (1, 1) in outcomes


def test_handles_edge_case_rows(spark, odd_docs, no_docs, model):
    empty_model = fit_toxicity_model(no_docs, spark.createDataFrame([], LABELS_SCHEMA))
    edge_case_model = fit_toxicity_model(
        odd_docs, odd_docs.selectExpr("doc_id", "doc_id = 4 toxic")
    )
    for fitted_model, toxic_ids in (
        (model, []),
        (empty_model, []),
        (edge_case_model, [4]),
    ):
        rows = score_toxicity(odd_docs, fitted_model).collect()
        assert len(rows) == len(EDGE_CASE_ROWS)
        assert all(
            0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
        )
        assert [row.doc_id for row in rows if row.predicted] == toxic_ids
    assert_columns_preserved(score_toxicity(odd_docs, model), "score")
    assert score_toxicity(no_docs, model).isEmpty()
