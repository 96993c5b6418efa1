"""Test language identification: gradients, held-out accuracy and full-text scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_preserved,
    collect_by_id,
    create_corpus,
    generate_text,
)
from weekbook.llm import queries
from weekbook.llm.byte_network import VOCAB_SIZE, ByteNetwork
from weekbook.llm.frames import sample_balanced_classes
from weekbook.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)


@pytest.fixture(scope="module")
def model(spark):
    langs = list(SYLLABLES) * 30
    rows = [
        (n, generate_text(n, 50, lang), lang, "web") for n, lang in enumerate(langs)
    ]
    return fit_language_model(create_corpus(spark, rows), steps=100)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filter_banks = [rng.normal(size=(width, VOCAB_SIZE, 3)) for width in (2, 3)]
    network = ByteNetwork(filter_banks, rng.normal(size=(6, 3)), rng.normal(size=3))
    windows = rng.integers(20, size=(5, 12))
    labels = np.array([0, 1, 2, 0, 1])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        step = 1e-3 * rng.normal(size=param.shape)
        param += step
        loss_plus = compute_loss()
        param -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )
        param += step


def test_held_out_documents_are_identified(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir)
    predictions_df = (
        queries.language_predictions(spark, medium_dir)
        .where("held_out")
        .join(docs, "doc_id")
    )
    is_correct = [
        row.lang_pred == row.lang and 0.5 <= row.score <= 1
        for row in predictions_df.collect()
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.99


def test_prediction_uses_full_text(spark, model):
    parts = (generate_text(lang, 400, lang).encode()[:2000] for lang in SYLLABLES)
    mixed_text = b" ".join(parts).decode(errors="ignore")
    docs = create_corpus(
        spark,
        [
            (1, f"{generate_text(1, 3000, 'aa')} {generate_text(1, 9000, 'bb')}"),
            (2, mixed_text),
        ],
    )
    rows_by_id = collect_by_id(identify_language(docs, model))
    assert rows_by_id[1].lang_pred == "bb" and 0.7 < rows_by_id[1].score < 0.9
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        1
    ]


def test_sample_is_bounded_and_keeps_rare_classes(spark):
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"),
        F.lit("x").alias("text"),
        (F.col("id") < 20).alias("label"),
    )
    class_counts_df = sample_balanced_classes(docs, docs, 200).groupBy("label").count()
    assert dict(class_counts_df.collect()) == {True: 20, False: 180}


def test_handles_edge_case_rows(odd_docs, no_docs, model):
    result = identify_language(odd_docs, fit_language_model(odd_docs, steps=20))
    for row in result.collect():
        assert (
            (row.lang_pred == "und") == (row.score == 0) == (row.doc_id in (1, 2, 3, 5))
        )
    assert_columns_preserved(result, "score")
    assert_columns_preserved(filter_by_language_score(odd_docs, model))
    assert filter_by_language_score(odd_docs, fit_language_model(no_docs)).isEmpty()
    assert identify_language(no_docs, model).isEmpty()
