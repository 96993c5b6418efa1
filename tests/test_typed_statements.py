"""Tests for manually entered statements: held-out accuracy and metrics from synthetic data."""

from tests.builders import write_tables
from weekbook.plans.learning import classify_typed_lines, typed_statement_figures

LABEL_TO_METRIC = {
    "Takings": "revenue",
    "Postage billed": "shipping_collected",
    "All money in": "gross_revenue",
    "Cost of bars": "cogs",
    "Rent": "other",
}


def test_classifier_generalizes_to_unseen_stores(spark, medium_dir):
    predictions = classify_typed_lines(spark, medium_dir).toPandas()
    assert (
        predictions.typed_line_id.is_unique
        and predictions.confidence.between(0, 1).all()
    )
    held_out = predictions.query("role == 'test'")
    assert not set(held_out.store_id) & set(
        predictions.query("role == 'train'").store_id
    )
    assert (held_out.predicted == held_out.verdict).mean() >= 0.85


def test_extracts_metrics_from_label_variants(spark, tmp_path):
    train_rows = [
        (store, *pair) for store in (1, 2, 3, 4) for pair in LABEL_TO_METRIC.items()
    ]
    lines = [
        {"store_id": row[0], "line_label": row[1], "line_value": "1"}
        for row in train_rows
    ]
    reviews = [
        {"typed_line_id": n, "figure": row[2]} for n, row in enumerate(train_rows, 1)
    ] * 2
    reviews += [
        {"typed_line_id": 1, "figure": name}
        for name in ("cogs", None, *["ask owner"] * 3)
    ]
    variants = [
        ("1. TAKINGS:", "$900.00"),
        ("1. TAKINGS:", "$1,000.50"),
        ("Takings", "tbd"),
        ("postage biled *", "20"),
        ("All money in (est.)", "1020.50"),
        ("'- Cost of bars", "($300.00)"),
        ("Rent", "700"),
        (None, None),
    ]
    lines += [
        {"store_id": 9, "line_label": label, "line_value": value}
        for label, value in variants
    ]
    data_dir = write_tables(tmp_path, typed_statements=lines, label_reviews=reviews)
    metrics = (
        typed_statement_figures(spark, data_dir).where("store_id = 9").first().asDict()
    )
    assert {name: value for name, value in metrics.items() if value is not None} == {
        "store_id": 9,
        "period_no": 1,
        "revenue": 1000.5,
        "shipping_collected": 20,
        "gross_revenue": 1020.5,
        "cogs": 300,
        "revenue_adds_up": True,
    }
