"""Classify the lines of manually entered statements with a model trained on bookkeeper reviews."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions.amounts import within_tolerance
from weekbook.functions.labels import parse_accounting_number
from weekbook.operators.skew import skew_aware_join
from weekbook.operators.statement import PERIOD_STATEMENT
from weekbook.rules import PERIOD_KEYS

OTHER_CLASS = "other"

# Statement metrics to predict. single_bars is excluded because it duplicates the singles count.
_METRICS = (line.metric for lines in PERIOD_STATEMENT.values() for line in lines)
TARGET_METRICS = [
    metric for metric in dict.fromkeys(_METRICS) if metric != "single_bars"
]
CLASSES = [OTHER_CLASS, *TARGET_METRICS]

# Owners enter these as either positive or negative amounts.
DEDUCTION_METRICS = ("cogs", "fulfilment_cost")

# Owners reuse their wording every week, so hold out every fifth store entirely to avoid leakage.
HOLDOUT_MODULUS = 5

NUM_HASH_FEATURES = 2**14

_FEATURE_COLUMNS = ["wording", "shape"]
_NUMBERING_OR_SEPARATOR_PATTERN = r"^\W*\d+[.)]\s+|[^\p{L}\d%]+"


def build_labelled_lines(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each line's parsed ``value``, most frequent ``verdict``, split ``role`` and features.

    Reviews with an unknown class are ignored, and ties go to the class that sorts first. The
    features are the normalized label (``wording``) and the value format (``shape``, e.g. ``$9.9``).
    """
    majority_labels = (
        reviews.where(F.col("figure").isin(CLASSES))
        .groupBy("typed_line_id")
        .agg(F.mode("figure", deterministic=True).alias("verdict"))
    )
    split = (
        F.when(F.col("verdict").isNull(), "unreviewed")
        .when(F.col("store_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    value = parse_accounting_number(F.col("line_value"))
    shape = F.regexp_replace(
        F.regexp_replace("line_value", r"[^\d.$%]", ""), r"\d+", "9"
    )
    wording = F.trim(
        F.regexp_replace(F.lower("line_label"), _NUMBERING_OR_SEPARATOR_PATTERN, " ")
    )
    columns = {"value": value, "role": split, "wording": wording}
    return (
        lines.join(majority_labels, "typed_line_id", "left")
        .withColumns(columns | {"shape": F.when(value.isNotNull(), shape)})
        .fillna("", _FEATURE_COLUMNS)
    )


def train_classifier(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression on word unigrams and bigrams, character trigrams and value shape.

    Examples are deduplicated per store by features and label, so no single owner dominates. An
    empty example is added per class, weighted highest for ``other``, so that all classes occur.
    """
    label = (
        (F.array_position(F.lit(CLASSES), F.col("verdict")) - 1)
        .cast("double")
        .alias("label")
    )
    store_examples = training.select("store_id", *_FEATURE_COLUMNS, label).distinct()
    examples = store_examples.groupBy(*_FEATURE_COLUMNS, "label").count()
    classes = training.sparkSession.range(len(CLASSES), numPartitions=1)
    prior = classes.select(
        F.lit(""), F.lit(""), "id", F.when(F.col("id") == 0, 2).otherwise(1)
    )
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            weightCol="count", regParam=0.003, standardization=False, maxIter=30
        ),
    ]
    return Pipeline(stages=stages).fit(
        examples.union(prior).withColumn("terms", _extract_terms())
    )


def classify_lines(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each line's ``predicted`` class and ``confidence``, scoring distinct features once."""
    predictions = model.transform(
        lines.select(*_FEATURE_COLUMNS).distinct().withColumn("terms", _extract_terms())
    ).select(
        *_FEATURE_COLUMNS,
        F.get(F.lit(CLASSES), F.col("prediction").cast("int")).alias("predicted"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
    return skew_aware_join(lines, predictions, _FEATURE_COLUMNS)


def pivot_statement_metrics(classified: DataFrame) -> DataFrame:
    """Pivot classified lines to one row per statement, with its metrics and reconciliation checks.

    If several lines map to one metric, the highest confidence wins, and ties go to the last line.
    A check is null if any of its metrics is missing.
    """
    has_value = F.col("value").isNotNull()
    rank = F.struct(F.round("confidence", 6), "typed_line_id")

    def select_metric_value(name: str) -> Column:
        value = F.max_by(
            "value", F.when(has_value & (F.col("predicted") == name), rank)
        )
        return (F.abs(value) if name in DEDUCTION_METRICS else value).alias(name)

    diff_exprs = {
        "revenue_adds_up": "revenue + shipping_collected - gross_revenue",
        "profit_adds_up": "gross_revenue - cogs - fulfilment_cost - gross_profit",
        "stock_adds_up": "starting_inventory - bars_sold - ending_inventory",
    }
    checks = {
        name: F.when(F.expr(diff_expr).isNotNull(), within_tolerance(F.expr(diff_expr)))
        for name, diff_expr in diff_exprs.items()
    }
    return (
        classified.groupBy(*PERIOD_KEYS)
        .agg(*map(select_metric_value, TARGET_METRICS))
        .withColumns(checks)
    )


def _extract_terms() -> Column:
    padded = F.concat(F.lit(" "), "wording", F.lit(" "))
    patterns = (r"(?=( \S+ ))", r"(?=( \S+ \S+ ))", "(?=(...))")
    ngrams = (F.regexp_extract_all(padded, F.lit(pattern)) for pattern in patterns)
    return F.concat(*ngrams, F.array(F.concat(F.lit("value "), "shape")))
