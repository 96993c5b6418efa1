"""Fuzzy-match non-standard statement labels to metrics by character trigram similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.operators.consolidation import COMBINED_STATEMENT
from weekbook.operators.metrics import (
    FINANCIAL_METRICS,
    FINANCIAL_LABEL_PATTERNS,
    INVENTORY_METRICS,
    INVENTORY_LABEL_PATTERNS,
    label_fits,
)
from weekbook.operators.skew import skew_aware_join
from weekbook.operators.statement import PERIOD_STATEMENT

# Common bookkeeping variants: single words map to canonical words, and full labels to metrics.
WORD_NORMALIZATIONS = {
    "opening|beginning|initial": "starting",
    "closing|final": "ending",
    "stock": "inventory",
    "turnover": "revenue",
    "postage|delivery": "shipping",
    "warehouse|fulfill?ment": "3pl",
}
SYNONYMS = {
    "sales": "revenue",
    "gross sales": "gross_revenue",
    "sales tax": "taxes_collected",
    "cost of goods sold": "cogs",
    "warehouse costs": "fulfilment_cost",
    "warehouse stock": "warehouse_bars",
}

MIN_SIMILARITY = 0.4

# A label is more likely to refer to a metric missing from its report than to one already present.
GAP_BONUS = 0.1

_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"


def match_labels(metric_map_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return the best-matching metric (``figure``) for each numeric line with a non-standard label.

    ``figure`` is null if no candidate reaches ``MIN_SIMILARITY``. ``missed_by_keywords`` flags
    labels that match no keyword rule, and ``fills_gap`` flags those whose metric is otherwise
    missing from the report. Each distinct label is compared once against a fixed vocabulary.
    """
    standard_labels = _map_labels_to_metrics(PERIOD_STATEMENT)
    label_to_metric = (
        SYNONYMS | _map_labels_to_metrics(COMBINED_STATEMENT) | standard_labels
    )
    known_labels_df = metric_map_df.sparkSession.range(1).select(
        F.explode(
            F.map_from_arrays(
                F.lit(list(label_to_metric)), F.lit(list(label_to_metric.values()))
            )
        )
    )
    vocabulary_df = _explode_trigrams(
        known_labels_df.toDF("wording", "figure"), "wording", "wording_size"
    )

    stripped_key = F.regexp_replace("metric_key", "^['+ -]+", "")
    is_standard = stripped_key.isin(
        [label.lstrip("+- ").lower() for label in standard_labels]
    )
    nonstandard_df = metric_map_df.where(F.col("value").isNotNull() & ~is_standard)
    similarity = F.col("count") / F.sqrt(F.col("key_size") * F.col("wording_size"))
    candidates_df = (
        _explode_trigrams(
            nonstandard_df.select("metric_key").distinct(), "metric_key", "key_size"
        )
        .join(F.broadcast(vocabulary_df), "triple")
        .groupBy("metric_key", "key_size", "wording", "wording_size", "figure")
        .count()
        .where(similarity >= MIN_SIMILARITY)
        .groupBy("metric_key")
        .agg(
            F.collect_list(F.struct(similarity.alias("similarity"), "figure")).alias(
                "candidates"
            )
        )
    )

    missing_metrics = F.array(
        *(
            F.when(F.col(name).isNull(), name)
            for name in (*FINANCIAL_METRICS, *INVENTORY_METRICS)
        )
    )
    gaps_df = metrics_df.select(
        "report_id", "store_id", F.array_compact(missing_metrics).alias("gaps")
    )

    def score_candidate(candidate: Column) -> Column:
        fills_gap = F.array_contains("gaps", candidate.figure)
        score = candidate.similarity + fills_gap.cast("int") * GAP_BONUS
        return F.struct(score, fills_gap.alias("fills_gap"), candidate.alias("match"))

    return (
        skew_aware_join(
            skew_aware_join(nonstandard_df, candidates_df, ["metric_key"], "left"),
            gaps_df,
            ["report_id"],
        )
        .withColumn("best", F.array_max(F.transform("candidates", score_candidate)))
        .select(
            "report_id",
            "store_id",
            "metric_key",
            "value",
            (~_matches_keywords()).alias("missed_by_keywords"),
            "best.match.figure",
            "best.match.similarity",
            "best.fills_gap",
        )
    )


def _map_labels_to_metrics(statement: dict) -> dict[str, str]:
    return {line.label: line.metric for lines in statement.values() for line in lines}


def _normalize_label(label: Column) -> Column:
    """Lowercase a label, canonicalize its words and delimit each with a space on both sides."""
    normalized = F.regexp_replace(
        F.concat(F.lit(" "), F.lower(label), F.lit(" ")), _NON_WORD_PATTERN, " "
    )
    for variants, canonical in WORD_NORMALIZATIONS.items():
        normalized = F.regexp_replace(normalized, rf"\b({variants})\b", canonical)
    return normalized


def _explode_trigrams(df: DataFrame, label_col: str, size_col: str) -> DataFrame:
    """Return one row per label and distinct trigram, with the trigram count in ``size_col``."""
    trigrams = F.array_distinct(
        F.regexp_extract_all(_normalize_label(F.col(label_col)), F.lit("(?=(...))"))
    )
    return df.select(
        "*", F.array_size(trigrams).alias(size_col), F.explode(trigrams).alias("triple")
    )


def _matches_keywords() -> Column:
    is_match = F.col("metric_key") == "revenue"
    for patterns in (FINANCIAL_LABEL_PATTERNS | INVENTORY_LABEL_PATTERNS).values():
        for phrases in patterns:
            is_match |= label_fits(phrases)
    return is_match
