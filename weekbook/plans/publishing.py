"""Jobs that publish period reports: the weekly run from delivered files, and the backfill."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook.functions.amounts import (
    cast_decimals_to_double,
    or_zero,
    total,
    truncate_amount,
)
from weekbook.operators.inputs import (
    coerce_period_inputs,
    resolve_period_dates,
    has_required_inputs,
    derive_period_date_range,
)
from weekbook.operators.ledger import master_ledger
from weekbook.operators.skew import filter_by_keys, skew_aware_join
from weekbook.operators.statement import period_statement
from weekbook.operators.summary import (
    build_activity_rows,
    aggregate_activity_totals,
    join_period_inputs,
    period_totals,
)
from weekbook.rules import CURRENT_RULES, PERIOD_KEYS, Rules
from weekbook.session import checkpoint, run_concurrently, resolve_output_dir
from weekbook.sinks.tables import StoredTable, prune_to_batch_weeks
from weekbook.sources.decoding import BILLING, ORDERS, decode_files
from weekbook.sources.files import get_latest_files
from weekbook.sources.inbox import parse_bill_charges, validate_files, parse_order_lines
from weekbook.sources.tables import InputTables


class PublishedReports:
    """The ``ledger`` and ``statement`` tables, plus a ``periods`` table that tracks completion."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.ledger = StoredTable(spark, f"{folder}/ledger", PERIOD_KEYS, by_week=True)
        self.statement = StoredTable(
            spark, f"{folder}/statement", PERIOD_KEYS, by_week=True
        )
        self.periods = StoredTable(spark, f"{folder}/periods", PERIOD_KEYS)

    def publish(
        self, periods: DataFrame, ledger: DataFrame, statement: DataFrame
    ) -> None:
        """Overwrite these periods in both tables, and record them only after both writes commit."""
        run_concurrently(
            self._spark,
            partial(self.ledger.upsert, ledger, periods),
            partial(self.statement.upsert, statement, periods),
        )
        self.periods.upsert(periods)

    def describe(self, periods: DataFrame) -> DataFrame:
        """Add stored row counts and key metrics to each period, or nulls if nothing is stored."""
        grouped_ledger = prune_to_batch_weeks(self.ledger.read(), periods).groupBy(
            *PERIOD_KEYS
        )
        grouped_statement = prune_to_batch_weeks(
            self.statement.read(), periods
        ).groupBy(*PERIOD_KEYS)
        ledger_stats = grouped_ledger.agg(
            F.count("*").alias("ledger_rows"),
            total("total_bars_sold").alias("ledger_bars"),
        )
        metrics = grouped_statement.agg(
            F.count("*").alias("statement_rows"),
            *(
                F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name)
                for name in (
                    "gross_revenue",
                    "gross_profit",
                    "ending_inventory",
                    "warehouse_bars",
                )
            ),
        )
        return periods.join(ledger_stats, PERIOD_KEYS, "left").join(
            metrics, PERIOD_KEYS, "left"
        )


def period_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week: int | None = None,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Build and save each store's weekly report from its order export and warehouse bill.

    Processes one ``week`` of the inbox, or all weeks by default. Writes ``ledger``, ``statement``
    and ``periods`` under ``reports``; ``periods`` records why a period could not be reported. A
    rerun overwrites only the periods it processes.
    """
    tables = InputTables(spark, data_dir)
    files = tables.inbox(ORDERS, BILLING)
    if week is not None:
        files = files.where(F.col("period_no") == week)
    reports = PublishedReports(
        spark, f"{resolve_output_dir(spark, output_dir)}/reports"
    )
    return publish_delivered_reports(files, tables.entries, reports, rules)


def publish_delivered_reports(
    files: DataFrame,
    entries: DataFrame,
    reports: PublishedReports,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Publish a report for each period in ``files``, and return each period's status and metrics.

    Only a period's latest export and latest bill are used, even if invalid; older files are never
    decoded. Cells are parsed once and reused for the dates, the totals and the ledger.
    """
    blocks = checkpoint(decode_files(get_latest_files(files)))
    lines, charges = run_concurrently(
        files.sparkSession,
        partial(checkpoint, parse_order_lines(blocks).drop("notes")),
        partial(checkpoint, parse_bill_charges(blocks)),
    )
    periods = checkpoint(_delivered_period_statuses(blocks, charges, entries))
    valid_periods = periods.where(F.col("status") == "ok").drop("status")

    # Header-only files still produce a report, with zero totals.
    totals = valid_periods.join(
        period_totals(lines, charges, rules), PERIOD_KEYS, "left"
    ).fillna(0)
    reports.publish(
        periods,
        skew_aware_join(
            master_ledger(lines, charges, rules), valid_periods, PERIOD_KEYS
        ),
        period_statement(join_period_inputs(totals, entries)).join(
            valid_periods, PERIOD_KEYS
        ),
    )
    return reports.describe(periods).select(
        *PERIOD_KEYS,
        "status",
        "report_name",
        F.when(F.col("status") == "ok", or_zero("ledger_rows")).alias("ledger_rows"),
        "gross_revenue",
        "gross_profit",
        truncate_amount("ending_inventory").alias("ending_inventory"),
        truncate_amount("warehouse_bars").alias("warehouse_bars"),
    )


def backfill_period_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_week: int | None = None,
    last_week: int | None = None,
    weeks_per_run: int = 13,
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Run a resumable backfill of the loaded periods in a range of weeks.

    Processes batches of ``weeks_per_run`` weeks. Each batch reloads its state from storage, as it
    would after a crash. Writes ``ledger``, ``statement`` and ``periods`` under ``backfill``.
    """
    tables = InputTables(spark, data_dir)
    folder = f"{resolve_output_dir(spark, output_dir)}/backfill"
    periods = tables.periods
    if first_week is not None:
        periods = periods.where(F.col("period_no") >= first_week)
    if last_week is not None:
        periods = periods.where(F.col("period_no") <= last_week)
    periods = checkpoint(periods)

    weeks = sorted(week for (week,) in periods.select("period_no").distinct().collect())
    for start in range(0, max(len(weeks), 1), weeks_per_run):
        publish_weeks(
            tables,
            weeks[start : start + weeks_per_run],
            PublishedReports(spark, folder),
            rules,
        )

    stats = PublishedReports(spark, folder).describe(periods)
    status = F.when(F.col("statement_rows") > 0, "published").otherwise("no_inputs")
    count_cols = (
        or_zero(name).alias(name)
        for name in ("ledger_rows", "statement_rows", "ledger_bars")
    )
    return cast_decimals_to_double(
        stats.select(*PERIOD_KEYS, status.alias("status"), *count_cols, "gross_profit")
    )


def publish_weeks(
    tables: InputTables,
    weeks: list[int],
    reports: PublishedReports,
    rules: Rules = CURRENT_RULES,
) -> None:
    """Publish the periods in ``weeks`` that have the required inputs and are not yet published."""
    in_weeks = F.col("period_no").isin(weeks)
    lines, charges, entries = (
        df.where(in_weeks) for df in (tables.lines, tables.charges, tables.entries)
    )
    activity = build_activity_rows(lines, charges, rules)
    if resuming := reports.periods.exists():
        published = checkpoint(reports.periods.read().where(in_weeks))
        activity = (
            activity
            if published.isEmpty()
            else skew_aware_join(activity, published, PERIOD_KEYS, "left_anti")
        )
    summary = join_period_inputs(aggregate_activity_totals(activity, rules), entries)
    summary = checkpoint(summary.where(has_required_inputs()))
    if resuming and summary.isEmpty():
        return
    ledger = filter_by_keys(master_ledger(lines, charges, rules), summary, PERIOD_KEYS)
    reports.publish(summary.select(*PERIOD_KEYS), ledger, period_statement(summary))


def _delivered_period_statuses(
    blocks: DataFrame, charges: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return each period's ``status``, and its ``report_name`` if the status is ``ok``."""
    is_valid = F.col("status") == "ok"
    is_bill = F.col("folder") == BILLING
    delivered = (
        validate_files(blocks)
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.bool_or(is_valid & ~is_bill).alias("has_orders"),
            F.max(F.when(is_valid & is_bill, F.col("file_name"))).alias("billing_file"),
        )
    )
    report_names = resolve_period_dates(
        delivered, derive_period_date_range(charges, F.col("date_cells"))
    )
    status = (
        F.when(~F.col("has_orders"), "no_orders")
        .when(F.col("billing_file").isNull(), "no_bill")
        .when(F.col("complete"), "ok")
        .otherwise("no_inputs")
    )
    return (
        delivered.join(report_names, PERIOD_KEYS)
        .join(coerce_period_inputs(entries), PERIOD_KEYS, "left")
        .select(
            *PERIOD_KEYS,
            status.alias("status"),
            F.when(status == "ok", F.col("report_name")).alias("report_name"),
        )
    )
