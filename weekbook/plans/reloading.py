"""Rebuild period reports from saved CSV files, which may contain manual corrections."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekbook.operators.ledger import ENTRY_COLUMNS, normalize_ledger_schema
from weekbook.operators.skew import filter_by_keys
from weekbook.operators.statement import period_statement, restate_financials
from weekbook.operators.summary import UNITS_RECOUNTED_COLUMNS, summarize_ledger
from weekbook.rules import PERIOD_KEYS
from weekbook.session import checkpoint, run_concurrently, tuned, wide_row_settings
from weekbook.sinks.tables import save_csv, save_table
from weekbook.sources import saved
from weekbook.sources.decoding import decode_files
from weekbook.sources.files import get_latest_files


def build_statements_from_saved_files(
    files: DataFrame, output_dir: str, pos_bars: int = 0, tot_pos_bars: int = 0
) -> DataFrame:
    """Build two statements for each period whose latest ledger and summary files are readable.

    The ``saved`` basis uses the figures in the summary. The ``recomputed`` basis takes only the
    fulfilment cost and starting inventory from the summary and derives the rest from the ledger,
    so it reflects ledger corrections. Writes ``ledger``, ``statement``, ``recomputed_summaries``
    (CSV) and ``periods_skipped`` under ``reloaded``.
    """
    spark = files.sparkSession
    folder = f"{output_dir}/reloaded"
    blocks = checkpoint(decode_files(get_latest_files(files), saved.SAVED_FORMATS))
    periods = checkpoint(saved.saved_period_statuses(blocks))
    is_complete = (F.col(saved.LEDGERS) == "ok") & (F.col(saved.SUMMARIES) == "ok")
    valid_blocks = filter_by_keys(blocks, periods.where(is_complete), PERIOD_KEYS)

    ledger_rows = normalize_ledger_schema(
        saved.parse_saved_ledger_rows(valid_blocks)
    ).select(*PERIOD_KEYS, *ENTRY_COLUMNS)
    stock_cols = {"pos_bars": F.lit(pos_bars), "tot_pos_bars": F.lit(tot_pos_bars)}
    with tuned(spark, wide_row_settings(spark)):
        ledger = save_table(ledger_rows, f"{folder}/ledger", by_week=True)
        restated = restate_financials(
            saved.parse_saved_summary_rows(valid_blocks), ledger
        )
        saved_summary = checkpoint(restated.withColumns(stock_cols))
        period_inputs = saved_summary.select(
            *PERIOD_KEYS, "fulfilment_cost", "starting_inventory", *stock_cols
        )
        recomputed = checkpoint(summarize_ledger(ledger, period_inputs))

    unit_counts = recomputed.select(
        *PERIOD_KEYS, "sendout_bars", *UNITS_RECOUNTED_COLUMNS.values()
    )
    summaries = (
        saved_summary.join(unit_counts, PERIOD_KEYS)
        .withColumn("basis", F.lit("saved"))
        .unionByName(
            recomputed.withColumn("basis", F.lit("recomputed")),
            allowMissingColumns=True,
        )
    )
    statement_lines = period_statement(summaries, [*PERIOD_KEYS, "basis"])
    statement, *_ = run_concurrently(
        spark,
        partial(save_table, statement_lines, f"{folder}/statement", by_week=True),
        partial(
            save_csv,
            recomputed.select(*restated.columns),
            f"{folder}/recomputed_summaries",
        ),
        partial(save_table, periods.where(~is_complete), f"{folder}/periods_skipped"),
    )
    return statement.select(
        *PERIOD_KEYS, "basis", "line_no", "label", "value", "warning"
    )
