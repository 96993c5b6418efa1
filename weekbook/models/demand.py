"""Smooth and forecast each store's weekly sales.

A store's time series has one value per week regardless of sales volume, so it is collected into
an array and processed with Spark's array functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions.amounts import total
from weekbook.operators.stock import store_period_window
from weekbook.rules import PERIOD_KEYS
from weekbook.session import checkpoint

# Holt's smoothing factors (alpha and beta): the weight given to the latest week.
LEVEL_SMOOTHING = 0.5
TREND_SMOOTHING = 0.2

HORIZON_WEEKS = 4
MIN_HISTORY_WEEKS = 4

# Candidate lookback windows for the forecast. Ties go to the first listed.
LOOKBACK_WEEKS = (8, 4, 13, 26)


def smooth_sales(weekly_df: DataFrame) -> DataFrame:
    """Apply Holt's linear smoothing to get each week's ``level`` and one-week-ahead forecast."""

    def make_state(level: Column, trend: Column) -> Column:
        return F.struct(level.alias("level"), trend.alias("trend"))

    def update_state(prev: Column, bars: Column) -> Column:
        level = LEVEL_SMOOTHING * bars + (1 - LEVEL_SMOOTHING) * (
            prev.level + prev.trend
        )
        trend = (
            TREND_SMOOTHING * (level - prev.level) + (1 - TREND_SMOOTHING) * prev.trend
        )
        return make_state(level, trend)

    history = F.collect_list(F.col("bars").cast("double")).over(store_period_window())
    history_tail = F.slice("so_far", 2, F.array_size("so_far"))
    return (
        weekly_df.withColumn("so_far", history)
        .withColumn(
            "state",
            F.aggregate(
                history_tail, make_state(F.get("so_far", 0), F.lit(0.0)), update_state
            ),
        )
        .select(
            *PERIOD_KEYS,
            "bars",
            "state.level",
            (F.col("state.level") + F.col("state.trend")).alias("next_forecast"),
        )
    )


def forecast_latest_weeks(
    weekly_df: DataFrame, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast the last ``horizon`` weeks from earlier weeks, alongside the actual sales.

    The forecast is the median of a store's recent weeks, which is robust to a wholesale order or
    holiday. One lookback window is chosen for all stores by backtesting on the previous horizon.
    """
    series_df = checkpoint(
        weekly_df.groupBy("store_id").agg(
            F.sort_array(
                F.collect_list(F.struct("period_no", "bars")), asc=False
            ).alias("weeks")
        )
    )
    cutoff = (
        series_df.agg(F.max(F.get("weeks", 0).period_no)).first()[0] or 0
    ) - horizon
    backtest_errors = (
        _build_forecast_horizon(series_df, cutoff - horizon, horizon)
        .agg(
            *(
                total(F.abs(F.col("bars") - _recent_median(weeks)))
                for weeks in LOOKBACK_WEEKS
            )
        )
        .first()
    )
    best_lookback = LOOKBACK_WEEKS[backtest_errors.index(min(backtest_errors))]
    return _build_forecast_horizon(series_df, cutoff, horizon).select(
        *PERIOD_KEYS,
        (F.col("period_no") - cutoff).alias("weeks_ahead"),
        F.col("bars").alias("actual_bars"),
        F.get("history", 0).alias("naive_bars"),
        F.greatest(_recent_median(best_lookback), F.lit(0)).alias("predicted_bars"),
    )


def _build_forecast_horizon(
    series_df: DataFrame, cutoff: int, horizon: int
) -> DataFrame:
    """Return the horizon's weeks, each with its store's ``history`` to the cutoff, latest first."""
    history = F.filter("weeks", lambda week: week.period_no <= cutoff).bars
    return series_df.select(
        "store_id", history.alias("history"), F.inline("weeks")
    ).where(
        F.col("period_no").between(cutoff + 1, cutoff + horizon)
        & (F.array_size("history") >= MIN_HISTORY_WEEKS)
    )


def _recent_median(lookback_weeks: int) -> Column:
    recent = F.sort_array(F.slice("history", 1, lookback_weeks))
    size = F.array_size(recent)
    return (
        F.get(recent, F.shiftright(size - 1, 1)) + F.get(recent, F.shiftright(size, 1))
    ) / 2
