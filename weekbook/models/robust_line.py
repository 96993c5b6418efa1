"""Least absolute deviations (LAD) regression for many groups of any size.

Uses "aggregate and iterative disaggregate" (Park and Klabjan, Machine Learning 105, 2016). Spark
bins each group's points on a grid, and a single task fits a line to the cell centroids. A line's
absolute error at a centroid never exceeds its mean absolute error over that cell's points, so the
optimal error on the grid is a lower bound on the true optimum. A group converges when its line's
true error is within tolerance of that bound; otherwise it is refitted on a finer grid, aligned
with the current line and centred on the median x.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbook.functions.amounts import safe_divide
from weekbook.operators.skew import skew_aware_join
from weekbook.session import checkpoint

# A fit converges once its error is provably within 1.5% plus half a cent of the optimum.
RELATIVE_TOLERANCE = 1.015
ABSOLUTE_TOLERANCE = 0.005

# Log-scale bin widths for distance from the median x and from the line. Amounts span 16 orders of
# magnitude, which bounds a group's cell count regardless of its size. Each grid halves cell area.
X_STEP = 0.05
RESIDUAL_STEP = 0.01
MAX_GRIDS = 12

_FIT_COLUMNS = ("intercept", "slope", "bound", "middle")
_INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2
_SEARCH_STEPS = 60


def fit_lines(points_df: DataFrame, group_col: str) -> DataFrame:
    """Fit ``y = intercept + slope * x`` to each group's non-null decimal points.

    Also returns each group's number of ``points``, ``x_varies`` (if false, the slope is 0) and
    ``mean_abs_error``. Sums are exact, so results are deterministic. Every returned fit is within
    tolerance of the optimum; raises ``ArithmeticError`` if any group fails to converge.
    """
    x = F.col("x")
    y = F.col("y")
    count = F.col("count")
    counts_df = checkpoint(points_df.groupBy(group_col, "x", "y").count())
    residual = y - F.col("intercept") - F.col("slope") * x
    total_error = F.sum((F.abs(residual) * count).cast("decimal(38,9)"))
    is_converged = (
        F.col("mean_abs_error")
        <= F.col("bound") * RELATIVE_TOLERANCE + ABSOLUTE_TOLERANCE
    )
    active_df = counts_df.withColumns(dict.fromkeys(_FIT_COLUMNS, F.lit(0.0)))
    fit_schema = active_df.select(group_col, *_FIT_COLUMNS).schema.toNullable()

    converged_dfs = []
    for iteration in range(MAX_GRIDS):
        resolution = 2 ** (iteration / 2)
        x_bucket = _log_bucket(x - F.col("middle"), X_STEP / resolution)
        fits_df = (
            active_df.groupBy(
                group_col, x_bucket, _log_bucket(residual, RESIDUAL_STEP / resolution)
            )
            .agg(
                F.sum(count).alias("weight"),
                safe_divide(F.sum(x * count), F.sum(count)).alias("mean_x"),
                safe_divide(F.sum(y * count), F.sum(count)).alias("mean_y"),
            )
            .select(group_col, "mean_x", "mean_y", "weight")
            .groupBy(group_col)
            .applyInArrow(_fit_binned_points, fit_schema)
        )
        scored_df = checkpoint(
            skew_aware_join(counts_df, fits_df, [group_col])
            .groupBy(group_col, *_FIT_COLUMNS)
            .agg(
                F.sum(count).alias("points"),
                (F.min(x) < F.max(x)).alias("x_varies"),
                safe_divide(total_error, F.sum(count)).alias("mean_abs_error"),
            )
        )
        unconverged_df = scored_df.where(~is_converged)
        if unconverged_df.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs, scored_df).drop(
                "bound", "middle"
            )
        converged_dfs.append(scored_df.where(is_converged))
        active_df = skew_aware_join(
            counts_df, unconverged_df.select(group_col, *_FIT_COLUMNS), [group_col]
        )
    raise ArithmeticError(
        f"no line could be proven for {group_col} {unconverged_df.first()[group_col]}"
    )


def fit_least_absolute_deviations(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Return the intercept, slope and mean absolute error of the weighted LAD fit.

    For a fixed slope the optimal intercept is a weighted median. The error is convex in the
    slope, so golden-section search finds the minimum.
    """
    half_weight = weights.sum() / 2

    def fit_intercept(slope: float) -> tuple[float, float]:
        offsets = y - slope * x
        order = offsets.argsort()
        intercept = offsets[order[weights[order].cumsum().searchsorted(half_weight)]]
        return intercept, (weights * abs(offsets - intercept)).sum() / (2 * half_weight)

    def mean_abs_error(slope: float) -> float:
        return fit_intercept(slope)[1]

    slope = 0.0
    if np.ptp(x) > 1e-12 * abs(x).max() and np.ptp(y) > 0:
        max_slope = np.ptp(y) / np.ptp(x)
        while min(
            mean_abs_error(max_slope), mean_abs_error(-max_slope)
        ) < mean_abs_error(0.0):
            max_slope *= 2
        near_bound, far_bound = -max_slope, max_slope
        slope = near_bound + (far_bound - near_bound) * (1 - _INVERSE_GOLDEN_RATIO)
        min_error = mean_abs_error(slope)
        for _ in range(_SEARCH_STEPS):
            trial_slope = slope + (far_bound - slope) * (1 - _INVERSE_GOLDEN_RATIO)
            if (trial_error := mean_abs_error(trial_slope)) < min_error:
                near_bound, slope, min_error = slope, trial_slope, trial_error
            else:
                near_bound, far_bound = trial_slope, near_bound
    intercept, min_error = fit_intercept(slope)
    return float(intercept), float(slope), float(min_error)


def _log_bucket(value: Column, step: float) -> Column:
    return F.signum(value) * F.ceil(F.log1p(F.abs(value) * 10_000) / step)


def _fit_binned_points(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by([(name, "ascending") for name in cells.column_names])
    x, y, weights = (column.to_numpy() for column in cells.columns[1:])
    median_x = x[weights.cumsum().searchsorted(weights.sum() / 2)]
    fit_values = (*fit_least_absolute_deviations(x, y, weights), median_x)
    fit_columns = {name: [value] for name, value in zip(_FIT_COLUMNS, fit_values)}
    return pa.table({cells.column_names[0]: cells.column(0)[:1], **fit_columns})
