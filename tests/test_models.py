"""Check estimates and models against brute-force solutions, exact results and held-out data."""

import math
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import line, shipment, write_tables
from tests.comparison import assert_same_rows, run_reference_query
from weekbook.jobs import JOBS
from weekbook.models import demand, price_bands, robust_line
from weekbook.models.robust_line import fit_lines, fit_least_absolute_deviations
from weekbook.operators.sales import (
    buyer_sketches,
    estimate_distinct_buyers,
    frequent_prices,
    weekly_bars_ordered,
)
from weekbook.sources.tables import InputTables


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_reference_result(
    name: str, data_dir: str, *float_columns: str
) -> pd.DataFrame:
    return (
        run_reference_query(name, data_dir)
        .to_pandas()
        .astype(dict.fromkeys(float_columns, float))
    )


def brute_force_min_error(points: list[tuple[float, float]]) -> float:
    """Return the minimum MAE. An optimal line passes through two points, so try every pair."""
    x, y = np.array(points).T
    pairs = [(*a, *b) for a, b in combinations(set(points), 2) if a[0] != b[0]]
    errors = (
        abs(y - y1 - (x - x1) * (y2 - y1) / (x2 - x1)).mean()
        for x1, y1, x2, y2 in pairs
    )
    return min(errors, default=abs(y - np.median(y)).mean())


def test_approx_distinct_buyers_are_close_to_exact_counts(spark, data_dir):
    lines = load_reference_result("typed_lines", data_dir)
    lines = lines.assign(buyer=lines.email.str.strip().str.lower()).query("buyer > ''")
    groups = {("all", None, None): lines}
    groups |= {
        ("store", store, None): rows for store, rows in lines.groupby("store_id")
    }
    groups |= {
        ("period", *key): rows for key, rows in lines.groupby(["store_id", "period_no"])
    }
    estimates = {
        row[:3]: row
        for row in JOBS["approx_distinct_buyers"](spark, data_dir).collect()
    }
    assert estimates.keys() == groups.keys()
    for key, rows in groups.items():
        assert estimates[key].line_count == len(rows)
        assert estimates[key].buyers == pytest.approx(
            rows.buyer.nunique(), rel=0.03, abs=1
        )


def test_frequent_prices_include_all_above_one_percent_support(spark, data_dir):
    lines = load_reference_result("orders_only_ledger", data_dir, "line_item_price")
    lines = lines.dropna(subset="line_item_price")
    estimates = JOBS["approx_frequent_prices"](spark, data_dir).collect()
    pack_by_price = dict(zip(lines.line_item_price, lines.box_or_bar_or_case))
    for week, rows in lines.groupby("period_no"):
        counts, num_lines = Counter(rows.line_item_price), len(rows)
        by_price = {row.price: row for row in estimates if row.period_no == week}
        assert {
            price for price, count in counts.items() if count >= 0.01 * num_lines
        } <= by_price.keys()
        for price, row in by_price.items():
            assert counts[price] >= 0.005 * num_lines
            assert abs(row.line_count - counts[price]) <= 0.005 * num_lines
            assert (row.priced_lines, row.pack) == (num_lines, pack_by_price[price])


def test_sketches_stay_accurate_at_high_cardinality(spark):
    row_id = F.col("id")
    price = (
        F.when(row_id % 100 == 0, 1).when(row_id % 250 == 1, 2).otherwise(row_id + 10)
    )
    lines_df = spark.range(200_000, numPartitions=8).select(
        (row_id % 3).alias("store_id"),
        F.lit(1).alias("period_no"),
        price.cast("decimal(16,4)").alias("lineitem_price"),
        (row_id % 150_001).cast("string").alias("email"),
    )
    frequent = frequent_prices(lines_df).select("price", "line_count").collect()
    assert frequent == [(1, pytest.approx(2000, abs=1000))]
    overall = (
        estimate_distinct_buyers(buyer_sketches(lines_df))
        .where("grain = 'all'")
        .first()
    )
    assert overall.buyers == pytest.approx(150_001, rel=0.03)


def test_cost_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    shipments = load_reference_result(
        "typed_charges", data_dir, "shipment_cost"
    ).dropna(subset="shipment_cost")
    shipments = shipments[shipments.charge_type == "Shipment Order"]
    groups = {None: shipments, **dict(list(shipments.groupby("store_id")))}
    estimates = JOBS["approx_shipment_cost_quantiles"](spark, data_dir).collect()
    assert Counter(row.store_id for row in estimates) == Counter(list(groups))
    for row in estimates:
        costs = groups[row.store_id].shipment_cost
        assert (row.shipments, row.lowest, row.highest) == (
            len(costs),
            costs.min(),
            costs.max(),
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in set(costs)
            assert (costs < value).sum() <= (quantile + 0.005) * len(costs) + 1
            assert (costs <= value).sum() >= (quantile - 0.005) * len(costs) - 1


@pytest.mark.parametrize("max_iterations", [1, 50])
def test_price_clusters_match_reference_k_means(spark, data_dir, max_iterations):
    lines = load_reference_result(
        "orders_only_ledger", data_dir, "line_item_price"
    ).query("line_item_price > 0")
    expected = {}
    for store, rows in lines.groupby("store_id"):
        log_prices = np.log(rows.line_item_price.to_numpy())
        centroids = np.log([4.5, 30, 300])
        for _ in range(max_iterations):
            assignments = abs(log_prices[:, None] - centroids).argmin(axis=1)
            for cluster in set(assignments):
                centroids[cluster] = log_prices[assignments == cluster].mean()
        for cluster, members in rows.groupby(assignments):
            pack = ("bar", "box", "case")[cluster]
            prices = members.line_item_price
            mismatch_count = (members.box_or_bar_or_case != pack).sum()
            stats = (
                math.exp(centroids[cluster]),
                prices.min(),
                prices.max(),
                len(prices),
            )
            expected[store, pack] = pytest.approx((*stats, mismatch_count))
    clusters_df = price_bands.cluster_prices(
        InputTables(spark, data_dir).lines, max_iterations=max_iterations
    )
    assert {
        row[:2]: tuple(map(float, row[2:])) for row in clusters_df.collect()
    } == expected


def test_smoothed_trend_matches_holt_recurrence(spark, data_dir):
    expected = {}
    weekly_sales = load_reference_result(
        "weekly_sales_rate", data_dir, "bars"
    ).sort_values("period_no")
    for store, store_sales in weekly_sales.groupby("store_id"):
        level, trend = store_sales.bars.iloc[0], 0.0
        for week, bars in zip(store_sales.period_no, store_sales.bars):
            level, prev_level = 0.5 * bars + 0.5 * (level + trend), level
            trend = 0.2 * (level - prev_level) + 0.8 * trend
            expected[store, week] = pytest.approx((bars, level, level + trend))
    smoothed = JOBS["smoothed_sales_trend"](spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in smoothed} == expected


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(-5, 40), st.integers(-1000, 1000)),
        min_size=1,
        max_size=12,
    )
)
def test_least_absolute_deviations_matches_brute_force_optimum(points):
    counts = Counter(points)
    x, y = np.array(list(counts), dtype=float).T
    *_, error = fit_least_absolute_deviations(x, y, np.array(list(counts.values())))
    assert error == pytest.approx(brute_force_min_error(points), abs=1e-6)


def test_grid_is_refined_until_fit_is_within_tolerance(spark):
    points = [
        (1000 + n % 7, 50_000 + 3 * (n % 7) + (n % 11 == 0) * 40) for n in range(200)
    ]
    rows = [(1, Decimal(x), Decimal(y)) for x, y in points]
    df = spark.createDataFrame(rows, "store_id long, x decimal(16,4), y decimal(16,4)")
    fit = fit_lines(df, "store_id").first()
    assert fit.mean_abs_error <= 1.02 * brute_force_min_error(points) + 0.01
    assert fit == fit_lines(df.repartition(5), "store_id").first()


def test_fit_converges_from_coarse_grid_or_raises_at_refinement_limit(
    spark, monkeypatch
):
    x = (F.col("id") % 40 + 1).cast("decimal(16,4)")
    y = (3 + 2 * x + F.col("id") % 7 * 5).cast("decimal(16,4)")
    df = spark.range(280).select(F.lit(1).alias("store_id"), x.alias("x"), y.alias("y"))
    baseline_fit = fit_lines(df, "store_id").first()
    monkeypatch.setattr(robust_line, "X_STEP", 16)
    monkeypatch.setattr(robust_line, "RESIDUAL_STEP", 16)
    assert (
        fit_lines(df, "store_id").first().mean_abs_error
        <= 1.02 * baseline_fit.mean_abs_error
    )
    monkeypatch.setattr(robust_line, "MAX_GRIDS", 1)
    with pytest.raises(ArithmeticError, match="store_id 1"):
        fit_lines(df, "store_id")


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_tariff_fit_error_is_within_two_percent_of_optimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    shipments = (
        load_reference_result(
            "typed_charges", data_dir, "shipment_cost", "total_quantity"
        )
        .query("charge_type == 'Shipment Order' and total_quantity > 0")
        .dropna(subset="shipment_cost")
        .drop_duplicates("charge_id")
    )
    fits = {
        row.store_id: row
        for row in JOBS["shipment_tariff_fit"](spark, data_dir).collect()
    }
    assert fits
    for store, rows in shipments.groupby("store_id"):
        assert (store in fits) == (
            len(rows) >= 20 and rows.total_quantity.nunique() > 1
        )
        if fit := fits.get(store):
            quantities = rows.total_quantity
            costs = rows.shipment_cost
            error = abs(costs - fit.base_charge - fit.per_pack * quantities).mean()
            assert (fit.shipments, fit.mean_abs_error) == (
                len(rows),
                pytest.approx(error),
            )
            assert (
                error
                <= 1.02 * brute_force_min_error(list(zip(quantities, costs))) + 0.01
            )


def test_shipping_model_beats_median_baseline_on_held_out_orders(spark, medium_dir):
    orders = load_reference_result("order_fulfilment", medium_dir, "shipment_cost")
    billed_orders = orders.query("shipment_cost > 0")
    estimates = JOBS["estimate_unbilled_shipping"](spark, medium_dir).toPandas()
    assert Counter(estimates.role) == {
        "test": (billed_orders.first_period % 5 == 0).sum(),
        "open": (orders.status == "open").sum(),
    }
    assert (estimates.predicted_cost >= 0).all()
    held_out = estimates.query("role == 'test'")
    train_median = billed_orders.query("first_period % 5 != 0").shipment_cost.median()
    error = abs(held_out.predicted_cost - held_out.actual_cost).mean()
    assert error <= 0.8 * abs(train_median - held_out.actual_cost).mean()


def test_held_out_charges_do_not_leak_into_shipping_model(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        order_lines=[line("#1", 1, 30, period_no=5), line("#2", "tbd", 30, store_id=2)],
        warehouse_charges=[shipment("#1", 9)],
    )
    assert sorted(JOBS["estimate_unbilled_shipping"](spark, data_dir).collect()) == [
        (1, "#1", "test", 9, 0),
        (2, "#2", "open", None, 0),
    ]


def test_classifier_beats_keyword_baseline_on_held_out_labels(spark, medium_dir):
    samples = JOBS["sendout_classifier"](spark, medium_dir).toPandas()
    keyword_flags = load_reference_result("sample_ledger", medium_dir).drop_duplicates(
        "charge_id"
    )
    assert sorted(zip(samples.charge_id, samples.keyword_flag)) == sorted(
        zip(keyword_flags.charge_id, keyword_flags.exclude_from_bars_sold)
    )
    assert samples.score.between(0, 1).all()
    assert (samples.predicted == (samples.score >= 0.5)).all()
    held_out = samples.query("role == 'test'")
    accuracy = (held_out.predicted == held_out.verdict).mean()
    assert accuracy >= max(0.9, (held_out.keyword_flag == held_out.verdict).mean())


def test_labels_use_majority_vote_and_classifier_fits_on_train_split_only(
    spark, tmp_path
):
    votes = {1: [False, False, True], 2: [True, False, None], 3: [True, None], 4: []}
    samples = [shipment(None, 1, description="gift"), shipment(None, 1)]
    samples += [
        shipment(None, 1, description="van load", period_no=week) for week in (5, 6)
    ]
    data_dir = write_tables(
        tmp_path,
        warehouse_charges=samples,
        sample_reviews=[
            {"charge_id": n, "is_sendout": vote} for n in votes for vote in votes[n]
        ],
    )
    scored_df = JOBS["sendout_classifier"](spark, data_dir).orderBy("charge_id")
    assert scored_df.select("role", "verdict", "predicted").collect() == [
        ("train", False, False),
        ("unreviewed", None, False),
        ("test", True, False),
        ("unreviewed", None, False),
    ]


def test_forecast_beats_naive_last_week_baseline(spark, medium_dir):
    weekly_sales = load_reference_result(
        "weekly_sales_rate", medium_dir, "bars"
    ).sort_values("period_no")
    cutoff = weekly_sales.period_no.max() - 4
    history = dict(
        list(weekly_sales[weekly_sales.period_no <= cutoff].groupby("store_id").bars)
    )
    forecast = JOBS["forecast_weekly_demand"](spark, medium_dir).collect()
    assert sorted(row[:5] for row in forecast) == sorted(
        (store, week, week - cutoff, bars, history[store].iloc[-1])
        for store, week, bars in zip(
            weekly_sales.store_id, weekly_sales.period_no, weekly_sales.bars
        )
        if week > cutoff and len(history.get(store, [])) >= 4
    )
    assert all(row.predicted_bars >= 0 for row in forecast)
    assert sum(abs(row.predicted_bars - row.actual_bars) for row in forecast) < sum(
        abs(row.naive_bars - row.actual_bars) for row in forecast
    )


def test_future_weeks_do_not_leak_into_forecast(spark, medium_dir):
    weekly_df = weekly_bars_ordered(InputTables(spark, medium_dir).lines)
    cutoff = weekly_df.agg(F.max("period_no")).first()[0] - 4
    altered_df = weekly_df.withColumn(
        "bars", F.when(weekly_df.period_no > cutoff, 1).otherwise(weekly_df.bars)
    )
    assert_same_rows(
        *(
            demand.forecast_latest_weeks(df).drop("actual_bars")
            for df in (weekly_df, altered_df)
        )
    )
