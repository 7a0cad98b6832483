"""Approximate results match the exact results within their stated error bounds."""

import datetime
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from larder.operators.sketches import estimate_active_assortment
from larder.plans import demand
from larder.plans.demand_sql import DAILY_DEMAND
from tests.support import day, run_sql


@pytest.fixture(params=["given_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def days(data_dir):
    return run_sql(DAILY_DEMAND, data_dir).to_pylist()


def assert_near_rank(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    """Assert that the estimate lies between the exact values at ``quantile +/- rank_error``."""
    sorted_values, count = sorted(values), len(values)
    min_rank = max(math.floor((quantile - rank_error) * count), 1)
    max_rank = min(math.ceil((quantile + rank_error) * count) + 1, count)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_outlier_bounds_are_within_tolerance(spark, data_dir, days):
    values = [row["demand"] for row in days]
    results = demand.outlier_bounds_approx(spark, data_dir).collect()
    assert len(results) == min(len(values), 1)
    for count, q1, q3, low, high, outlier_count in results:
        assert count == len(values)
        assert_near_rank(q1, values, 0.25, 0.001)
        assert_near_rank(q3, values, 0.75, 0.001)
        assert (low, high) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert outlier_count == sum(not low <= value <= high for value in values)


def test_approx_sku_quantiles_are_within_tolerance(spark, data_dir, days):
    demand_by_sku = defaultdict(list)
    for row in days:
        demand_by_sku[row["sku"]].append(row["demand"])
    results = demand.sku_demand_quantiles_approx(spark, data_dir).collect()
    assert {row.sku: row.days for row in results} == {
        sku: len(v) for sku, v in demand_by_sku.items()
    }
    for sku, _, *estimates in results:
        for estimate, quantile in zip(estimates, [0.25, 0.5, 0.75, 0.95], strict=True):
            assert_near_rank(estimate, demand_by_sku[sku], quantile, 0.01)


def test_approx_assortment_is_within_tolerance(spark, data_dir, days):
    results = demand.active_assortment_approx(spark, data_dir).collect()
    assert sorted(row.date for row in results) == sorted({row["date"] for row in days})
    for date, sku_count, series_count in results:
        start = date - datetime.timedelta(days=29)
        active_keys = {
            (row["store_id"], row["sku"])
            for row in days
            if start <= row["date"] <= date
        }
        assert series_count == pytest.approx(len(active_keys), rel=0.05, abs=2)
        assert sku_count == pytest.approx(
            len({sku for _, sku in active_keys}), rel=0.05, abs=2
        )


def test_approx_assortment_is_within_tolerance_at_high_cardinality(spark):
    sales = spark.range(600_000).select(
        (F.col("id") % 3).cast("string").alias("store_id"),
        F.floor(F.col("id") / 3).cast("string").alias("sku"),
        F.lit(day(1)).alias("date"),
    )
    _, sku_count, series_count = estimate_active_assortment(sales).first()
    assert (sku_count, series_count) == pytest.approx((200_000, 600_000), rel=0.05)
