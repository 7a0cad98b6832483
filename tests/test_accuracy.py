"""Tests for forecast accuracy metrics, attaching forecasts and error histograms."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators.accuracy import compute_accuracy, attach_forecast, error_histogram
from tests.support import collect_by_date, day, rows, series


def create_demand_forecast_df(spark, demand, forecast):
    """Create a DataFrame of paired demand and forecast values."""
    values = [(float(a), float(b)) for a, b in zip(demand, forecast, strict=True)]
    return spark.createDataFrame(values, "demand double, forecast double")


@pytest.mark.parametrize(
    ("demand", "forecast", "wape", "bias"),
    [
        ([10, 20, 30], [12, 18, 32], 0.1, 1 / 30),
        ([10, 20, 30], [12, 22, 32], 0.1, 0.1),
        ([10, -10], [5, -10], 0.25, -0.25),
        ([0, 0], [1, 2], None, None),
    ],
)
def test_wape_and_bias(spark, demand, forecast, wape, bias):
    metrics = compute_accuracy(
        create_demand_forecast_df(spark, demand, forecast)
    ).first()
    assert (metrics.wape, metrics.bias) == pytest.approx((wape, bias))


def test_attach_forecast_accepts_constant_callable_or_dataframe(spark):
    demand_df = series(spark, 1, 1, 1)
    assert collect_by_date(attach_forecast(demand_df, 4), "forecast") == [4, 4, 4]
    assert collect_by_date(
        attach_forecast(demand_df, lambda date: F.day(date) * 2), "forecast"
    ) == [2, 4, 6]
    forecast_df = spark.createDataFrame(
        [(day(1), 0.0), (day(3), 8.0)], "date date, forecast double"
    )
    result_df = attach_forecast(demand_df, forecast_df)
    assert collect_by_date(result_df, "forecast") == [0, 0, 8]
    assert collect_by_date(result_df, "has_forecast") == [True, False, True]


@pytest.mark.parametrize(
    "errors",
    [np.random.default_rng(2).normal(1, 4, 500), np.arange(61), [0, 0, 0, 0, 0, 9]],
)
def test_histogram_matches_numpy(spark, errors):
    actual = rows(
        error_histogram(create_demand_forecast_df(spark, errors, np.zeros(len(errors))))
    )
    counts, edges = np.histogram(errors, min(30, len(errors) // 2))
    means = np.full(len(counts), np.mean(errors))
    expected = np.column_stack(
        [range(len(counts)), edges[:-1], edges[1:], counts, means]
    )
    np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize(("count", "expected"), [(0, []), (9, [(0, 2, 2, 9, 2)])])
def test_histogram_of_constant_errors_has_at_most_one_bin(spark, count, expected):
    assert (
        rows(
            error_histogram(create_demand_forecast_df(spark, [3] * count, [1] * count))
        )
        == expected
    )
