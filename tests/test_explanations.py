"""Tests for cold-start forecasts and permutation feature importance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators.cold_start import forecast_warm_up
from larder.operators.features import feature_columns
from larder.operators.importance import with_permuted_columns
from larder.operators.keyed import union_all
from tests.support import day, rows, series


def test_cold_start_forecast_does_not_leak_current_or_future_demand(spark):
    def collect_forecasts(recent_demand: float) -> list[tuple]:
        existing_df = series(spark, 4, 6, recent_demand, recent_demand)
        new_sku_df = series(spark, 9, sku="B")
        new_store_df = existing_df.filter(F.col("date") == day(3)).withColumn(
            "store_id", F.lit("T")
        )
        forecast_df = forecast_warm_up(
            union_all([existing_df, new_sku_df, new_store_df]), warm_up=3
        )
        return rows(
            forecast_df, "date", "store_id", "sku", "history_rows", "predicted_demand"
        )

    low = collect_forecasts(5)
    high = collect_forecasts(500)
    assert [row[:4] for row in low[5:]] == [
        (day(5), "S", "B", 1),
        (day(5), "T", "A", 1),
    ]
    assert low[:5] == high[:5] and low[6][4] < high[6][4]


def test_permutation_is_one_to_one_and_independent_of_partitioning(spark):
    demand_df = series(spark, *range(500))
    pairs = rows(
        with_permuted_columns(demand_df, ["demand"], seed=1), "demand", "donor.demand"
    )
    original, permuted = np.transpose(pairs)
    assert (
        sorted(permuted) == list(original)
        and abs(np.corrcoef(original, permuted)[0, 1]) < 0.15
    )
    repartitioned_df = with_permuted_columns(
        demand_df.repartition(3), ["demand"], seed=1
    )
    assert rows(repartitioned_df, "demand", "donor.demand") == pairs
