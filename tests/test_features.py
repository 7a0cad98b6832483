"""Tests for lag features, rolling statistics and SKU encoding."""

import statistics

import pytest

from larder.operators import features
from larder.plans.features import feature_table
from larder.settings import DEFAULTS, FeatureSpec
from tests.support import day, rows, make_sale, series, write_tables

SPEC = FeatureSpec()
HISTORY_COLUMNS = features.history_columns(SPEC)


def test_complete_features_start_at_fourth_row(spark):
    [row] = features.build_complete_features(
        series(spark, 120, 135, 155, 142), SPEC
    ).collect()
    mean = statistics.mean([120, 135, 155])
    stddev = statistics.stdev([120, 135, 155])
    expected = [155, 135, 120, mean, stddev, mean, stddev]
    assert [row[name] for name in HISTORY_COLUMNS] == pytest.approx(expected)
    assert (row.day_of_week, row.month, row.day_of_month, row.is_weekend) == (
        3,
        1,
        4,
        0,
    )


def test_features_do_not_leak_current_or_future_demand(spark):
    def collect_day_5_features(*demand: float) -> list[tuple]:
        features_df = features.with_history_features(series(spark, *demand), SPEC)
        return rows(features_df.filter(features_df.date == day(5)), *HISTORY_COLUMNS)

    assert collect_day_5_features(1, 5, 2, 8, 3, 3) == collect_day_5_features(
        1, 5, 2, 8, 900, -70
    )


def test_next_day_features_match_training_features(spark):
    history = [3, 9, 4, 1, 7, 2, 8, 5]
    next_day_df = features.build_next_day_features(series(spark, *history), SPEC)
    training_df = features.get_latest_rows(
        features.build_complete_features(series(spark, *history, 6), SPEC)
    )
    assert rows(next_day_df) == rows(training_df, *next_day_df.columns)


def test_unseen_sku_gets_fallback_code(spark):
    codes_df = features.sku_codes(series(spark, 1))
    encoded_df = features.with_sku_code(
        series(spark, 1).union(series(spark, 1, sku="new")), codes_df
    )
    assert rows(encoded_df, "sku", "sku_code") == [
        ("A", 0),
        ("new", features.UNSEEN_SKU_CODE),
    ]


def test_lags_and_windows_are_configurable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        till_sales=[make_sale(1, 2), make_sale(5, 2), make_sale(6, 3), make_sale(9, 3)],
    )
    settings = DEFAULTS.override({"features": {"lags": [1], "windows": [2]}})
    features_df = feature_table(spark, data_dir, settings)
    assert features_df.columns[4:8] == [
        "sku_code",
        "lag_1",
        "rolling_mean_2",
        "rolling_std_2",
    ]
    assert rows(features_df, "date", "lag_1", "rolling_mean_2") == [
        (day(6), 2, 2),
        (day(9), 3, 2.5),
    ]
