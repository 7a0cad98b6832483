"""Per-task memory and shuffle volume must scale with the data processed, not with table size."""

import re

import pytest
from larder.operators.keyed import estimate_num_partitions
from larder.plans import incremental
from larder.storage.store import Commit, Table
from larder.streaming import accuracy, stock
from tests.support import day, make_sale, write_tables
from tests.test_scale import get_physical_plan


def has_partial_daily_aggregation(df) -> bool:
    """Return whether the plan aggregates by date before a shuffle, which barely reduces rows."""
    return bool(
        re.search(r"Exchange \w+\(.*date#.*\n.*Aggregate\(", get_physical_plan(df))
    )


@pytest.fixture
def merged(monkeypatch):
    """Capture the last DataFrame merged into each table, keyed by table name."""
    dfs_by_table, original_merge = {}, Commit.merge

    def merge_spy(commit, table, df):
        dfs_by_table[table.name] = df
        return original_merge(commit, table, df)

    monkeypatch.setattr(Commit, "merge", merge_spy)
    return dfs_by_table


def test_partition_count_scales_with_row_count(spark):
    assert estimate_num_partitions(spark, 0) == estimate_num_partitions(spark, 100) == 1
    assert (
        estimate_num_partitions(spark, 10**10)
        == 10 * estimate_num_partitions(spark, 10**9)
        >= 20_000
    )


def test_streamed_sales_and_stock_counts_are_shuffled_before_aggregation(
    spark, given_dir, merged
):
    stock.stream_censor_flag(spark, given_dir)
    assert not [
        name for name, df in merged.items() if has_partial_daily_aggregation(df)
    ]


def test_features_and_lookbacks_share_one_demand_scan(spark, tmp_path, merged):
    data_dir = write_tables(
        tmp_path,
        till_sales=[make_sale(day_number, day_number) for day_number in range(1, 9)],
    )
    assert incremental.feature_refresh(spark, data_dir).count() == 8
    assert get_physical_plan(merged["features"]).count("Exchange ") == 1
    assert "Exchange " not in get_physical_plan(merged["look_backs"])


def test_forecast_days_are_shuffled_before_aggregation(spark, given_dir, merged):
    accuracy.stream_forecast_accuracy(spark, given_dir)
    assert not has_partial_daily_aggregation(merged["forecast_days"])
