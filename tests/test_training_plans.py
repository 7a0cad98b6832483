"""Training and forecasting plans shuffle and sort demand by series only once."""

from itertools import groupby
from unittest import mock

import pytest
from pyspark.sql import functions as F

from larder.operators import demand, keyed
from larder.operators.features import get_latest_rows
from larder.plans import retail
from larder.plans.retail import RetailTables
from tests.support import (
    SMALL_MODEL_SETTINGS,
    assert_same_rows,
    day,
    rows,
    make_sale,
    write_tables,
)
from tests.test_scale import get_physical_plan


@pytest.fixture
def tables(spark, tmp_path):
    """Build tables with series of varying lengths and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    series_lengths = {
        ("north", "A"): 9,
        ("south", "A"): 7,
        ("north", "B"): 3,
        ("south", "C"): 8,
    }
    sales = [
        make_sale(day_number, 1 + day_number % 3, sku, store_id=store)
        for (store, sku), length in series_lengths.items()
        for day_number in range(1, length + 1)
    ]
    stock_levels = [
        ("A", 2, 0),
        ("A", 5, 0),
        ("A", 6, 4),
        ("A", 8, -1),
        ("B", 1, 0),
        (None, 4, 0),
    ]
    stock_counts = [
        {"sku": sku, "date": str(day(n)), "quantity": units}
        for sku, n, units in stock_levels
    ]
    data_dir = write_tables(tmp_path, till_sales=sales, stock_balances=stock_counts)
    return RetailTables(session, data_dir, SMALL_MODEL_SETTINGS)


def test_deduplication_and_daily_aggregation_share_one_shuffle(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(keyed, "_MAX_ROWS_PER_TASK", 200)
    monkeypatch.setattr(
        retail, "materialize", materialize_spy := mock.Mock(wraps=retail.materialize)
    )
    tables = RetailTables(spark, odd_dir)
    assert_same_rows(
        tables.sale_totals.toArrow(), demand.sale_totals(tables.sale_lines).toArrow()
    )
    post_shuffle_plan, pre_shuffle_plan = get_physical_plan(
        materialize_spy.call_args.args[0]
    ).split("Exchange ")
    assert "Aggregate" in post_shuffle_plan and "Aggregate" not in pre_shuffle_plan


def test_high_volume_skus_are_split_across_tasks_and_written_in_sorted_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "_MAX_ROWS_PER_TASK", 200)
    sales = [
        make_sale(day_number, 1, sku)
        for day_number in range(730, 0, -1)
        for sku in "AB"
    ]
    totals_df = RetailTables(
        spark, write_tables(tmp_path, till_sales=sales)
    ).sale_totals
    stored_rows = totals_df.withColumn("file", F.input_file_name()).collect()
    date_runs = [
        [row.date for row in run]
        for _, run in groupby(stored_rows, lambda row: (row.file, row.sku))
    ]
    assert len(stored_rows) == len(sales) and max(map(len, date_runs)) < 365
    assert len(date_runs) == len({(row.file, row.sku) for row in stored_rows})
    assert date_runs == list(map(sorted, date_runs))


def test_stockouts_are_flagged_without_shuffling_demand_again(tables):
    features_df = tables.counted_feature_rows()
    plan_above_demand_scan = get_physical_plan(features_df).split("FileScan")[0]
    assert plan_above_demand_scan.count("Exchange ") == 1
    assert plan_above_demand_scan.count("Sort ") == 1
    assert len(rows(features_df)) == 15
    assert (
        tables.tally["censored_rows"]
        == tables.flagged_demand.filter("censored").count()
        == 6
    )
