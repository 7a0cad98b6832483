"""Tests for daily demand aggregation, outlier removal, gap filling and stockout censoring."""

import pytest
from pyspark.sql import functions as F

from larder.operators import censoring, demand, outliers, stock
from larder.plans.demand import corrected_demand
from larder.settings import DEFAULTS, OutlierMethod
from tests.support import (
    DEMAND_SCHEMA,
    collect_by_date,
    day,
    rows,
    make_sale,
    series,
    write_tables,
)


def test_daily_demand_falls_back_to_default_store_and_sales_amount(spark):
    sales_df = spark.createDataFrame(
        [("A", day(1), 20.0), ("A", day(1), 5.0), ("A", None, 1.0)],
        "sku string, date date, amount double",
    )
    assert rows(demand.daily_demand(sales_df)) == [("ALL", "A", day(1), 25.0)]


def test_iqr_bounds_are_interpolated_and_inclusive(spark):
    assert outliers.iqr_bounds(series(spark, 1, 2, 3, 4)) == (-0.5, 5.5)
    filtered_df = outliers.remove_outliers(series(spark, -1, 2, 3, 4, 7.5))
    assert collect_by_date(filtered_df, "demand") == [-1, 2, 3, 4]


@pytest.mark.parametrize("method", OutlierMethod)
@pytest.mark.parametrize("values", [[5], [0.1, 0.1, 0.1]])
def test_constant_demand_has_no_outliers(spark, method, values):
    assert outliers.remove_outliers(series(spark, *values), method).count() == len(
        values
    )


def test_unknown_outlier_method_is_rejected(spark):
    with pytest.raises(ValueError, match="mad"):
        outliers.remove_outliers(series(spark, 1), "mad")


def test_missing_dates_are_filled_over_global_date_range(spark):
    observed = [
        ("S", "A", day(1), 4.0),
        ("S", "A", day(3), 0.0),
        ("S", "B", day(2), 7.0),
    ]
    filled_df = demand.fill_missing_dates(
        spark.createDataFrame(observed, DEMAND_SCHEMA), -1
    )
    assert rows(filled_df, "sku", "date", "demand", "filled") == [
        ("A", day(1), 4, False),
        ("A", day(2), -1, True),
        ("A", day(3), 0, False),
        ("B", day(1), -1, True),
        ("B", day(2), 7, False),
        ("B", day(3), -1, True),
    ]


@pytest.mark.parametrize(
    ("uncensored_only", "expected"),
    [(False, [10, 20, 10, 30, 12]), (True, [10, 20, 15, 30, 20])],
)
def test_imputed_values_do_not_affect_later_imputations(
    spark, uncensored_only, expected
):
    flagged_df = series(spark, 10, 20, 0, 30, 0).withColumn(
        "censored", F.col("demand") == 0
    )
    imputed_df = censoring.impute_censored(flagged_df, uncensored_only=uncensored_only)
    assert collect_by_date(imputed_df, "demand") == expected


def test_undated_stock_counts_as_on_hand_but_does_not_censor_demand(spark):
    inventory_df = spark.createDataFrame(
        [("A", 0.0), ("A", -1.0)], "sku string, quantity double"
    )
    flagged_df = censoring.flag_censored(
        series(spark, 5), stock.flag_stockout_days(inventory_df)
    )
    assert collect_by_date(flagged_df, "censored") == [False]
    assert rows(stock.stock_on_hand(inventory_df)) == [("A", None, -1.0)]


def test_store_level_stockout_censors_only_that_store(spark):
    stock_rows = [
        ("S", "A", day(1), 0.0),
        ("T", "A", day(1), 9.0),
        ("T", "A", day(2), 0.0),
    ]
    inventory_df = spark.createDataFrame(
        stock_rows, DEMAND_SCHEMA.replace("demand", "quantity")
    )
    stockouts_df = stock.flag_stockout_days(inventory_df, by=["store_id"])
    flagged_df = censoring.flag_censored(
        series(spark, 5, 5), stockouts_df, ["store_id", "sku", "date"]
    )
    assert collect_by_date(flagged_df, "censored") == [True, False]


@pytest.mark.parametrize(
    ("switches", "units", "censored_days"),
    [
        ({}, [4, 6, 2, 5], 1),
        ({"censoring": False, "censoring_method": "exclude_censored"}, [4, 6, 2, 5], 0),
        ({"remove_outliers": False}, [4, 6, 2, 500, 5], 1),
        ({"fill_missing_dates": True}, [4, 6, 2, 0, 0, 5], 1),
        ({"censoring_method": "exclude_censored"}, [4, 6, 5], 0),
        ({"censoring_method": "impute_rolling"}, [4, 6, 4, 5], 1),
    ],
)
def test_demand_corrections_are_configurable(
    spark, tmp_path, switches, units, censored_days
):
    data_dir = write_tables(
        tmp_path,
        till_sales=[
            make_sale(1, 4),
            make_sale(2, 6),
            make_sale(3, 2),
            make_sale(4, 500),
            make_sale(6, 5),
        ],
        stock_balances=[{"date": str(day(3)), "sku": "A", "quantity": 0}],
    )
    corrected_df = corrected_demand(
        spark, data_dir, DEFAULTS.override({"demand": switches})
    )
    assert collect_by_date(corrected_df, "demand") == units
    assert corrected_df.filter("censored").count() == censored_days


def test_sales_fingerprint_distinguishes_field_boundaries_and_nulls(spark):
    field_pairs = [
        ("a,b", "c"),
        ("a", "b,c"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("-1", "a"),
    ]
    sales_df = spark.createDataFrame(field_pairs * 2, "name string, category string")
    assert (
        demand.fingerprint_sales(sales_df.withColumn("amount", F.lit(1.0)))
        .distinct()
        .count()
        == 6
    )
