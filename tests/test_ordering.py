"""Tests for order quantity calculation and ordering policies."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators import ordering
from larder.operators.demand import compute_demand_stats
from larder.operators.scenarios import (
    Scenario,
    resolve_scenarios,
    read_scenarios,
    expand_scenarios,
)
from larder.plans.backtest import policy_comparison
from larder.settings import OrderPolicy, PolicyMode, SafetyStock
from tests.support import raw_table, rows, make_sale, series, write_tables

# Each case pairs (forecast, stock, shelf life) with the expected order quantities for:
# service-first, balanced, waste-first, balanced in pallets of 48, and balanced to the nearest unit.
WORKED_EXAMPLES = [
    ((25, 30, 7), (0, 0, 0, 0, 0)),
    ((25, 25, 7), (0, 0, 0, 0, 0)),
    ((25, 5, 7), (20, 20, 20, 48, 20)),
    ((100, 20, 1), (80, 80, 30, 96, 80)),
    ((100, 20, 0.5), (80, 30, 5, 48, 30)),
    ((100, 60, 1), (40, 40, 1, 48, 40)),
    ((100, 20, 0), (80, 80, 80, 96, 80)),
    ((10.2, 10, 7), (1, 1, 1, 48, 1)),
    ((2.5, 0, 7), (2, 2, 2, 48, 2)),
    ((3.5, 0, 7), (3, 3, 3, 48, 4)),
    ((-1, -9, 7), (8, 2, 5, 48, 2)),
    ((5000, 0, 7), (1000, 1000, 1000, 1008, 1000)),
    ((1e30, 0, 7), (1000, 1000, 1000, 1008, 1000)),
]


def make_order_inputs(spark, cases):
    """Build order inputs with one sequentially numbered SKU per test case."""
    return spark.createDataFrame(
        [
            (
                "S",
                f"{index:03}",
                *(None if value is None else float(value) for value in case),
            )
            for index, case in enumerate(cases)
        ],
        "store_id string, sku string, forecast_demand double, current_stock double, "
        "expiration_days double",
    )


def collect_order_column(orders_df, column="order_qty"):
    """Collect a column's values sorted by SKU, which matches the test case order."""
    return [value for _, value in rows(orders_df, "sku", column)]


def test_order_quantities_match_worked_examples(spark):
    cases, expected = zip(*WORKED_EXAMPLES, strict=True)
    inputs_df = make_order_inputs(spark, cases)
    actual = [
        *(
            collect_order_column(
                ordering.compute_orders_by_mode(inputs_df), f"{mode}_qty"
            )
            for mode in PolicyMode
        ),
        collect_order_column(
            ordering.recommend_orders(inputs_df, OrderPolicy(round_to_pallet=True))
        ),
        collect_order_column(ordering.compute_nearest_unit_orders(inputs_df)),
    ]
    assert tuple(zip(*actual, strict=True)) == expected


def test_null_forecast_yields_null_order_quantity(spark):
    assert collect_order_column(
        ordering.recommend_orders(make_order_inputs(spark, [(None, 0, 7)]))
    ) == [None]


def test_min_quantity_overrides_max_unless_stock_is_sufficient(spark):
    policy = OrderPolicy(min_order_quantity=30, max_order_quantity=20)
    orders_df = ordering.recommend_orders(
        make_order_inputs(spark, [(99, 0, 7), (1, 5, 7)]), policy
    )
    assert collect_order_column(orders_df) == [30, 0]


def test_store_level_stock_applies_only_to_that_store(spark):
    key_schema = "store_id string, sku string"
    forecasts = [("S", "A", 9.0), ("T", "A", 9.0)]
    inputs_df = ordering.order_inputs(
        spark.createDataFrame(forecasts, f"{key_schema}, predicted_demand double"),
        spark.createDataFrame([("S", "A", 4.0)], f"{key_schema}, current_stock double"),
        spark.createDataFrame([("A",)], "sku string"),
    )
    orders_df = ordering.recommend_orders(inputs_df)
    assert rows(orders_df, "store_id", "order_qty") == [("S", 5), ("T", 9)]


def test_safety_stock_grows_with_volatility(spark):
    demand_df = series(spark, 5, 5, 5).union(series(spark, 4, 5, 6, sku="B"))
    demand_df = demand_df.union(series(spark, 1, 5, 9, sku="C"))
    stock_df = spark.createDataFrame([("A", 9.0)], "sku string, current_stock double")
    stats_df = compute_demand_stats(demand_df)
    orders_df = ordering.compute_safety_stock_orders(
        stats_df, stock_df, SafetyStock(multiplier=2, days=4)
    )
    assert collect_order_column(orders_df, "safety_stock") == [0, 4, 16]
    assert collect_order_column(orders_df) == [0, 9, 21]


def test_safety_stock_increases_requirement_but_not_shelf_life_cap(spark):
    stats_df = spark.createDataFrame(
        [("S", "A", 100.0, 150.0), ("S", "B", 10.0, 15.0), ("S", "C", 10.0, 10.0)],
        "store_id string, sku string, predicted_demand double, demand_std double",
    )
    stock_df = stats_df.select("sku", F.lit(20.0).alias("current_stock"))
    products_df = stats_df.select("sku", F.lit(2.0).alias("expiration_days"))
    scenarios = [
        Scenario(OrderPolicy(mode), policy_id=n) for n, mode in enumerate(PolicyMode)
    ]
    orders_df = ordering.compute_safety_stock_orders_by_policy(
        stats_df, stock_df, products_df, scenarios, SafetyStock(1, 1)
    )
    quantities = [
        quantity for *_, quantity in rows(orders_df, "sku", "policy_id", "order_qty")
    ]
    assert quantities == [230, 180, 80, 5, 1, 1, 0, 0, 0]


def test_unknown_mode_logs_warning_and_nulls_use_defaults(spark, caplog):
    policies = raw_table("order_policies", [{"policy_id": 4, "policy_mode": "lean"}])
    defaults_df = expand_scenarios(spark.range(1).drop("id"), [Scenario(policy_id=4)])
    with caplog.at_level(logging.WARNING):
        assert rows(read_scenarios(spark.createDataFrame(policies))) == rows(
            defaults_df
        )
    assert "policy 4 has the unknown mode 'lean'" in caplog.text


def test_literal_and_dataframe_scenarios_are_equivalent(spark, caplog):
    policy_rows = [
        {"policy_id": 4, "policy_mode": 'le"an', "initial_stock": 0.1 + 0.2},
        {"policy_id": 5, "policy_mode": "Service_First", "initial_stock": float("nan")},
        {"policy_id": 2**62 + 1, "round_to_pallet": True, "lead_time_days": -1},
    ]
    policies_df = spark.createDataFrame(raw_table("order_policies", policy_rows))
    demand_df = series(spark, 1)
    with caplog.at_level(logging.WARNING):
        scenarios_col, scenarios_df = (
            resolve_scenarios(policies_df, max_inline) for max_inline in (3, 2)
        )
    assert isinstance(scenarios_col, Column) and isinstance(scenarios_df, DataFrame)
    actual = rows(expand_scenarios(demand_df, scenarios_col))
    assert len(actual) == 3 and actual == rows(
        expand_scenarios(demand_df, scenarios_df)
    )
    assert caplog.text.count("policy 4 has the unknown mode") == 2
    assert expand_scenarios(
        demand_df, resolve_scenarios(policies_df.limit(0))
    ).isEmpty()


def test_policy_comparison_handles_many_policies(spark, tmp_path):
    policies = [{"policy_id": n, "initial_stock": n} for n in range(1001)]
    sales = [make_sale(day_number, 5) for day_number in range(1, 7)]
    data_dir = write_tables(tmp_path, till_sales=sales, order_policies=policies)
    actual = rows(policy_comparison(spark, data_dir), "policy_id", "lost_sales")
    assert actual == [(n, max(5 - n, 0)) for n in range(1001)]
