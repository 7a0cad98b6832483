"""Compute order quantities from demand forecasts."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.order_rules import (
    order_quantity,
    policy_to_struct,
    raw_quantity,
    safety_stock,
)
from larder.operators.keyed import lookup, lookup_all
from larder.operators.products import (
    SHELF_LIFE_DEFAULTS,
    get_shelf_lives,
    with_shelf_life,
)
from larder.operators.scenarios import Scenarios, expand_scenarios
from larder.schemas import SERIES_KEYS
from larder.settings import OrderPolicy, PolicyMode, SafetyStock

_STOCK_DEFAULTS = {"current_stock": 0.0}


def _order_input_columns() -> tuple[Column, Column, Column]:
    return F.col("forecast_demand"), F.col("current_stock"), F.col("expiration_days")


def with_current_stock(
    df: DataFrame, stock: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``current_stock`` from the stock table, defaulting to 0 for SKUs with no stock count."""
    join_keys = [key for key in (*by, *SERIES_KEYS) if key in stock.columns]
    return lookup(
        df, stock.select(*join_keys, "current_stock"), join_keys, _STOCK_DEFAULTS
    )


def order_inputs(
    forecasts: DataFrame, stock: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each series' ``predicted_demand`` with its stock on hand and shelf life.

    If ``stock`` has no ``store_id``, every store is assigned the SKU's total stock. ``by`` lists
    additional join keys shared by all three tables.
    """
    df = forecasts.select(
        *by, *SERIES_KEYS, F.col("predicted_demand").alias("forecast_demand")
    )
    return _with_stock_and_shelf_life(df, stock, products, by)


def _with_stock_and_shelf_life(
    df: DataFrame, stock: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    if "store_id" in stock.columns:
        return with_shelf_life(with_current_stock(df, stock, by), products, by)
    join_keys = [*by, "sku"]
    lookup_tables = [
        stock.select(*join_keys, "current_stock"),
        get_shelf_lives(products, by),
    ]
    return lookup_all(
        df, lookup_tables, join_keys, _STOCK_DEFAULTS | SHELF_LIFE_DEFAULTS
    )


def recommend_orders(
    inputs: DataFrame, policy: OrderPolicy = OrderPolicy()
) -> DataFrame:
    """Add ``order_qty`` to the output of :func:`order_inputs` using a single policy."""
    return inputs.withColumn(
        "order_qty", order_quantity(*_order_input_columns(), policy_to_struct(policy))
    )


def compute_orders_by_mode(
    inputs: DataFrame, policy: OrderPolicy = OrderPolicy()
) -> DataFrame:
    """Add one ``<mode>_qty`` column per policy mode, each using the limits from ``policy``."""
    qty_cols = {
        f"{mode}_qty": order_quantity(
            *_order_input_columns(), policy_to_struct(replace(policy, mode=mode))
        )
        for mode in PolicyMode
    }
    return inputs.withColumns(qty_cols)


def compute_orders_by_policy(inputs: DataFrame, scenarios: Scenarios) -> DataFrame:
    """Compute the order quantity for each series under each policy in ``scenarios``."""
    return expand_scenarios(inputs, scenarios).select(
        "policy_id",
        *SERIES_KEYS,
        "policy_mode",
        order_quantity(*_order_input_columns(), F.col("terms")).alias("order_qty"),
    )


def compute_nearest_unit_orders(
    inputs: DataFrame, policy: OrderPolicy = OrderPolicy()
) -> DataFrame:
    """Compute unrounded ``raw_qty`` and ``order_qty`` rounded to the nearest unit, not down."""
    policy_struct = policy_to_struct(policy)
    return inputs.select(
        *SERIES_KEYS,
        raw_quantity(*_order_input_columns(), policy_struct).alias("raw_qty"),
        order_quantity(*_order_input_columns(), policy_struct, nearest=True).alias(
            "order_qty"
        ),
    )


def compute_safety_stock_orders(
    demand_stats: DataFrame, stock: DataFrame, settings: SafetyStock = SafetyStock()
) -> DataFrame:
    """Compute orders up to the forecast plus safety stock based on each series' ``demand_std``."""
    forecasts = demand_stats.withColumnRenamed("predicted_demand", "forecast_demand")
    safety_qty = safety_stock(F.col("demand_std"), settings.multiplier, settings.days)
    target_stock = F.col("forecast_demand") + safety_qty
    return with_current_stock(forecasts, stock).select(
        *SERIES_KEYS,
        "forecast_demand",
        "current_stock",
        "demand_std",
        safety_qty.alias("safety_stock"),
        target_stock.alias("target_stock"),
        F.greatest(target_stock - F.col("current_stock"), F.lit(0.0)).alias(
            "order_qty"
        ),
    )


def compute_safety_stock_orders_by_policy(
    demand_stats: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    scenarios: Scenarios,
    settings: SafetyStock = SafetyStock(),
) -> DataFrame:
    """Compute whole-unit orders up to the forecast plus safety stock, for each policy.

    Safety stock raises the target but not expected sales before expiry, so shelf life still caps it.
    """
    safety_qty = safety_stock(F.col("demand_std"), settings.multiplier, settings.days)
    forecasts = demand_stats.select(
        *SERIES_KEYS,
        F.col("predicted_demand").alias("forecast_demand"),
        safety_qty.alias("safety_stock"),
    )
    order_qty = order_quantity(
        *_order_input_columns(), F.col("terms"), buffer=F.col("safety_stock")
    )
    inputs = _with_stock_and_shelf_life(forecasts, stock, products)
    columns = [
        "policy_id",
        *SERIES_KEYS,
        "policy_mode",
        *_order_input_columns(),
        "safety_stock",
    ]
    return expand_scenarios(inputs, scenarios).select(
        *columns, order_qty.alias("order_qty")
    )
