"""Compute next-day order quantities for each store and SKU."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.metrics import total
from larder.operators import demand, ordering
from larder.operators.scenarios import resolve_scenarios
from larder.plans.outside_forecasts import latest_external_forecast
from larder.plans.progress import write_report
from larder.plans.retail import RetailTables
from larder.plans.training import Training
from larder.schemas import SALES, SERIES_KEYS
from larder.settings import DEFAULTS, PolicyMode, Settings
from larder.sources.tables import ORDER_POLICIES, read_table
from larder.storage.store import Store

_ORDER_COLUMNS = ("forecast_demand", "current_stock", "expiration_days", "order_qty")
_WASTE_FIRST = DEFAULTS.override({"policy": {"mode": PolicyMode.WASTE_FIRST}})


def mean_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return mean demand as a baseline forecast for each series with at least three days."""
    return demand.compute_mean_forecast(
        RetailTables(spark, data_dir, settings).daily_demand
    )


def stock_on_hand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each SKU's total stock across warehouses on its latest inventory date."""
    return RetailTables(spark, data_dir, settings).stock_on_hand


def order_inputs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean forecast, stock on hand and shelf life for each store and SKU."""
    tables = RetailTables(spark, data_dir, settings)
    return tables.order_inputs(demand.compute_mean_forecast(tables.daily_demand))


def order_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return next-day orders from mean demand: by default the shortfall, capped by shelf life."""
    return ordering.recommend_orders(
        order_inputs(spark, data_dir, settings), settings.policy
    )


def order_qty_by_mode(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the service-first, balanced and waste-first order quantities as separate columns."""
    return ordering.compute_orders_by_mode(
        order_inputs(spark, data_dir, settings), settings.policy
    )


def orders_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders for each configured policy, using its mode, limits and pallet size."""
    scenarios = resolve_scenarios(read_table(spark, data_dir, ORDER_POLICIES))
    return ordering.compute_orders_by_policy(order_inputs(spark, data_dir), scenarios)


def order_qty_no_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced orders, rounding to the nearest unit instead of down."""
    return ordering.compute_nearest_unit_orders(order_inputs(spark, data_dir))


def safety_stock_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute orders up to mean demand plus a safety stock that scales with demand volatility."""
    tables = RetailTables(spark, data_dir, settings)
    stats_df = demand.compute_demand_stats(tables.daily_demand)
    return ordering.compute_safety_stock_orders(
        stats_df, tables.stock_on_hand, settings.safety_stock
    )


def safety_stock_policy_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute whole-unit orders with safety stock, subject to shelf life and per-policy limits."""
    tables = RetailTables(spark, data_dir, settings)
    return ordering.compute_safety_stock_orders_by_policy(
        demand.compute_demand_stats(tables.daily_demand),
        tables.stock_on_hand,
        tables.products,
        resolve_scenarios(read_table(spark, data_dir, ORDER_POLICIES)),
        settings.safety_stock,
    )


def external_forecast_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute orders from the external forecasts for the day after the last sale."""
    tables = RetailTables(spark, data_dir, settings)
    sales_df = demand.fingerprint_sales(tables.standardized(SALES)).filter(
        demand.has_series_keys_and_date()
    )
    next_day = F.date_add(demand.last_date(sales_df), 1)
    forecasts_df = latest_external_forecast(spark, data_dir).filter(
        F.col("date") == next_day
    )
    orders_df = tables.orders(
        forecasts_df.withColumnRenamed("forecast", "predicted_demand")
    )
    return orders_df.select(*SERIES_KEYS, next_day.alias("date"), *_ORDER_COLUMNS)


def policy_order_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = _WASTE_FIRST,
) -> DataFrame:
    """Train, forecast the next day, then write and return ``orders`` under ``settings.policy``.

    The default settings use waste-first mode. Also writes ``order_totals``.
    """
    tables = RetailTables(spark, data_dir, settings)
    mode_col = F.lit(str(settings.policy.mode)).alias("policy_mode")
    orders_df = tables.orders(Training(tables).tomorrow).select(
        *SERIES_KEYS, mode_col, *_ORDER_COLUMNS
    )
    with Store(spark, output_dir).commit(needs="orders") as commit:
        orders_df = commit.write("orders", orders_df)
        write_report(commit, "order_totals", order_totals(orders_df))
    return orders_df


def order_totals(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count order lines, including zero-quantity lines, and sum the units ordered."""
    agg_exprs = [
        F.count("*").alias("order_rows"),
        total("order_qty").alias("order_units"),
    ]
    return orders.groupBy(*by).agg(*agg_exprs)
