"""Replay ordering policies on the demand history of every series.

Each series' rows, at most one per calendar day, are collected into a single row of arrays. That row
is shuffled and joined once, regardless of how many policies are replayed on it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.parsing import finite_or_null
from larder.functions.stock_flow import simulate_stock_flow
from larder.operators.demand import MIN_FORECAST_DAYS
from larder.operators.keyed import lookup
from larder.operators.scenarios import Scenarios, expand_scenarios
from larder.schemas import SERIES_KEYS

LEDGER_COLUMNS = {
    "demand": "double",
    "actual_sales": "double",
    "lost_sales": "double",
    "waste": "double",
    "stock_before": "double",
    "stock_after": "double",
    "order_placed": "bigint",
    "order_arrived": "bigint",
}
LEDGER_SCHEMA = ", ".join(map(" ".join, LEDGER_COLUMNS.items()))

# Per-series state needed to resume a replay.
POSITION_SCHEMA = (
    "batches array<struct<life: double, units: double>>, "
    "open_orders array<struct<due_date: date, units: bigint>>"
)


def build_series_histories(
    daily_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return one row per series with ``date``, ``demand`` and ``forecast`` arrays in date order.

    Rows with a null date are dropped, and a null or NaN demand or forecast is replaced with 0.
    """
    value_cols = [
        F.coalesce(finite_or_null(F.col(name).cast("double")), F.lit(0.0)).alias(name)
        for name in ("demand", "forecast")
    ]
    history = F.sort_array(F.collect_list(F.struct("date", *value_cols)))
    series = (
        daily_df.filter(F.col("date").isNotNull())
        .groupBy(*keys)
        .agg(history.alias("history"))
    )
    return series.select(*keys, "history.date", "history.demand", "history.forecast")


def build_mean_forecast_histories(
    daily_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return histories of at least three days, using each series' mean demand as its forecast."""
    histories = build_series_histories(
        daily_df.withColumn("forecast", F.lit(None)), keys
    )
    num_days = F.size("demand")
    mean_demand = (
        F.aggregate("demand", F.lit(0.0), lambda total, demand: total + demand)
        / num_days
    )
    return histories.filter(num_days >= MIN_FORECAST_DAYS).withColumn(
        "forecast", F.array_repeat(mean_demand, num_days)
    )


def replay(
    histories: DataFrame,
    scenarios: Scenarios,
    shelf_life: Column | float,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Replay each history under each scenario. :func:`ledger` explodes the result into daily rows.

    For each entry, in date order: remaining shelf life drops by one, regardless of date gaps, and
    expired batches become waste; due orders arrive as one new batch; demand is fulfilled FIFO and
    unmet demand is lost; an order is placed based on closing stock, ignoring in-transit units, and
    is due after the lead time plus one day.

    Args:
        histories: Output of :func:`build_series_histories` or :func:`build_mean_forecast_histories`.
        scenarios: The policies and delivery conditions to replay.
        shelf_life: The shelf life of a new batch, as a number or a column of ``histories``.
        positions: Output of :func:`compute_closing_positions` for an earlier replay to resume from.
            A series without a position starts from the scenario's initial stock.
    """
    df = expand_scenarios(histories, scenarios).withColumn(
        "shelf_life", F.greatest(F.lit(shelf_life).cast("double"), F.lit(0.0))
    )
    initial_state = {
        "batches": F.array(
            _build_struct(life=F.col("shelf_life"), units=F.col("initial_stock"))
        ),
        "open_orders": F.array().cast("array<struct<due_date: date, units: bigint>>"),
    }
    if positions is not None:
        df = lookup(
            df,
            positions,
            [key for key in positions.columns if key not in initial_state],
        )
        initial_state = {
            name: F.coalesce(name, default) for name, default in initial_state.items()
        }
    flow = simulate_stock_flow(
        F.struct("date", "demand", "forecast"),
        F.struct("shelf_life", "lead_time_days", "terms.*"),
        F.col("batches"),
        F.col("open_orders"),
    )
    return df.withColumns(initial_state).withColumn("flow", flow)


def ledger(replayed: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return one row per replayed day: ``keys``, ``date``, ``forecast`` and ``LEDGER_COLUMNS``."""
    arrays_df = replayed.select(*keys, "date", "demand", "forecast", "flow.*")
    daily_df = arrays_df.select(
        *keys, F.inline(F.arrays_zip(*arrays_df.columns[len(keys) :]))
    )
    derived_cols = {
        "lost_sales": F.greatest(F.col("demand") - F.col("actual_sales"), F.lit(0.0)),
        "stock_after": F.col("stock_before") - F.col("actual_sales"),
    }
    return daily_df.withColumns(derived_cols).select(
        *keys, "date", "forecast", *LEDGER_COLUMNS
    )


def with_in_transit(
    ledger_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``in_transit``, the running balance of units ordered but not yet received."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balance = F.sum(F.col("order_placed") - F.col("order_arrived")).over(window)
    return ledger_df.withColumn("in_transit", balance)


def compute_closing_positions(
    replayed: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return each series' stock ``batches``, oldest first, and ``open_orders`` after the replay."""
    return replayed.select(
        *keys,
        _closing_batches().alias("batches"),
        _closing_orders().alias("open_orders")
    )


def _closing_batches() -> Column:
    """Allocate the closing stock to batches, newest first."""
    num_days, flow = F.size("date"), F.col("flow")
    carryover = F.transform(
        "batches", lambda batch: batch.withField("life", batch["life"] - num_days)
    )
    deliveries = F.transform(
        flow["order_arrived"],
        lambda units, day_index: _build_struct(
            life=F.col("shelf_life") - (num_days - 1 - day_index),
            units=units.cast("double"),
        ),
    )
    closing_stock = F.element_at(flow["stock_before"], -1) - F.element_at(
        flow["actual_sales"], -1
    )

    def allocate(acc: Column, batch: Column) -> Column:
        units = F.least(batch["units"], acc["unassigned"])
        allocated_batches = F.array_prepend(
            acc["held"], batch.withField("units", units)
        )
        next_acc = _build_struct(
            unassigned=acc["unassigned"] - units, held=allocated_batches
        )
        return F.when(units > 0, next_acc).otherwise(acc)

    initial_acc = _build_struct(unassigned=closing_stock, held=F.slice("batches", 1, 0))
    return F.aggregate(
        F.reverse(F.concat(carryover, deliveries)), initial_acc, allocate
    )["held"]


def _closing_orders() -> Column:
    placed_orders = F.zip_with(
        "date",
        F.col("flow")["order_placed"],
        lambda date, units: _build_struct(
            due_date=F.date_add(date, F.col("lead_time_days") + 1), units=units
        ),
    )
    return F.filter(
        F.concat("open_orders", placed_orders),
        lambda order: (order["units"] > 0)
        & (order["due_date"] > F.element_at("date", -1)),
    )


def _build_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
