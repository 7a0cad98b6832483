"""Inventory simulation, the one backtest step that Spark expressions cannot run efficiently.

Each order depends on the stock left by earlier orders, so a series must be processed sequentially.
Series are independent, however, so the simulation is vectorized across the series in an Arrow
batch: each step advances many series by one row using a few NumPy operations.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FLOW_TYPE = (
    "struct<waste: array<double>, order_arrived: array<bigint>, stock_before: array<double>, "
    "actual_sales: array<double>, order_placed: array<bigint>>"
)
# Larger than any date plus lead time, so (series, date) can be encoded as a single sort key.
_SERIES_KEY_STRIDE = 1 << 34
# Limits memory use: Spark caps a batch by series count regardless of series length, and each
# simulated day needs about twenty numbers.
_DAYS_PER_CHUNK = 200_000


def simulate_stock_flow(
    days: Column, params: Column, opening_batches: Column, open_orders: Column
) -> Column:
    """Simulate a series and return arrays of its daily waste, receipts, stock, sales and orders.

    Args:
        days: A struct of the arrays ``date``, ``demand`` and ``forecast``, sorted by date.
        params: A struct of ``shelf_life``, ``lead_time_days`` and the policy fields.
        opening_batches: The opening stock, as an array of ``(life, units)``.
        open_orders: The orders already in transit, as an array of ``(due_date, units)``.
    """
    return F.arrow_udf(_simulate_batches, _FLOW_TYPE)(
        days, params, opening_batches, open_orders
    )


def _simulate_batches(
    arrow_batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[pa.Array]:
    """Simulate each batch in chunks of about ``_DAYS_PER_CHUNK`` days, never splitting a series."""
    for columns in arrow_batches:
        chunk_ids = (
            np.cumsum(_numbers(columns[0].field("date").value_lengths()))
            // _DAYS_PER_CHUNK
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(chunk_ids)]
        ):
            yield _simulate_chunk(*(values[start:end] for values in columns))


def _simulate_chunk(
    days: pa.Array, params: pa.Array, opening_batches: pa.Array, open_orders: pa.Array
) -> pa.Array:
    lengths = _numbers(days.field("date").value_lengths())
    ends = np.cumsum(lengths)
    starts = ends - lengths
    date, demand, forecast = (_numbers(values.flatten()) for values in days.flatten())
    series_params = {
        field.name: _numbers(params.field(field.name)) for field in params.type
    }
    series = np.repeat(np.arange(len(days)), lengths)
    sort_keys = series * _SERIES_KEY_STRIDE + date
    n_rows = len(date)

    def find_delivery_row(series_ids, due_date):
        row = np.searchsorted(sort_keys, series_ids * _SERIES_KEY_STRIDE + due_date)
        return np.where(row < ends[series_ids], row, n_rows)

    def shelf_life_to_rows(shelf_life):
        return np.maximum(np.ceil(shelf_life), 1)

    # Deliveries and expirations are scheduled on the row where they take effect. The overflow slot
    # at index n_rows collects those that fall after a series' last row.
    arriving, expiring = np.zeros((2, n_rows + 1), np.int64)
    order_series, due_date, units = _flatten_struct_lists(open_orders)
    np.add.at(arriving, find_delivery_row(order_series, due_date), units)
    delivery_row = find_delivery_row(
        series, date + series_params["lead_time_days"][series] + 1
    )
    expiry_row = np.arange(n_rows) + shelf_life_to_rows(
        series_params["shelf_life"][series]
    )
    expiry_row = np.where(expiry_row < ends[series], expiry_row, n_rows).astype(
        np.int64
    )

    # Stock is sold FIFO, so it always consists of the most recent receipts. Any stock in excess of
    # the unexpired receipts has expired, so per-batch tracking is unnecessary.
    # Opening batches may be fractional. Their total is recomputed at each step and deliveries are
    # counted as integers, so an expired batch leaves no residual floating-point error.
    batch_series, remaining_life, opening_units = _flatten_struct_lists(opening_batches)
    stock = np.bincount(batch_series, opening_units, len(days)).astype(float)
    delivered = np.zeros(len(days), np.int64)
    waste, stock_before, sold = np.zeros((3, n_rows))
    ordered = np.zeros(n_rows, np.int64)
    active = np.arange(len(days))
    for step in range(lengths.max(initial=0)):
        active = active[lengths[active] > step]
        row = starts[active] + step
        opening = np.bincount(
            batch_series,
            opening_units * (shelf_life_to_rows(remaining_life) > step + 1),
            len(days),
        )
        delivered[active] -= expiring[row]
        unexpired_stock = np.clip(opening[active] + delivered[active], 0, stock[active])
        waste[row] = stock[active] - unexpired_stock
        delivered[active] += arriving[row]
        expiring[expiry_row[row]] += arriving[row]
        stock_before[row] = unexpired_stock + arriving[row]
        sold[row] = np.clip(demand[row], 0, stock_before[row])
        stock[active] = stock_before[row] - sold[row]
        active_params = {name: values[active] for name, values in series_params.items()}
        ordered[row] = _order_quantity(forecast[row], stock[active], active_params)
        arriving[delivery_row[row]] += np.maximum(ordered[row], 0)

    flows = {
        "waste": waste,
        "order_arrived": arriving[:n_rows],
        "stock_before": stock_before,
        "actual_sales": sold,
        "order_placed": ordered,
    }
    offsets = pa.array(np.append(0, ends), pa.int32())
    per_series = [
        pa.ListArray.from_arrays(offsets, values) for values in flows.values()
    ]
    return pa.StructArray.from_arrays(per_series, names=list(flows))


def _order_quantity(
    forecast: np.ndarray, stock: np.ndarray, params: dict
) -> np.ndarray:
    """Compute ``order_rules.order_quantity`` in NumPy; a parity test keeps the two in sync."""
    shelf_life = np.where(params["shelf_life"] > 0, params["shelf_life"], np.nan)
    shelf_life_cap = params["selling_share"] * shelf_life * forecast - stock
    quantity = np.maximum(np.fmin(forecast - stock, shelf_life_cap), 0)
    units = np.maximum(
        np.minimum(quantity, params["maximum"]).astype(np.int64), params["minimum"]
    )
    return np.where(forecast > stock, units + -units % params["lot_size"], 0)


def _flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into an array of parent indices followed by one array per field."""
    parent_indices = np.repeat(np.arange(len(lists)), _numbers(lists.value_lengths()))
    return parent_indices, *map(_numbers, lists.flatten().flatten())


def _numbers(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy, with dates as epoch days and nulls as NaN."""
    array = values.to_numpy(zero_copy_only=False)
    return array.astype(np.int64) if pa.types.is_date(values.type) else array
