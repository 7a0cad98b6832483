"""Long series are simulated in chunks of bounded size without changing the stock flows."""

import numpy as np
import pyarrow as pa

from larder.functions import stock_flow


def make_arrow_batch(lengths: np.ndarray) -> tuple[pa.Array, ...]:
    """Build one series per length, each with its own demand, initial stock and in-transit order."""
    offsets = pa.array(np.append(0, lengths.cumsum()), pa.int32())
    dates = pa.array(
        np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]), pa.date32()
    )
    demand, forecast = (
        np.random.default_rng(0).integers(0, 30, (2, len(dates))).astype(float)
    )
    arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (dates, demand, forecast)
    ]
    terms = {
        "shelf_life": 3.0,
        "selling_share": 1.0,
        "minimum": 1,
        "maximum": 99,
        "lot_size": 2,
    }
    series_indices = range(len(lengths))
    return (
        pa.StructArray.from_arrays(arrays, ["date", "demand", "forecast"]),
        pa.array([{**terms, "lead_time_days": n % 3} for n in series_indices]),
        pa.array([[{"life": 3.0, "units": float(n % 90)}] for n in series_indices]),
        pa.array(
            [[{"due_date": dates[1].as_py(), "units": n % 7}] for n in series_indices]
        ),
    )


def test_batch_of_long_series_is_simulated_in_bounded_chunks():
    columns = make_arrow_batch(np.arange(2, 1502))
    chunks = list(stock_flow._simulate_batches(iter([columns])))
    assert max(len(chunk.field("waste").flatten()) for chunk in chunks) < 202_000
    assert pa.concat_arrays(chunks).equals(stock_flow._simulate_chunk(*columns))
