"""Helpers for building small tables and comparing results."""

import datetime
import json
import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from larder.settings import DEFAULTS

# Small model for testing the surrounding pipeline. Accuracy tests use the default settings.
SMALL_MODEL_SETTINGS = DEFAULTS.override({"model": {"trees": 4}})

DEMAND_SCHEMA = "store_id string, sku string, date date, demand double"

_TEXT = pa.string()
_NUMBER = pa.float64()
_ID = pa.int64()
_INT = pa.int32()
_TIMESTAMP = pa.timestamp("us", "UTC")


def _build_schema(column_names: str, **column_types: pa.DataType) -> pa.Schema:
    return pa.schema(
        [(name, column_types.get(name, _TEXT)) for name in column_names.split()]
    )


RAW_SCHEMAS = {
    "till_sales": _build_schema(
        "date store_id product_id sku name category quantity amount received_at",
        quantity=_NUMBER,
        amount=_NUMBER,
        received_at=_TIMESTAMP,
    ),
    "stock_balances": _build_schema(
        "date warehouse_id product_id sku quantity received_at",
        quantity=_NUMBER,
        received_at=_TIMESTAMP,
    ),
    "product_master": _build_schema(
        "product_id sku name category expiration_days received_at",
        received_at=_TIMESTAMP,
    ),
    "write_offs": _build_schema(
        "date product_id sku quantity amount reason received_at",
        quantity=_NUMBER,
        amount=_NUMBER,
        received_at=_TIMESTAMP,
    ),
    "feed_responses": _build_schema(
        "response_id load_id feed received_at http_status body",
        response_id=_ID,
        load_id=_ID,
        received_at=_TIMESTAMP,
        http_status=_INT,
    ),
    "csv_exports": _build_schema(
        "file_id load_id file_name received_at body",
        file_id=_ID,
        load_id=_ID,
        received_at=_TIMESTAMP,
    ),
    "forecast_responses": _build_schema(
        "request_id store_id sku requested_at http_status body",
        request_id=_ID,
        requested_at=_TIMESTAMP,
        http_status=_INT,
    ),
    "order_policies": _build_schema(
        "policy_id policy_mode min_order_quantity max_order_quantity round_to_pallet pallet_size "
        "lead_time_days initial_stock",
        policy_id=_ID,
        min_order_quantity=_INT,
        max_order_quantity=_INT,
        round_to_pallet=pa.bool_(),
        pallet_size=_INT,
        lead_time_days=_INT,
        initial_stock=_NUMBER,
    ),
}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.001``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def day(day_number: int) -> datetime.date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return datetime.date(2023, 12, 31) + datetime.timedelta(days=day_number)


def utc_timestamp(text: str) -> datetime.datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def raw_table(name: str, records: list[dict]) -> pa.Table:
    """Build a raw table. Omitted values are null, except ``received_at``, which has a fixed default."""
    with_defaults = [
        {"received_at": utc_timestamp("2024-06-01T20:00"), **record}
        for record in records
    ]
    return pa.Table.from_pylist(with_defaults, RAW_SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in RAW_SCHEMAS:
        pq.write_table(
            raw_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def land_file(folder: Path, name: str, part: pa.Table) -> Path:
    """Append a Parquet part file to a table directory and return its path."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(part, table_dir / "_landing")
    return (table_dir / "_landing").rename(part_path)


def series(spark: SparkSession, *demand: float, sku: str = "A") -> DataFrame:
    """Create a daily demand DataFrame for one store and SKU, starting on day 1."""
    records = [
        ("S", sku, day(day_number), float(units))
        for day_number, units in enumerate(demand, 1)
    ]
    return spark.createDataFrame(records, DEMAND_SCHEMA)


def make_sale(day_number: int, quantity: float, sku: str = "A", **columns) -> dict:
    """Build a raw sales record for one store on the given day."""
    return {
        "date": str(day(day_number)),
        "store_id": "S",
        "sku": sku,
        "quantity": quantity,
        **columns,
    }


def make_feed_responses(load_id: int, **bodies: object) -> list[dict]:
    """Build successful responses for a load's four feeds. Omitted feeds get an empty payload."""
    return [
        {
            "response_id": 4 * load_id + i,
            "load_id": load_id,
            "feed": feed,
            "http_status": 200,
            "body": json.dumps(bodies.get(feed, [])),
        }
        for i, feed in enumerate(["sales", "inventory", "products", "losses"])
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    records = map(tuple, selected_df.collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_by_date(df: DataFrame, column: str) -> list:
    """Collect one column of a single time series in date order."""
    return [value for _, value in rows(df, "date", column)]


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL with the raw tables in ``data_dir`` and ``extra_tables`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in RAW_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            assert (
                next((pair for pair in pairs if pair[0] != pair[1]), None) is None
            ), name


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches the result of running ``sql`` in DuckDB on the same tables."""
    assert_same_rows(result_df.toArrow(), run_sql(sql, data_dir))


def _sort_table(table: pa.Table) -> pa.Table:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in table.column_names if name not in float_cols]
    return table.take(
        pc.sort_indices(
            table, [(name, "ascending") for name in exact_cols + float_cols]
        )
    )
