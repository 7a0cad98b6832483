"""Readers for raw tables, each a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from larder.errors import InputError
from larder.storage.files import Files

FEED_RESPONSES = "feed_responses"
CSV_EXPORTS = "csv_exports"
FORECAST_RESPONSES = "forecast_responses"
ORDER_POLICIES = "order_policies"

_BATCH_BYTES_PER_CORE = 128 * 2**20
# By default, Spark ignores files last modified more than a week before the newest file.
_MAX_FILE_AGE = "365000d"

# A stream may start on an empty directory, so streamed tables need explicit schemas.
STREAM_SCHEMAS = {
    "till_sales": (
        "date string, store_id string, product_id string, sku string, name string, "
        "category string, quantity double, amount double, received_at timestamp"
    ),
    "stock_balances": (
        "date string, warehouse_id string, product_id string, sku string, quantity double, "
        "received_at timestamp"
    ),
    FEED_RESPONSES: (
        "response_id bigint, load_id bigint, feed string, received_at timestamp, "
        "http_status int, body string"
    ),
    FORECAST_RESPONSES: (
        "request_id bigint, store_id string, sku string, requested_at timestamp, "
        "http_status int, body string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from the data directory.

    Raises:
        InputError: The table does not exist.
    """
    path = f"{data_dir}/{name}.parquet"
    if not Files(spark).exists(path):
        raise InputError(f"no such table: {path}")
    return spark.read.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream.

    Without ``files_per_batch``, a backlog is processed in batches sized by the cluster's cores.
    """
    reader = spark.readStream.schema(STREAM_SCHEMAS[name]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
    # The file source requires a directory or a glob. The braces make this path a glob, so it also
    # matches a single-file table.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
