"""Read the landing zone, stored either as a table with one body per row or as raw files.

Raw files are stored in a folder named after the table, with one numbered subfolder per load::

    csv_exports/17/sales.csv
    feed_responses/17/sales.json
    feed_responses/17/sales.retry.json
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import CSV_EXPORTS, FEED_RESPONSES, read_table
from larder.storage.files import Files

_HTTP_OK = 200


def read_landed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed CSV files with their ``file_id``, ``load_id``, ``file_name`` and ``body``."""
    folder = f"{data_dir}/{CSV_EXPORTS}"
    if Files(spark).exists(folder):
        return _read_raw_files(spark, folder)
    return read_table(spark, data_dir, CSV_EXPORTS)


def read_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed feed responses. A raw file counts as HTTP 200 for the feed in its name."""
    folder = f"{data_dir}/{FEED_RESPONSES}"
    if not Files(spark).exists(folder):
        return read_table(spark, data_dir, FEED_RESPONSES)
    return _read_raw_files(spark, folder).select(
        F.col("file_id").alias("response_id"),
        "load_id",
        F.substring_index("file_name", ".", 1).alias("feed"),
        "received_at",
        F.lit(_HTTP_OK).alias("http_status"),
        "body",
    )


def _read_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    path_parts = F.split("path", "/")
    load_id = F.element_at(path_parts, -2).try_cast("long")
    file_name = F.element_at(path_parts, -1)
    return files.filter(load_id.isNotNull()).select(
        F.xxhash64(load_id, file_name).alias("file_id"),
        load_id.alias("load_id"),
        file_name.alias("file_name"),
        F.col("modificationTime").alias("received_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )
