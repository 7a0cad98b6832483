"""Parse feed responses and CSV files from the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from larder.plans.progress import quarantine_failed_responses
from larder.schemas import INVENTORY, LOSSES, SALES
from larder.sources import csv_exports, feeds
from larder.sources.envelopes import (
    filter_failed_responses,
    parse_responses,
    materialize_parsed_responses,
)
from larder.sources.feeds import DEFAULT_PERIOD, Period
from larder.sources.landing import read_landed_exports, read_landed_responses
from larder.storage.store import Store


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the headers of each landed CSV file to standard column names and flag collisions."""
    return csv_exports.extract_header_fields(read_landed_exports(spark, data_dir))


def demand_series_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user-uploaded demand histories into time series, regardless of column names."""
    return csv_exports.parse_demand_series(read_landed_exports(spark, data_dir))


def json_envelope_unwrap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode feed responses into one row per record.

    Failed responses are written to ``unusable_replies`` with the failure reason.
    """
    responses = materialize_parsed_responses(
        read_landed_responses(spark, data_dir), products_first=False
    )
    with Store(spark, output_dir).commit() as commit:
        quarantine_failed_responses(commit, filter_failed_responses(responses))
    return feeds.unwrap_envelopes(responses)


def sales_feed_scan(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each load's cleaned sales records within the period."""
    return feeds.scan_feed(
        parse_responses(read_landed_responses(spark, data_dir)), SALES, period
    )


def inventory_feed_scan(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each load's inventory snapshot for the last day of the period."""
    return feeds.scan_feed(
        parse_responses(read_landed_responses(spark, data_dir)), INVENTORY, period
    )


def loss_feed_scan(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each load's write-offs for the last day of the period."""
    return feeds.scan_feed(
        parse_responses(read_landed_responses(spark, data_dir)), LOSSES, period
    )


def product_attribute_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested products feed into one typed row per product entry."""
    return feeds.extract_product_attributes(
        parse_responses(read_landed_responses(spark, data_dir))
    )
