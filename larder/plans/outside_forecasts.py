"""Build requests for an external forecasting service and evaluate the forecasts it returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import accuracy
from larder.operators.demand import build_date_filter
from larder.operators.keyed import lookup
from larder.operators.products import with_category
from larder.plans.progress import quarantine_failed_responses
from larder.plans.retail import RetailTables
from larder.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from larder.sources import forecast_service
from larder.sources.tables import FORECAST_RESPONSES, read_table
from larder.storage.scratch import materialize
from larder.storage.store import Store


def series_payload_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one request per series, with its monthly history, to ``requests`` as JSON Lines."""
    demand_df = RetailTables(spark, data_dir).daily_demand
    with Store(spark, output_dir).commit() as commit:
        payloads_df = commit.write(
            "documents", forecast_service.build_request_payloads(demand_df)
        )
        payloads_df.select("payload").write.text(f"{commit.path}/requests")
    return payloads_df


def external_forecast_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all external forecast points and write ``unusable_replies`` with failure reasons."""
    responses_df = _read_forecast_responses(spark, data_dir)
    with Store(spark, output_dir).commit() as commit:
        quarantine_failed_responses(
            commit, forecast_service.find_responses_without_forecast(responses_df)
        )
    return forecast_service.extract_forecast_points(responses_df)


def latest_external_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each store, SKU and date, return the latest forecast made before that date."""
    # Only one point per day is kept, so skip the shuffle needed to deduplicate response bodies.
    points_df = forecast_service.extract_forecast_points(
        read_table(spark, data_dir, FORECAST_RESPONSES)
    )
    return forecast_service.get_latest_forecasts(points_df)


def forecast_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily demand with the latest external forecasts, filling missing forecasts with 0."""
    demand_df = RetailTables(spark, data_dir).daily_demand
    return accuracy.attach_forecast(
        demand_df, latest_external_forecast(spark, data_dir)
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WAPE and bias per series over days with both demand and an external forecast."""
    tables = RetailTables(spark, data_dir)
    return accuracy.compute_accuracy(
        _join_latest_forecasts(tables, tables.daily_demand), SERIES_KEYS
    )


def forecast_accuracy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute external forecast WAPE and bias overall and by store, category and method."""
    tables = RetailTables(spark, data_dir)
    return accuracy.accuracy_by_level(
        with_category(
            _join_latest_forecasts(tables, tables.daily_demand), tables.products
        ),
        all=F.lit("all"),
        store=F.col("store_id"),
        category=F.col("category"),
        method=F.col("method"),
    )


def forecast_horizon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error and interval coverage by forecast horizon, including superseded forecasts."""
    points_df = forecast_service.extract_forecast_points(
        _read_forecast_responses(spark, data_dir)
    )
    forecasts_df = materialize(forecast_service.filter_advance_forecasts(points_df))
    demand_df = RetailTables(spark, data_dir).daily_demand.filter(
        build_date_filter(forecasts_df)
    )
    return accuracy.horizon_accuracy(
        lookup(forecasts_df, demand_df, SERIES_DAY_KEYS).dropna(subset="demand")
    )


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's external forecast errors in equal-width bins, excluding outlier days."""
    tables = RetailTables(spark, data_dir)
    joined_df = _join_latest_forecasts(tables, tables.tidy_demand).select(
        "store_id", "demand", "forecast"
    )
    return accuracy.error_histogram(materialize(joined_df), by=["store_id"])


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand and external forecast totals per store, summed over the same SKUs."""
    tables = RetailTables(spark, data_dir)
    return accuracy.daily_comparison(
        _join_latest_forecasts(tables, tables.daily_demand), by=["store_id"]
    )


def _read_forecast_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecast service responses, deduplicated by ``request_id``."""
    return read_table(spark, data_dir, FORECAST_RESPONSES).dropDuplicates(
        ["request_id"]
    )


def _join_latest_forecasts(tables: RetailTables, demand: DataFrame) -> DataFrame:
    """Inner join daily demand with the latest external forecasts.

    Forecasts cover a small part of the history, so sales are filtered by date before the shuffle.
    """
    forecasts_df = materialize(latest_external_forecast(tables.spark, tables.data_dir))
    return demand.filter(build_date_filter(forecasts_df)).join(
        forecasts_df, SERIES_DAY_KEYS
    )
