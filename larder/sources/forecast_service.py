"""Build requests and parse landed responses for an external forecast service. Nothing is sent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.calendar import utc_day
from larder.functions.json_values import json_string, read_json
from larder.functions.parsing import with_pushdown_barrier, parse_date, parse_number
from larder.operators.keyed import top_rows
from larder.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from larder.sources.replies import unusable_replies, filter_valid_responses

# Sort key for forecasts of the same day; greater values are more recent.
RECENCY_COLUMNS = ("requested_at", "request_id", "position")

_DOCUMENT_SCHEMA = "method variant, forecast array<variant>"
_POINT_SCHEMA = "struct<date: string, value: string, lower: string, upper: string>"


def build_request_payloads(
    demand: DataFrame,
    periods: int = 6,
    frequency: str = "M",
    data_type: str = "sales",
    model: str = "standard",
) -> DataFrame:
    """Build one JSON request ``payload`` per series, with its demand summed per period.

    Args:
        demand: Daily demand.
        periods: The number of periods to forecast.
        frequency: The period: ``D``, ``W``, ``M``, ``Q`` or ``Y``.
        data_type: The service's label for the type of data.
        model: The forecasting model to request.
    """
    totals = demand.groupBy(*SERIES_KEYS, _period_start(frequency).alias("date")).agg(
        F.sum("demand").alias("value")
    )
    series = totals.groupBy(*SERIES_KEYS).agg(
        F.concat_ws(":", *SERIES_KEYS).alias("identifier"),
        F.count("*").cast("int").alias("points"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("value").alias("total_value"),
        F.sort_array(F.collect_list(F.struct("date", "value"))).alias("data"),
    )
    options = {
        "periods": periods,
        "frequency": frequency,
        "data_type": data_type,
        "model": model,
    }
    document = F.struct(
        "identifier",
        "data",
        *(F.lit(value).alias(name) for name, value in options.items()),
    )
    return series.withColumn("payload", F.to_json(document)).drop("data")


def _period_start(frequency: str) -> Column:
    units = {"W": "week", "M": "month", "Q": "quarter", "Y": "year"}
    if frequency == "D":
        return F.col("date")
    if frequency not in units:
        raise ValueError(f"{frequency!r} is not one of D, {', '.join(units)}")
    return F.trunc("date", units[frequency])


def _parse_documents(responses: DataFrame) -> DataFrame:
    document = with_pushdown_barrier(read_json(F.col("body"), _DOCUMENT_SCHEMA))
    return filter_valid_responses(responses).withColumn("document", document)


def find_responses_without_forecast(responses: DataFrame) -> DataFrame:
    """Return the responses that are invalid or lack a ``forecast`` array, with their ``failure``."""
    missing_forecast = (
        _parse_documents(responses)
        .filter(F.col("document.forecast").isNull())
        .drop("document")
    )
    failures = missing_forecast.withColumn("failure", F.lit("no forecast"))
    return unusable_replies(responses).unionByName(failures)


def extract_forecast_points(responses: DataFrame) -> DataFrame:
    """Return one row per ``forecast`` object in the valid responses. Unparsable fields are null."""
    rows = (
        _parse_documents(responses)
        .withColumn(
            "method",
            F.coalesce(json_string(F.col("document.method")), F.lit("unknown")),
        )
        .withColumn("entries", F.col("document.forecast"))
        .select("*", F.posexplode("entries").alias("position", "entry"))
        .withColumn(
            "point", with_pushdown_barrier(F.col("entry").try_cast(_POINT_SCHEMA))
        )
    )
    point = F.col("point")
    parsed = F.struct(
        parse_date(point["date"]).alias("date"),
        *(
            parse_number(point[name]).alias(name)
            for name in ("value", "lower", "upper")
        ),
    )
    return (
        rows.filter(point.isNotNull())
        .withColumn("point", with_pushdown_barrier(parsed))
        .select(
            "request_id", "position", *SERIES_KEYS, "requested_at", "method", "point.*"
        )
    )


def filter_advance_forecasts(points: DataFrame) -> DataFrame:
    """Keep non-null forecasts requested before their target date, adding ``horizon`` in days."""
    horizon = F.datediff("date", utc_day(F.col("requested_at")))
    forecasts = points.withColumn("horizon", horizon).withColumnRenamed(
        "value", "forecast"
    )
    return forecasts.filter((F.col("horizon") > 0) & F.col("forecast").isNotNull())


def get_latest_forecasts(points: DataFrame) -> DataFrame:
    """Return the latest row of :func:`filter_advance_forecasts` for each store, SKU and day."""
    latest = top_rows(
        filter_advance_forecasts(points),
        SERIES_DAY_KEYS,
        [F.desc(name) for name in RECENCY_COLUMNS],
    )
    return latest.select(
        *SERIES_DAY_KEYS, "request_id", "method", "forecast", "lower", "upper"
    )
