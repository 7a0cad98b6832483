"""Validation of landed HTTP responses with a JSON ``body`` and an ``http_status``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.json_values import is_json
from larder.functions.parsing import with_pushdown_barrier

TIMEOUT = "timeout"
HTTP_ERROR_PREFIX = "HTTP "
INVALID_JSON = "invalid JSON"

_FIRST_ERROR_STATUS = 400
_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def transport_failure() -> Column:
    """Return the failure reason for a timeout, HTTP error or empty body, otherwise null."""
    status, body = F.col("http_status"), F.col("body")
    return (
        F.when(status.isNull(), TIMEOUT)
        .when(status >= _FIRST_ERROR_STATUS, F.concat(F.lit(HTTP_ERROR_PREFIX), status))
        .when(body.isNull() | (body == ""), "empty body")
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, unless the session already sets this option.

    Duplicate keys are valid JSON, but Spark only accepts them through a session-level setting.
    """
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_SETTING, None) is None:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add a ``failure`` column with the reason a response is invalid, or null if it is valid."""
    failure_reason = transport_failure().when(~is_json(F.col("body")), INVALID_JSON)
    return responses.withColumn("failure", with_pushdown_barrier(failure_reason))


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the successful responses whose bodies are valid JSON."""
    allow_duplicate_json_keys(responses.sparkSession)
    return (
        validate_responses(responses).filter(F.col("failure").isNull()).drop("failure")
    )


def unusable_replies(responses: DataFrame) -> DataFrame:
    """Return the invalid responses, each with its ``failure`` reason."""
    return validate_responses(responses).filter(F.col("failure").isNotNull())
