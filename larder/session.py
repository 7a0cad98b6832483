"""SparkSession setup for larder jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set before the session starts.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on SKU or load rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Aggregations here have far more keys than the small first-level hash map holds.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the launcher's setting is used.

    SQL settings from ``config``, the launcher or the active session override the library defaults.
    """
    builder = SparkSession.builder.appName("larder").config(
        map={**_STARTUP_CONF, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _DEFAULT_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
