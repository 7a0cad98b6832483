"""Job monitoring helpers for labeling stages and for writing and logging small reports."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from larder.errors import StageFailed
from larder.storage.store import Commit

logger = logging.getLogger(__name__)

_JOB_DESCRIPTION = "spark.job.description"


@contextmanager
def stage(spark: SparkSession, name: str) -> Iterator[None]:
    """Set the Spark job description for a block and wrap any error it raises in ``StageFailed``."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty(_JOB_DESCRIPTION)
    sc.setLocalProperty(_JOB_DESCRIPTION, name)
    logger.info("stage '%s' starts", name)
    try:
        yield
    except Exception as error:
        raise StageFailed(name, error) from error
    finally:
        sc.setLocalProperty(_JOB_DESCRIPTION, previous_description)


def write_report(commit: Commit, name: str, metrics_df: DataFrame) -> DataFrame:
    """Write and log a metrics table. Its row count must not grow with the input size."""
    written_df = commit.write(name, metrics_df)
    if logger.isEnabledFor(logging.INFO):
        for row in written_df.collect():
            logger.info("%s: %s", name, row.asDict())
    return written_df


def quarantine_rows(commit: Commit, name: str, df: DataFrame) -> None:
    """Write rows to a quarantine table for review and log a warning if there are any."""
    row_count = commit.write(name, df).count()
    if row_count:
        logger.warning(
            "%d %s, see %s/%s", row_count, name.replace("_", " "), commit.path, name
        )


def quarantine_failed_responses(commit: Commit, responses_df: DataFrame) -> None:
    """Quarantine responses that have a ``failure``, dropping the ``body`` column."""
    quarantine_rows(commit, "unusable_replies", responses_df.drop("body"))
