"""Audit the disposition of every parsed feed entry, so that none is dropped silently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.keyed import lookup, union_all
from larder.schemas import COLUMN_TYPES
from larder.sources.feeds import (
    Period,
    extract_all_records,
    explode_entries,
    compute_load_status,
)
from larder.sources.replies import HTTP_ERROR_PREFIX, TIMEOUT
from larder.storage.scratch import materialize

# Ordered by the pipeline stage an entry reaches.
ENTRY_DISPOSITIONS = ("skipped", "off_date", "withheld", "duplicates", "published")
_SKIPPED, _OFF_DATE, _WITHHELD, _DUPLICATE, _PUBLISHED = range(len(ENTRY_DISPOSITIONS))

_ENTRY_KEY = ["response_id", "position"]


def classify_entries(responses: DataFrame, period: Period) -> DataFrame:
    """Label each entry of the stored responses with its first matching disposition in ``fate``.

    An entry is ``skipped`` if it is not a record of one of the four feeds, ``off_date`` if the
    period excludes it, ``withheld`` if its load is incomplete, and one of the ``duplicates`` if an
    earlier entry of its load produces the same row. The rest are ``published``.

    Each stage emits the entries that reach it, and the furthest stage per entry is kept. This lets
    heavily duplicated rows be reduced to their first entry map-side, before any shuffle.
    """
    dedup_keys = ["load_id", "kind", *COLUMN_TYPES]
    load_status = compute_load_status(responses).select("load_id", "complete")
    stage = (
        F.when(~period.takes(F.col("kind"), F.col("date")), _OFF_DATE)
        .when(~F.col("complete"), _WITHHELD)
        .otherwise(_DUPLICATE)
    )
    records = lookup(extract_all_records(responses), load_status, ["load_id"])
    records = materialize(
        records.select(*_ENTRY_KEY, *dedup_keys, stage.alias("reached"))
    )
    first_entries = records.filter(F.col("reached") == _DUPLICATE).groupBy(dedup_keys)
    first_entries = first_entries.agg(
        F.min(F.struct(*_ENTRY_KEY)).alias("first")
    ).select("first.*")
    entries = responses.select(
        "response_id", F.posexplode("entries").alias("position", "entry")
    )
    stage_dfs = [
        entries.select(*_ENTRY_KEY, F.lit(_SKIPPED).alias("reached")),
        records.select(*_ENTRY_KEY, "reached"),
        first_entries.withColumn("reached", F.lit(_PUBLISHED)),
    ]
    disposition = F.get(F.lit(list(ENTRY_DISPOSITIONS)), F.max("reached"))
    return union_all(stage_dfs).groupBy(_ENTRY_KEY).agg(disposition.alias("fate"))


def summarize_responses(responses: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Return each response's ``outcome``, number of ``entries`` and counts per disposition."""
    failure = F.col("failure")
    outcome = (
        F.when(failure.isNull(), "usable")
        .when(failure == TIMEOUT, "no_reply")
        .when(failure.startswith(HTTP_ERROR_PREFIX), "http_error")
        .otherwise("unreadable")
    )
    count_exprs = {"entries": F.count("*")} | {
        name: F.count_if(F.col("fate") == name) for name in ENTRY_DISPOSITIONS
    }
    entry_counts = dispositions.groupBy("response_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    outcomes = responses.select(
        "response_id", "load_id", "feed", outcome.alias("outcome")
    )
    return lookup(
        outcomes, entry_counts, ["response_id"], dict.fromkeys(count_exprs, 0)
    )


def dropped_entries(responses: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Return the unpublished entries as JSON text, with their lineage and the ``reason``."""
    dropped = dispositions.filter(
        F.col("fate") != ENTRY_DISPOSITIONS[_PUBLISHED]
    ).withColumnRenamed("fate", "reason")
    entries = explode_entries(responses).join(dropped, _ENTRY_KEY)
    return entries.select(
        *_ENTRY_KEY, "load_id", "feed", "reason", F.to_json("entry").alias("entry")
    )
