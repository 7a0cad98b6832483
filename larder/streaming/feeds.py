"""Ingest feed responses as they arrive, and publish a load once all four of its feeds succeed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.keyed import lookup
from larder.schemas import COLUMN_TYPES, KINDS, build_ddl
from larder.sources import loads
from larder.sources.envelopes import parse_responses
from larder.sources.feeds import (
    DEFAULT_PERIOD,
    Period,
    deduplicate_records,
    extract_period_records,
    compute_load_status,
)
from larder.sources.tables import FEED_RESPONSES, STREAM_SCHEMAS
from larder.storage.scratch import materialized_meanwhile
from larder.storage.store import Commit, Store, Table
from larder.streaming.runner import Pace, StreamJob

OUTCOMES = Table(
    "reply_outcomes",
    "response_id bigint, load_id bigint, feed string, failure string",
    sort_by=["load_id"],
)
QUARANTINE = Table("quarantine", f"{STREAM_SCHEMAS[FEED_RESPONSES]}, failure string")
STAGED_ROWS = Table(
    "staged_rows",
    f"load_id bigint, kind string, {build_ddl(COLUMN_TYPES)}, other_fields string",
    sort_by=["kind", "load_id"],
)


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish complete loads to the four clean tables and return the status of every load.

    Each response is parsed on arrival, then either staged or written to ``quarantine``. Every load
    affected by a batch is republished from all its staged rows, so a late retry can complete it
    and a refetch adds only new rows.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    store = job.store

    def ingest_batch(responses: DataFrame, commit: Commit) -> None:
        with materialized_meanwhile(
            parse_responses(responses), spark, "kind"
        ) as parsed:
            updates = [
                (OUTCOMES, parsed),
                (STAGED_ROWS, extract_period_records(parsed, period)),
            ]
            outcomes, _ = commit.merge_all(updates)
        failures = outcomes.select("response_id", "failure").dropna()
        commit.merge(QUARANTINE, responses.join(failures, "response_id"))

        _publish_affected_loads(store, commit, outcomes.select("load_id").distinct())

    tables = [
        OUTCOMES,
        STAGED_ROWS,
        QUARANTINE,
        loads.LOADS,
        *loads.CLEAN_TABLES.values(),
    ]
    job.run(job.read(FEED_RESPONSES), ingest_batch, tables)
    return _summarize_loads(store)


def _publish_affected_loads(store: Store, commit: Commit, load_ids: DataFrame) -> None:
    """Recompute the status of the given loads and publish the complete ones.

    Filtering on their ID range lets the scan skip data from older batches.
    """
    in_id_range = F.col("load_id").between(
        *load_ids.agg(F.min("load_id"), F.max("load_id")).first()
    )
    outcomes = store.read(OUTCOMES, including=commit, matching=load_ids).filter(
        in_id_range
    )
    sources = commit.write(
        "touched_loads", loads.get_feed_loads(compute_load_status(outcomes))
    )
    staged = store.read(STAGED_ROWS, including=commit).filter(in_id_range)
    deduplicated = deduplicate_records(
        loads.filter_by_source(loads.FEED_SOURCE, staged, sources)
    )
    loads.publish_clean_tables(commit, sources, loads.normalize_feed_rows(deduplicated))


def _summarize_loads(store: Store) -> DataFrame:
    count_exprs = {
        f"{kind.name}_rows": F.count_if(F.col("kind") == kind.name) for kind in KINDS
    }
    published_counts = (
        loads.read_published_rows(store)
        .groupBy("load_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    status = compute_load_status(store.read(OUTCOMES)).drop("feed_failure")
    return lookup(status, published_counts, ["load_id"], dict.fromkeys(count_exprs, 0))
