"""Loads: one site's delivery of the four input datasets, via data feed or a directory of CSVs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.operators.demand import daily_demand
from larder.operators.keyed import lookup, union_all
from larder.schemas import ALL_STORES, COLUMN_TYPES, KINDS, SALES, InputKind, build_ddl
from larder.sources.csv_exports import (
    filter_accepted_records,
    parse_csv_records,
    filter_input_files,
)
from larder.sources.envelopes import materialize_parsed_responses
from larder.sources.feeds import Period, build_feed_rows, compute_load_status
from larder.sources.landing import read_landed_exports, read_landed_responses
from larder.storage.scratch import materialize
from larder.storage.store import Commit, Store, Table

FEED_SOURCE = "feed"
CSV = "csv"

# ``source`` is null if the load has no usable source. ``revision`` is the number of the commit
# that holds the load's current rows.
LOADS = Table(
    "loads",
    "load_id bigint, revision int, source string, feed_failure string",
    key=["load_id"],
)


def define_load_table(name: str, schema: str) -> Table:
    """Define a table whose rows are replaced per load; see :func:`replace_loads`."""
    schema = f"load_id bigint, revision int, {schema}"
    return Table(name, schema, sort_by=["load_id"], live_rows=_filter_latest_revisions)


def _filter_latest_revisions(store: Store, rows: DataFrame) -> DataFrame:
    latest_revisions = store.read(LOADS).select(
        "load_id", F.col("revision").alias("latest")
    )
    return lookup(rows, latest_revisions, ["load_id"]).filter(
        F.col("revision") == F.col("latest")
    )


# ``extra`` holds a row's unrecognized columns or fields as strings. A deduplicated feed row may
# represent records that differ in those fields, so ``other_fields`` keeps every variant as JSON,
# preserving the original types.
_CLEAN_SCHEMA = (
    f"source string, {build_ddl(COLUMN_TYPES)}, extra map<string, string>, other_fields array<string>, "
    "has_store boolean, measure string"
)
CLEAN_TABLES = {kind: define_load_table(kind.name, _CLEAN_SCHEMA) for kind in KINDS}


def get_feed_loads(load_status: DataFrame) -> DataFrame:
    """Return the loads from :func:`compute_load_status`, with source ``feed`` if complete."""
    return load_status.select(
        "load_id",
        F.when(F.col("complete"), FEED_SOURCE).alias("source"),
        "feed_failure",
    )


def get_csv_loads(exports: DataFrame) -> DataFrame:
    """Return the loads with an export directory, with source ``csv`` if it has an input file."""
    csv_sources = (
        filter_input_files(exports)
        .select("load_id", F.lit(CSV).alias("source"))
        .distinct()
    )
    return lookup(
        exports.select("load_id").distinct(), csv_sources, ["load_id"]
    ).withColumn("feed_failure", F.lit(None).cast("string"))


def choose_sources(responses: DataFrame, exports: DataFrame) -> DataFrame:
    """Choose each load's ``source``: the feed if complete, falling back to CSV files if any."""
    feed_loads = get_feed_loads(compute_load_status(responses)).alias("feed")
    loads = feed_loads.join(get_csv_loads(exports).alias("csv"), "load_id", "full")
    failure_reason = F.coalesce("feed.feed_failure", F.lit("no replies"))
    return loads.select(
        "load_id",
        F.coalesce("feed.source", "csv.source").alias("source"),
        F.when(F.col("feed.source").isNull(), failure_reason).alias("feed_failure"),
    )


def filter_by_source(source: str, df: DataFrame, loads: DataFrame) -> DataFrame:
    """Filter responses, files or rows to the loads whose chosen source is ``source``."""
    return df.join(loads.filter(F.col("source") == source), "load_id", "left_semi")


def normalize_feed_rows(rows: DataFrame) -> DataFrame:
    """Tag feed rows with their source and align them with the CSV schema. Feeds have no store."""
    return rows.withColumns(
        {
            "source": F.lit(FEED_SOURCE),
            "extra": F.from_json(F.get("other_fields", 0), "map<string, string>"),
            "has_store": F.lit(False),
            "measure": F.lit("quantity"),
        }
    )


def normalize_csv_records(records: DataFrame) -> DataFrame:
    """Tag accepted CSV records with their source and drop the CSV-only columns."""
    source_columns = {
        "source": F.lit(CSV),
        "other_fields": F.lit(None).cast("array<string>"),
    }
    return (
        filter_accepted_records(records)
        .drop("file_id", "copies")
        .withColumns(source_columns)
    )


def read_deliveries(
    spark: SparkSession, data_dir: str, period: Period
) -> tuple[DataFrame, DataFrame]:
    """Return each load's chosen source (materialized) and its clean rows from that source.

    Response bodies are parsed only once.
    """
    exports = read_landed_exports(spark, data_dir)
    responses = materialize_parsed_responses(read_landed_responses(spark, data_dir))
    loads = materialize(choose_sources(responses, exports))
    feed_rows = normalize_feed_rows(
        build_feed_rows(filter_by_source(FEED_SOURCE, responses, loads), period)
    )
    return loads, feed_rows.unionByName(
        normalize_csv_records(parse_csv_records(filter_by_source(CSV, exports, loads)))
    )


def find_loads_without_source(loads: DataFrame) -> DataFrame:
    """Return the loads that have no source, with their feed failure reason."""
    return loads.filter(F.col("source").isNull()).drop("source")


def filter_by_kind(rows: DataFrame, kind: InputKind) -> DataFrame:
    """Return the rows of the given input kind."""
    return rows.filter(F.col("kind") == kind.name)


def _apply_sales_fallbacks(sales: DataFrame) -> DataFrame:
    """Fall back to ``ALL`` for a missing store column and amounts for a missing quantity column."""
    uses_amount = F.col("measure") == "amount"
    fallbacks = {
        "store_id": F.when(F.col("has_store"), F.col("store_id")).otherwise(ALL_STORES),
        "quantity": F.when(uses_amount, F.col("amount")).otherwise(F.col("quantity")),
    }
    return sales.filter(F.col("measure").isNotNull()).withColumns(fallbacks)


def aggregate_demand_by_load(rows: DataFrame) -> DataFrame:
    """Aggregate daily demand per load, using the store column and ``measure`` its source has."""
    return daily_demand(
        _apply_sales_fallbacks(filter_by_kind(rows, SALES)), by=["load_id", "measure"]
    )


def replace_loads(
    commit: Commit, loads: DataFrame, updates: Sequence[tuple[Table, DataFrame]]
) -> list[DataFrame]:
    """Replace all rows of ``loads`` with ``updates`` and return the written rows.

    Other loads are unaffected.
    """
    return write_load_tables(commit, [(LOADS, loads), *updates])[1:]


def write_load_tables(
    commit: Commit, updates: Sequence[tuple[Table, DataFrame]]
) -> list[DataFrame]:
    """Write additional tables for the loads this commit replaces and return the written rows."""
    revision = F.lit(commit.number)
    versioned_updates = (
        (table, rows.withColumn("revision", revision)) for table, rows in updates
    )
    return [rows.drop("revision") for rows in commit.merge_all(versioned_updates)]


def publish_clean_tables(
    commit: Commit, loads: DataFrame, rows: DataFrame
) -> DataFrame:
    """Replace the loads' rows in the four clean tables and return the written rows."""
    updates = [
        (table, filter_by_kind(rows, kind)) for kind, table in CLEAN_TABLES.items()
    ]
    return _union_clean_tables(replace_loads(commit, loads, updates))


def read_current_rows(store: Store, table: Table) -> DataFrame:
    """Read each load's latest revision from a table defined by :func:`define_load_table`."""
    return store.read(table).drop("revision")


def read_published_rows(store: Store) -> DataFrame:
    """Return the union of the four clean tables' current rows, tagged with ``kind``."""
    return _union_clean_tables(
        [read_current_rows(store, table) for table in CLEAN_TABLES.values()]
    )


def _union_clean_tables(tables: Sequence[DataFrame]) -> DataFrame:
    by_kind = zip(CLEAN_TABLES, tables, strict=True)
    return union_all(
        rows.withColumn("kind", F.lit(kind.name)) for kind, rows in by_kind
    )


def read_load(store: Store, kind: InputKind, load_id: int) -> DataFrame:
    """Read one input dataset of an ingested load, for that site's forecasting or ordering job.

    Raises:
        InputError: The load was never ingested or has no source.
    """
    load_filter = F.col("load_id") == load_id
    load = store.read(LOADS).filter(load_filter).first()
    if load is None or load.source is None:
        raise InputError(f"{store.root} has no rows of load {load_id}")
    rows = store.read(CLEAN_TABLES[kind]).filter(
        load_filter & (F.col("revision") == load.revision)
    )
    if kind == SALES:
        rows = _apply_sales_fallbacks(rows)
    return rows.select(*COLUMN_TYPES, F.to_json("extra").alias("extra"))
