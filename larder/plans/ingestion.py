"""Jobs that turn each site's load of feed responses or CSV files into clean tables and orders.

Rerunning into the same directory overwrites the rows of the given loads and preserves the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.demand import compute_mean_forecast
from larder.operators.keyed import lookup
from larder.operators.ordering import order_inputs, recommend_orders
from larder.operators.stock import stock_on_hand
from larder.plans.progress import write_report, quarantine_rows
from larder.schemas import COLUMN_TYPES, INVENTORY, LOSSES, PRODUCTS, SERIES_DAY_KEYS
from larder.settings import DEFAULTS, Settings
from larder.sources import csv_exports, feed_audit, feeds, loads
from larder.sources.envelopes import materialize_parsed_responses
from larder.sources.feeds import DEFAULT_PERIOD, Period
from larder.sources.landing import read_landed_exports, read_landed_responses
from larder.storage.scratch import materialize
from larder.storage.store import Store

LOAD_ORDERS = loads.define_load_table(
    "orders",
    "store_id string, sku string, source string, forecast_demand double, current_stock double, "
    "expiration_days double, order_qty bigint",
)


def csv_ingest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each directory's four CSV files into four clean tables and return their rows.

    Also writes ``rejected_records`` (those with more fields than the header) and ``record_counts``.
    """
    exports_df = read_landed_exports(spark, data_dir)
    records_df = materialize(
        csv_exports.parse_csv_records(exports_df), partition_by="kind"
    )
    store = Store(spark, output_dir)
    with store.commit() as commit:
        loads.publish_clean_tables(
            commit,
            loads.get_csv_loads(exports_df),
            loads.normalize_csv_records(records_df),
        )
        quarantine_rows(
            commit, "rejected_records", csv_exports.rejected_records(records_df)
        )
        write_report(commit, "record_counts", csv_exports.record_counts(records_df))
    return loads.read_published_rows(store).select("load_id", "kind", *COLUMN_TYPES)


def feed_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Ingest loads whose four feeds all succeeded into four clean tables and return their rows.

    Other loads produce no rows and are listed in ``incomplete_loads`` with their failed feeds.
    """
    responses_df = materialize_parsed_responses(read_landed_responses(spark, data_dir))
    sources_df = materialize(
        loads.get_feed_loads(feeds.compute_load_status(responses_df))
    )
    records_df = feeds.build_feed_rows(
        loads.filter_by_source(loads.FEED_SOURCE, responses_df, sources_df), period
    )
    store = Store(spark, output_dir)
    with store.commit() as commit:
        loads.publish_clean_tables(
            commit, sources_df, loads.normalize_feed_rows(records_df)
        )
        quarantine_rows(
            commit, "incomplete_loads", loads.find_loads_without_source(sources_df)
        )
    return loads.read_published_rows(store).select("load_id", "kind", *COLUMN_TYPES)


def feed_audit_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Audit how ``feed_ingest_job`` handles each feed response and its entries.

    Writes and returns ``audit``, which counts each response's entries by outcome. Unpublished
    entries are listed in ``dropped_entries`` with their position, reason and text.
    """
    responses_df = materialize_parsed_responses(read_landed_responses(spark, data_dir))
    outcomes_df = materialize(feed_audit.classify_entries(responses_df, period))
    with Store(spark, output_dir).commit() as commit:
        quarantine_rows(
            commit,
            "dropped_entries",
            feed_audit.dropped_entries(responses_df, outcomes_df),
        )
        return commit.write(
            "audit", feed_audit.summarize_responses(responses_df, outcomes_df)
        )


def feed_extra_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Ingest the feeds and return the extra fields retained in the clean tables, such as weights.

    Returns one row per distinct value, with the value in the column matching its JSON type.
    """
    store = Store(spark, output_dir)
    feed_ingest_job(spark, data_dir, store.root, period)
    return feeds.explode_other_fields(loads.read_published_rows(store))


def source_fallback_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Ingest each load from its feeds, falling back entirely to its CSV files if any feed failed.

    The ``loads`` table records each load's source and any fallback reason, and ``unserved_loads``
    lists loads with no usable source. Returns the rows of the four clean tables.
    """
    sources_df, records_df = loads.read_deliveries(spark, data_dir, period)
    store = Store(spark, output_dir)
    with store.commit() as commit:
        loads.publish_clean_tables(commit, sources_df, records_df)
        quarantine_rows(
            commit, "unserved_loads", loads.find_loads_without_source(sources_df)
        )
    return loads.read_published_rows(store).select(
        "load_id", "source", "kind", *COLUMN_TYPES
    )


def load_daily_demand(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate daily demand per load, using sales amounts if its sales file has no quantities."""
    _, records_df = loads.read_deliveries(spark, data_dir, period)
    return loads.aggregate_demand_by_load(records_df).select(
        "load_id", *SERIES_DAY_KEYS, "measure", "demand"
    )


def load_order_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return each load's orders, using only its own mean demand, stock and shelf life."""
    sources_df, records_df = loads.read_deliveries(spark, data_dir, period)
    pruned_df = records_df.filter(F.col("kind") != LOSSES.name).drop(
        "extra", "other_fields", "name"
    )
    records_df = materialize(pruned_df, partition_by="kind")
    load_keys = ["load_id"]
    inputs_df = order_inputs(
        compute_mean_forecast(loads.aggregate_demand_by_load(records_df), load_keys),
        stock_on_hand(loads.filter_by_kind(records_df, INVENTORY), load_keys),
        loads.filter_by_kind(records_df, PRODUCTS),
        load_keys,
    )
    orders_df = lookup(
        recommend_orders(inputs_df, settings.policy), sources_df, load_keys
    )
    store = Store(spark, output_dir)
    with store.commit() as commit:
        loads.replace_loads(commit, sources_df, [(LOAD_ORDERS, orders_df)])
    return loads.read_current_rows(store, LOAD_ORDERS)
