"""Jobs that update stored tables incrementally, one batch at a time, instead of reloading history.

A batch holds the rows received in one UTC calendar month. Each batch is one commit, identified by
its month and a digest of its rows. A rerun therefore skips completed batches and reprocesses any
that were interrupted or have since changed; merging previously seen rows is a no-op.

The raw table is scanned once for the digests, and once more for all pending months together.
"""

import datetime
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.calendar import is_one_of, utc_day
from larder.functions.digests import group_digest
from larder.operators import upserts
from larder.operators.demand import has_series_keys_and_date, fingerprint_sales
from larder.plans.retail import RetailTables
from larder.schemas import PRODUCTS, SALES, InputKind
from larder.settings import DEFAULTS, Settings
from larder.storage.scratch import materialized_meanwhile
from larder.storage.store import Commit, Store, Table

_MergeFn = Callable[[DataFrame, datetime.date, Commit], None]

_DELIVERY = "delivery"


def daily_demand_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each batch of sales lines into the daily demand table and return the table.

    ``first_batch`` is the batch that inserted a row; ``last_batch`` is the latest to add to it.
    """
    store = Store(spark, output_dir)

    def merge_batch(batch_df: DataFrame, month: datetime.date, commit: Commit) -> None:
        upserts.merge_sales(store, commit, batch_df, month)

    output_tables = [upserts.SEEN_LINES, upserts.DEMAND]
    _merge_pending_months(
        RetailTables(spark, data_dir), SALES, store, merge_batch, output_tables
    )
    return store.read(upserts.DEMAND).drop("revision")


def feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the stored lag and rolling features for new and late-arriving sales and return them.

    Only the days a batch changes, and rows whose lookback windows include them, are rewritten.
    """
    store = Store(spark, output_dir)
    feature_table = upserts.feature_store_table(settings.features)

    def merge_batch(batch_df: DataFrame, month: datetime.date, commit: Commit) -> None:
        upserts.merge_sales(store, commit, batch_df, month)
        upserts.refresh_features(store, commit, settings.features)

    output_tables = [
        upserts.SEEN_LINES,
        upserts.DEMAND,
        upserts.LOOK_BACKS,
        feature_table,
    ]
    _merge_pending_months(
        RetailTables(spark, data_dir, settings),
        SALES,
        store,
        merge_batch,
        output_tables,
    )
    return store.read(feature_table)


def product_master_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert product batches, which may repeat or revise records, and return the latest per SKU."""
    store = Store(spark, output_dir)

    def merge_batch(batch_df: DataFrame, _month: datetime.date, commit: Commit) -> None:
        upserts.merge_products(store, commit, batch_df)

    output_tables = [upserts.PRODUCT_RECORDS, upserts.PRODUCTS_WITHOUT_SKU]
    _merge_pending_months(
        RetailTables(spark, data_dir), PRODUCTS, store, merge_batch, output_tables
    )
    return store.read(upserts.PRODUCT_RECORDS)


def _merge_pending_months(
    tables: RetailTables,
    kind: InputKind,
    store: Store,
    merge_fn: _MergeFn,
    output_tables: Sequence[Table],
) -> None:
    """Call ``merge_fn`` with each pending month's staged rows and start date, oldest first."""
    raw_df = tables.raw(kind)
    month_col = F.trunc(utc_day(F.col("received_at")), "month")
    data_cols = [F.col(f"`{name}`") for name in raw_df.columns if name != "received_at"]
    digests_df = raw_df.groupBy(month_col).agg(
        group_digest(F.unix_micros("received_at"), *data_cols)
    )
    applied_ids = set(store.applied_batches())
    batch_ids = {
        month: f"{month:%Y-%m}-{digest}"
        for month, digest in sorted(digests_df.collect())
    }
    pending = {
        month: batch_id
        for month, batch_id in batch_ids.items()
        if batch_id not in applied_ids
    }
    if not pending:
        return
    df = tables.standardized(kind).withColumn(_DELIVERY, month_col)
    df = df.filter(is_one_of(_DELIVERY, pending))
    if kind == SALES:
        df = fingerprint_sales(df, keep=[_DELIVERY]).filter(has_series_keys_and_date())
        # The partitioned write sorts by delivery anyway. A SKU's lines mostly share a fingerprint,
        # so clustering them improves compression in that sort's spills and in later shuffles.
        df = df.sortWithinPartitions(_DELIVERY, "sku", "store_id")
    with materialized_meanwhile(df, store.spark, partition_by=_DELIVERY) as staged_df:
        for month, batch_id in pending.items():
            batch_df = staged_df.filter(F.col(_DELIVERY) == month).drop(_DELIVERY)
            store.apply_once(
                batch_id, partial(merge_fn, batch_df, month), output_tables
            )
