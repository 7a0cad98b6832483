"""Deduplicate streamed rows, regardless of how late or how often duplicates arrive.

Previously seen rows are persisted in tables rather than streaming state. Each micro-batch is
deduplicated against the stored rows for its dates, and totals are recomputed for days with new rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.metrics import total
from larder.operators.cleaning import standardize
from larder.operators.demand import has_series_keys_and_date, fingerprint_sales
from larder.operators.upserts import SLIM_LINE_SCHEMA, add_unseen
from larder.schemas import INVENTORY, SALES, SERIES_DAY_KEYS, SKU_DAY_KEYS, build_ddl
from larder.storage.store import Commit, Store, Table
from larder.streaming.runner import StreamJob

# ``revision`` is the number of the commit that inserted the row.
SALE_LINES = Table("sale_lines", f"{SLIM_LINE_SCHEMA}, revision int", dated_by="date")
STOCK_COUNTS = Table(
    "stock_counts", f"{build_ddl(INVENTORY.columns)}, revision int", dated_by="date"
)


def stream_valid_sale_lines(job: StreamJob) -> DataFrame:
    """Stream the sale lines that have a store, a SKU and a date, including duplicates."""
    return fingerprint_sales(
        standardize(job.read(SALES.raw_table)).filter(has_series_keys_and_date())
    )


def stream_valid_stock_counts(job: StreamJob) -> DataFrame:
    """Stream the warehouse stock counts that have a SKU, including duplicates."""
    stock_counts = standardize(job.read(INVENTORY.raw_table))
    return stock_counts.filter(F.col("sku").isNotNull()).drop("received_at")


def update_daily_demand(
    store: Store, commit: Commit, sale_lines: DataFrame
) -> DataFrame:
    """Insert a batch's new sale lines and return the ``demand`` of each affected day.

    The result also includes the day's ``lines`` count, ``added_units`` and an ``is_new`` flag.
    """
    return _update_totals(
        store, commit, SALE_LINES, sale_lines, SERIES_DAY_KEYS, "demand"
    )


def update_stock_totals(
    store: Store, commit: Commit, stock_counts: DataFrame
) -> DataFrame:
    """Insert a batch's new stock counts and return the ``stock`` of each affected SKU and date."""
    totals = _update_totals(
        store, commit, STOCK_COUNTS, stock_counts, SKU_DAY_KEYS, "stock"
    )
    return totals.select(*SKU_DAY_KEYS, "stock")


def _update_totals(
    store: Store,
    commit: Commit,
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    total_col: str,
) -> DataFrame:
    is_inserted = F.col("revision") == commit.number
    current_rows = add_unseen(store, commit, table, batch, revision=commit.number)
    totals = current_rows.groupBy(*keys).agg(
        total("quantity").alias(total_col),
        F.count("*").alias("lines"),
        total(F.when(is_inserted, F.col("quantity"))).alias("added_units"),
        F.bool_and(is_inserted).alias("is_new"),
        F.bool_or(is_inserted).alias("is_revised"),
    )
    return totals.filter("is_revised").drop("is_revised")
