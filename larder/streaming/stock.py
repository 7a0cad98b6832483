"""Streaming jobs that maintain tables derived from stock counts, alone or combined with sales.

Spark cannot join two streams whose rows are later updated. Instead, the streams are unioned, each
side's totals are persisted, and each micro-batch recomputes only the affected results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.censoring import flag_censored
from larder.operators.demand import MIN_FORECAST_DAYS, collect_distinct_dates
from larder.operators.keyed import lookup, estimate_num_partitions
from larder.operators.ordering import order_inputs, recommend_orders
from larder.operators.stock import is_sold_out, get_latest_stock
from larder.plans.retail import RetailTables
from larder.schemas import SERIES_KEYS, SERIES_DAY_KEYS, SKU_DAY_KEYS, build_ddl
from larder.settings import DEFAULTS, Settings
from larder.storage.store import Commit, Store, Table
from larder.streaming.repeats import (
    SALE_LINES,
    STOCK_COUNTS,
    update_daily_demand,
    update_stock_totals,
    stream_valid_stock_counts,
    stream_valid_sale_lines,
)
from larder.streaming.runner import Pace, StreamJob

STOCK_ON_HAND = Table(
    "stock_on_hand",
    "sku string, stock_date date, current_stock double, sold_out boolean",
    key=["sku"],
)
STOCK_DAYS = Table(
    "stock_days",
    f"{build_ddl(SKU_DAY_KEYS)}, stockout boolean",
    key=SKU_DAY_KEYS,
    dated_by="date",
)
FLAGGED_DEMAND = Table(
    "flagged_demand",
    f"{build_ddl(SERIES_DAY_KEYS)}, demand double, censored boolean",
    key=SERIES_DAY_KEYS,
    dated_by="date",
)
SERIES_TOTALS = Table(
    "series_totals",
    f"{build_ddl(SERIES_KEYS)}, units double, days bigint",
    key=SERIES_KEYS,
)
ORDERS = Table(
    "orders",
    f"{build_ddl(SERIES_KEYS)}, forecast_demand double, current_stock double, expiration_days double, "
    "order_qty bigint",
    key=SERIES_KEYS,
)


def stream_stock_on_hand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each SKU's latest count in ``stock_on_hand``, even if counts arrive out of order."""
    job = StreamJob(spark, data_dir, output_dir, pace)

    def process_batch(counts: DataFrame, commit: Commit) -> None:
        _upsert_latest_stock(job.store, commit, counts)

    job.run(
        stream_valid_stock_counts(job), process_batch, [STOCK_COUNTS, STOCK_ON_HAND]
    )
    return job.store.read(STOCK_ON_HAND)


def stream_censor_flag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert ``flagged_demand``. A later stock count can set or clear a day's ``censored`` flag."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    store = job.store

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        dates = collect_distinct_dates(batch_df)
        sale_lines, counts = _split_movements(batch_df)
        stock = update_stock_totals(store, commit, counts)
        stock_updates = commit.merge(
            STOCK_DAYS, stock.withColumn("stockout", is_sold_out(stock.stock))
        )
        demand_updates = update_daily_demand(store, commit, sale_lines).select(
            *SERIES_DAY_KEYS, "demand"
        )
        changed = commit.write("revised_days", demand_updates)
        existing = store.read(FLAGGED_DEMAND, dates=dates)
        affected = _get_affected_rows(
            changed,
            existing,
            key=SERIES_DAY_KEYS,
            revised=stock_updates.select(*SKU_DAY_KEYS),
        )
        stock_days = store.read(STOCK_DAYS, including=commit, dates=dates)
        num_partitions = estimate_num_partitions(
            spark, changed.count() + existing.count()
        )
        commit.merge(
            FLAGGED_DEMAND,
            flag_censored(affected, stock_days).repartition(
                num_partitions, *SERIES_KEYS
            ),
        )

    job.run(
        _stream_movements(job),
        process_batch,
        [SALE_LINES, STOCK_COUNTS, STOCK_DAYS, FLAGGED_DEMAND],
    )
    return job.store.read(FLAGGED_DEMAND)


def stream_order_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain next-day ``orders`` based on mean demand and ``settings.policy``.

    A sale line updates its series' order. A stock count updates its SKU's orders in every store.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    products = RetailTables(spark, data_dir).products

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        sale_lines, counts = _split_movements(batch_df)
        stock_updates = _upsert_latest_stock(job.store, commit, counts)
        series_totals = _merge_series_totals(job.store, commit, sale_lines)
        forecasts = _get_affected_rows(
            series_totals.filter(F.col("days") >= MIN_FORECAST_DAYS).select(
                *SERIES_KEYS, (F.col("units") / F.col("days")).alias("predicted_demand")
            ),
            job.store.read(ORDERS).withColumnRenamed(
                "forecast_demand", "predicted_demand"
            ),
            key=SERIES_KEYS,
            revised=stock_updates.select("sku"),
        )
        stock = job.store.read(STOCK_ON_HAND, including=commit)
        inputs = order_inputs(forecasts, stock, products)
        commit.merge(ORDERS, recommend_orders(inputs, settings.policy))

    tables = [SALE_LINES, STOCK_COUNTS, SERIES_TOTALS, STOCK_ON_HAND, ORDERS]
    job.run(_stream_movements(job), process_batch, tables)
    return job.store.read(ORDERS)


def _stream_movements(job: StreamJob) -> DataFrame:
    """Union sale lines and stock counts into one stream. Only sale lines have a ``store_id``."""
    return stream_valid_sale_lines(job).unionByName(
        stream_valid_stock_counts(job), allowMissingColumns=True
    )


def _split_movements(movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from :func:`_stream_movements` into sale lines and stock counts."""
    is_sale = F.col("store_id").isNotNull()
    return movements.filter(is_sale), movements.filter(~is_sale)


def _merge_series_totals(
    store: Store, commit: Commit, sale_lines: DataFrame
) -> DataFrame:
    """Add new sale lines to each series' running unit and day totals and return the updated rows."""
    increments = update_daily_demand(store, commit, sale_lines).select(
        *SERIES_KEYS,
        F.col("added_units").alias("units"),
        F.col("is_new").cast("long").alias("days"),
    )
    existing = store.read(
        SERIES_TOTALS, matching=commit.merged(SALE_LINES).select(SERIES_KEYS).distinct()
    )
    sums = [F.sum(name).alias(name) for name in ("units", "days")]
    return commit.merge(
        SERIES_TOTALS, increments.unionByName(existing).groupBy(SERIES_KEYS).agg(*sums)
    )


def _get_affected_rows(
    changed: DataFrame, existing: DataFrame, key: list[str], revised: DataFrame
) -> DataFrame:
    """Return the ``changed`` rows plus any other ``existing`` rows that match a row in ``revised``."""
    affected = existing.join(revised, revised.columns, "left_semi").join(
        changed, key, "left_anti"
    )
    return changed.unionByName(affected.select(changed.columns))


def _upsert_latest_stock(store: Store, commit: Commit, counts: DataFrame) -> DataFrame:
    """Upsert and return each SKU's latest changed total, unless a later one is already stored."""
    totals = update_stock_totals(store, commit, counts)
    stored_dates = store.read(STOCK_ON_HAND).select(
        "sku", F.col("stock_date").alias("stored_date")
    )
    is_current = F.col("stored_date").isNull() | (
        F.col("stock_date") >= F.col("stored_date")
    )
    updates = lookup(get_latest_stock(totals), stored_dates, ["sku"]).filter(is_current)
    sold_out = is_sold_out(F.col("current_stock"))
    return commit.merge(STOCK_ON_HAND, updates.withColumn("sold_out", sold_out))
