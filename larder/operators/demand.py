"""Aggregate sales into daily demand: one row per store, SKU and day.

After aggregation, each ``(store_id, sku)`` series has at most one row per calendar day. This bounds
the size of per-series windows and arrays, regardless of skew in the raw sales.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from larder.functions.calendar import is_one_of
from larder.functions.digests import row_digest
from larder.functions.metrics import total
from larder.operators.keyed import lookup, estimate_num_partitions
from larder.schemas import ALL_STORES, SERIES_KEYS, SERIES_DAY_KEYS

# Minimum days of history required for a mean forecast.
MIN_FORECAST_DAYS = 3

# Bits reserved for the date in the sort key; enough for 10,000 years.
_DATE_BITS = 22


def series_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return the common per-series window, so calculations share one shuffle and sort."""
    return Window.partitionBy(*by, *SERIES_KEYS).orderBy("date")


def has_series_keys_and_date() -> Column:
    """Return a predicate for rows with a non-null store, SKU and date."""
    return (
        F.col("store_id").isNotNull()
        & F.col("sku").isNotNull()
        & F.col("date").isNotNull()
    )


def _with_default_columns(sales: DataFrame) -> DataFrame:
    defaults = {"store_id": F.lit(ALL_STORES), "quantity": F.col("amount")}
    return sales.withColumns(
        {name: value for name, value in defaults.items() if name not in sales.columns}
    )


def fingerprint_sales(sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace the descriptive columns of standardized sales with a SHA-256 ``fingerprint``.

    Deduplication is the largest shuffle in every job, and names account for most of its bytes.
    They are needed only to distinguish rows with the same store, SKU, date, quantity and amount.
    Columns listed in ``keep`` are preserved.
    """
    sales = _with_default_columns(sales)
    keep_cols = [
        name
        for name in (*SERIES_DAY_KEYS, "quantity", "amount", *keep)
        if name in sales.columns
    ]
    hash_cols = [
        F.col(f"`{name}`")
        for name in sorted({*sales.columns} - {*keep_cols, "received_at"})
    ]
    return sales.select(*keep_cols, row_digest(*hash_cols).alias("fingerprint"))


def repartition_by_series_month(sales: DataFrame, row_count: int) -> DataFrame:
    """Add a ``month`` column and repartition sales by series and month.

    Deduplication and daily aggregation share this shuffle as long as both keep ``month``. Including
    the month spreads a hot series with a long history across several tasks.
    """
    month = F.date_sub("date", F.dayofmonth("date") - 1)
    num_partitions = estimate_num_partitions(sales.sparkSession, row_count)
    return sales.withColumn("month", month).repartition(
        num_partitions, *SERIES_KEYS, "month"
    )


def sort_partitions_by_series(df: DataFrame) -> DataFrame:
    """Sort within partitions to cluster rows by series, in date order.

    Clustered rows are much cheaper to store, shuffle and re-sort. Correctness does not depend on
    this order, so series hash and date are packed into one numeric key to avoid string comparisons.
    """
    series_prefix = F.shiftleft(F.hash(*SERIES_KEYS).cast("long"), _DATE_BITS)
    return df.sortWithinPartitions(series_prefix + F.unix_date("date"))


def sale_totals(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum and count cleaned sales per store, SKU and day, including null keys.

    A missing ``store_id`` column defaults to ``ALL``, and a missing ``quantity`` column falls back
    to ``amount``.
    """
    grouped = _with_default_columns(sales).groupBy(*by, *SERIES_DAY_KEYS)
    return grouped.agg(total("quantity").alias("demand"), F.count("*").alias("lines"))


def daily_demand(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute demand net of returns per store, SKU and day. Days without sales have no row."""
    return sale_totals(sales, by).filter(has_series_keys_and_date()).drop("lines")


def last_date(df: DataFrame) -> Column:
    """Return the table's latest date as a scalar subquery."""
    return df.agg(F.max("date")).scalar()


def collect_distinct_dates(
    df: DataFrame, column: str = "date"
) -> list[datetime.date | None]:
    """Collect distinct dates, including null. Their low cardinality keeps the result small."""
    return [date for (date,) in df.select(column).distinct().collect()]


def build_date_filter(df: DataFrame) -> Column:
    """Build a predicate that matches the dates in ``df``.

    Unlike a join, the predicate is pushed down through aggregations into the table scan.
    """
    return is_one_of("date", collect_distinct_dates(df))


def fill_missing_dates(
    demand: DataFrame, fill_value: float = 0.0, by: Sequence[str] = ()
) -> DataFrame:
    """Fill gaps so each series covers the full date range of the table, or of its ``by`` group.

    Added rows are flagged as ``filled``. Each row is exploded over the gap that follows it, which
    avoids a calendar join and shuffles only the observed rows.
    """
    date, window = F.col("date"), series_window(by)
    date_bounds = [F.min(date).alias("first_date"), F.max(date).alias("last_date")]
    if by:
        bounded_df = lookup(
            demand, demand.groupBy(*by).agg(F.struct(*date_bounds).alias("span")), by
        )
    else:
        bounded_df = demand.withColumn(
            "span", demand.agg(F.struct(*date_bounds)).scalar()
        )
    intervals_df = bounded_df.select(
        *by,
        *SERIES_KEYS,
        "demand",
        "span",
        date.alias("observed_on"),
        F.lag(date).over(window).isNull().alias("is_first"),
        F.date_sub(F.lead(date).over(window), 1).alias("gap_end"),
    )
    start = F.when(F.col("is_first"), F.col("span.first_date")).otherwise(
        F.col("observed_on")
    )
    end = F.coalesce("gap_end", "span.last_date")
    exploded_df = intervals_df.withColumns({"start": start, "end": end}).withColumn(
        "date", F.explode(F.sequence("start", "end"))
    )
    is_filled = date != F.col("observed_on")
    return exploded_df.select(
        *by,
        *SERIES_DAY_KEYS,
        F.coalesce(F.when(~is_filled, F.col("demand")), F.lit(float(fill_value))).alias(
            "demand"
        ),
        is_filled.alias("filled"),
    )


def compute_demand_stats(demand: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute day count, mean and sample standard deviation per series with enough history."""
    stats_df = demand.groupBy(*by, *SERIES_KEYS).agg(
        F.count("*").alias("days"),
        F.avg("demand").alias("predicted_demand"),
        F.stddev_samp("demand").alias("demand_std"),
    )
    return stats_df.filter(F.col("days") >= MIN_FORECAST_DAYS)


def compute_mean_forecast(demand: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return mean demand as a constant forecast for each series with at least three days."""
    return compute_demand_stats(demand, by).drop("demand_std")


def get_first_series(df: DataFrame) -> DataFrame:
    """Return the first series in store and SKU order, with a 1-based ``step`` column."""
    first_key_df = df.select(*SERIES_KEYS).orderBy(*SERIES_KEYS).limit(1)
    series_df = df.join(F.broadcast(first_key_df), SERIES_KEYS, "left_semi")
    return series_df.withColumn("step", F.row_number().over(series_window()))
