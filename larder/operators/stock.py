"""Stock levels and stockouts per SKU, computed from cleaned warehouse inventory counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.metrics import total
from larder.operators.cleaning import with_optional_columns
from larder.operators.keyed import lookup, top_rows
from larder.schemas import SKU_DAY_KEYS


def is_sold_out(stock: Column) -> Column:
    """Check whether stock is zero or less. Recorded balances can go negative during a stockout."""
    return stock <= 0


def aggregate_stock(inventory: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``stock`` per SKU and count date across warehouses. Null dates form one group."""
    counts = with_optional_columns(inventory, "date").filter(F.col("sku").isNotNull())
    return counts.groupBy(*by, *SKU_DAY_KEYS).agg(total("quantity").alias("stock"))


def flag_stockout_days(inventory: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the stock per SKU and non-null count date, with a ``stockout`` flag."""
    daily_stock = aggregate_stock(inventory, by).filter(F.col("date").isNotNull())
    return daily_stock.withColumn("stockout", is_sold_out(F.col("stock")))


def get_latest_stock(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest :func:`aggregate_stock` row for each SKU, ranking null dates last."""
    latest = top_rows(totals, [*by, "sku"], [F.desc_nulls_last("date")])
    return latest.withColumnsRenamed({"date": "stock_date", "stock": "current_stock"})


def stock_on_hand(inventory: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each SKU's ``current_stock`` across warehouses, as of its latest ``stock_date``."""
    return get_latest_stock(aggregate_stock(inventory, by), by)


def find_stockout_periods(daily_stock: DataFrame, demand: DataFrame) -> DataFrame:
    """Return each SKU's periods of consecutive stockout days, with the sales during each period."""
    period_keys = ["sku", "spell"]
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("sku").orderBy("date"))
    stockout_days = daily_stock.filter("stockout").select(
        *SKU_DAY_KEYS, (F.unix_date("date") - row_number).alias("spell")
    )
    periods = stockout_days.groupBy(period_keys).agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").cast("int").alias("days"),
    )
    sales = (
        lookup(demand, stockout_days, SKU_DAY_KEYS)
        .filter(F.col("spell").isNotNull())
        .groupBy(period_keys)
        .agg(
            F.sum("demand").alias("units_sold"),
            F.count_distinct("store_id").alias("stores"),
        )
    )
    return lookup(periods, sales, period_keys, {"units_sold": 0.0, "stores": 0}).drop(
        "spell"
    )
