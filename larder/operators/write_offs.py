"""Waste metrics computed from recorded inventory losses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.metrics import total, waste_rate
from larder.operators.products import UNKNOWN, with_category
from larder.schemas import SKU_DAY_KEYS


def aggregate_daily_write_offs(losses: DataFrame) -> DataFrame:
    """Sum the units ``written_off`` per SKU and day. Losses have no store dimension."""
    return losses.groupBy(SKU_DAY_KEYS).agg(F.sum("quantity").alias("written_off"))


def compute_monthly_write_off_rate(demand: DataFrame, losses: DataFrame) -> DataFrame:
    """Compute demand, write-offs and waste rate for each SKU and month present in either table."""
    write_offs = losses.dropna(subset=SKU_DAY_KEYS).select(*SKU_DAY_KEYS, "quantity")
    movements = demand.select(*SKU_DAY_KEYS, "demand").unionByName(
        write_offs, allowMissingColumns=True
    )
    monthly_df = movements.groupBy(
        "sku", F.trunc("date", "month").alias("month_start")
    ).agg(total("demand").alias("demand"), total("quantity").alias("written_off"))
    return monthly_df.withColumn(
        "waste_rate", waste_rate(F.col("written_off"), F.col("demand"))
    )


def aggregate_losses_by_reason(losses: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate loss count, quantity and amount by category and trimmed, lowercased reason."""
    reason = F.coalesce(F.nullif(F.lower(F.trim("reason")), F.lit("")), F.lit(UNKNOWN))
    entries = losses.select("sku", reason.alias("reason"), "quantity", "amount")
    return (
        with_category(entries, products)
        .groupBy("category", "reason")
        .agg(
            F.count("*").alias("entries"),
            total("quantity").alias("quantity"),
            total("amount").alias("amount"),
        )
    )
