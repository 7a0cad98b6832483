"""Data quality metrics for raw input tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.metrics import total
from larder.functions.parsing import parse_date
from larder.operators.cleaning import (
    normalize_columns,
    parse_columns,
    coalesce_sku,
    with_optional_columns,
)
from larder.operators.keyed import lookup
from larder.schemas import InputKind


def profile_date_formats(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw date string with its parsed value and row count."""
    date_counts_df = raw_df.groupBy(F.col("date").alias("raw_date")).count().dropna()
    return date_counts_df.select(
        "raw_date",
        parse_date(F.col("raw_date")).alias("parsed_date"),
        F.col("count").alias("row_count"),
    )


def compute_quality_metrics(
    raw_df: DataFrame, kind: InputKind, products: DataFrame
) -> DataFrame:
    """Count duplicates, filled and unknown SKUs, and missing values in one scan, as a single row."""
    sku = F.col("sku")
    typed_df = with_optional_columns(
        parse_columns(normalize_columns(raw_df)), *kind.columns
    ).drop("received_at")
    deduplicated_df = (
        coalesce_sku(
            typed_df.withColumn(
                "_repaired", sku.isNull() & F.col("product_id").isNotNull()
            )
        )
        .groupBy([f"`{name}`" for name in typed_df.columns])
        .agg(F.count("*").alias("_copies"), F.count_if("_repaired").alias("_repaired"))
    )
    is_missing_date = F.col("date").isNull() if "date" in kind.columns else F.lit(False)
    sku_metrics_df = deduplicated_df.groupBy("sku").agg(
        F.sum("_copies").alias("raw_rows"),
        F.count("*").alias("clean_rows"),
        F.sum("_repaired").alias("sku_filled"),
        F.count_if(is_missing_date).alias("no_date"),
        F.count_if(F.col(kind.measure).isNull()).alias("no_number"),
    )
    known_skus_df = products.select("sku", F.lit(True).alias("listed")).distinct()
    clean_count = F.col("clean_rows")
    return lookup(sku_metrics_df, known_skus_df, ["sku"], {"listed": False}).agg(
        total("raw_rows").alias("raw_rows"),
        total(clean_count).alias("clean_rows"),
        total(F.col("raw_rows") - clean_count).alias("duplicate_rows"),
        total("sku_filled").alias("sku_filled"),
        total(F.when(sku.isNull(), clean_count)).alias("no_sku"),
        total("no_date").alias("no_date"),
        total("no_number").alias("no_number"),
        total(F.when(sku.isNotNull() & ~F.col("listed"), clean_count)).alias(
            "unknown_sku"
        ),
    )
