"""Resolve duplicate and conflicting product records to one record per SKU."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.cleaning import with_optional_columns
from larder.operators.keyed import lookup
from larder.settings import DEFAULT_SHELF_LIFE

UNKNOWN = "unknown"

# Defaults for SKUs with no product record.
SHELF_LIFE_DEFAULTS = {"expiration_days": DEFAULT_SHELF_LIFE}
CATEGORY_DEFAULTS = {"category": UNKNOWN}


def get_shelf_lives(products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the minimum ``expiration_days`` per SKU, treating missing values as 7."""
    shelf_life = F.coalesce("expiration_days", F.lit(DEFAULT_SHELF_LIFE))
    grouped = with_optional_columns(products, "expiration_days").groupBy(*by, "sku")
    return grouped.agg(F.min(shelf_life).alias("expiration_days"))


def get_categories(products: DataFrame) -> DataFrame:
    """Return each SKU's first ``category`` in code point order."""
    grouped = with_optional_columns(products, "category").groupBy("sku")
    return grouped.agg(F.min("category").alias("category"))


def with_shelf_life(
    df: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each SKU's ``expiration_days``, defaulting to 7."""
    return lookup(df, get_shelf_lives(products, by), [*by, "sku"], SHELF_LIFE_DEFAULTS)


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each SKU's ``category``, defaulting to ``unknown``."""
    return lookup(df, get_categories(products), ["sku"], CATEGORY_DEFAULTS)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each SKU's latest revision by ``updated_at``, with its earliest ``first_seen``.

    Ties are broken by shelf life, name, category and product ID, ascending with nulls last. The
    result keeps the input columns, so it can be merged with later revisions in any order.
    """
    attributes = ["expiration_days", "name", "category", "product_id"]
    sort_key = F.struct(
        -F.unix_micros("updated_at"),
        *(F.struct(F.col(name).isNull(), name) for name in attributes),
    )
    latest_df = revisions.groupBy("sku").agg(
        F.min_by(F.struct(*attributes), sort_key).alias("winner"),
        F.min("first_seen").alias("first_seen"),
        F.max("updated_at").alias("updated_at"),
    )
    return latest_df.select("*", "winner.*").select(revisions.columns)
