"""Approximate demand statistics computed with mergeable, bounded-memory sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.schemas import SERIES_KEYS

_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The rank error is at most 0.1% of the row count.
_QUANTILE_ACCURACY = 1000
# 2^14 registers give a relative standard error of 0.8%.
_HLL_BITS = 14


def estimate_demand_quantiles(demand: DataFrame) -> DataFrame:
    """Return the exact day count and approximate demand quantiles per SKU, across all stores."""
    quantiles = F.percentile_approx(
        "demand", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return demand.groupBy("sku").agg(
        F.count("*").alias("days"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def estimate_active_assortment(sales: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct SKUs and series sold in the trailing ``window_days`` for each sales date.

    The input is scanned once to build daily HyperLogLog sketches, and only those are replicated
    across windows. Duplicates do not affect the result, so ``sales`` need not be deduplicated.
    """
    keys_by_metric = {"active_skus": ["sku"], "active_series": SERIES_KEYS}
    daily_sketches = sales.groupBy(F.col("date").alias("sold_on")).agg(
        *(
            F.hll_sketch_agg(F.xxhash64(*keys), _HLL_BITS).alias(name)
            for name, keys in keys_by_metric.items()
        )
    )
    window_sketches = daily_sketches.withColumn(
        "date", F.explode(F.sequence("sold_on", F.date_add("sold_on", window_days - 1)))
    )
    estimates = window_sketches.groupBy("date").agg(
        F.max("sold_on").alias("last_sale"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in keys_by_metric
        ),
    )
    return estimates.filter(F.col("last_sale") == F.col("date")).drop("last_sale")
