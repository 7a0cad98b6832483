"""Permutation importance (Breiman, 2001): the increase in error when a feature is permuted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.metrics import wape
from larder.operators.features import feature_columns, with_sku_code
from larder.operators.forecaster import Forecaster
from larder.operators.ranking import with_row_index
from larder.schemas import SERIES_DAY_KEYS


def compute_permutation_importance(
    model: Forecaster, features_df: DataFrame, seed: int
) -> DataFrame:
    """Compute WAPE on the materialized ``features_df`` before and after permuting each ``feature``.

    The model is not refitted. All features share one row permutation and a single pass, which
    scores each row once unchanged and once per feature with that value taken from its ``donor``.
    """
    # Join SKU codes before exploding to one row per feature, to avoid shuffling the exploded rows.
    feature_cols = feature_columns(model.spec)
    encoded_df = with_sku_code(features_df.drop("sku_code"), model.sku_codes)
    baseline_df = model.predict_coded(
        with_permuted_columns(encoded_df, feature_cols, seed)
    )

    def permute_feature(feature: str) -> Column:
        original = F.struct(F.lit(feature).alias("feature"), *feature_cols)
        return original.withField(feature, F.col("donor")[feature])

    demand = F.col("demand")
    permuted_df = baseline_df.select(
        demand,
        F.col("predicted_demand").alias("unshuffled"),
        F.col("lag_1").alias("naive"),
        F.inline(F.array(*map(permute_feature, feature_cols))),
    )
    forecast_cols = {
        "wape": "unshuffled",
        "naive_wape": "naive",
        "shuffled_wape": "predicted_demand",
    }
    metrics = (
        wape(demand, F.col(forecast)).alias(name)
        for name, forecast in forecast_cols.items()
    )
    grouped = model.predict_coded(permuted_df).groupBy("feature")
    scores_df = grouped.agg(F.count("*").alias("test_rows"), *metrics)
    return scores_df.withColumn("importance", F.col("shuffled_wape") - F.col("wape"))


def with_permuted_columns(df: DataFrame, columns: list[str], seed: int) -> DataFrame:
    """Add a ``donor`` struct with ``columns`` from a random row, sampled without replacement.

    Rows are ranked by a hash of their keys, and each gets the next row's values, wrapping around at
    the end. The permutation spans all series and dates and is independent of partitioning.
    """
    hashed_df = df.withColumn("_draw", F.xxhash64(F.lit(seed), *SERIES_DAY_KEYS))
    ranked_df = with_row_index(hashed_df, ["_draw", *SERIES_DAY_KEYS], "_rank").drop(
        "_draw"
    )
    target_rank = F.pmod(F.col("_rank") - 1, F.lit(max(ranked_df.count(), 1)))
    shifted_df = ranked_df.select(
        target_rank.alias("_rank"), F.struct(*columns).alias("donor")
    )
    return ranked_df.join(shifted_df, "_rank").drop("_rank")
