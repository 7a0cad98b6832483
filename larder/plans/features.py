"""Feature tables for demand model training and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import accuracy, features, splitting
from larder.operators.demand import fill_missing_dates, get_first_series
from larder.plans.retail import RetailTables
from larder.schemas import SERIES_DAY_KEYS
from larder.settings import DEFAULTS, Settings
from larder.storage.scratch import materialize

_BASELINE_FEATURES = ("lag_1", "rolling_mean_3", "rolling_mean_6")


def sku_codes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label-encode SKUs for the model as zero-based integers in code point order."""
    return RetailTables(spark, data_dir, settings).sku_codes


def feature_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the SKU code, lags and rolling statistics for each demand row with enough history.

    ``settings.features`` sets the lags and windows. No feature uses same-day or future demand.
    """
    tables = RetailTables(spark, data_dir, settings)
    return _select_encoded_features(tables, tables.feature_rows, "demand")


def latest_feature_row(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest feature row for each series, used to predict next-day demand."""
    tables = RetailTables(spark, data_dir, settings)
    return _select_encoded_features(
        tables, features.get_latest_rows(tables.feature_rows), "demand"
    )


def next_day_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build next-day features that reflect the latest demand and the forecast date's weekday."""
    tables = RetailTables(spark, data_dir, settings)
    return _select_encoded_features(
        tables,
        features.build_next_day_features(tables.history, tables.settings.features),
    )


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 7- and 14-day features on gap-filled demand, where row offsets equal day offsets."""
    filled_df = fill_missing_dates(RetailTables(spark, data_dir).stored_demand).drop(
        "filled"
    )
    lagged_df = features.with_history_features(filled_df, features.WEEKLY_SPEC)
    return features.with_calendar_features(lagged_df)


def time_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label the earliest feature rows (80% by default) as ``train`` and the rest as ``test``."""
    rows, split = _split_rows(RetailTables(spark, data_dir, settings))
    return rows.withColumn("split", F.when(split.is_train, "train").otherwise("test"))


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-store test errors for four baseline forecasts to benchmark models against."""
    rows, split = _split_rows(RetailTables(spark, data_dir), *_BASELINE_FEATURES)
    return accuracy.baseline_accuracy(
        rows, split.is_train, _BASELINE_FEATURES, by=["store_id"]
    )


def first_series_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return demand for the first store and SKU in the feature table, to spot-check a policy."""
    history = get_first_series(RetailTables(spark, data_dir, settings).feature_rows)
    return history.select(*SERIES_DAY_KEYS, "step", "demand")


def _select_encoded_features(
    tables: RetailTables, rows: DataFrame, *columns: str
) -> DataFrame:
    encoded_df = features.with_sku_code(rows, tables.sku_codes)
    return encoded_df.select(
        *SERIES_DAY_KEYS, *columns, *features.feature_columns(tables.settings.features)
    )


def _split_rows(
    tables: RetailTables, *columns: str
) -> tuple[DataFrame, splitting.TimeSplit]:
    rows = materialize(tables.feature_rows.select(*SERIES_DAY_KEYS, "demand", *columns))
    return rows, splitting.time_split(rows, tables.settings.model.train_fraction)
