"""Daily demand and its corrections for outliers, gaps and stockouts."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import censoring, demand, outliers, sketches, stock
from larder.operators.keyed import lookup_all
from larder.operators.products import (
    CATEGORY_DEFAULTS,
    SHELF_LIFE_DEFAULTS,
    get_categories,
    get_shelf_lives,
)
from larder.operators.write_offs import aggregate_daily_write_offs
from larder.plans.retail import RetailTables
from larder.schemas import SALES, SKU_DAY_KEYS
from larder.settings import DEFAULTS, OutlierMethod, Settings


def daily_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate deduplicated sales into units sold per store, SKU and day, net of returns."""
    return RetailTables(spark, data_dir, settings).daily_demand


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter daily demand to within 1.5 IQR of the quartiles computed across all series."""
    return outliers.remove_outliers(
        RetailTables(spark, data_dir).stored_demand, OutlierMethod.IQR
    )


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter daily demand to within 1.5 standard deviations of the mean across all series."""
    demand_df = RetailTables(spark, data_dir).stored_demand
    return outliers.remove_outliers(demand_df, OutlierMethod.ZSCORE)


def outliers_iqr_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag demand outliers using per-series quartiles to avoid excluding high-volume products."""
    return outliers.flag_outliers_per_series(daily_demand(spark, data_dir))


def outlier_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global outlier bounds from approximate quartiles and count the rows outside them."""
    return outliers.approximate_iqr_bounds(RetailTables(spark, data_dir).stored_demand)


def fill_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing calendar dates in each series with zero demand."""
    return demand.fill_missing_dates(RetailTables(spark, data_dir).stored_demand)


def stockout_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum stock across warehouses per SKU and snapshot date, and flag stockouts."""
    return RetailTables(spark, data_dir, settings).stock_days


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive stockout days per SKU, with units sold and stores with sales."""
    tables = RetailTables(spark, data_dir)
    return stock.find_stockout_periods(tables.stock_days, tables.daily_demand)


def corrected_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return preprocessed demand, by default with outliers removed and stockout days flagged.

    ``settings.demand`` toggles outlier removal, date filling and censoring.
    """
    return RetailTables(spark, data_dir, settings).corrected_demand


def exclude_censored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop stockout days from corrected demand, since sales understate demand on those days."""
    return censoring.exclude_censored(corrected_demand(spark, data_dir)).drop(
        "censored"
    )


def impute_censored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute corrected demand on stockout days with the trailing seven-row mean."""
    return censoring.impute_censored(corrected_demand(spark, data_dir))


def filled_imputed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dates, then impute stockout days from the preceding week's in-stock days.

    Dates must be filled first because a stockout day with no sales has no row to impute.
    """
    fill_settings = DEFAULTS.override({"demand": {"fill_missing_dates": True}})
    flagged_df = corrected_demand(spark, data_dir, fill_settings)
    return censoring.impute_censored(flagged_df, uncensored_only=True)


def hidden_demand_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stockout frequency and estimated units of lost demand per SKU."""
    return censoring.summarize_lost_demand(filled_imputed_demand(spark, data_dir))


def modeling_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich daily demand with each SKU's stock, write-offs, category and shelf life."""
    tables = RetailTables(spark, data_dir)
    stock_days = tables.stock_days.withColumnRenamed("stockout", "censored")
    daily_lookups = [stock_days, aggregate_daily_write_offs(tables.losses)]
    sku_lookups = [get_categories(tables.products), get_shelf_lives(tables.products)]
    daily_defaults = {"censored": False, "written_off": 0.0}
    daily_df = lookup_all(
        tables.daily_demand, daily_lookups, SKU_DAY_KEYS, daily_defaults
    )
    return lookup_all(
        daily_df, sku_lookups, ["sku"], CATEGORY_DEFAULTS | SHELF_LIFE_DEFAULTS
    )


def sku_demand_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and peak store-level daily demand per SKU using approximate quantiles."""
    return sketches.estimate_demand_quantiles(daily_demand(spark, data_dir))


def active_assortment_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of SKUs and series with sales in the trailing 30 days.

    A drop in the counts indicates a gap in the feed.
    """
    sales_df = RetailTables(spark, data_dir).standardized(SALES)
    return sketches.estimate_active_assortment(
        sales_df.filter(demand.has_series_keys_and_date())
    )
