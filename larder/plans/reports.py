"""Run metrics, waste reports, chart tables, and exports for downstream systems."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.concurrency import run_concurrently
from larder.operators import accuracy, scores, write_offs
from larder.operators.demand import compute_mean_forecast
from larder.operators.keyed import lookup, union_all
from larder.plans.backtest import build_mean_demand_ledger, compute_policy_scores
from larder.plans.ordering import order_totals
from larder.plans.retail import RetailTables
from larder.plans.training import Training
from larder.schemas import KINDS, SALES, InputKind
from larder.settings import DEFAULTS, Settings
from larder.sources.exports import FILE_FORMATS, read_export, write_export
from larder.storage.scratch import materialize
from larder.storage.store import Store


def run_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize what each pipeline step keeps and drops, as one ``value`` per ``metric``."""
    tables = RetailTables(spark, data_dir, settings)
    tables.store_sales_and_stock()
    tables.counted_feature_rows().select().write.format("noop").mode("append").save()
    orders = tables.orders(compute_mean_forecast(tables.stored_demand))
    return compute_preparation_metrics(tables).unionByName(
        compute_order_metrics(orders)
    )


def compute_preparation_metrics(tables: RetailTables) -> DataFrame:
    """Return a run's counts of input rows, duplicates, outliers, stockout days and feature rows.

    ``tables.counted_feature_rows()`` must be written first. Demand and features are not rescanned.
    """
    counters = tables.tally
    counts = {
        "demand_rows": counters["demand_rows"],
        "outliers_removed": counters["demand_rows"] - counters["plausible_rows"],
        "censored_rows": counters["censored_rows"],
        "feature_rows": counters["feature_rows"],
    }
    metric_dfs = [
        *(_compute_input_metrics(tables, kind) for kind in KINDS),
        _counts_to_df(tables.spark, counts),
    ]
    return union_all(map(_unpivot_metrics, metric_dfs))


def compute_order_metrics(orders: DataFrame) -> DataFrame:
    """Return the order line count and total ordered units as two run metrics."""
    return _unpivot_metrics(order_totals(orders))


def _unpivot_metrics(figures: DataFrame) -> DataFrame:
    return figures.unpivot([], figures.columns, "metric", "value")


def _counts_to_df(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    columns = (F.lit(count).cast("long").alias(name) for name, count in counts.items())
    return spark.range(1, numPartitions=1).select(*columns)


def _compute_input_metrics(tables: RetailTables, kind: InputKind) -> DataFrame:
    if kind == SALES:
        clean_count_df = _counts_to_df(
            tables.spark, {"clean": tables.tally["sales_rows"]}
        )
    else:
        clean_count_df = tables.clean(kind).agg(F.count("*").alias("clean"))
    raw_count = tables.raw(kind).agg(F.count("*")).scalar()
    return clean_count_df.select(
        F.col("clean").alias(f"{kind.name}_rows"),
        (raw_count - F.col("clean")).alias(f"{kind.name}_duplicates"),
    )


def write_off_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of recorded waste to demand for each SKU and month."""
    tables = RetailTables(spark, data_dir)
    return write_offs.compute_monthly_write_off_rate(tables.daily_demand, tables.losses)


def write_offs_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the quantity and monetary amount of recorded losses by category and reason."""
    tables = RetailTables(spark, data_dir)
    return write_offs.aggregate_losses_by_reason(tables.losses, tables.products)


def report_tables_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and backtest, then write the tables for the forecast, error, stock and waste charts.

    Returns the three daily tables joined on date, with one row per date that has feature rows.
    """
    training = Training(RetailTables(spark, data_dir, settings))
    holdout = materialize(
        training.holdout.select(
            "date", "demand", F.col("predicted_demand").alias("forecast")
        )
    )
    daily_totals = materialize(
        scores.daily_totals(build_mean_demand_ledger(training.features, settings))
    )
    with Store(spark, output_dir).commit() as commit:
        comparison, *_ = commit.write_all(
            actual_vs_predicted=accuracy.daily_comparison(holdout).drop("skus"),
            forecast_errors=accuracy.error_histogram(holdout),
            inventory_levels=daily_totals.select("date", "stock_after", "demand"),
            stockouts_vs_waste=daily_totals.select("date", "lost_sales", "waste"),
        )
    daily_comparison = lookup(
        training.features.select("date").distinct(), comparison, ["date"]
    )
    return lookup(
        daily_comparison,
        daily_totals,
        ["date"],
        dict.fromkeys(daily_totals.drop("date").columns, 0.0),
    )


def result_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write mean ``forecasts``, ``orders`` and policy ``scores`` to one directory per file format.

    Returns the orders read back from each format, so that the round trip can be verified.
    """
    tables = RetailTables(spark, data_dir, settings)
    forecasts = compute_mean_forecast(tables.stored_demand)
    plans = {
        "forecasts": forecasts,
        "orders": tables.orders(forecasts),
        "scores": compute_policy_scores(
            build_mean_demand_ledger(tables.feature_rows, settings)
        ),
    }
    results = dict(
        zip(plans, run_concurrently(spark, materialize, plans.values()), strict=True)
    )
    with Store(spark, output_dir).commit() as commit:

        def export_table(target: tuple[str, str]) -> None:
            file_format, name = target
            write_export(
                results[name], f"{commit.path}/{file_format}/{name}", file_format
            )

        run_concurrently(spark, export_table, itertools.product(FILE_FORMATS, results))

    def read_orders(file_format: str) -> DataFrame:
        path = f"{commit.path}/{file_format}/orders"
        orders = read_export(spark, path, file_format, results["orders"].schema)
        return orders.select(F.lit(file_format).alias("file_format"), "*")

    return union_all(map(read_orders, FILE_FORMATS))
