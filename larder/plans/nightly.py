"""Nightly pipeline that builds a model, forecasts, orders and policy scores from the raw inputs."""

from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.concurrency import run_concurrently
from larder.plans.backtest import build_mean_demand_ledger, publish_backtest
from larder.plans.progress import write_report, stage
from larder.plans.reports import compute_order_metrics, compute_preparation_metrics
from larder.plans.retail import RetailTables
from larder.plans.training import Training
from larder.schemas import KINDS, SERIES_KEYS
from larder.settings import DEFAULTS, Settings
from larder.storage.scratch import materialize
from larder.storage.store import Store


def replenishment_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run all stages and return each series' order joined with its policy backtest scores.

    Writes ``model``, ``metrics``, ``forecasts``, ``orders``, ``ledger``, ``scores`` and ``summary``
    in one atomic commit: readers see the previous run's results until the last stage finishes.

    Raises:
        StageFailed: If a stage fails. Includes the name of that stage.
    """
    tables = RetailTables(spark, data_dir, settings)
    training = Training(tables, counted=True)
    with Store(spark, output_dir).commit(needs="orders") as commit:
        with stage(spark, "check inputs"):
            for kind in KINDS:
                tables.raw(kind)
        with stage(spark, "build features"):
            tables.store_sales_and_stock()
            features_df = training.features

        def train_and_order() -> DataFrame:
            with stage(spark, "train"):
                training.fit()
            _, written_orders_df = run_concurrently(
                spark, call, [save_model, forecast_and_order]
            )
            return written_orders_df

        def save_model() -> None:
            with stage(spark, "save model"):
                training.publish(commit)

        def forecast_and_order() -> DataFrame:
            with stage(spark, "forecast"):
                forecasts_df = commit.write("forecasts", training.forecasts)
            with stage(spark, "order"):
                return commit.write("orders", tables.orders(forecasts_df))

        def backtest_and_compute_metrics() -> tuple[DataFrame, DataFrame]:
            with stage(spark, "replay"):
                history_df = features_df.filter(F.lit(settings.replay.enabled))
                backtest_df = publish_backtest(
                    commit, build_mean_demand_ledger(history_df, settings)
                )
            with stage(spark, "count"):
                return backtest_df, materialize(compute_preparation_metrics(tables))

        # Boosting runs hundreds of short jobs; model-independent work fills the idle time between.
        orders_df, (scores_df, metrics_df) = run_concurrently(
            spark, call, [train_and_order, backtest_and_compute_metrics]
        )
        with stage(spark, "summarize"):
            write_report(
                commit,
                "summary",
                metrics_df.unionByName(compute_order_metrics(orders_df)),
            )
    series_scores_df = scores_df.select(
        *SERIES_KEYS, "service_level", "lost_sales", "waste_quantity"
    )
    return orders_df.join(series_scores_df, SERIES_KEYS, "left")
