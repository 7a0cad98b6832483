"""Backtest order policies against historical demand to measure stock, lost sales and waste."""

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.digests import group_digest
from larder.operators import replay, scores
from larder.operators.demand import series_window
from larder.operators.features import longest_mean_column
from larder.operators.keyed import union_all
from larder.operators.products import with_category, with_shelf_life
from larder.operators.scenarios import Scenario, Scenarios, resolve_scenarios
from larder.plans.deliveries import demand_series_import
from larder.plans.outside_forecasts import forecast_attach
from larder.plans.retail import RetailTables
from larder.plans.training import Training
from larder.schemas import SERIES_KEYS, SERIES_DAY_KEYS, build_ddl
from larder.settings import DEFAULTS, OrderPolicy, PolicyMode, Settings
from larder.sources.tables import ORDER_POLICIES, read_table
from larder.storage.scratch import create_empty_df, materialized_meanwhile
from larder.storage.store import Commit, Store, Table

POSITIONS = Table(
    "positions", f"{build_ddl(SERIES_KEYS)}, {replay.POSITION_SCHEMA}", key=SERIES_KEYS
)
LEDGER = Table("ledger", f"{build_ddl(SERIES_DAY_KEYS)}, {replay.LEDGER_SCHEMA}")

_REPLAYED = ("demand", "forecast")
_TOTALS = ("total_demand", "total_sales", "lost_sales", "waste_quantity")
_LOSSES = ("total_demand", "lost_sales", "waste_quantity")
_RATIOS = ("service_level", "waste_rate", "inventory_turnover")
_ONE_DAY_LEAD_TIME = DEFAULTS.override({"replay": {"lead_time_days": 1}})
_TWO_DAY_LEAD_TIME = DEFAULTS.override({"replay": {"lead_time_days": 2}})


def backtest_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily stock ledger for each series, using its mean demand as the forecast."""
    return build_mean_demand_ledger(
        RetailTables(spark, data_dir, settings).feature_rows, settings
    )


def backtest_lead_time(
    spark: SparkSession, data_dir: str, settings: Settings = _TWO_DAY_LEAD_TIME
) -> DataFrame:
    """Return the ledger and in-transit units for a delivery lead time (two days by default)."""
    return replay.with_in_transit(backtest_ledger(spark, data_dir, settings))


def backtest_dated_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger using external forecasts and per-product shelf life.

    Each series starts on its first day with a forecast. Later missing forecasts default to zero.
    """
    has_started = F.bool_or("has_forecast").over(series_window())
    daily_df = (
        forecast_attach(spark, data_dir)
        .withColumn("started", has_started)
        .filter("started")
    )
    products = RetailTables(spark, data_dir).products
    histories = with_shelf_life(replay.build_series_histories(daily_df), products)
    return replay.ledger(
        replay.replay(histories, [Scenario()], F.col("expiration_days"))
    )


def model_forecast_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the ledger for the holdout period using the trained model's forecasts."""
    holdout = Training(RetailTables(spark, data_dir, settings)).holdout
    histories = replay.build_series_histories(
        holdout.withColumnRenamed("predicted_demand", "forecast")
    )
    return replay.ledger(_replay_histories(histories, settings))


def policy_backtest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backtest ``settings.policy``, write ``ledger`` and ``scores``, and return per-series scores.

    ``settings.replay`` sets the shelf life, the lead time and the initial stock.
    """
    with Store(spark, output_dir).commit() as commit:
        return publish_backtest(commit, backtest_ledger(spark, data_dir, settings))


def inventory_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute service level, waste rate and turnover per store, aggregated across its series."""
    series_scores = scores.series_scores(backtest_ledger(spark, data_dir, settings))
    store_scores = scores.pooled_scores(series_scores, ["store_id"])
    return store_scores.select("store_id", "series", *_TOTALS, *_RATIOS)


def inventory_levels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate replayed demand, closing stock, lost sales and waste by store and day."""
    return scores.daily_totals(
        backtest_ledger(spark, data_dir, settings), by=["store_id"]
    )


def imported_series_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the policy on each demand history uploaded as a ``series_*.csv`` file.

    Demand is summed by date and undated records are dropped. Each file needs at least three days.
    """
    keys = ["load_id", "file_id"]
    records = demand_series_import(spark, data_dir)
    daily_df = records.groupBy(*keys, "date").agg(F.sum("demand").alias("demand"))
    return compute_policy_scores(
        build_mean_demand_ledger(daily_df, settings, keys), keys
    )


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service level, waste and turnover for each configured policy across all series."""
    scenarios = resolve_scenarios(read_table(spark, data_dir, ORDER_POLICIES))
    series_scores = _compute_scenario_scores(
        RetailTables(spark, data_dir), scenarios, "policy_id"
    )
    policy_scores = scores.pooled_scores(series_scores, ["policy_id"])
    return policy_scores.select(
        "policy_id", "series", *_TOTALS, "units_ordered", *_RATIOS
    )


def best_policy_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the configured policy that minimizes units lost to stockouts and waste per SKU."""
    scenarios = resolve_scenarios(read_table(spark, data_dir, ORDER_POLICIES))
    series_scores = _compute_scenario_scores(
        RetailTables(spark, data_dir), scenarios, "policy_id"
    )
    best_policies = scores.best_policy(series_scores, ["sku"])
    return best_policies.select("sku", "policy_id", *_LOSSES, "service_level")


def mode_tradeoff_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare service level and waste across the three policy modes for each category."""
    tables = RetailTables(spark, data_dir)
    scenarios = [Scenario(OrderPolicy(mode)) for mode in PolicyMode]
    series_scores = with_category(
        _compute_scenario_scores(tables, scenarios, "policy_mode"), tables.products
    )
    group_keys = ["category", "policy_mode"]
    category_scores = scores.pooled_scores(series_scores, group_keys)
    return category_scores.select(*group_keys, *_LOSSES, "service_level", "waste_rate")


def backtest_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = _ONE_DAY_LEAD_TIME,
) -> DataFrame:
    """Replay month by month from checkpointed stock and open orders, and return monthly totals.

    The longest-window rolling mean is the daily forecast. Each month's ``ledger`` rows and the
    closing ``positions`` of all series share one commit, labeled with a digest of the month's
    input and settings. A rerun resumes from the checkpoint before the first month that is new or
    has changed, e.g. because of late-arriving data.
    """
    store = Store(spark, output_dir)
    daily_df = RetailTables(spark, data_dir, settings).feature_rows.withColumns(
        {
            "forecast": F.col(longest_mean_column(settings.features)),
            "month_start": F.trunc("date", "month"),
        }
    )
    monthly_histories = replay.build_series_histories(
        daily_df, [*SERIES_KEYS, "month_start"]
    )
    with materialized_meanwhile(
        monthly_histories, spark, partition_by="month_start"
    ) as histories:
        valid_commits = _get_valid_month_commits(store)
        positions = create_empty_df(spark, POSITIONS.schema)
        for month, label in _compute_month_labels(histories, valid_commits, settings):
            if month not in valid_commits or valid_commits[month].label != label:
                month_df = histories.filter(F.col("month_start") == month)
                # Invalidate all later months, since they started from this month's stale state.
                valid_commits = {
                    month: _replay_month(store, label, month_df, positions, settings)
                }
            positions = valid_commits[month].merged(POSITIONS)
    return scores.monthly_totals(read_resumed_ledger(store))


def read_resumed_ledger(store: Store) -> DataFrame:
    """Read the ledger written by :func:`backtest_resume`, using each month's latest replay."""
    monthly_ledgers = [
        commit.merged(LEDGER) for commit in _get_valid_month_commits(store).values()
    ]
    return union_all([create_empty_df(store.spark, LEDGER.schema), *monthly_ledgers])


def _get_valid_month_commits(store: Store) -> dict[datetime.date, Commit]:
    """Return the commits that are still valid, keyed by month.

    Replaying a month invalidates earlier commits for that month and all later months.
    """
    valid_commits: dict[datetime.date, Commit] = {}
    for commit in store.commits():
        replayed_month = datetime.date.fromisoformat(commit.label.rpartition("-")[0])
        valid_commits = {
            month: prior
            for month, prior in valid_commits.items()
            if month < replayed_month
        }
        valid_commits[replayed_month] = commit
    return valid_commits


def _compute_month_labels(
    histories: DataFrame, committed_months: Iterable[datetime.date], settings: Settings
) -> list[tuple[datetime.date, str]]:
    """Return (month, digest label) for each month with data or a prior commit, oldest first."""
    # Round away floating-point differences caused by summation order.
    rounded_columns = (
        F.transform(name, lambda units: F.rint(units * 1e9)) for name in _REPLAYED
    )
    settings_literal = F.lit(repr((settings.policy, settings.replay)))
    digest_expr = group_digest(
        *map(F.col, SERIES_DAY_KEYS), *rounded_columns, settings_literal
    )
    digests = dict.fromkeys(committed_months, "empty")
    digests.update(histories.groupBy("month_start").agg(digest_expr).collect())
    return [(month, f"{month}-{digest}") for month, digest in sorted(digests.items())]


def _replay_month(
    store: Store,
    label: str,
    histories: DataFrame,
    opening: DataFrame,
    settings: Settings,
) -> Commit:
    replayed = _replay_histories(histories, settings, opening)
    inactive_positions = opening.join(histories, SERIES_KEYS, "left_anti")
    closing = replay.compute_closing_positions(replayed).unionByName(inactive_positions)
    with store.commit(label) as commit:
        commit.merge_all([(LEDGER, replay.ledger(replayed)), (POSITIONS, closing)])
    return commit


def build_mean_demand_ledger(
    days: DataFrame, settings: Settings, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Build the ledger for series with at least three days, using mean demand as the forecast."""
    replayed = _replay_histories(
        replay.build_mean_forecast_histories(days, keys), settings
    )
    return replay.ledger(replayed, keys).drop("forecast")


def compute_policy_scores(
    ledger: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute the published totals and ratios for each series in a ledger."""
    return scores.series_scores(ledger, keys).select(*keys, "days", *_TOTALS, *_RATIOS)


def publish_backtest(commit: Commit, ledger: DataFrame) -> DataFrame:
    """Write the ``ledger`` and ``scores`` tables and return the scores."""
    return commit.write("scores", compute_policy_scores(commit.write("ledger", ledger)))


def _replay_histories(
    histories: DataFrame, settings: Settings, positions: DataFrame | None = None
) -> DataFrame:
    replay_settings = settings.replay
    scenario = Scenario(
        settings.policy, replay_settings.lead_time_days, replay_settings.initial_stock
    )
    return replay.replay(
        histories, [scenario], replay_settings.shelf_life_days, positions
    )


def _compute_scenario_scores(
    tables: RetailTables, scenarios: Scenarios, label: str
) -> DataFrame:
    """Score each series and scenario using per-SKU shelf life.

    ``label`` names the column that identifies the scenario.
    """
    histories = with_shelf_life(
        replay.build_mean_forecast_histories(tables.feature_rows), tables.products
    )
    keys = [label, *SERIES_KEYS]
    ledger = replay.ledger(
        replay.replay(histories, scenarios, F.col("expiration_days")), keys
    )
    return scores.series_scores(ledger, keys)
