"""Nightly pipeline for all sites, from landed deliveries to model-based orders.

``load_id`` is part of every key, so loads stay isolated while sharing the same Spark jobs. No step
needs a whole load in one task, so the data may be heavily skewed toward one site. Between
training runs, the stored models can generate orders for later deliveries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.functions.metrics import bias, wape
from larder.operators import features
from larder.operators.censoring import correct_censored, flag_censored
from larder.operators.demand import fill_missing_dates
from larder.operators.forecaster import MIN_TRAINING_ROWS
from larder.operators.keyed import lookup, lookup_all
from larder.operators.ordering import order_inputs, recommend_orders
from larder.operators.outliers import remove_outliers_by_group
from larder.operators.replay import LEDGER_SCHEMA
from larder.operators.site_models import GroupModels
from larder.operators.splitting import time_split_by_group
from larder.operators.stock import stock_on_hand, flag_stockout_days
from larder.plans.backtest import build_mean_demand_ledger, compute_policy_scores
from larder.plans.ordering import order_totals
from larder.plans.progress import quarantine_rows, stage
from larder.schemas import (
    INVENTORY,
    PRODUCTS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SKU_DAY_KEYS,
    build_ddl,
)
from larder.settings import DEFAULTS, DemandSettings, Settings
from larder.sources import loads
from larder.sources.feeds import DEFAULT_PERIOD, Period
from larder.storage.scratch import materialize
from larder.storage.store import Commit, Store

_LOAD = ["load_id"]
_LOAD_SERIES = [*_LOAD, *SERIES_KEYS]
_COUNTS = ("clean_rows", "demand_rows", "censored_rows", "order_rows", "order_units")

MODELS = loads.define_load_table(
    "models",
    "train_rows bigint, unit double, features array<string>, edges array<array<double>>, "
    "depth int, splits binary",
)
SKU_CODES = loads.define_load_table("sku_codes", "sku string, sku_code int")
METRICS = loads.define_load_table(
    "metrics", "train_rows bigint, test_rows bigint, wape double, bias double"
)
FORECASTS = loads.define_load_table(
    "forecasts",
    f"{build_ddl(SERIES_KEYS)}, last_date date, recent_mean double, predicted_demand double",
)
ORDERS = loads.define_load_table(
    "orders",
    f"{build_ddl(SERIES_KEYS)}, source string, train_rows bigint, recent_mean double, forecast_demand double, "
    "current_stock double, expiration_days double, order_qty bigint",
)
LEDGER = loads.define_load_table(
    "ledger", f"{build_ddl(SERIES_DAY_KEYS)}, {LEDGER_SCHEMA}"
)
SCORES = loads.define_load_table(
    "scores",
    f"{build_ddl(SERIES_KEYS)}, days bigint, total_demand double, total_sales double, lost_sales double, "
    "waste_quantity double, service_level double, waste_rate double, inventory_turnover double",
)
SUMMARY = loads.define_load_table(
    "summary", ", ".join(f"{name} bigint" for name in _COUNTS)
)


def load_replenishment_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest each load from its feed or CSV files, train a model per load, and return the orders.

    In addition to ``loads`` and the four cleaned tables, writes each load's ``models``,
    ``sku_codes``, ``metrics``, ``forecasts``, ``orders``, ``ledger``, ``scores`` and ``summary``.
    A rerun overwrites the loads in its input. Loads without a source are quarantined in
    ``unserved_loads``, and those with too few rows in ``untrained_loads``.

    Raises:
        StageFailed: A stage failed. The exception includes the stage name.
    """
    store = Store(spark, output_dir)
    with store.commit() as commit:
        sources, clean_rows = _ingest(commit, data_dir, period)
        with stage(spark, "correct demand"):
            flagged_demand = materialize(
                _build_flagged_demand(clean_rows, settings.demand)
            )
            history = correct_censored(
                flagged_demand, settings.demand.censoring_method, _LOAD
            )
        with stage(spark, "train and replay"):
            sku_codes = features.build_sku_codes_by_group(history, _LOAD)
            [stored_codes] = loads.write_load_tables(commit, [(SKU_CODES, sku_codes)])
            models, predictions = _train(history, stored_codes, settings)
            replay_input = predictions.filter(F.lit(settings.replay.enabled))
            training_outputs = [
                (MODELS, models.table),
                (METRICS, _compute_metrics(predictions)),
                (FORECASTS, _get_latest_forecasts(predictions)),
                (
                    LEDGER,
                    build_mean_demand_ledger(replay_input, settings, _LOAD_SERIES),
                ),
            ]
            _, metrics, forecasts, ledger = loads.write_load_tables(
                commit, training_outputs
            )
        with stage(spark, "order"):
            orders = lookup_all(
                _build_orders(forecasts, clean_rows, settings),
                [sources, metrics],
                _LOAD,
            )
            scores = compute_policy_scores(ledger, _LOAD_SERIES)
            orders, _ = loads.write_load_tables(
                commit, [(ORDERS, orders), (SCORES, scores)]
            )
        with stage(spark, "summarize"):
            loads.write_load_tables(
                commit,
                [
                    (
                        SUMMARY,
                        _build_summary(sources, clean_rows, flagged_demand, orders),
                    )
                ],
            )
            quarantine_rows(
                commit, "untrained_loads", _find_loads_without_results(sources, metrics)
            )
    return loads.read_current_rows(store, ORDERS)


def load_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    settings: Settings = DEFAULTS,
    *,
    model_dir: str,
) -> DataFrame:
    """Ingest each load and return orders generated with its stored model, without retraining.

    ``model_dir`` is the output directory of ``load_replenishment_job``. Each load uses the model
    and SKU codes from its latest run there; SKUs added since then get the unseen-SKU code.
    In addition to ``loads`` and the cleaned tables, writes ``forecasts`` and ``orders``. A rerun
    overwrites the loads in its input. Loads without a source are quarantined in ``unserved_loads``,
    and any other loads without orders in ``unscored_loads``, each with a ``reason``.

    Raises:
        InputError: ``model_dir`` has no completed training run, or is also the output directory.
        StageFailed: A stage failed. The exception includes the stage name.
    """
    model_store = Store(spark, model_dir)
    store = Store(spark, output_dir)
    if store.root.rstrip("/") == model_dir.rstrip("/"):
        raise InputError("scoring into the models' own folder would retire the models")
    model_store.latest(having=SKU_CODES.name)
    stored_models, stored_codes = (
        loads.read_current_rows(model_store, table) for table in (MODELS, SKU_CODES)
    )
    feature_cols = features.feature_columns(settings.features)
    features_match = F.col("features").eqNullSafe(F.lit(feature_cols))
    with store.commit() as commit:
        sources, clean_rows = _ingest(commit, data_dir, period)
        with stage(spark, "forecast"):
            flagged_demand = _build_flagged_demand(clean_rows, settings.demand)
            history = correct_censored(
                flagged_demand, settings.demand.censoring_method, _LOAD
            )
            latest_features = features.get_latest_rows(
                _build_feature_rows(history, settings), by=_LOAD
            )
            models = GroupModels(
                _LOAD,
                feature_cols,
                settings.model.block_rows,
                stored_models.filter(features_match),
            )
            predictions = models.predict(
                materialize(
                    features.with_sku_code(latest_features, stored_codes, _LOAD)
                )
            )
            latest_forecasts = predictions.withColumnRenamed("date", "last_date")
            [forecasts] = loads.write_load_tables(
                commit, [(FORECASTS, latest_forecasts)]
            )
        with stage(spark, "order"):
            model_metadata = stored_models.select(
                *_LOAD, "train_rows", features_match.alias("fits")
            )
            orders = lookup_all(
                _build_orders(forecasts, clean_rows, settings),
                [sources, model_metadata],
                _LOAD,
            )
            loads.write_load_tables(commit, [(ORDERS, orders)])
            unscored = lookup(
                _find_loads_without_results(sources, forecasts), model_metadata, _LOAD
            )
            quarantine_rows(commit, "unscored_loads", _with_unscored_reason(unscored))
    return loads.read_current_rows(store, ORDERS)


def _ingest(
    commit: Commit, data_dir: str, period: Period
) -> tuple[DataFrame, DataFrame]:
    """Clean and publish the deliveries, and return each load's source and the cleaned rows."""
    with stage(commit.spark, "ingest"):
        sources, deliveries = loads.read_deliveries(commit.spark, data_dir, period)
        quarantine_rows(
            commit, "unserved_loads", loads.find_loads_without_source(sources)
        )
        return sources, loads.publish_clean_tables(commit, sources, deliveries)


def _find_loads_without_results(sources: DataFrame, results: DataFrame) -> DataFrame:
    loads_with_source = sources.dropna(subset="source").select(*_LOAD, "source")
    return loads_with_source.join(results.select(_LOAD).distinct(), _LOAD, "left_anti")


def _with_unscored_reason(unscored: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("fits").isNull(), "no model")
        .when(F.col("fits"), "too little history")
        .otherwise("trained on other features")
    )
    return unscored.select(*_LOAD, "source", reason.alias("reason"))


def _build_flagged_demand(rows: DataFrame, options: DemandSettings) -> DataFrame:
    demand = loads.aggregate_demand_by_load(rows).drop("measure")
    if options.remove_outliers:
        method = options.outlier_method
        factor = options.outlier_factor
        demand = remove_outliers_by_group(materialize(demand), _LOAD, method, factor)
    if options.fill_missing_dates:
        demand = fill_missing_dates(demand, by=_LOAD).drop("filled")
    inventory = loads.filter_by_kind(rows, INVENTORY).filter(F.lit(options.censoring))
    return flag_censored(
        demand, flag_stockout_days(inventory, _LOAD), [*_LOAD, *SKU_DAY_KEYS]
    )


def _build_feature_rows(history: DataFrame, settings: Settings) -> DataFrame:
    enriched = features.with_recent_mean(history, _LOAD)
    return features.build_complete_features(enriched, settings.features, _LOAD)


def _train(
    history: DataFrame, codes: DataFrame, settings: Settings
) -> tuple[GroupModels, DataFrame]:
    """Fit a model per load with enough feature rows, and return the models and the scored rows."""
    encoded = features.with_sku_code(
        _build_feature_rows(history, settings), codes, _LOAD
    )
    split = time_split_by_group(encoded, _LOAD, settings.model.train_fraction)
    split = materialize(split.filter(F.col("group_rows") >= MIN_TRAINING_ROWS))
    feature_cols = features.feature_columns(settings.features)
    models = GroupModels.fit(
        split.filter("is_train"), _LOAD, feature_cols, settings.model
    )
    return models, materialize(models.predict(split).drop(*feature_cols))


def _compute_metrics(predictions: DataFrame) -> DataFrame:
    is_test = ~F.col("is_train")
    holdout_cols = [
        F.when(is_test, F.col(name)) for name in ("demand", "predicted_demand")
    ]
    return predictions.groupBy(_LOAD).agg(
        F.count_if("is_train").alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        wape(*holdout_cols).alias("wape"),
        bias(*holdout_cols).alias("bias"),
    )


def _get_latest_forecasts(predictions: DataFrame) -> DataFrame:
    return features.get_latest_rows(predictions, by=_LOAD).withColumnRenamed(
        "date", "last_date"
    )


def _build_orders(
    forecasts: DataFrame, rows: DataFrame, settings: Settings
) -> DataFrame:
    stock = stock_on_hand(loads.filter_by_kind(rows, INVENTORY), _LOAD)
    inputs = order_inputs(forecasts, stock, loads.filter_by_kind(rows, PRODUCTS), _LOAD)
    return recommend_orders(inputs, settings.policy).join(forecasts, _LOAD_SERIES)


def _build_summary(
    sources: DataFrame, rows: DataFrame, flagged_demand: DataFrame, orders: DataFrame
) -> DataFrame:
    row_count = F.count("*")
    censored_count = F.count_if("censored")
    metric_dfs = [
        rows.groupBy(_LOAD).agg(row_count.alias("clean_rows")),
        flagged_demand.groupBy(_LOAD).agg(
            row_count.alias("demand_rows"), censored_count.alias("censored_rows")
        ),
        order_totals(orders, _LOAD),
    ]
    return lookup_all(sources, metric_dfs, _LOAD, dict.fromkeys(_COUNTS, 0))
