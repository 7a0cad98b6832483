"""Multi-load jobs train models and compute orders for each load independently."""

import numpy as np
import pytest

from larder.errors import InputError
from larder.plans import site_runs
from larder.plans.site_runs_sql import LOAD_ORDERS_OF_FORECASTS
from larder.sources.loads import read_current_rows
from larder.storage.store import Store
from tests.support import (
    SMALL_MODEL_SETTINGS,
    assert_same_rows,
    day,
    make_feed_responses,
    get_sample_data_dir,
    rows,
    run_sql,
    write_tables,
)


def make_constant_sales_load(
    load_id: int, quantity: int, days: range, **bodies: object
) -> list[dict]:
    """Build feed responses for a site selling a constant quantity of one SKU on the given days."""
    sales = [
        {"date": str(day(day_number)), "sku": "A", "qty": quantity}
        for day_number in days
    ]
    return make_feed_responses(load_id, sales=sales, **bodies)


def test_orders_match_reference_sql_and_forecasts_track_recent_demand(
    spark, output_dir
):
    data_dir = get_sample_data_dir("sf0.01")
    orders = site_runs.load_replenishment_job(spark, data_dir, output_dir).toArrow()
    assert_same_rows(
        orders, run_sql(LOAD_ORDERS_OF_FORECASTS, data_dir, forecasts=orders)
    )
    forecast = orders["forecast_demand"].to_numpy()
    recent_mean = orders["recent_mean"].to_numpy()
    assert np.isfinite(forecast).all() and len(set(forecast)) > len(forecast) / 2
    assert np.mean(np.abs(forecast - recent_mean) <= 0.5 * np.abs(recent_mean)) >= 0.65
    rescored_orders = site_runs.load_scoring_job(spark, data_dir, model_dir=output_dir)
    assert_same_rows(rescored_orders.toArrow(), orders)


def test_loads_are_isolated_and_rerun_overwrites_only_its_input_loads(
    spark, tmp_path, output_dir
):
    stock = [{"date": "31.12.2024", "sku": "A", "balance": 2}]
    initial_responses = [
        *make_constant_sales_load(1, 5, range(1, 14), inventory=stock),
        *make_constant_sales_load(2, 700, range(1, 24)),
        *make_constant_sales_load(3, 5, range(1, 13)),
        *make_constant_sales_load(4, 5, range(1, 24))[1:],
    ]

    def run_job(name: str, responses: list[dict]) -> list[tuple]:
        data_dir = write_tables(tmp_path / name, feed_responses=responses)
        orders = site_runs.load_replenishment_job(spark, data_dir, output_dir)
        return rows(orders, "load_id", "train_rows", "forecast_demand", "order_qty")

    assert run_job("first", initial_responses) == [(1, 8, 5, 3), (2, 16, 700, 700)]
    store = Store(spark, output_dir)
    assert rows(store.latest().read("untrained_loads")) == [(3, "feed")]
    assert rows(store.latest().read("unserved_loads")) == [(4, "sales: no reply")]
    assert rows(read_current_rows(store, site_runs.METRICS)) == [
        (1, 8, 2, 0, 0),
        (2, 16, 4, 0, 0),
    ]
    assert rows(read_current_rows(store, site_runs.SCORES), "load_id", "days") == [
        (1, 10),
        (2, 20),
    ]
    assert rows(read_current_rows(store, site_runs.SUMMARY)) == [
        (1, 14, 13, 0, 1, 3),
        (2, 23, 23, 0, 1, 700),
        (3, 12, 12, 0, 0, 0),
        (4, 0, 0, 0, 0, 0),
    ]
    assert run_job("second", make_constant_sales_load(2, 9, range(1, 14))) == [
        (1, 8, 5, 3),
        (2, 8, 9, 9),
    ]


def test_missing_dates_and_stockouts_are_imputed_per_load(spark, tmp_path, output_dir):
    zero_stock = [{"date": "31.12.2024", "sku": "A", "balance": 0}]
    responses = make_constant_sales_load(1, 4, range(354, 367, 2), inventory=zero_stock)
    data_dir = write_tables(
        tmp_path,
        feed_responses=responses + make_constant_sales_load(2, 4, range(344, 367)),
    )
    corrections = {"fill_missing_dates": True, "censoring_method": "impute_rolling"}
    settings = SMALL_MODEL_SETTINGS.override(
        {"demand": {**corrections, "outlier_method": "zscore"}}
    )
    orders = site_runs.load_replenishment_job(
        spark, data_dir, output_dir, settings=settings
    )
    recent_means = dict(rows(orders, "load_id", "recent_mean"))
    assert recent_means == pytest.approx({1: (8 + 16 / 7) / 6, 2: 4})
    summary = read_current_rows(Store(spark, output_dir), site_runs.SUMMARY)
    assert rows(summary, "demand_rows", "censored_rows") == [(13, 1), (23, 0)]


def test_scoring_uses_stored_models_and_reports_unscored_loads(
    spark, tmp_path, output_dir
):
    def make_multi_sku_load(**quantities: int) -> list[dict]:
        sales = [
            {"date": str(day(day_number)), "sku": sku, "qty": quantity}
            for sku, quantity in quantities.items()
            for day_number in range(1, 14)
        ]
        return make_feed_responses(1, sales=sales)

    def train(name: str, responses: list[dict], overrides: dict) -> None:
        data_dir = write_tables(tmp_path / name, feed_responses=responses)
        settings = SMALL_MODEL_SETTINGS.override(overrides)
        site_runs.load_replenishment_job(spark, data_dir, model_dir, settings=settings)

    model_dir = str(tmp_path / "models")
    days = range(1, 14)
    train(
        "old",
        make_multi_sku_load(C=1, D=1) + make_constant_sales_load(2, 5, days),
        {"features": {"windows": [3, 5]}},
    )
    # The stump splits on the SKU code, the first feature that separates B from C.
    stump_overrides = {"model": {"trees": 1, "max_depth": 1, "learning_rate": 1.0}}
    train(
        "new",
        make_multi_sku_load(B=4, C=8) + make_constant_sales_load(3, 5, days),
        stump_overrides,
    )

    other_responses = [
        *make_constant_sales_load(2, 5, days),
        *make_constant_sales_load(3, 5, days[:2]),
        *make_constant_sales_load(4, 5, days),
    ]
    scoring_dir = write_tables(
        tmp_path / "later",
        feed_responses=make_multi_sku_load(A=6, B=6, C=6) + other_responses,
    )
    orders = site_runs.load_scoring_job(
        spark, scoring_dir, output_dir, model_dir=model_dir
    )
    assert rows(orders, "load_id", "sku", "train_rows", "recent_mean", "order_qty") == [
        (1, "A", 16, 6, 4),
        (1, "B", 16, 6, 4),
        (1, "C", 16, 6, 8),
    ]
    assert rows(
        Store(spark, output_dir).latest().read("unscored_loads"), "load_id", "reason"
    ) == [
        (2, "trained on other features"),
        (3, "too little history"),
        (4, "no model"),
    ]


def test_scoring_requires_training_run_and_separate_output_dir(
    spark, empty_dir, output_dir
):
    with pytest.raises(InputError, match="no finished run"):
        site_runs.load_scoring_job(spark, empty_dir, model_dir=output_dir)
    with pytest.raises(InputError, match="own folder"):
        site_runs.load_scoring_job(
            spark, empty_dir, output_dir, model_dir=f"{output_dir}/"
        )


def test_empty_input_produces_no_orders(spark, empty_dir):
    assert site_runs.load_replenishment_job(spark, empty_dir).collect() == []
