"""End-to-end tests for the nightly replenishment job."""

import json
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from larder.errors import InputError, StageFailed
from larder.operators.features import get_latest_rows
from larder.plans import nightly
from larder.plans.backtest_sql import BACKTEST_LEDGER, POLICY_BACKTEST_JOB
from larder.plans.features_sql import FEATURE_TABLE
from larder.plans.ingestion import source_fallback_job
from larder.plans.ordering_sql import order_quantity, with_stock_and_shelf_life
from larder.plans.reports_sql import RUN_SUMMARY
from larder.storage.store import Store
from tests.support import (
    SMALL_MODEL_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    raw_table,
    rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Store(spark, str(tmp_path_factory.mktemp("nightly")))


@pytest.fixture(scope="module")
def result(spark, odd_dir, store):
    return nightly.replenishment_job(spark, odd_dir, store.root, SMALL_MODEL_SETTINGS)


def test_orders_and_scores_match_reference_sql_for_every_series(odd_dir, store, result):
    forecasts_sql = f"""
    SELECT DISTINCT store_id, sku, predicted_demand AS forecast_demand
    FROM ({FEATURE_TABLE}) LEFT JOIN written USING (store_id, sku)
    """
    expected_sql = f"""
    SELECT inputs.*, {order_quantity()} AS order_qty, service_level, lost_sales, waste_quantity
    FROM ({with_stock_and_shelf_life(forecasts_sql)}) inputs
    LEFT JOIN ({POLICY_BACKTEST_JOB}) USING (store_id, sku)
    """
    saved_forecasts = store.latest().read("forecasts").toArrow()
    assert_same_rows(
        result.toArrow(), run_sql(expected_sql, odd_dir, written=saved_forecasts)
    )


def test_all_outputs_are_written(odd_dir, store, result):
    run = store.latest(having="model")
    assert rows(run.read("orders")) == rows(result, *run.read("orders").columns)
    assert_matches_sql(run.read("ledger"), BACKTEST_LEDGER, odd_dir)
    assert_matches_sql(run.read("scores"), POLICY_BACKTEST_JOB, odd_dir)
    non_order_filter = "metric NOT LIKE 'order%'"
    summary_df = run.read("summary").filter(non_order_filter)
    assert_matches_sql(
        summary_df, f"FROM ({RUN_SUMMARY}) WHERE {non_order_filter}", odd_dir
    )
    assert run.read("metrics").first().wape > 0


def test_failure_reports_stage_name_and_preserves_previous_run(
    spark, odd_dir, store, result
):
    previous_run = store.latest()
    with mock.patch.object(
        nightly, "publish_backtest", side_effect=OSError("disk full")
    ):
        with pytest.raises(StageFailed, match="stage 'replay' failed: disk full"):
            nightly.replenishment_job(spark, odd_dir, store.root, SMALL_MODEL_SETTINGS)
    assert store.latest() == previous_run
    assert rows(
        nightly.replenishment_job(spark, odd_dir, store.root, SMALL_MODEL_SETTINGS)
    ) == rows(result)
    assert store.latest().number > previous_run.number


def test_missing_required_column_fails_fast(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path / "input")
    without_quantity = raw_table("write_offs", []).drop_columns("quantity")
    pq.write_table(without_quantity, f"{data_dir}/write_offs.parquet")
    with pytest.raises(
        StageFailed, match="'check inputs'.*losses.*quantity"
    ) as exc_info:
        nightly.replenishment_job(spark, data_dir, output_dir)
    assert isinstance(exc_info.value.__cause__, InputError)
    assert not Path(output_dir).exists()


def test_settings_overrides_apply_to_every_stage(spark, odd_dir, result):
    settings = SMALL_MODEL_SETTINGS.override(
        {
            "demand": {
                "fill_missing_dates": True,
                "censoring_method": "impute_rolling",
            },
            "features": {"lags": [1, 7], "windows": []},
            "policy": {"round_to_pallet": True, "pallet_size": 12},
            "replay": {"enabled": False},
        }
    )
    orders = nightly.replenishment_job(spark, odd_dir, settings=settings).collect()
    assert len(orders) > result.count()
    assert {order.order_qty % 12 for order in orders if order.order_qty} == {0}
    assert {order.service_level for order in orders} == {None}


def test_runs_on_csv_input_with_only_required_columns(spark, tmp_path, output_dir):
    sales_lines = "".join(f"{day_number}.1.2024,A,5\n" for day_number in range(1, 15))
    (tmp_path / "sales.csv").write_text(f"Datum,Artikel,Menge\n{sales_lines}")
    (tmp_path / "inventory.csv").write_text("Artikel,Menge\nA,2\n")
    (tmp_path / "products.csv").write_text("Artikel\nA\nA\n")
    settings = SMALL_MODEL_SETTINGS.override({"source": {"format": "csv"}})
    orders_df = nightly.replenishment_job(spark, str(tmp_path), output_dir, settings)
    assert rows(orders_df, "store_id", "sku", "expiration_days", "order_qty") == [
        ("ALL", "A", 7, 3)
    ]
    summary = dict(rows(Store(spark, output_dir).latest().read("summary")))
    assert (summary["products_duplicates"], summary["losses_rows"]) == (1, 0)


def test_runs_on_single_ingested_load(spark, tmp_path):
    sales = [
        {"Период": f"{day_number}.1.2024", "Код": "A", "Количество": 5}
        for day_number in range(1, 15)
    ]
    bodies = {
        "sales": sales,
        "inventory": [{"Date": "31.12.2024", "Code": "A", "balance": 1}],
        "products": {
            "items": [{"item_code": "A", "item_information": [{"ExpirationDays": 0.8}]}]
        },
        "losses": [],
    }
    responses = [
        {
            "response_id": n,
            "load_id": 7,
            "feed": feed,
            "http_status": 200,
            "body": json.dumps(body),
        }
        for n, (feed, body) in enumerate(bodies.items())
    ]
    loads_dir = str(tmp_path / "loads")
    source_fallback_job(
        spark, write_tables(tmp_path / "raw", feed_responses=responses), loads_dir
    )
    settings = SMALL_MODEL_SETTINGS.override(
        {"source": {"format": "load", "load_id": 7}}
    )
    orders_df = nightly.replenishment_job(spark, loads_dir, settings=settings)
    assert rows(orders_df, "forecast_demand", "current_stock", "order_qty") == [
        (5, 1, 3)
    ]
