"""Check reports against hand-calculated results for small inputs."""

import json

import pytest

from larder.plans import backtest, demand, outside_forecasts, reports
from tests.support import day, utc_timestamp, rows, make_sale, write_tables


def count(day_number: int, quantity: float, sku: str = "A", **columns) -> dict:
    """Build a raw stock count or write-off record for day ``day_number``."""
    return {"date": str(day(day_number)), "sku": sku, "quantity": quantity, **columns}


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    """Write a five-day sales history for one SKU, with stockouts on days 3, 4 and 6."""
    return write_tables(
        tmp_path_factory.mktemp("week"),
        till_sales=[
            make_sale(1, 10),
            make_sale(2, 20),
            make_sale(3, 6),
            make_sale(5, 12),
        ],
        stock_balances=[
            count(2, 5),
            count(3, 0),
            count(4, 2),
            count(4, -3),
            count(6, 0),
        ],
        product_master=[
            {"sku": "A", "category": "Milk", "expiration_days": "3"},
            {"sku": "A", "category": "Dairy", "expiration_days": "n/a"},
        ],
        write_offs=[
            count(2, 15, reason="Expired ", amount=30),
            count(2, -3, reason="EXPIRED", amount=-6),
            count(40, 1, reason=" "),
            {**count(1, 4, "B", reason="expired"), "date": None},
        ],
    )


def test_missing_stock_count_ends_stockout_period(spark, week):
    assert rows(demand.stockout_spells(spark, week)) == [
        ("A", day(3), day(4), 2, 6, 1),
        ("A", day(6), day(6), 1, 0, 0),
    ]


def test_hidden_demand_on_stockout_days_uses_trailing_mean(spark, week):
    assert rows(demand.hidden_demand_by_sku(spark, week)) == [
        ("A", 5, 2, 0.4, 48, 9 + 15)
    ]


def test_daily_demand_is_joined_with_stock_write_offs_and_products(spark, week):
    assert rows(demand.modeling_dataset(spark, week)) == [
        ("S", "A", day(1), 10, None, False, 0, "Dairy", 3),
        ("S", "A", day(2), 20, 5, False, 12, "Dairy", 3),
        ("S", "A", day(3), 6, 0, True, 0, "Dairy", 3),
        ("S", "A", day(5), 12, None, False, 0, "Dairy", 3),
    ]


def test_write_off_rate_is_null_for_month_without_demand(spark, week):
    assert rows(reports.write_off_rate(spark, week)) == [
        ("A", day(1), 48, 12, 0.25),
        ("A", day(32), 0, 1, None),
    ]


def test_write_off_reasons_are_grouped_ignoring_case_and_padding(spark, week):
    assert rows(reports.write_offs_by_reason(spark, week)) == [
        ("Dairy", "expired", 2, 12, 24),
        ("Dairy", "unknown", 1, 1, 0),
        ("unknown", "expired", 1, 4, 0),
    ]


def test_superseded_forecast_is_scored_at_its_own_horizon(spark, tmp_path):
    def make_response(day_number: int, *points: dict) -> dict:
        return {
            **{
                "request_id": day_number,
                "store_id": "S",
                "sku": "A",
                "http_status": 200,
            },
            "requested_at": utc_timestamp(f"{day(day_number)}T23:30"),
            "body": json.dumps({"method": "m", "forecast": points}),
        }

    day_2, day_3 = str(day(2)), str(day(3))
    point_with_interval = {"date": day_2, "value": 12, "lower": 10, "upper": 14}
    responses = [
        make_response(1, point_with_interval, {"date": day_3, "value": 15}),
        make_response(2, {"date": day_3, "value": 24, "lower": 20, "upper": 28}),
    ]
    sales = [make_sale(2, 10), make_sale(3, 30)]
    data_dir = write_tables(tmp_path, till_sales=sales, forecast_responses=responses)
    assert rows(outside_forecasts.forecast_horizon_accuracy(spark, data_dir)) == [
        ("m", 1, 2, (2 + 6) / 40, (2 - 6) / 40, 2, 0.5),
        ("m", 2, 1, 0.5, -0.5, 0, None),
    ]


def test_best_policy_minimizes_lost_sales_and_waste_and_breaks_ties_by_id(
    spark, tmp_path
):
    """The backtest covers three days. SKU A's initial stock left unsold after the first expires."""
    initial_stocks = [0, 5, 5, 20]
    daily_demand = {"A": 4, "B": 9}
    data_dir = write_tables(
        tmp_path,
        till_sales=[
            make_sale(n, units, sku)
            for n in range(1, 7)
            for sku, units in daily_demand.items()
        ],
        product_master=[{"sku": "A", "expiration_days": "2"}],
        order_policies=[
            {"policy_id": n, "initial_stock": units}
            for n, units in enumerate(initial_stocks)
        ],
    )
    assert rows(backtest.best_policy_per_sku(spark, data_dir)) == [
        ("A", 1, 12, 1, 1, 1 - 1 / 12),
        ("B", 3, 27, 0, 0, 1),
    ]
