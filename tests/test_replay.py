"""Stock ledger tests: worked examples, inventory balance invariants and resumed replays."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from larder.functions.order_rules import order_quantity
from larder.operators import replay
from larder.operators.accuracy import attach_forecast
from larder.operators.scenarios import Scenario
from larder.plans.backtest import policy_backtest_job
from larder.schemas import SERIES_KEYS
from larder.settings import DEFAULTS, OrderPolicy, PolicyMode
from larder.storage.scratch import materialize
from larder.storage.store import Store
from tests.support import (
    DEMAND_SCHEMA,
    assert_same_rows,
    collect_by_date,
    day,
    rows,
    series,
)

KEYS = ["policy_id", *SERIES_KEYS]
SCENARIOS = [
    Scenario(policy_id=1),
    Scenario(OrderPolicy(PolicyMode.WASTE_FIRST, 0, 12, True, 5), 1, 0, policy_id=2),
    Scenario(OrderPolicy(PolicyMode.SERVICE_FIRST, 9, 4), 25, 300.5, policy_id=3),
]


def build_series_ledger(spark, demand, forecast, shelf_life=7, **scenario_kwargs):
    """Build the ledger for a single series with a constant forecast."""
    histories = replay.build_series_histories(
        attach_forecast(series(spark, *demand), forecast)
    )
    scenario = Scenario(**scenario_kwargs)
    return materialize(replay.ledger(replay.replay(histories, [scenario], shelf_life)))


def replay_scenarios(daily_df, positions=None, scenarios=SCENARIOS):
    """Replay daily demand under every scenario, parsing each SKU as its shelf life."""
    shelf_life = F.col("sku").cast("double")
    return replay.replay(
        replay.build_series_histories(daily_df), scenarios, shelf_life, positions
    )


def replay_in_three_batches(daily_df, scenarios=SCENARIOS):
    """Replay 60 days in 20-day batches, resuming each from the previous closing positions."""
    positions, ledgers = None, []
    for start in (1, 21, 41):
        batch_df = daily_df.filter(F.col("date").between(day(start), day(start + 19)))
        replayed = replay_scenarios(batch_df, positions, scenarios)
        ledgers.append(replay.ledger(replayed, KEYS))
        closing = replay.compute_closing_positions(replayed, KEYS)
        if positions is not None:
            closing = closing.unionByName(positions.join(closing, KEYS, "left_anti"))
        positions = materialize(closing)
    return ledgers[0].union(ledgers[1]).union(ledgers[2])


@pytest.fixture(scope="module")
def random_days(spark):
    rng = random.Random(11)
    records = [
        (
            f"S{store}",
            shelf_life,
            day(day_number),
            rng.uniform(-3, 20),
            rng.uniform(-2, 25),
        )
        for store in range(25)
        for shelf_life in ("-1", "0.5", "1", "1.5", "2", "3", "7", "720")
        for day_number in rng.sample(range(1, 61), rng.choice([1, 2, 9, 45]))
    ]
    return materialize(
        spark.createDataFrame(records, f"{DEMAND_SCHEMA}, forecast double")
    )


def test_stock_batches_expire_and_sell_in_fifo_order(spark):
    ledger = build_series_ledger(spark, [10, 5, 5, 3, 9], forecast=10, shelf_life=2)
    assert collect_by_date(ledger, "waste") == [0, 40, 0, 0, 2]
    assert collect_by_date(ledger, "lost_sales") == [0, 5, 0, 0, 1]
    assert collect_by_date(ledger, "order_placed") == [0, 10, 5, 3, 10]


def test_expired_fractional_batch_leaves_no_rounding_error(spark):
    ledger = build_series_ledger(
        spark, [30, 0, 0, 0], forecast=10, shelf_life=4, initial_stock=22.3
    )
    assert collect_by_date(ledger, "order_placed") == [10, 0, 0, 0]
    assert collect_by_date(ledger, "waste") == [0, 0, 0, 0]


def reference_orders(
    history, shelf_life: float, initial_stock: Fraction, lead_time: int
) -> list[int]:
    """Compute service-first orders for ``(date, demand, forecast)`` rows in exact arithmetic."""
    batches, open_orders, order_quantities = [[shelf_life, initial_stock]], [], []
    for date, demand, forecast in history:
        batches = [
            [days_left - 1, units] for days_left, units in batches if days_left > 1
        ]
        batches.append(
            [shelf_life, sum(units for due, units in open_orders if due <= date)]
        )
        open_orders = [(due, units) for due, units in open_orders if due > date]
        for batch in batches:
            sold = min(demand, batch[1])
            demand, batch[1] = demand - sold, batch[1] - sold
        shortfall = forecast - sum(units for _, units in batches)
        order_quantities.append(max(int(shortfall), 1) if shortfall > 0 else 0)
        open_orders.append((date + lead_time + 1, order_quantities[-1]))
    return order_quantities


def test_resumed_replay_orders_match_reference_implementation(spark):
    rng = random.Random(5)
    histories = {
        (f"S{store}", shelf_life): [
            (day_number, rng.choice([0, 0, 3, 7, 30]), rng.choice([10, 10, 25]))
            for day_number in sorted(rng.sample(range(1, 61), 30))
        ]
        for store in range(20)
        for shelf_life in ("1", "2.5", "4", "7", "15")
    }
    initial_stocks = [Fraction(tenths, 10) for tenths in (1, 223, 487, 3009)]
    scenarios = [
        Scenario(
            OrderPolicy(PolicyMode.SERVICE_FIRST),
            n % 3,
            float(initial_stock),
            policy_id=n,
        )
        for n, initial_stock in enumerate(initial_stocks)
    ]
    records = [
        (*key, day(day_number), float(demand), float(forecast))
        for key, history in histories.items()
        for day_number, demand, forecast in history
    ]
    daily_df = spark.createDataFrame(records, f"{DEMAND_SCHEMA}, forecast double")
    expected = [
        units
        for n, initial_stock in enumerate(initial_stocks)
        for (_, shelf_life), history in sorted(histories.items())
        for units in reference_orders(history, float(shelf_life), initial_stock, n % 3)
    ]
    ledger = replay_in_three_batches(materialize(daily_df), scenarios)
    assert [
        units for *_, units in rows(ledger, *KEYS, "date", "order_placed")
    ] == expected


def test_ordering_ignores_in_transit_stock(spark):
    ledger = build_series_ledger(
        spark, [0, 0, 0, 0], forecast=10, lead_time_days=2, initial_stock=0
    )
    assert collect_by_date(ledger, "order_placed") == [10, 10, 10, 0]
    assert collect_by_date(replay.with_in_transit(ledger), "in_transit") == [
        10,
        20,
        30,
        20,
    ]


def test_backtest_scores_one_year_of_monthly_csv_sales(spark, tmp_path, output_dir):
    monthly_sales = {
        "P001": [120, 135, 155, 142, 168, 175, 181, 192, 178, 195, 210, 225],
        "P002": [45, 52, 48, 55, 60, 58, 62, 65, 70, 68, 75, 80],
    }
    lines = [
        f"2024-{month:02}-01,{sku},{units}\n"
        for sku, quantities in monthly_sales.items()
        for month, units in enumerate(quantities, 1)
    ]
    (tmp_path / "sales.csv").write_text("date,product_id,quantity\n" + "".join(lines))
    settings = DEFAULTS.override({"source": {"format": "csv"}})
    result = policy_backtest_job(spark, str(tmp_path), output_dir, settings)
    score = result.filter("sku = 'P001'").first()
    assert (score.total_demand, score.lost_sales, score.waste_rate) == (1666, 174, 0)
    assert (score.service_level, score.inventory_turnover) == pytest.approx(
        (0.895558, 17.127551)
    )
    assert Store(spark, output_dir).latest().read("ledger").count() == 18


def test_ledger_quantities_balance_and_are_non_negative(random_days):
    ledger = replay.ledger(replay_scenarios(random_days), [*KEYS, "initial_stock"])
    balances = ledger.groupBy(*KEYS, "initial_stock").agg(
        (F.col("initial_stock") + F.sum("order_arrived")).alias("came"),
        (
            F.sum("actual_sales") + F.sum("waste") + F.max_by("stock_after", "date")
        ).alias("went"),
        F.min(F.least("stock_after", "waste", "actual_sales", "lost_sales")).alias(
            "lowest"
        ),
    )
    for balance in balances.collect():
        assert balance.came == pytest.approx(balance.went)
        assert balance.lowest >= 0


def test_replay_orders_match_production_order_rule(random_days):
    ledger = replay.ledger(
        replay_scenarios(random_days), [*KEYS, "terms", "shelf_life"]
    )
    expected_qty = order_quantity(
        *map(F.col, ["forecast", "stock_after", "shelf_life", "terms"])
    )
    pairs = ledger.select("order_placed", expected_qty).distinct().collect()
    assert len(pairs) > 20
    assert all(actual == expected for actual, expected in pairs)


def test_incremental_replay_matches_full_replay(random_days):
    incremental = replay_in_three_batches(random_days)
    assert_same_rows(
        incremental.toArrow(),
        replay.ledger(replay_scenarios(random_days), KEYS).toArrow(),
    )


def test_replay_is_independent_of_arrow_batch_size_and_partitioning(spark, random_days):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    repartitioned = session.read.parquet(*random_days.inputFiles()).repartition(5)
    small_batch_ledger = replay.ledger(replay_scenarios(repartitioned), KEYS).toArrow()
    assert_same_rows(
        small_batch_ledger, replay.ledger(replay_scenarios(random_days), KEYS).toArrow()
    )
