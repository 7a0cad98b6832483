"""Streams and incremental jobs end at the batch result, however the input is cut and stopped."""

import os
import random
import threading
import time
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from larder.plans import backtest, backtest_sql, incremental, incremental_sql
from larder.plans.ingestion_sql import FEED_INGEST_JOB
from larder.schemas import COLUMN_TYPES
from larder.settings import DEFAULTS
from larder.sources.loads import read_published_rows
from larder.sources.tables import STREAM_SCHEMAS
from larder.storage.files import Files
from larder.storage.store import Store
from larder.streaming import (
    accuracy,
    accuracy_sql,
    feeds,
    feeds_sql,
    sales,
    sales_sql,
    stock,
    stock_sql,
)
from larder.streaming.runner import Pace
from tests.support import (
    assert_matches_sql,
    day,
    land_file,
    utc_timestamp,
    raw_table,
    rows,
    make_sale,
    write_tables,
)

STREAMS = {
    sales.stream_clean_sales: sales_sql.STREAM_CLEAN_SALES,
    sales.stream_daily_demand: sales_sql.STREAM_DAILY_DEMAND,
    sales.stream_recent_demand: sales_sql.STREAM_RECENT_DEMAND,
    sales.stream_intake_monitor: sales_sql.STREAM_INTAKE_MONITOR,
    stock.stream_stock_on_hand: stock_sql.STREAM_STOCK_ON_HAND,
    stock.stream_censor_flag: stock_sql.STREAM_CENSOR_FLAG,
    stock.stream_order_updates: stock_sql.STREAM_ORDER_UPDATES,
    accuracy.stream_forecast_accuracy: accuracy_sql.STREAM_FORECAST_ACCURACY,
    feeds.stream_feed_ingest: feeds_sql.STREAM_FEED_INGEST,
}
MONTHLY_JOBS = {
    incremental.daily_demand_upsert: incremental_sql.DAILY_DEMAND_UPSERT,
    incremental.feature_refresh: incremental_sql.FEATURE_REFRESH,
    incremental.product_master_upsert: incremental_sql.PRODUCT_MASTER_UPSERT,
    backtest.backtest_resume: backtest_sql.BACKTEST_RESUME,
}

# Made-up content for a file that must not be opened again.
CORRUPT_BYTES = b"no longer Parquet"


def corrupt_month_partitions(output_dir: str, pattern: str) -> None:
    """Make any read of some months of the stored tables fail."""
    files = list(Path(output_dir).glob(f"*/*/month={pattern}-01/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(CORRUPT_BYTES)


@contextmanager
def stopped_at_commit(number: int, after_marker: bool):
    """Expect the block to be stopped at its ``number``th commit, when all its rows are written."""
    touch, markers = Files.touch, []

    def touch_until_stopped(files: Files, location: str) -> None:
        markers.append(location)
        if len(markers) < number or after_marker:
            touch(files, location)
        if len(markers) == number:
            raise RuntimeError("power cut")

    with mock.patch.object(Files, "touch", touch_until_stopped):
        with pytest.raises(Exception, match="power cut"):
            yield


def split_randomly(table: pa.Table, count: int) -> list[pa.Table]:
    """A table's rows dealt at random into some parts."""
    order = random.Random(13).sample(range(table.num_rows), table.num_rows)
    return [table.take(order[start::count]) for start in range(count)]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stream_survives_any_order_and_two_stops(
    spark, odd_dir, tmp_path, output_dir, job
):
    landing = tmp_path / "landing"
    land_file(
        landing, "product_master", pq.read_table(f"{odd_dir}/product_master.parquet")
    )
    late_parts = {}
    for name in STREAM_SCHEMAS:
        *parts, late_parts[name] = split_randomly(
            pq.read_table(f"{odd_dir}/{name}.parquet"), 3
        )
        for part in parts:
            land_file(landing, name, part)

    def run():
        return job(spark, str(landing), output_dir, Pace(files_per_batch=1))

    with stopped_at_commit(2, after_marker=False):
        run()
    with stopped_at_commit(1, after_marker=True):
        run()
    # The last files are moved in with a modification time of years ago.
    for name, part in late_parts.items():
        os.utime(land_file(landing, name, part), (10**9, 10**9))
    assert_matches_sql(run(), STREAMS[job], odd_dir)
    labels = [commit.label for commit in Store(spark, output_dir).commits()]
    assert labels == ["batch-0", "batch-1", "batch-2"]


@pytest.mark.parametrize("job", MONTHLY_JOBS, ids=lambda job: job.__name__)
def test_a_monthly_job_resumes_and_then_has_nothing_left_to_do(
    spark, odd_dir, output_dir, job
):
    with stopped_at_commit(2, after_marker=False):
        job(spark, odd_dir, output_dir)
    job(spark, odd_dir, output_dir)
    commits = Store(spark, output_dir).commits()
    assert_matches_sql(job(spark, odd_dir, output_dir), MONTHLY_JOBS[job], odd_dir)
    assert Store(spark, output_dir).commits() == commits


def test_a_late_line_rewrites_only_the_features_that_see_it(
    spark, tmp_path, output_dir
):
    history = [make_sale(number, 5, sku) for number in range(1, 21) for sku in "AB"]
    land_file(tmp_path, "till_sales", raw_table("till_sales", history))
    incremental.feature_refresh(spark, str(tmp_path), output_dir)
    late = make_sale(4, 1, received_at=utc_timestamp("2024-06-20T12:00"))
    land_file(tmp_path, "till_sales", raw_table("till_sales", [late, history[-1]]))
    refreshed = incremental.feature_refresh(spark, str(tmp_path), output_dir)
    assert_matches_sql(refreshed, incremental_sql.FEATURE_REFRESH, str(tmp_path))
    rewritten = Store(spark, output_dir).latest().read("features")
    assert rows(rewritten, "sku", "date") == [
        ("A", day(number)) for number in range(4, 11)
    ]


def test_features_look_back_over_months_that_are_not_read_again(
    spark, tmp_path, output_dir
):
    deliveries = {
        "06": [1, 2, 3, 40, 41, 130],
        "07": [170, 171],
        "08": [100],
        "09": [200],
    }
    for month, days in deliveries.items():
        lines = [
            make_sale(n, n, received_at=utc_timestamp(f"2024-{month}-20T12:00"))
            for n in days
        ]
        land_file(tmp_path, "till_sales", raw_table("till_sales", lines))
        refreshed = incremental.feature_refresh(spark, str(tmp_path), output_dir)
        corrupt_month_partitions(output_dir, "2024-0[12]")
    assert_matches_sql(refreshed, incremental_sql.FEATURE_REFRESH, str(tmp_path))


def test_another_delivery_of_the_same_size_is_merged(spark, tmp_path, output_dir):
    for number, lines in enumerate(
        [[make_sale(1, 2)], [make_sale(1, 30)], [make_sale(1, 2)]]
    ):
        data_dir = write_tables(tmp_path / str(number), till_sales=lines)
        demand = incremental.daily_demand_upsert(spark, data_dir, output_dir)
    assert rows(demand, "demand") == [(32,)]
    assert len(Store(spark, output_dir).commits()) == 2


def test_raw_sales_are_not_read_again_once_the_first_month_is_merged(
    spark, tmp_path, output_dir
):
    lines = [
        make_sale(n, n, received_at=utc_timestamp(f"2024-0{n}-20T12:00"))
        for n in (1, 2, 3)
    ]
    raw_file = land_file(tmp_path, "till_sales", raw_table("till_sales", lines))
    touch = Files.touch

    def touch_and_spoil(files: Files, location: str) -> None:
        touch(files, location)
        raw_file.write_bytes(CORRUPT_BYTES)

    with mock.patch.object(Files, "touch", touch_and_spoil):
        demand = incremental.daily_demand_upsert(spark, str(tmp_path), output_dir)
    assert rows(demand, "demand") == [(1,), (2,), (3,)]


def test_lines_without_a_key_are_quarantined_once(spark, tmp_path, output_dir):
    undated = {**make_sale(1, 2), "date": "soon"}
    for lines in (
        [make_sale(1, 1), undated],
        [undated, make_sale(1, 3, store_id=None)],
    ):
        land_file(tmp_path, "till_sales", raw_table("till_sales", lines))
        usable = sales.stream_clean_sales(spark, str(tmp_path), output_dir)
    assert rows(usable, "quantity") == [(1,)]
    assert rows(Store(spark, output_dir).read(sales.QUARANTINE), "quantity") == [
        (2,),
        (3,),
    ]


def test_later_counts_set_and_clear_a_written_flag(spark, tmp_path, output_dir):
    land_file(tmp_path, "till_sales", raw_table("till_sales", [make_sale(1, 5)]))
    count = {"date": str(day(1)), "sku": "A"}
    flags = []
    for counts in (
        [],
        [{**count, "quantity": 0}],
        [{**count, "warehouse_id": "W", "quantity": 4}],
    ):
        land_file(tmp_path, "stock_balances", raw_table("stock_balances", counts))
        flags += rows(
            stock.stream_censor_flag(spark, str(tmp_path), output_dir), "censored"
        )
    assert flags == [(False,), (True,), (False,)]


def test_a_load_is_published_only_once_a_retry_completes_it(
    spark, odd_dir, tmp_path, output_dir
):
    replies = pq.read_table(f"{odd_dir}/feed_responses.parquet")
    is_retry = pc.field("response_id") >= 16
    store = Store(spark, output_dir)

    land_file(tmp_path, "feed_responses", replies.filter(~is_retry))
    feeds.stream_feed_ingest(spark, str(tmp_path), output_dir)
    assert read_published_rows(store).isEmpty()
    assert store.read(feeds.QUARANTINE).count() == 7

    land_file(tmp_path, "feed_responses", replies.filter(is_retry))
    feeds.stream_feed_ingest(spark, str(tmp_path), output_dir)
    published = read_published_rows(store).select("load_id", "kind", *COLUMN_TYPES)
    assert_matches_sql(published, FEED_INGEST_JOB, odd_dir)


def test_a_replay_takes_up_a_month_that_was_still_under_way(
    spark, tmp_path, output_dir
):
    for days in (range(1, 41), range(41, 71)):
        land_file(
            tmp_path,
            "till_sales",
            raw_table("till_sales", [make_sale(n, n % 9) for n in days]),
        )
        months = backtest.backtest_resume(spark, str(tmp_path), output_dir)
    assert_matches_sql(months, backtest_sql.BACKTEST_RESUME, str(tmp_path))


def test_a_late_line_replays_its_month_and_those_after_it(spark, tmp_path, output_dir):
    for lines in ([make_sale(n, n % 9) for n in range(1, 71)], [make_sale(35, 2)]):
        land_file(tmp_path, "till_sales", raw_table("till_sales", lines))
        months = backtest.backtest_resume(spark, str(tmp_path), output_dir)
    assert_matches_sql(months, backtest_sql.BACKTEST_RESUME, str(tmp_path))
    replayed = [commit.label[5:7] for commit in Store(spark, output_dir).commits()]
    assert replayed == ["01", "02", "03", "02", "03"]


def test_a_replay_under_other_settings_starts_afresh(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path / "input", till_sales=[make_sale(n, 5) for n in range(1, 7)]
    )
    for opening, lost in ((50, 0), (1, 4)):
        settings = DEFAULTS.override({"replay": {"initial_stock": opening}})
        months = backtest.backtest_resume(spark, data_dir, output_dir, settings)
        assert rows(months, "lost_sales") == [(lost,)]


def test_a_stream_holds_no_lines_in_its_state_and_reads_only_a_batch_s_dates(
    spark, tmp_path
):
    output = tmp_path / "output"
    for lines in (
        [make_sale(1, 1), make_sale(40, 2)],
        [make_sale(40, 2), make_sale(40, 3)],
    ):
        land_file(tmp_path, "till_sales", raw_table("till_sales", lines))
        demand = sales.stream_daily_demand(spark, str(tmp_path), str(output))
        corrupt_month_partitions(str(output), "2024-01")
    assert rows(demand, "demand") == [(1,), (5,)]
    assert not (output / "_stream/state").exists()


def test_a_stream_with_an_interval_waits_for_more_files(spark, tmp_path, output_dir):
    store = Store(spark, output_dir)

    def land_more_after_the_first_batch() -> None:
        deadline = time.monotonic() + 120
        while not store.commits() and time.monotonic() < deadline:
            time.sleep(0.2)
        land_file(tmp_path, "till_sales", raw_table("till_sales", [make_sale(1, 3)]))

    land_file(tmp_path, "till_sales", raw_table("till_sales", [make_sale(1, 2)]))
    threading.Thread(target=land_more_after_the_first_batch, daemon=True).start()
    with stopped_at_commit(2, after_marker=True):
        sales.stream_daily_demand(
            spark, str(tmp_path), output_dir, Pace(interval="1 second")
        )
    assert rows(store.read(sales.DAILY_DEMAND), "demand", "lines") == [(5, 2)]
