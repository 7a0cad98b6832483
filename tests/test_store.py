"""Tests for commits, upserts and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from larder.errors import InputError, LarderError
from larder.storage.files import Files
from larder.storage.scratch import (
    IterationStateTable,
    materialize,
    materialized_meanwhile,
    prepare_checkpoint_dir,
)
from larder.storage.store import Store, Table
from tests.support import day, rows

PRICES = Table("prices", "sku string, price int", key=["sku"])
CHANGES = Table("changes", "sku string, price int")
LINES = Table("lines", "date date, units int", dated_by="date")
TOTALS = Table("totals", LINES.schema, key=["date"], dated_by="date")


def merge_prices(store: Store, label: str, **prices: int) -> bool:
    """Merge prices into ``PRICES`` and ``CHANGES`` as a single batch."""
    df = store.spark.createDataFrame(list(prices.items()), PRICES.schema)
    changes = [(PRICES, df), (CHANGES, df)]
    return store.apply_once(
        label, lambda commit: commit.merge_all(changes), [PRICES, CHANGES]
    )


def merge_lines(store: Store, label: str, *records: tuple) -> None:
    """Merge ``(date, units)`` records into ``LINES`` and ``TOTALS`` as a single batch."""
    values = ", ".join(
        f"(try_cast('{date}' AS date), {units})" for date, units in records
    )
    df = store.spark.sql(f"VALUES {values} AS lines(date, units)").coalesce(1)
    changes = [(LINES, df), (TOTALS, df)]
    store.apply_once(label, lambda commit: commit.merge_all(changes), [LINES, TOTALS])


def get_scanned_commits(df) -> list[int]:
    """Return the sorted numbers of the commits whose files the DataFrame scans."""
    return sorted({int(file.split("/output/")[1][:6]) for file in df.inputFiles()})


def test_interrupted_commit_preserves_previous_results(spark, output_dir):
    store = Store(spark, output_dir)
    with pytest.raises(InputError):
        store.latest()
    with store.commit() as commit:
        commit.write("orders", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.write("orders", spark.range(5))
        raise KeyboardInterrupt
    assert store.latest().read("orders").count() == 2
    with store.commit() as commit:
        commit.write("orders", spark.range(3))
    assert store.latest().read("orders").count() == 3


def test_merge_upserts_by_key_and_applies_each_batch_once(spark, output_dir):
    store = Store(spark, output_dir)
    assert rows(store.read(PRICES)) == []
    assert merge_prices(store, "monday", a=1, b=2)
    assert merge_prices(store, "tuesday", b=3)
    assert not merge_prices(Store(spark, output_dir), "monday", a=1, b=2)
    assert rows(store.read(PRICES)) == [("a", 1), ("b", 3)]
    assert rows(store.read(CHANGES)) == [("a", 1), ("b", 2), ("b", 3)]


def test_snapshots_reduce_scanned_commits_without_changing_results(spark, output_dir):
    store = Store(spark, output_dir, snapshot_every=2)
    merge_prices(store, "first", old=0)
    for price in range(1, 5):
        merge_prices(store, f"day-{price}", new=price)
    assert rows(store.read(PRICES)) == [("new", 4), ("old", 0)]
    assert store.read(CHANGES).count() == 5
    assert (
        get_scanned_commits(store.read(PRICES))
        == get_scanned_commits(store.read(CHANGES))
        == [4, 5, 6]
    )


def test_compaction_rewrites_only_changed_month_partitions(spark, output_dir):
    store = Store(spark, output_dir)
    merge_lines(store, "first", (day(1), 1), (day(40), 2), (None, 3))
    store.compact([LINES, TOTALS])
    merge_lines(store, "second", (day(40), 4), (day(70), 5))
    store.compact([LINES, TOTALS])
    merge_lines(store, "third", (day(71), 6))
    store.compact([LINES, TOTALS])
    store.compact([LINES, TOTALS])
    assert store.latest().number == 6
    assert rows(store.latest().merged(LINES)) == [(day(70), 5), (day(71), 6)]
    assert get_scanned_commits(store.read(LINES)) == [2, 4, 6]
    assert get_scanned_commits(store.read(LINES, dates=[day(40)])) == [4, 6]

    merge_lines(store, "fourth", (day(1), 7))
    assert rows(store.read(LINES), "units") == [(units,) for units in range(1, 8)]
    assert rows(store.read(TOTALS), "units") == [(units,) for units in range(3, 8)]
    assert rows(store.read(LINES, dates=[None, day(1)]), "units") == [(1,), (3,), (7,)]
    assert rows(store.read(TOTALS, from_month=day(32)), "units") == [(4,), (5,), (6,)]


def test_filesystem_access_per_batch_does_not_grow_with_commit_history(
    spark, output_dir
):
    access_counts = []
    for batch_id in range(16):
        store = Store(spark, output_dir, snapshot_every=2)
        with mock.patch.object(
            Files, "_resolve", autospec=True, side_effect=Files._resolve
        ) as spy:
            merge_lines(store, f"batch-{batch_id}", (day(1 + batch_id), batch_id))
            access_counts.append(
                (len(get_scanned_commits(store.read(LINES))), spy.call_count)
            )
    assert access_counts[13:] == access_counts[7:10] and max(access_counts)[0] == 4
    assert rows(store.read(LINES)) == [
        (day(1 + batch_id), batch_id) for batch_id in range(16)
    ]


def test_compaction_is_atomic_and_splits_large_partitions_into_multiple_files(
    spark, output_dir
):
    store = Store(spark, output_dir)
    records = [(day(1), units) for units in range(90)]
    merge_lines(store, "first", *records, (day(40), 0))
    with mock.patch.object(Files, "touch", side_effect=OSError), pytest.raises(OSError):
        store.compact([LINES])
    assert get_scanned_commits(store.read(LINES)) == [1]
    store.compact([LINES], rows_per_file=30)
    assert rows(store.read(LINES)) == [*records, (day(40), 0)]
    assert len(store.read(LINES).inputFiles()) == 4
    assert get_scanned_commits(store.read(TOTALS)) == [1]


def test_replacing_iteration_state_deletes_previous_files(spark):
    with IterationStateTable() as state:
        initial_df = state.replace(spark.range(3))
        files = [Path(file.removeprefix("file://")) for file in initial_df.inputFiles()]
        assert rows(state.replace(initial_df.filter("id > 0"))) == [(1,), (2,)]
        assert not any(file.exists() for file in files)


def test_unrelated_files_in_output_dir_are_preserved(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    merge_prices(Store(spark, str(tmp_path)), "monday", a=1)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_materialization_deletes_only_its_own_files(spark):
    source_df = materialize(spark.range(3))
    with materialized_meanwhile(source_df, spark) as temp_df:
        files = [Path(file.removeprefix("file://")) for file in temp_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert source_df.count() == 3


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LarderError, match="spark.checkpoint.dir"):
        prepare_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
