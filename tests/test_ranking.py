"""Tests for distributed quantiles, row indexes and time splits against an in-memory sort."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators.features import build_sku_codes_by_group
from larder.operators.outliers import remove_outliers, remove_outliers_by_group
from larder.operators.ranking import (
    exact_quantiles,
    with_row_index,
    exact_quantiles_by_group,
    with_running_totals,
)
from larder.operators.splitting import time_split, time_split_by_group
from tests.support import DEMAND_SCHEMA, day, rows

_RNG = np.random.default_rng(3)
SAMPLES = {
    "unit counts": _RNG.poisson(6, 5000),
    "continuous around zero": _RNG.normal(0, 50, 5000),
    "nearly equal": 1e6 + _RNG.random(5000) * 1e-6,
    "nearly equal beside a neighbour": np.append(1 + _RNG.random(500) * 1e-12, 1.001),
    "extreme": np.array([-1e300, -1e-300, -0.0, 0.0, 5e-324, 1e300]),
    "single": np.array([7]),
}


@pytest.fixture
def many_partitions(spark):
    """Return a session with adaptive shuffle partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("sample", SAMPLES)
def test_quantiles_are_exact(spark, sample):
    values = [float(value) for value in SAMPLES[sample]]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "x double")
    probabilities = [0, 0.25, 0.75, 1]
    expected = pytest.approx(np.quantile(values, probabilities), rel=1e-15, abs=0)
    assert exact_quantiles(df, "x", probabilities) == expected


def test_row_index_is_contiguous_across_partitions(many_partitions):
    keys = [str(number) for number in range(3000)] + ["", "Ж", "\uffee", "😀"]
    df = many_partitions.createDataFrame([(key,) for key in keys], "key string")
    indexed_df = with_row_index(df, ["key"], "number")
    assert len(indexed_df.inputFiles()) > 1
    assert rows(indexed_df, "number", "key") == list(enumerate(sorted(keys)))


@pytest.mark.parametrize("fraction", [0.001, 0.5, 0.8])
def test_time_split_boundary_matches_global_sort(many_partitions, fraction):
    keys = [
        (day(n), f"S{s}", str(k))
        for n in (1, 2, 3)
        for s in range(7)
        for k in range(13)
    ]
    keys = sorted(random.Random(5).sample(keys, 200))
    demand_rows = [(store, sku, date, 1.0) for date, store, sku in keys]
    df = many_partitions.createDataFrame(demand_rows, DEMAND_SCHEMA)
    split = time_split(df, fraction)
    train_size = int(len(keys) * fraction)
    assert (
        rows(df.filter(split.is_train), "date", "store_id", "sku") == keys[:train_size]
    )
    assert (split.train_rows, split.test_rows) == (train_size, len(keys) - train_size)
    assert split.first_test_date == keys[train_size][0]


def max_partition_share(df, load_id: int) -> float:
    """Return the largest fraction of a load's rows in any range partition backing ``df``."""
    stored_df = df.sparkSession.read.parquet(*df.inputFiles()).filter(
        f"load_id = {load_id}"
    )
    sizes = [size for (size,) in rows(stored_df.groupBy("_range").count(), "count")]
    return max(sizes) / sum(sizes)


def test_running_totals_reset_per_group_and_continue_across_partitions(many_partitions):
    group_sizes = {None: 40, 1: 1, 2: 3000, 3: 7}
    weighted_rows = [
        (load_id, i, i % 5)
        for load_id, size in group_sizes.items()
        for i in range(size)
    ]
    df = many_partitions.createDataFrame(
        weighted_rows[::-1], "load_id long, at int, weight int"
    )
    totals_df = with_running_totals(df, ["load_id"], ["at"], "weight")
    prefix_sums = np.append(0, np.cumsum(np.arange(3000) % 5))
    assert rows(totals_df) == [
        (*row, prefix_sums[row[1]], prefix_sums[group_sizes[row[0]]])
        for row in weighted_rows
    ]
    assert max_partition_share(totals_df, load_id=2) < 0.3
    assert with_running_totals(df.limit(0), ["load_id"], ["at"]).collect() == []


def test_grouped_quantiles_are_exact_and_distributed_across_partitions(many_partitions):
    samples = {
        **dict(enumerate(SAMPLES.values())),
        None: [2, 1],
        99: _RNG.random(30_000),
    }
    values = [
        (load_id, float(value))
        for load_id, sample in samples.items()
        for value in sample
    ]
    df = many_partitions.createDataFrame(
        [*values, (0, None), (50, None)], ["load_id", "x"]
    )
    probabilities = [0, 0.25, 0.75, 1]
    quantiles_df = exact_quantiles_by_group(df, ["load_id"], "x", probabilities)
    assert dict(quantiles_df.collect()) == {
        load_id: pytest.approx(np.quantile(sample, probabilities), rel=1e-15, abs=0)
        for load_id, sample in samples.items()
    }
    assert max_partition_share(quantiles_df, load_id=99) < 0.4


@pytest.fixture
def uneven_loads(many_partitions):
    """Return skewed demand data for three loads, with most rows and SKUs in load 2."""
    rng = random.Random(1)
    demand_rows = [
        (
            load_id,
            f"S{store}",
            f"{rng.choice('aЖ7')}{sku}",
            day(day_number),
            rng.lognormvariate(load_id, 1),
        )
        for load_id, num_skus in {1: 2, 2: 300, 3: 5}.items()
        for store in range(2)
        for sku in range(num_skus)
        for day_number in (1, 2, 3)
    ]
    return many_partitions.createDataFrame(
        demand_rows, f"load_id long, {DEMAND_SCHEMA}"
    )


def test_sku_encoding_distributes_large_load_across_partitions(uneven_loads):
    skus = rows(uneven_loads.select("load_id", "sku").distinct())
    codes_df = build_sku_codes_by_group(uneven_loads, ["load_id"])
    offsets = {load_id: i for i, (load_id, _) in reversed(list(enumerate(skus)))}
    assert rows(codes_df) == [
        (load_id, sku, i - offsets[load_id]) for i, (load_id, sku) in enumerate(skus)
    ]
    assert max_partition_share(codes_df, load_id=2) < 0.3


def test_outlier_removal_and_time_split_are_independent_per_load(uneven_loads):
    filtered_df = remove_outliers_by_group(uneven_loads, ["load_id"])
    train_df = time_split_by_group(uneven_loads, ["load_id"], 0.8).filter("is_train")
    for load_filter in (F.col("load_id") == load_id for load_id in (1, 2)):
        load_df = uneven_loads.filter(load_filter)
        assert rows(filtered_df.filter(load_filter)) == rows(remove_outliers(load_df))
        expected_df = load_df.filter(time_split(load_df, 0.8).is_train)
        assert rows(train_df.filter(load_filter), *load_df.columns) == rows(expected_df)
