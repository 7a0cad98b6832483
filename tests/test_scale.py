"""Properties of the physical plans that matter on a large cluster."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.keyed import explode_array_chunks, lookup
from larder.plans import (
    backtest,
    deliveries,
    demand,
    features,
    ordering,
    outside_forecasts,
)
from tests.support import make_sale, write_tables


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive plan if an action has run."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


@pytest.fixture
def large(spark):
    """Simulate large tables by disabling auto-broadcast and using kilobyte skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    return session


def test_lookup_splits_skewed_join_key_across_partitions(large):
    sku = F.when(F.col("id") % 3 == 0, "bag").otherwise(
        (F.col("id") % 5000).cast("string")
    )
    facts = large.range(300_000, numPartitions=16).withColumn("sku", sku)
    joined = lookup(facts, facts.groupBy("sku").agg(F.max("id").alias("last")), ["sku"])
    partition_counts = (
        joined.filter("id <= last").groupBy(F.spark_partition_id()).count().collect()
    )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 300_000
    assert max(sizes) < 30_000


@pytest.mark.parametrize(
    "query",
    [demand.modeling_dataset, ordering.order_inputs],
    ids=lambda query: query.__name__,
)
def test_skewed_sku_is_distributed_across_partitions(large, tmp_path, query):
    skus = ["bag" if store % 3 == 0 else str(store % 5000) for store in range(60_000)]
    sales = [
        make_sale(n, 1, sku, store_id=str(store))
        for store, sku in enumerate(skus)
        for n in (1, 2, 3)
    ]
    sku_records = [
        {"sku": sku, "date": "2024-01-01", "quantity": 1} for sku in set(skus)
    ]
    tables = dict.fromkeys(
        ["stock_balances", "product_master", "write_offs"], sku_records
    )
    result = query(large, write_tables(tmp_path, till_sales=sales, **tables))
    partition_ids = result.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist())
        < len(partition_ids) / 10
    )


def test_forecast_join_reuses_partitioning_of_both_sides(large, given_dir):
    assert (
        get_physical_plan(outside_forecasts.forecast_attach(large, given_dir)).count(
            "Exchange "
        )
        <= 4
    )


def test_few_policies_add_no_shuffle_and_many_are_not_broadcast(
    large, given_dir, tmp_path
):
    baseline_plan = get_physical_plan(ordering.order_recommendations(large, given_dir))
    few_policies_plan = get_physical_plan(ordering.orders_by_policy(large, given_dir))
    assert (
        few_policies_plan.count("Exchange ") == baseline_plan.count("Exchange ")
        and "from_json" not in few_policies_plan
    )
    data_dir = write_tables(
        tmp_path, order_policies=[{"policy_id": n} for n in range(300)]
    )
    many_policies_plan = get_physical_plan(ordering.orders_by_policy(large, data_dir))
    assert (
        "_share" in many_policies_plan
        and "Broadcast" not in many_policies_plan
        and "Cartesian" not in many_policies_plan
    )


def test_large_array_is_split_across_partitions_without_data_loss(spark):
    sizes = spark.createDataFrame(
        [(1, 100_001), (2, 1), (3, None)], "file_id int, size int"
    )
    files = sizes.select("file_id", F.sequence(F.lit(1), "size").alias("records"))
    records = explode_array_chunks(files, "file_id", "records").select(
        F.explode("records").alias("record")
    )
    partition_stats = (
        records.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("record"))
        .collect()
    )
    assert max(count for _, count, _ in partition_stats) < 25_000
    assert sum(total for _, _, total in partition_stats) == sum(range(100_002)) + 1


def test_first_shuffle_follows_map_side_deduplication_and_excludes_names(
    large, given_dir
):
    *_, first_stage = get_physical_plan(demand.daily_demand(large, given_dir)).split(
        "Exchange "
    )
    exchange_node, child_node = first_stage.splitlines()[:2]
    assert "HashAggregate" in child_node
    assert "name#" not in exchange_node
    assert "received_at" not in first_stage


@pytest.mark.parametrize(
    "query",
    [
        demand.daily_demand,
        deliveries.sales_feed_scan,
        outside_forecasts.latest_external_forecast,
    ],
    ids=lambda query: query.__name__,
)
def test_filters_do_not_duplicate_parsing_expressions(large, given_dir, query):
    plan = get_physical_plan(query(large, given_dir))
    assert plan.count("<separator>[") == 1
    assert plan.count("parseJson") <= 1
    assert plan.count('{"body":[') <= 1
    assert plan.count('{"values_') <= 4


@pytest.mark.parametrize(
    "query",
    [features.calendar_lag_features, backtest.backtest_ledger],
    ids=lambda q: q.__name__,
)
def test_per_series_operations_share_one_shuffle(large, given_dir, query):
    assert (
        get_physical_plan(query(large, given_dir)).count("Exchange hashpartitioning")
        == 1
    )


def test_outlier_filter_is_pushed_down_and_unused_features_are_pruned(large, given_dir):
    large.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(backtest.backtest_ledger(large, given_dir))
    assert "LessThanOrEqual(demand" in plan
    assert "stddev" not in plan


@pytest.mark.parametrize(
    "query",
    [
        ordering.orders_by_policy,
        backtest.policy_comparison,
        demand.filled_imputed_demand,
        demand.stockout_spells,
        features.feature_table,
        outside_forecasts.error_histogram,
    ],
    ids=lambda query: query.__name__,
)
def test_large_tables_are_not_broadcast_or_cross_joined(large, given_dir, query):
    plan = get_physical_plan(query(large, given_dir))
    assert "Broadcast" not in plan
    assert "Cartesian" not in plan
