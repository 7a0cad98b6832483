"""Train one boosted-tree model per group, such as one site's load, in shared Spark jobs.

MLlib runs hundreds of jobs to fit a single model, which does not scale to thousands of sites.
Here each group's features are binned at their exact quantiles, and its rows are split into blocks
of bounded size. For each level of each tree, every block computes its split statistics, Spark sums
them per group, node, feature and bin, and the best splits are joined back to the blocks.

The sums are exact, so a model is independent of block size and partitioning. A single-block group
needs no cross-block aggregation and runs the same steps without the shuffles.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.boosting import BINS, Block, Step, binned, schedule, steps_behind
from larder.operators.keyed import lookup
from larder.operators.ranking import rank_distinct_values
from larder.schemas import SERIES_DAY_KEYS
from larder.settings import ModelSettings
from larder.storage.scratch import IterationStateTable, materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fixed-point limits: a group's maximum demand is at most 2 ** 28 units, its total at most 2 ** 58.
_DEMAND_BITS, _TOTAL_BITS = 28, 58
# Between rewrites, a block is updated by reapplying the splits found since it was last written.
_TREES_PER_REWRITE = 5

_BLOCK = "bins binary, residuals binary"
_ArrowRow = dict[str, pa.Scalar]


@dataclass(frozen=True)
class GroupModels:
    """Per-group models stored in a DataFrame.

    Attributes:
        by: The group key columns.
        features: The feature columns.
        block_rows: The approximate number of rows per prediction block.
        table: One row per group: ``train_rows``, the ``unit`` that scales its integer predictions,
            the names of its ``features``, their bin ``edges``, and the tree ``depth`` and
            ``splits``. Each row is a self-contained model, so rows from different fits can be mixed.
    """

    by: Sequence[str]
    features: Sequence[str]
    block_rows: int
    table: DataFrame

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        features: Sequence[str],
        settings: ModelSettings,
    ) -> "GroupModels":
        """Fit one ``demand`` model per group. ``rows`` must be materialized and have no nulls."""
        steps = _build_training_steps(settings)
        layouts = materialize(_compute_bin_layouts(rows, by, features))
        values = F.flatten(F.collect_list(_numbers(["demand", *features]))).alias(
            "values"
        )
        blocks = _group_into_blocks(rows, layouts, by, settings.block_rows, values)
        blocks = materialize(
            _map_blocks(blocks, [*by, "block", "blocks"], _encode_block, _BLOCK)
        )

        def fit_single_block(cells: _ArrowRow) -> dict:
            block, step_splits = _deserialize_block(cells), []
            for step in steps:
                step_splits.append(step.splits(block.statistics(step)))
                block.advance(step, step_splits[-1])
            return {"splits": [b"".join(map(bytes, step_splits))]}

        single_block_groups = _repartition_blocks(blocks.filter("blocks = 1"), by)
        splits = _map_blocks(single_block_groups, by, fit_single_block, "splits binary")
        if not layouts.filter(F.col("train_rows") > settings.block_rows).isEmpty():
            splits = splits.union(
                _fit_across_blocks(blocks.filter("blocks > 1"), by, steps)
            )
        metadata = {
            "features": F.lit(list(features)),
            "depth": F.lit(settings.max_depth),
        }
        table = layouts.join(splits, list(by)).withColumns(metadata)
        return cls(by, features, settings.block_rows, materialize(table))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_demand`` to materialized ``rows``, dropping groups without a model."""

        def predict_block(cells: _ArrowRow) -> dict:
            records = cells["rows"].values
            values = (
                records.field("_values").flatten().to_numpy().reshape(len(records), -1)
            )
            block = Block(
                binned(values.T, cells["edges"].as_py()),
                np.zeros(len(records), np.int64),
            )
            splits = cells["splits"].as_py()
            quantized = -block.follow(
                steps_behind(splits, cells["depth"].as_py()), splits
            ).residuals
            return {
                "row": records,
                "predicted_demand": quantized * cells["unit"].as_py(),
            }

        features_df = rows.withColumn("_values", _numbers(self.features))
        row_structs = F.collect_list(F.struct(*features_df.columns)).alias("rows")
        blocks = _group_into_blocks(
            features_df, self.table, self.by, self.block_rows, row_structs
        )
        schema = f"row {features_df.schema.simpleString()}, predicted_demand double"
        predictions = _map_blocks(blocks, [], predict_block, schema)
        return predictions.select("row.*", "predicted_demand").drop("_values")


def _build_training_steps(settings: ModelSettings) -> list[Step]:
    tree_params = (settings.trees, settings.max_depth, settings.min_rows_per_leaf)
    return schedule(*tree_params, settings.learning_rate)


def _numbers(columns: Sequence[str]) -> Column:
    return F.array(*(F.col(name).cast("double") for name in columns))


def _compute_bin_layouts(
    rows: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute each group's ``train_rows``, ``unit`` and bin ``edges`` (32-quantiles per feature)."""
    values = rows.select(
        *by, F.posexplode(_numbers(features)).alias("feature", "value")
    )
    ranked = rank_distinct_values(values, [*by, "feature"], "value")

    def has_quantile(quantile_index: Column) -> Column:
        rank = F.floor(F.col("top_rank") * quantile_index / BINS)
        return rank.between(F.col("first_rank"), F.col("last_rank"))

    def get_bin_edges(feature: Column) -> Column:
        return F.filter("cuts", lambda edge: edge["feature"] == feature)["value"]

    edges = (
        ranked.filter(F.exists(F.lit(list(range(1, BINS))), has_quantile))
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(F.struct("feature", "value"))).alias("cuts"))
        .select(
            *by,
            F.transform(F.lit(list(range(len(features)))), get_bin_edges).alias(
                "edges"
            ),
        )
    )
    bits = F.least(F.lit(_DEMAND_BITS), _TOTAL_BITS - F.ceil(F.log2(F.count("*"))))
    magnitude = F.coalesce(F.ceil(F.log2(F.max(F.abs("demand")))), F.lit(0))
    unit = F.greatest(F.pow(2.0, magnitude - bits), F.lit(sys.float_info.min))
    group_stats = rows.groupBy(*by).agg(
        F.count("*").alias("train_rows"), unit.alias("unit")
    )
    return group_stats.join(edges, list(by))


def _group_into_blocks(
    rows: DataFrame,
    groups: DataFrame,
    by: Sequence[str],
    block_rows: int,
    content: Column,
) -> DataFrame:
    """Aggregate to one row per ``block`` of about ``block_rows`` rows, joined with ``groups``."""
    block_counts = rows.groupBy(*by).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    salted = lookup(rows, block_counts, by).withColumn(
        "block", F.pmod(F.xxhash64(*SERIES_DAY_KEYS), "blocks")
    )
    blocks = salted.groupBy(*by, "block").agg(content, F.max("blocks").alias("blocks"))
    return _repartition_blocks(blocks.join(groups, list(by)), by)


def _repartition_blocks(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition to a fixed count, since AQE coalesces by data size rather than compute cost."""
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(num_partitions, *by, "block")


def _map_blocks(
    blocks: DataFrame,
    passthrough_cols: Sequence[str],
    func: Callable[[_ArrowRow], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and prepend ``passthrough_cols`` to its output."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                cells = {name: batch[name][row_index] for name in batch.schema.names}
                output = pa.record_batch(func(cells))
                for index, name in enumerate(passthrough_cols):
                    output = output.add_column(
                        index, name, pa.repeat(cells[name], output.num_rows)
                    )
                yield output

    fields = [
        f"`{name}` {dtype}" for name, dtype in blocks.select(*passthrough_cols).dtypes
    ]
    return blocks.mapInArrow(map_batches, ", ".join([*fields, schema]))


def _encode_block(cells: _ArrowRow) -> dict:
    edges = cells["edges"].as_py()
    demand, *features = cells["values"].values.to_numpy().reshape(-1, len(edges) + 1).T
    quantized = np.rint(demand / cells["unit"].as_py()).astype(np.int64)
    return _serialize_block(Block(binned(features, edges), quantized))


def _serialize_block(block: Block) -> dict:
    return {
        "bins": [block.bins.tobytes()],
        "residuals": [block.residuals.astype("<i8").tobytes()],
    }


def _deserialize_block(cells: _ArrowRow) -> Block:
    residuals = np.frombuffer(cells["residuals"].as_buffer(), "<i8")
    bins = np.frombuffer(cells["bins"].as_buffer(), np.uint8)
    return Block(bins.reshape(-1, len(residuals)), residuals)


def _fit_across_blocks(
    blocks: DataFrame, by: Sequence[str], steps: list[Step]
) -> DataFrame:
    """Fit each group's ``splits``. Steps are checkpointed, so executor loss costs at most one."""
    by, empty_bytes = list(by), F.lit(b"")
    with IterationStateTable() as block_state, IterationStateTable() as split_state:
        models = blocks.select(
            *by, empty_bytes.alias("splits"), empty_bytes.alias("recent")
        ).distinct()
        recent: list[Step] = []
        for step in steps:
            current_blocks = blocks.join(models.select(*by, "recent"), by)
            if (
                sum(prior_step.rate is not None for prior_step in recent)
                == _TREES_PER_REWRITE
            ):
                blocks = block_state.replace(
                    _update_residuals(current_blocks, by, recent)
                )
                models, recent = models.withColumn("recent", empty_bytes), []
                current_blocks = blocks.withColumn("recent", empty_bytes)
            updates = {name: F.concat(name, "found") for name in ("splits", "recent")}
            best_splits = _best_splits(current_blocks, by, recent, step)
            models = split_state.replace(
                models.join(best_splits, by).withColumns(updates).drop("found")
            )
            recent = [*recent, step]
        return materialize(models.drop("recent"))


def _update_residuals(
    blocks: DataFrame, by: list[str], recent: list[Step]
) -> DataFrame:
    def apply_recent_splits(cells: _ArrowRow) -> dict:
        return _serialize_block(
            _deserialize_block(cells).follow(recent, cells["recent"].as_py())
        )

    return _map_blocks(blocks, by, apply_recent_splits, _BLOCK)


def _best_splits(
    blocks: DataFrame, by: list[str], recent: list[Step], step: Step
) -> DataFrame:
    """Sum block statistics per group and return the best splits for ``step`` as ``found``."""

    def compute_stats(cells: _ArrowRow) -> dict:
        sums, counts = (
            _deserialize_block(cells)
            .follow(recent, cells["recent"].as_py())
            .statistics(step)
        )
        return {"cell": np.arange(len(sums)), "residuals": sums, "rows": counts}

    def select_splits(group: pa.Table) -> pa.Table:
        group = group.sort_by("cell")
        statistics = np.array(
            [group[name].to_numpy() for name in ("residuals", "rows")]
        )
        return group.select(by)[:1].append_column(
            "found", [[bytes(step.splits(statistics))]]
        )

    stats_df = _map_blocks(
        blocks, by, compute_stats, "cell long, residuals long, rows long"
    )
    sums = (F.sum(name).alias(name) for name in ("residuals", "rows"))
    schema = blocks.select(by).schema.toNullable().add("found", "binary")
    return (
        stats_df.groupBy(*by, "cell")
        .agg(*sums)
        .groupBy(by)
        .applyInArrow(select_splits, schema)
    )
