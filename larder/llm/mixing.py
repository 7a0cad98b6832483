"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

Upsampling a source by 1.4 requires an expected 1.4 copies of each document. Documents with
fractional copy counts are paired, and mass is randomly transferred between them until one count is
an integer. This preserves their combined size exactly, and each document's expected copy count. The
document that is still fractional is paired with the next, so each group passes at most one residual
to its parent in a reduction tree.

Only keys and sizes go through the tree, and no task holds more than one group at a time.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.expressions import document_key, uniform_draw, text_or_empty, word_count
from larder.operators.keyed import lookup, union_all
from larder.operators.ranking import with_row_index
from larder.storage.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_NEGLIGIBLE_FRACTION = 1e-9


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    seed: int = 42,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mixture.

    Returns ``key``, ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target`` and
    ``copies``. Each source's sampled size is within half a document of its target, and is
    deterministic across runs and partitionings.

    Null is treated as a separate source, null text has size 0, and long documents are never split.
    Rows with the same id, source and text count as one document with their combined size; other
    documents of equal size are paired in seeded random order. Other columns are ignored, and empty
    input produces empty output.

    Args:
        docs: DataFrame with ``doc_id``, ``source`` and ``text`` columns.
        weights: Weight per source, 0 for unlisted sources. A sequence is assigned cyclically to
            the sources in code point order, nulls last.
        budget: Size of the mixture, as a fraction of the total size of all documents.
        max_copies: Maximum copies per document. Any shortfall caused by this cap is redistributed
            among the other sources by weight.
        size: Document size expression. Defaults to the word count.
        seed: Random seed for sampling.
        fan_in: Approximate number of documents or residuals per tree node.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    size = (
        word_count(text_or_empty())
        if size is None
        else F.coalesce(size.cast("long"), F.lit(0))
    )
    row_sizes = docs.select(_join_key().alias("key"), size.alias("size"))
    doc_sizes = materialize(row_sizes.groupBy("key").agg(F.sum("size").alias("size")))
    doc_sizes = doc_sizes.withColumn("origin", F.col("key.origin"))
    sources = materialize(
        doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / fan_in).alias("leaves"),
        )
    )
    targets = _with_targets(_with_weights(sources, weights), budget, max_copies)
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected_copies = lookup(doc_sizes, targets, ["origin"]).select(
        "key",
        "origin",
        "size",
        "source_size",
        "target",
        sampling_rate.alias("copies"),
        F.pmod(F.xxhash64(F.lit(seed), "key"), "leaves").alias("node"),
    )
    num_leaves = sources.agg(F.max("leaves")).first()[0] or 1
    return _round_through_tree(expected_copies, num_leaves, fan_in, seed).select(
        "key",
        "key.document.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        F.round("copies").cast("int").alias("copies"),
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its :func:`plan_mixture` copy count, keeping all columns."""
    keyed_docs = docs.select(_join_key().alias("key"), F.struct("*").alias("row"))
    sampled_docs = keyed_docs.join(
        plan.filter("copies > 0").select("key", "copies"), "key"
    )
    return sampled_docs.select(F.inline(F.array_repeat("row", "copies")))


def _join_key() -> Column:
    """Build the join key, wrapping the source in a struct to make joins null-safe."""
    return F.struct(
        F.struct("source").alias("origin"), document_key().alias("document")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        cases = [
            F.when(source.eqNullSafe(key), float(value))
            for key, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = with_row_index(
        sources.withColumn("last", source.isNull()), ["last", "origin"], "rank"
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[(F.col("rank") % len(weights)).cast("int")]
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add target sizes, raising the size per unit weight until no more sources reach their cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        new_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if new_level is None or new_level <= level:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = new_level


def _round_through_tree(
    df: DataFrame, num_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Round ``copies`` to integers, leaving at most one fractional row per source."""
    is_integer = F.col("copies") % 1 == 0
    rounded_dfs = []
    while True:
        for name in ("turn", "coin"):
            df = df.withColumn(
                name, uniform_draw(F.lit(f"{seed} {name} {num_nodes}"), "key")
            )
        df = df.groupBy("origin", "node").applyInArrow(
            _round_node, df.schema.toNullable()
        )
        if num_nodes == 1:
            return union_all([*rounded_dfs, df])
        df = materialize(df)
        rounded_dfs.append(df.filter(is_integer))
        df = df.filter(~is_integer).withColumn("node", F.expr(f"node div {fan_in}"))
        num_nodes = -(-num_nodes // fan_in)


def _round_node(node: pa.Table) -> pa.Table:
    """Round the copy counts in one tree node.

    Sorting by descending size pairs similarly sized documents and tends to leave a small residual.
    """
    node = node.sort_by([("size", "descending"), ("turn", "ascending")])
    fractions, floors = np.modf(node["copies"].to_numpy())
    rounded = pivotal_rounding(
        fractions, node["size"].to_numpy(), node["coin"].to_numpy()
    )
    return node.set_column(
        node.column_names.index("copies"), "copies", pa.array(floors + rounded)
    )


def pivotal_rounding(
    fractions: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Round all but at most one fraction to 0 or 1.

    Preserves each fraction's expected value and ``fractions @ sizes``. ``draws`` are uniform in
    [0, 1). An entry of size 0 has no mass to transfer, so it is rounded independently.
    """
    probs = np.where(sizes == 0, draws < fractions, fractions).tolist()
    size, draw = sizes.tolist(), draws.tolist()
    pending: list[int] = []
    for i in range(len(probs)):
        if 0 < probs[i] < 1:
            pending.append(i)
        if len(pending) < 2:
            continue
        pivot = pending[0]
        gain = min((1 - probs[pivot]) * size[pivot], probs[i] * size[i])
        loss = min(probs[pivot] * size[pivot], (1 - probs[i]) * size[i])
        delta = gain if draw[i] * (gain + loss) < loss else -loss
        probs[pivot] = _snap_to_integer(probs[pivot] + delta / size[pivot])
        probs[i] = _snap_to_integer(probs[i] - delta / size[i])
        pending = [j for j in pending if 0 < probs[j] < 1]
    return np.array(probs)


def _snap_to_integer(value: float) -> float:
    nearest = float(round(value))
    return nearest if abs(value - nearest) < _NEGLIGIBLE_FRACTION else value
