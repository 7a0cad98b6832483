"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.keyed import lookup
from larder.storage.scratch import create_empty_df, materialize

_NATURAL_ORDER_STEPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for every node in the ``(left, right)`` edge list.

    Node ids must be integers, with no self-loops. Each component is labelled with one of its node
    ids. In each step, every node takes the minimum of itself and its neighbours as its label, and
    nodes with the same label are contracted. The first steps use natural id order, which collapses
    stars immediately; later steps use hash order, which shortens chains by a constant factor. Each
    step is materialized, and a high-degree node's edges are never collected in a single task.
    """
    label_mappings = []
    edges = materialize(edges)
    while not edges.isEmpty():
        mapping = materialize(_min_neighbour_labels(edges, len(label_mappings)))
        label_mappings.append(mapping)
        contracted = _relabel(
            _relabel(edges, "left", mapping), "right", mapping
        ).select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        edges = materialize(
            contracted.filter(F.col("left") != F.col("right")).distinct()
        )
    if not label_mappings:
        return create_empty_df(edges.sparkSession, "node long, label long")
    labels = label_mappings.pop()
    for previous_mapping in reversed(label_mappings):
        labels = _relabel(previous_mapping, "label", labels)
    return labels


def _min_neighbour_labels(edges: DataFrame, step: int) -> DataFrame:
    def rank(node: str) -> Column:
        return (
            F.col(node)
            if step < _NATURAL_ORDER_STEPS
            else F.xxhash64(F.lit(step), node)
        )

    min_node = F.when(rank("left") < rank("right"), F.col("left")).otherwise(
        F.col("right")
    )
    nodes = edges.select(
        F.explode(F.array("left", "right")).alias("node"), min_node.alias("label")
    )
    return nodes.groupBy("node").agg(F.min_by("label", rank("label")).alias("label"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    new_labels = mapping.select(
        F.col("node").alias(column), F.col("label").alias("new_name")
    )
    joined = lookup(df, new_labels, [column])
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")
