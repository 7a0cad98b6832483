"""Save and load model arrays as a single Parquet row on any file system Spark supports."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def save_arrays(
    spark: SparkSession, path: str, **arrays: pa.Array | np.ndarray | Sequence
) -> None:
    """Write named arrays, which may differ in length, to a new directory."""
    columns = [
        pa.ListArray.from_arrays([0, len(array)], array) for array in arrays.values()
    ]
    spark.createDataFrame(pa.table(columns, names=list(arrays))).coalesce(
        1
    ).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, pa.Array]:
    """Load the arrays written by :func:`save_arrays`, keyed by name."""
    table = spark.read.parquet(path).toArrow()
    return {name: table[name].combine_chunks().flatten() for name in table.column_names}
