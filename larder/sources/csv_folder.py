"""Read a folder of ``sales.csv``, ``inventory.csv``, ``products.csv`` and ``losses.csv``."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.operators.keyed import top_rows
from larder.schemas import InputKind
from larder.settings import SourceSettings
from larder.sources.csv_splits import read_records
from larder.storage.files import Files
from larder.storage.scratch import create_empty_df, prepare_checkpoint_dir

logger = logging.getLogger(__name__)


def read_csv_input(
    spark: SparkSession,
    folder: str,
    kind: InputKind,
    source: SourceSettings = SourceSettings(),
) -> DataFrame:
    """Read one input with :func:`read_csv_file`. A missing file yields an empty DataFrame.

    Raises:
        InputError: The folder does not exist, or the file is malformed.
    """
    if not Files(spark).exists(folder):
        raise InputError(f"no such folder: {folder}")
    return read_csv_file(spark, f"{folder}/{kind.name}.csv", kind, source.rejected_dir)


def read_csv_file(
    spark: SparkSession, path: str, kind: InputKind, rejected_dir: str = ""
) -> DataFrame:
    """Read a CSV file, or a folder of part files, into raw string columns named by its header.

    The input is parsed once into a scratch table, with parallelism that scales with its size even
    if quoted fields span lines. A missing or empty file yields an empty DataFrame, and repeated
    headers are skipped. Short records are padded with nulls. Records wider than the header have
    misaligned fields and are written to ``rejected_dir``, or else the shared checkpoint directory.

    Raises:
        InputError: The part files have different headers, or one ends inside a quoted field.
    """
    header = None
    if Files(spark).exists(path):
        records = read_records(spark, path)
        header = _get_validated_header(records, path)
    if header is None:
        logger.warning("%s is missing or empty", path)
        return create_empty_df(
            spark, ", ".join(f"{column} string" for column in kind.columns)
        )

    has_extra_fields = F.size("fields") > len(header)
    if rejected_count := records.filter(has_extra_fields).count():
        base_dir = rejected_dir or prepare_checkpoint_dir(spark)
        rejected_path = f"{base_dir}/rejected-{kind.name}-{uuid.uuid4().hex}"
        records.filter(has_extra_fields).select("file", "fields").write.parquet(
            rejected_path
        )
        logger.warning(
            "%d records of %s are wider than its header, see %s",
            rejected_count,
            path,
            rejected_path,
        )
    values = (F.nullif(F.get("fields", i), F.lit("")) for i in range(len(header)))
    rows = records.filter(
        ~has_extra_fields & (F.col("fields") != F.lit(header))
    ).select(*values)
    return rows.toDF(*(name or f"column_{i}" for i, name in enumerate(header)))


def _get_validated_header(records: DataFrame, path: str) -> list[str] | None:
    """Check that all part files share a header and return it, or None if there are no records."""
    # Rank only the first line of each split to avoid sorting all the records.
    split_starts = records.groupBy("file", "place.split").agg(
        F.min("place.line").alias("start")
    )
    is_split_start = F.col("place.line") == F.col("start")
    candidates = records.join(
        F.broadcast(split_starts.select("start")), is_split_start, "left_semi"
    )
    headers = top_rows(candidates, ["file"], ["place"])
    header, other_header = headers.agg(F.min("fields"), F.max("fields")).first()
    if header != other_header:
        raise InputError(
            f"the parts of {path} have different headers: {header} and {other_header}"
        )
    return header
