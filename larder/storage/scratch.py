"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.errors import LarderError
from larder.storage.files import Files

_CHECKPOINT_SETTING = "spark.checkpoint.dir"


def prepare_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for Spark's own checkpoints too.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise LarderError(
                f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="larder-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    scratch_dir, _ = Files(spark).temporary_folder(prepare_checkpoint_dir(spark))
    return scratch_dir


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage of a result that is read several times. Unlike a cache, it needs no
    recomputation after executor loss, and later reads benefit from column and partition pruning.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized_meanwhile(
    rows: DataFrame, spark: SparkSession, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Yield ``rows`` as a scratch table bound to ``spark``, and delete it when the block exits."""
    scratch_dir, cleanup = Files(spark).temporary_folder(prepare_checkpoint_dir(spark))
    try:
        rows.write.parquet(f"{scratch_dir}/rows", partitionBy=partition_by)
        yield spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    finally:
        cleanup()


class IterationStateTable(ExitStack):
    """Scratch table for the state of an iterative algorithm. Only the latest version is kept."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous version, which ``rows`` may depend on."""
        with self.pop_all():
            return self.enter_context(materialized_meanwhile(rows, rows.sparkSession))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    fields = StructType.fromDDL(schema)
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(columns).limit(0)
