"""Output directories with an atomic commit per run or batch.

Every write goes to a new numbered directory and becomes visible once its marker file exists::

    output/000001-run/orders/part-*.parquet
    output/000001-run/_COMMITTED

A job that fails midway leaves the previous results readable, a rerun never duplicates rows, and
nothing is overwritten or deleted. Each output directory supports only one writer at a time.

Incremental tables are periodically compacted into a *snapshot*, which is a regular commit. Readers
scan only the latest snapshot and subsequent batches, regardless of the length of the history.
"""

import datetime
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.concurrency import run_concurrently
from larder.errors import InputError
from larder.functions.calendar import is_one_of
from larder.storage.files import Files
from larder.storage.scratch import create_empty_df, create_scratch_dir

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_DIR_PATTERN = re.compile(r"(\d{6,})-(.+)")
_COMMIT_NUMBER_COLUMN = "_commit"
_SNAPSHOT = "snapshot"
_MONTH_COLUMN = "month"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Manifest in a partitioned table's snapshot, listing unchanged partitions of earlier snapshots.
_CARRIED = "_CARRIED"
_ROWS_PER_FILE = 4_000_000

Month = datetime.date | None


@dataclass(frozen=True)
class Table:
    """Definition of an incrementally updated table.

    Attributes:
        name: The table's directory name in each commit.
        schema: The table's schema, as DDL.
        key: Columns to upsert on. Without a key, the table is append-only.
        sort_by: Files are sorted by these columns, so that filters on them skip row groups.
        cluster_by: Leading key columns to repartition by on read, for a downstream window.
        dated_by: A date column. Files are partitioned by its month and sorted by it.
        live_rows: For a table without a key, selects the current rows. Snapshots keep only those.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    dated_by: str | None = None
    live_rows: Callable[["Store", DataFrame], DataFrame] | None = None

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    @property
    def has_separate_months(self) -> bool:
        """Whether the table has month partitions that can be compacted independently."""
        return self.dated_by in (self.key or self.columns) and not self.live_rows


@dataclass(frozen=True)
class Commit:
    """The output directory of one run or batch."""

    spark: SparkSession
    path: str
    number: int
    label: str

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result and read it back, so that later steps do not recompute it."""
        location = f"{self.path}/{name}"
        df.write.parquet(location)
        return self.spark.read.schema(df.schema).parquet(location)

    def write_all(self, **results: DataFrame) -> list[DataFrame]:
        """:meth:`write` several results concurrently."""
        return run_concurrently(
            self.spark, lambda result: self.write(*result), results.items()
        )

    def read(self, name: str) -> DataFrame:
        """Read a result written by this commit."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def merge(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert rows into a table (append if it has no key) and return the written rows."""
        df = df.select(table.columns).withColumn(
            _COMMIT_NUMBER_COLUMN, F.lit(self.number)
        )
        sort_cols = list(table.sort_by)
        partition_cols = []
        if table.dated_by:
            df = df.withColumn(_MONTH_COLUMN, F.trunc(table.dated_by, "month"))
            sort_cols = [_MONTH_COLUMN, table.dated_by, *sort_cols]
            partition_cols = [_MONTH_COLUMN]
        if sort_cols:
            df = df.sortWithinPartitions(*sort_cols)
        df.write.parquet(f"{self.path}/{table.name}", partitionBy=partition_cols)
        return self.merged(table)

    def merged(self, table: Table) -> DataFrame:
        """Read the rows that this commit merged into a table."""
        return _scan_commits(table, [self]).select(table.columns)

    def merge_all(self, updates: Iterable[tuple[Table, DataFrame]]) -> list[DataFrame]:
        """:meth:`merge` into several tables concurrently."""
        return run_concurrently(self.spark, lambda update: self.merge(*update), updates)


class Store:
    """Manages the commits in one output directory. ``root`` defaults to a new scratch directory."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, snapshot_every: int = 32
    ):
        self.spark = spark
        self.root = root or create_scratch_dir(spark)
        self._snapshot_every = snapshot_every
        self._files = Files(spark)
        self._finished: set[str] = set()

    @contextmanager
    def commit(self, label: str = "run", needs: str | None = None) -> Iterator[Commit]:
        """Open a new commit, which becomes visible if the block exits without an error.

        If the result named by ``needs`` is empty, the run is also treated as failed and the
        previous commit stays current.
        """
        number = max((existing.number for existing in self._folders()), default=0) + 1
        commit = Commit(self.spark, f"{self.root}/{number:06d}-{label}", number, label)
        yield commit
        if needs is None or not commit.read(needs).isEmpty():
            self._files.touch(f"{commit.path}/{_COMMIT_MARKER}")

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return [commit for commit in self._folders() if self._is_finished(commit)]

    def latest(self, having: str = _COMMIT_MARKER) -> Commit:
        """Return the latest completed commit, which holds a full-refresh job's current results.

        With ``having``, return the latest one that wrote a result of that name.
        """
        for commit in self._newest_first():
            if self._files.exists(f"{commit.path}/{having}"):
                return commit
        raise InputError(f"no finished run in {self.root} has {having}")

    def applied_batches(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return [commit.label for commit in self.commits() if commit.label != _SNAPSHOT]

    def apply_once(
        self,
        label: str,
        apply_batch: Callable[[Commit], object],
        tables: Sequence[Table],
    ) -> bool:
        """Idempotently commit the batch named ``label``. Return False if already committed.

        ``apply_batch`` must merge into each of ``tables``, even if it has no rows to add. They are
        compacted periodically to bound the directories and row versions that readers must scan.
        """
        all_commits = self._folders()
        if any(
            existing.label == label and self._is_finished(existing)
            for existing in all_commits
        ):
            return False
        if self._batches_since_snapshot() > self._snapshot_every:
            self.compact(tables)
        with self.commit(label) as commit:
            apply_batch(commit)
        return True

    def compact(
        self, tables: Sequence[Table], rows_per_file: int = _ROWS_PER_FILE
    ) -> None:
        """Rewrite the tables' current rows into a snapshot, if there are uncompacted batches.

        The resulting file count depends only on the data, not on the number of batches that wrote
        it. For month-partitioned tables, only the changed partitions are read and rewritten.
        """
        if self._batches_since_snapshot():
            with self.commit(_SNAPSHOT) as snapshot:
                rewrite = partial(self._rewrite, snapshot, rows_per_file)
                run_concurrently(self.spark, rewrite, tables)

    def read(
        self,
        table: Table,
        including: Commit | None = None,
        matching: DataFrame | None = None,
        dates: Collection[datetime.date | None] | None = None,
        from_month: datetime.date | None = None,
    ) -> DataFrame:
        """Read a table's current rows.

        Args:
            table: The table to read.
            including: An open commit whose merged rows should also be included.
            matching: Distinct values of some key columns; only matching rows are read.
            dates: For a month-partitioned table, the dates to read. Other partitions are pruned.
            from_month: For a month-partitioned table, the first day of the earliest month to read.
        """
        months = (
            None if dates is None else {date and date.replace(day=1) for date in dates}
        )

        def apply_filters(df: DataFrame) -> DataFrame:
            if dates is not None:
                df = df.filter(is_one_of(table.dated_by, dates))
            if from_month is not None:
                df = df.filter(F.col(_MONTH_COLUMN) >= from_month)
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        commits = self._since_snapshot(table) + ([including] if including else [])
        inherited_dirs = {
            month: path
            for month, path in self._carried(table, commits).items()
            if from_month is None or (month and month >= from_month)
        }
        return self._current(table, commits, inherited_dirs, months, apply_filters)

    def _current(
        self,
        table: Table,
        commits: Sequence[Commit],
        inherited_dirs: dict[Month, str],
        months: Collection[Month] | None,
        apply_filters: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Resolve the current rows in ``months`` from the commits and inherited partitions."""
        if not commits:
            return create_empty_df(self.spark, table.schema)
        df = _scan_commits(table, commits)
        if months is not None:
            df = df.filter(is_one_of(_MONTH_COLUMN, months))
            inherited_dirs = {
                month: path for month, path in inherited_dirs.items() if month in months
            }
        if inherited_dirs:
            paths = (f"{self.root}/{path}" for path in inherited_dirs.values())
            inherited_df = self.spark.read.schema(
                df.drop(_MONTH_COLUMN).schema
            ).parquet(*paths)
            df = df.unionByName(
                inherited_df.withColumn(_MONTH_COLUMN, F.trunc(table.dated_by, "month"))
            )
        df = apply_filters(df)
        if table.key and len(commits) > 1:
            df = _get_latest_versions(df, table)
        if table.live_rows and len(commits) > 1:
            df = table.live_rows(self, df)
        return df.select(table.columns)

    def _rewrite(self, snapshot: Commit, rows_per_file: int, table: Table) -> None:
        commits = self._since_snapshot(table)
        inherited_dirs = self._carried(table, commits)
        compacted_dirs = dict(inherited_dirs)
        changed_months = set()
        for commit in commits if table.has_separate_months else []:
            partition_dirs = self._month_folders(table, commit)
            (compacted_dirs if commit.label == _SNAPSHOT else changed_months).update(
                partition_dirs
            )
        df = self._current(
            table, commits, inherited_dirs, changed_months if compacted_dirs else None
        )
        snapshot.merge(table, _repartition_for_write(df, table, rows_per_file))
        unchanged_dirs = sorted(
            path
            for month, path in compacted_dirs.items()
            if month not in changed_months
        )
        if unchanged_dirs:
            self._files.write_lines(
                f"{snapshot.path}/{table.name}/{_CARRIED}", unchanged_dirs
            )

    def _month_folders(self, table: Table, commit: Commit) -> dict[Month, str]:
        table_dir = f"{commit.path}/{table.name}"
        names = (
            name
            for name in self._files.names(table_dir)
            if name.startswith(f"{_MONTH_COLUMN}=")
        )
        return _index_partitions_by_month(
            f"{table_dir.removeprefix(f'{self.root}/')}/{name}" for name in names
        )

    def _carried(self, table: Table, commits: Sequence[Commit]) -> dict[Month, str]:
        if not commits or commits[0].label != _SNAPSHOT:
            return {}
        return _index_partitions_by_month(
            self._files.read_lines(f"{commits[0].path}/{table.name}/{_CARRIED}")
        )

    def _since_snapshot(self, table: Table) -> list[Commit]:
        """Return the table's latest snapshot, if any, and the batches committed after it."""
        batches = []
        for commit in self._newest_first():
            if commit.label != _SNAPSHOT:
                batches.append(commit)
            elif self._files.exists(f"{commit.path}/{table.name}"):
                return [commit, *reversed(batches)]
        return batches[::-1]

    def _batches_since_snapshot(self) -> int:
        return len(
            list(
                takewhile(
                    lambda commit: commit.label != _SNAPSHOT, self._newest_first()
                )
            )
        )

    def _newest_first(self) -> Iterator[Commit]:
        """Iterate over completed commits, newest first, checking commit markers lazily."""
        return filter(self._is_finished, reversed(self._folders()))

    def _folders(self) -> list[Commit]:
        matches = filter(
            None, map(_COMMIT_DIR_PATTERN.fullmatch, self._files.names(self.root))
        )
        commits = (
            Commit(self.spark, f"{self.root}/{match[0]}", int(match[1]), match[2])
            for match in matches
        )
        return sorted(commits, key=lambda commit: commit.number)

    def _is_finished(self, commit: Commit) -> bool:
        if commit.path not in self._finished and self._files.exists(
            f"{commit.path}/{_COMMIT_MARKER}"
        ):
            self._finished.add(commit.path)
        return commit.path in self._finished


def _scan_commits(table: Table, commits: Sequence[Commit]) -> DataFrame:
    """Read all of a table's row versions from the given commits.

    ``ignoreInvalidPartitionPaths`` enables partition discovery across multiple root paths.
    """
    partition_ddl = f", {_MONTH_COLUMN} date" if table.dated_by else ""
    schema = f"{table.schema}, {_COMMIT_NUMBER_COLUMN} int{partition_ddl}"
    reader = (
        commits[0].spark.read.schema(schema).option("ignoreInvalidPartitionPaths", True)
    )
    return reader.parquet(*(f"{commit.path}/{table.name}" for commit in commits))


def _get_latest_versions(df: DataFrame, table: Table) -> DataFrame:
    """Return the latest row for each key.

    A key has at most one row per commit since the last snapshot, so there is no hot-key skew.
    """
    window = Window.partitionBy(*table.key).orderBy(F.desc(_COMMIT_NUMBER_COLUMN))
    clustered = df.repartition(*(table.cluster_by or table.key))
    ranked = clustered.withColumn("_age", F.row_number().over(window))
    return ranked.filter("_age = 1").drop("_age")


def _index_partitions_by_month(partition_dirs: Iterable[str]) -> dict[Month, str]:
    def parse_month(value: str) -> Month:
        return None if value == _NULL_PARTITION else datetime.date.fromisoformat(value)

    return {parse_month(path.rpartition("=")[2]): path for path in partition_dirs}


def _repartition_for_write(
    df: DataFrame, table: Table, rows_per_file: int
) -> DataFrame:
    """Repartition to one partition per output file, allocating files to months by row count."""
    if not table.dated_by:
        return df.repartition(max(-(-df.count() // rows_per_file), 1))
    month = F.coalesce(
        F.trunc(table.dated_by, "month").cast("string"), F.lit(_NULL_PARTITION)
    )
    files_per_month = dict(
        df.groupBy(month).agg(F.ceil(F.count("*") / rows_per_file)).collect()
    )
    if not files_per_month:
        return df

    def lookup_by_month(values: Iterable[int]) -> Column:
        return F.map_from_arrays(F.lit(list(files_per_month)), F.lit(list(values)))[
            month
        ]

    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    bucket = F.pmod(F.hash(*hashable_cols), lookup_by_month(files_per_month.values()))
    last_partition_id = lookup_by_month(accumulate(files_per_month.values())) - 1
    return df.repartitionById(sum(files_per_month.values()), last_partition_id - bucket)
