"""Read CSV files with multiline quoted fields in parallel, using multiple tasks per file.

A task that starts in the middle of a file cannot know whether it is inside a quoted field. Each
line is therefore treated as a state transition, with its final quote state computed for both
initial states. These transitions compose, so they are reduced to one per split. A prefix scan over
a file's splits gives each split's initial state, and a scan within the split gives each line's.

Most lines take a fast path. Once a line ends outside quotes from either state, the following lines
are complete records until one leaves a quote open, and the task that reads them parses them directly.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.functions.csv_text import (
    has_open_quote,
    split_fields,
    split_records,
    strip_bom,
)
from larder.storage.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPLIT = ["file", "split"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV records into a scratch table of ``file``, ``fields`` and a ``place`` sort key.

    ``path`` is a UTF-8 file or a folder of them. Empty lines outside quotes are skipped.

    Raises:
        InputError: A file has an unterminated quoted field, which would consume all later records.
    """
    scanned = materialize(_parse_lines(_read_lines(spark, path)))
    lines = scanned.filter(~F.col("is_whole")).drop("at", "fields")
    splits = materialize(_compute_split_states(lines))
    first_unclosed_file = F.min(
        F.when(F.col("ends_inside") & F.isnull("closed_in"), F.col("file"))
    )
    has_breaks, malformed_file = splits.agg(
        F.bool_or("has_breaks"), first_unclosed_file
    ).first()
    if malformed_file:
        raise InputError(f"{malformed_file} ends inside a quoted field")
    if has_breaks:
        multiline_splits = F.broadcast(splits.filter("has_breaks").select(_SPLIT))
        fragments = materialize(_get_record_fragments(lines, splits))
        single_lines = lines.join(multiline_splits, _SPLIT, "left_anti").select(
            *_SPLIT, "line", "text"
        )
        lines = single_lines.union(
            _rejoined(lines.join(multiline_splits, _SPLIT, "left_semi"), fragments)
        )
    columns = ["file", F.struct("split", "line", "at").alias("place"), "fields"]
    deferred_records = materialize(
        _parse_lines(lines.withColumn("is_whole", F.lit(True))).select(columns)
    )
    return scanned.filter("is_whole").select(columns).union(deferred_records)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines flagged ``is_whole`` into record ``fields``. Other lines keep their ``text``."""
    text = strip_bom(F.col("text"))
    is_pending = ~F.col("is_whole")
    record_texts = F.when(is_pending, F.array(F.lit("")))
    # A carriage return outside quotes ends a record too, with or without a line feed.
    record_texts = record_texts.when(text.contains("\r"), split_records(text)).when(
        text != "", F.array(text)
    )
    records = lines.select("*", F.posexplode(record_texts).alias("at", "record"))
    columns = {
        "fields": split_fields(F.col("record")),
        "text": F.when(is_pending, F.col("text")),
    }
    return records.withColumns(columns).drop("record")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its quote state transition and an ID that increases within its split."""
    text = F.col("value")
    stays_inside = ~text.contains('"') | has_open_quote(F.concat(F.lit('"'), text))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        has_open_quote(text).alias("from_outside"),
        stays_inside.alias("from_inside"),
        text.alias("text"),
    )
    is_whole_udf = F.arrow_udf(_flag_whole_lines, "boolean").asNondeterministic()
    return lines.withColumn(
        "is_whole", is_whole_udf(F.xxhash64(*_SPLIT), "from_outside", "from_inside")
    )


def _flag_whole_lines(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Flag lines that start and end outside quotes regardless of their split's initial state."""
    last_split, was_outside = 0, False
    for batch in batches:
        split, from_outside, from_inside = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        is_split_start = split != np.append(last_split, split[:-1])
        updates_state = is_split_start | from_outside | ~from_inside
        states = np.append(was_outside, ~(from_outside | from_inside)[updates_state])
        is_outside = states[np.append(0, updates_state.cumsum())]
        yield pa.array(is_outside[:-1] & ~is_split_start & ~from_outside)
        last_split = split[-1]
        was_outside = is_outside[-1]


def _is_constant_transition() -> Column:
    """Return whether a transition's final state is independent of its initial state."""
    return F.col("from_outside") == F.col("from_inside")


def _flips_quote_state() -> Column:
    return F.col("from_outside") & ~F.col("from_inside")


def _apply_flips(state: Column, flip_count: Column) -> Column:
    return state != (flip_count % 2 == 1)


def _with_quote_states(
    transitions: DataFrame, order: WindowSpec, opening: Column
) -> DataFrame:
    """Add quote states by prefix scan: take the last constant transition and apply later flips."""
    running_window = order.rowsBetween(Window.unboundedPreceding, 0)
    flip_count = F.count_if(_flips_quote_state()).over(running_window)
    base_state = F.when(
        _is_constant_transition(), _apply_flips(F.col("from_outside"), flip_count)
    )
    end_state = _apply_flips(
        F.coalesce(F.last(base_state, ignorenulls=True).over(running_window), opening),
        flip_count,
    )
    start_state = F.coalesce(F.lag("ends_inside").over(order), opening)
    return transitions.withColumn("ends_inside", end_state).withColumn(
        "starts_inside", start_state
    )


def _compute_split_states(lines: DataFrame) -> DataFrame:
    """Compute each split's start and end states, and the next split that closes an open record."""
    line = F.col("line")
    split_summaries = lines.groupBy(_SPLIT).agg(
        F.max(F.when(_is_constant_transition(), F.struct(line, "from_outside"))).alias(
            "settled"
        ),
        F.collect_list(F.when(_flips_quote_state(), line)).alias("flips"),
        F.bool_or("from_outside").alias("may_open"),
        F.bool_or(~F.col("from_inside")).alias("closes"),
    )
    trailing_flips = F.size(
        F.filter(
            "flips", lambda line_id: line_id > F.coalesce("settled.line", F.lit(-1))
        )
    )
    transitions = {
        name: _apply_flips(
            F.coalesce("settled.from_outside", F.lit(initial_state)), trailing_flips
        )
        for name, initial_state in (("from_outside", False), ("from_inside", True))
    }
    file_window = Window.partitionBy("file")
    following_window = file_window.orderBy(F.desc("split")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = _with_quote_states(
        split_summaries.withColumns(transitions),
        file_window.orderBy("split"),
        F.lit(False),
    )
    return scanned.select(
        *_SPLIT,
        F.col("starts_inside").alias("opening"),
        "ends_inside",
        (F.col("starts_inside") | F.col("may_open")).alias("has_breaks"),
        F.min(F.when(F.col("closes"), F.col("split")))
        .over(following_window)
        .alias("closed_in"),
    )


def _get_record_fragments(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the lines that belong to multiline records, each with its ``record`` key.

    The key consists of the split in which the record ends and the number of earlier records that
    end there, so fragments on both sides of a split boundary get the same key.
    """
    flags = lines.drop("text").join(
        splits.filter("has_breaks").drop("ends_inside"), _SPLIT
    )
    split_window = Window.partitionBy(_SPLIT)
    preceding_window = split_window.orderBy("line").rowsBetween(
        Window.unboundedPreceding, -1
    )
    end_count = F.count_if(~F.col("ends_inside"))
    ends_in_later_split = end_count.over(preceding_window) == end_count.over(
        split_window
    )
    record_key = F.struct(
        F.when(ends_in_later_split, F.col("closed_in"))
        .otherwise(F.col("split"))
        .alias("split"),
        F.when(ends_in_later_split, 0)
        .otherwise(end_count.over(preceding_window))
        .alias("number"),
    )
    scanned = _with_quote_states(flags, split_window.orderBy("line"), F.col("opening"))
    keyed_lines = scanned.withColumn("record", record_key)
    return keyed_lines.filter("starts_inside OR ends_inside").select("line", "record")


def _rejoined(lines: DataFrame, pieces: DataFrame) -> DataFrame:
    """Reassemble each multiline record at its first line's position. Other lines pass through."""
    parts = F.sort_array(F.collect_list(F.struct("split", "line", "text"))).alias(
        "parts"
    )
    reassembled = lines.join(pieces, "line").groupBy("file", "record").agg(parts)
    first_part = F.col("parts")[0]
    reassembled = reassembled.select(
        "file",
        first_part["split"],
        first_part["line"],
        F.array_join("parts.text", "\n"),
    )
    return (
        lines.join(pieces, "line", "left_anti")
        .select(*_SPLIT, "line", "text")
        .union(reassembled)
    )
