"""Term frequency divergence between the sources of a language, using count-level bitmaps.

A term's smoothed frequency in a ``(lang, source)`` group depends only on its count, so each group
is stored as one bitset of term ids per count. For two groups, AND and popcount give a contingency
table of terms per pair of counts. Their L1 distance is the sum of each cell times its absolute
frequency difference. Absent terms are never stored: their cells are derived from the marginals.

Term ids are assigned by descending frequency, and bitsets are split into blocks of ids. The first
block therefore holds nearly all the high counts, and each later block only a few low ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.batches import (
    Batches,
    to_binary_array,
    flatten_values,
    find_runs,
    slice_batches,
    words,
)
from larder.operators.keyed import lookup
from larder.operators.ranking import with_running_totals
from larder.storage.scratch import materialize

_GROUP_KEYS = ["lang", "source"]
_FIXED_POINT_SCALE = 1_000_000_000
_COUNT_BATCH_BYTES = 16 * 2**20
_COUNT_SCHEMA = (
    "lang string, term string, docs long, uses array<struct<source: string, n: long>>"
)
# UTF-8 byte translation table: lowercases A-Z and maps non-letter ASCII to a space.
_TERM_BYTES = np.frombuffer(
    bytes(
        code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
    ).lower(),
    "u1",
)


@dataclass(frozen=True)
class AuditSettings:
    """Scoring and partitioning settings for the source audit.

    Attributes:
        min_documents: Minimum document frequency for a term to be in a language's vocabulary.
        smoothing: Pseudocount added to every term count before normalizing.
        top_terms: Number of overrepresented terms to report per group.
        block_terms: Term ids per bitset, a multiple of 64. Does not affect results.
        tile_sources: Maximum sources per tile; a task compares two tiles. Does not affect results.
    """

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50
    block_terms: int = 512
    tile_sources: int = 32

    def __post_init__(self):
        if self.block_terms < 64 or self.block_terms % 64:
            raise ValueError("block_terms must be a positive multiple of 64")


def audit_sources(
    docs: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Compute pairwise distances and overrepresented terms for each ``(lang, source)`` group.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In
    ``pair`` rows, the item is another source in the same language and the value is the L1 distance
    between their term frequencies. In ``term`` rows, the item is a term that occurs in the group
    and the value is how far its frequency exceeds the language-wide frequency. Ranks start at 1 and
    follow descending value, with ties broken by item in UTF-8 byte order.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A frequency is
    ``1 + floor(10**9 * smoothed count / smoothed vocabulary total)``. All arithmetic is exact.

    A null ``text``, ``lang`` or ``source`` is treated as empty, and texts are never truncated. A
    group with no vocabulary terms still gets its pairs, with value 0 if the language's vocabulary
    is empty. Duplicate rows are counted each time. Other columns are ignored, and empty input gives
    empty output. ``docs`` is scanned twice.
    """
    utf8_cols = (
        F.make_valid_utf8(F.coalesce(name, F.lit("")))
        for name in (*_GROUP_KEYS, "text")
    )
    docs = docs.select(*utf8_cols).toDF(*_GROUP_KEYS, "text")
    counts = materialize(_count_frequent_terms(docs, settings.min_documents))
    totals = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    vocabulary = with_running_totals(totals, ["lang"], [F.desc("lang_count"), "term"])
    vocabulary = materialize(
        vocabulary.withColumnRenamed("before", "term_id").drop("total")
    )
    groups = materialize(
        _compute_group_stats(docs, counts, vocabulary, settings.smoothing)
    )
    term_counts = counts.join(vocabulary, ["lang", "term"])

    pairs = _pairwise_distances(
        build_count_bitmaps(term_counts, settings.block_terms), groups, settings
    )
    terms = _rank_items(
        "term", _find_overrepresented_terms(term_counts, groups, settings.smoothing)
    )
    return _rank_items("pair", pairs).union(
        terms.filter(F.col("rank") <= settings.top_terms)
    )


def _count_frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Count, per group, the terms that reach ``min_documents`` in its language, in one shuffle."""
    partial_counts = docs.mapInArrow(_count_terms, _COUNT_SCHEMA)
    doc_freq = F.sum("docs").over(Window.partitionBy("lang", "term"))
    frequent = partial_counts.withColumn("docs", doc_freq).filter(
        F.col("docs") >= min_documents
    )
    source_counts = frequent.select("lang", "term", F.inline("uses"))
    return source_counts.groupBy("lang", "term", "source").agg(
        F.sum("n").alias("count")
    )


def _count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield document frequency and per-source counts by language and term for each batch slice."""
    for batch in slice_batches(batches, "text", _COUNT_BATCH_BYTES):
        text_bytes, offsets = flatten_values(batch["text"])
        tokens, rows = words(
            to_binary_array(_TERM_BYTES[text_bytes], offsets).view(pa.string())
        )
        if not len(tokens):
            continue
        tokens = tokens.dictionary_encode()
        langs, sources = (
            batch[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEYS
        )
        group_order = np.lexsort((sources, langs))
        # Pack the keys so that one sort orders tokens by term, language, source and document.
        token_keys = (
            tokens.indices.to_numpy().astype(np.int64) << 32
            | np.argsort(group_order)[rows]
        )
        postings, posting_starts = find_runs(np.sort(token_keys))
        term = postings >> 32
        row = group_order[postings & 0xFFFFFFFF]
        _, lang_starts = find_runs(term << 32 | langs[row])
        _, source_starts = find_runs(
            (term * len(langs) + langs[row]) * len(sources) + sources[row]
        )
        term_counts = np.diff(posting_starts[source_starts], append=len(token_keys))
        source_counts = pa.StructArray.from_arrays(
            [batch["source"].take(row[source_starts]), term_counts], ["source", "n"]
        )
        list_offsets = np.append(
            np.searchsorted(source_starts, lang_starts), len(source_starts)
        )
        yield pa.record_batch(
            {
                "lang": batch["lang"].take(row[lang_starts]),
                "term": tokens.dictionary.take(term[lang_starts]),
                "docs": np.diff(lang_starts, append=len(postings)),
                "uses": pa.ListArray.from_arrays(list_offsets, source_counts),
            }
        )


def _compute_group_stats(
    docs: DataFrame, counts: DataFrame, vocabulary: DataFrame, smoothing: int
) -> DataFrame:
    """Return each group's index within its language and the smoothed group and language totals."""
    numbered = with_running_totals(
        docs.select(_GROUP_KEYS).distinct(), ["lang"], ["source"]
    )
    group_totals = counts.groupBy(_GROUP_KEYS).agg(F.sum("count").alias("uses"))
    lang_totals = vocabulary.groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_uses")
    )
    groups = lookup(numbered, group_totals, _GROUP_KEYS, {"uses": 0})
    smoothing_mass = smoothing * F.col("n_terms")
    return lookup(groups, lang_totals, ["lang"], {"n_terms": 0, "lang_uses": 0}).select(
        *_GROUP_KEYS,
        F.col("before").alias("number"),
        F.col("total").alias("n_sources"),
        "n_terms",
        (F.col("uses") + smoothing_mass).alias("mass"),
        (F.col("lang_uses") + smoothing_mass).alias("lang_mass"),
    )


def _share(count: Column, mass_col: str, smoothing: int) -> Column:
    scaled_count = (count + smoothing).cast("decimal(20)") * _FIXED_POINT_SCALE
    return 1 + F.call_function("div", scaled_count, F.greatest(mass_col, F.lit(1)))


def _find_overrepresented_terms(
    term_counts: DataFrame, groups: DataFrame, smoothing: int
) -> DataFrame:
    group_share = _share(F.col("count"), "mass", smoothing)
    lang_share = _share(F.col("lang_count"), "lang_mass", smoothing)
    excess = lookup(term_counts, groups, _GROUP_KEYS).withColumn(
        "value", group_share - lang_share
    )
    return excess.filter("value > 0").withColumnRenamed("term", "item")


def _rank_items(part: str, df: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return df.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def build_count_bitmaps(term_counts: DataFrame, block_terms: int) -> DataFrame:
    """Build a bitset of ``term_id`` values for each group, ``block`` of ids and ``count``.

    Each row holds the ``bits`` of one 64-bit ``word`` of a bitset. All-zero words are omitted.
    """
    term_id = F.col("term_id")
    indexed = term_counts.withColumns(
        {
            "block": F.floor(term_id / block_terms),
            "word": F.floor(term_id % block_terms / 64),
        }
    )
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (term_id % 64).cast("int")
    )
    return indexed.groupBy(*_GROUP_KEYS, "block", "count", "word").agg(
        F.bit_or(bit).alias("bits")
    )


def _pairwise_distances(
    bitmaps: DataFrame, groups: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Compute L1 distances for all ordered pairs of a language's groups, by block and tile pair."""

    def explode_chunk_ids(count_col: str, chunk_size: int) -> Column:
        last_id = F.greatest(F.ceil(F.col(count_col) / chunk_size) - 1, F.lit(0))
        return F.explode(F.sequence(F.lit(0), last_id))

    level = F.struct("count", "word", "bits")
    packed = bitmaps.groupBy(*_GROUP_KEYS, "block").agg(
        F.collect_list(level).alias("levels")
    )
    shares = F.transform(
        "levels.count", lambda count: _share(count, "mass", settings.smoothing)
    )
    remaining_terms = F.col("n_terms") - F.col("block") * settings.block_terms
    tiled = (
        groups.withColumn("block", explode_chunk_ids("n_terms", settings.block_terms))
        .join(packed, [*_GROUP_KEYS, "block"], "left")
        .withColumn("tile", F.floor(F.col("number") / settings.tile_sources))
        .withColumn("other_tile", explode_chunk_ids("n_sources", settings.tile_sources))
        .select(
            *_GROUP_KEYS,
            "block",
            "tile",
            F.least("tile", "other_tile").alias("first_tile"),
            F.greatest("tile", "other_tile").alias("second_tile"),
            F.least(remaining_terms, F.lit(settings.block_terms)).alias("n_terms"),
            _share(F.lit(0), "mass", settings.smoothing).alias("share_of_zero"),
            shares.alias("shares"),
            "levels.word",
            "levels.bits",
        )
    )
    # Fix the partition count, since AQE would coalesce by data size rather than compute cost.
    num_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_keys = ["lang", "block", "first_tile", "second_tile"]
    sums = tiled.repartition(num_partitions, *partition_keys).groupBy(partition_keys)
    sums = sums.applyInArrow(
        _compare_block, "lang string, one string, other string, value long"
    )
    symmetric_pairs = [
        F.struct(F.col(source).alias("source"), F.col(item).alias("item"))
        for source, item in (("one", "other"), ("other", "one"))
    ]
    distances = sums.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    return distances.select("lang", F.inline(F.array(*symmetric_pairs)), "value")


@dataclass(frozen=True)
class Levels:
    """Frequency levels of one group within one block of terms.

    Attributes:
        shares: Smoothed term frequency at each level, with the zero-count level last.
        sizes: Number of terms at each level.
        bitsets: Term bitsets, one column per level except the zero-count level.
    """

    shares: np.ndarray
    sizes: np.ndarray
    bitsets: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "Levels":
        """Build levels from a row's bitset words, merging counts that round to one frequency."""
        arrays = (
            np.array(row[name] or [], np.int64) for name in ("shares", "word", "bits")
        )
        share, word, bits = arrays
        shares, level = np.unique(share, return_inverse=True)
        bitsets = np.zeros((-(-row["n_terms"] // 64), len(shares)), np.uint64)
        np.bitwise_or.at(bitsets, (word, level), bits.view(np.uint64))
        sizes = np.bitwise_count(bitsets).sum(axis=0, dtype=np.int64)
        n_absent = row["n_terms"] - sizes.sum()
        return cls(
            np.append(shares, row["share_of_zero"]), np.append(sizes, n_absent), bitsets
        )

    def joint_cells(self, other: "Levels") -> np.ndarray:
        """Return the contingency table of terms by level in ``self`` and level in ``other``."""
        cells = np.zeros((len(self.shares), len(other.shares)), np.int64)
        overlaps = np.bitwise_count(
            self.bitsets[:, :, None] & other.bitsets[:, None, :]
        )
        cells[:-1, :-1] = overlaps.sum(axis=0, dtype=np.int32)
        cells[:-1, -1] = self.sizes[:-1] - cells[:-1].sum(axis=1)
        cells[-1] = other.sizes - cells.sum(axis=0)
        return cells

    def distance(self, other: "Levels") -> int:
        """Return the L1 distance between the two groups' term frequencies within this block."""
        differences = np.abs(self.shares[:, None] - other.shares)
        return int(np.vdot(self.joint_cells(other), differences))


def _compare_block(unit: pa.Table) -> pa.Table:
    rows = unit.sort_by("source").to_pylist()
    first = rows[0]["first_tile"]
    second = rows[0]["second_tile"]
    tiles = {first: [], second: []}
    for row in rows:
        tiles[row["tile"]].append((row["source"], Levels.of(row)))
    pairs = (
        combinations(tiles[first], 2) if first == second else product(*tiles.values())
    )
    distances = [
        {
            "lang": rows[0]["lang"],
            "one": left,
            "other": right,
            "value": left_levels.distance(right_levels),
        }
        for (left, left_levels), (right, right_levels) in pairs
    ]
    key_fields = dict.fromkeys(("lang", "one", "other"), pa.string())
    return pa.Table.from_pylist(
        distances, pa.schema({**key_fields, "value": pa.int64()})
    )
