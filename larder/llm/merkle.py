"""Document fingerprints as Merkle trees over paragraphs and sections.

The leaves are the SHA-256 digests of newline-delimited paragraphs. Sections use content-defined
chunking: a section ends at a blank line, or at a paragraph whose digest is in the lowest eighth of
the hash range. Boundaries do not depend on position, so an insertion changes only its own section.
Equal roots mean equal texts, and differing subtrees locate the edits.

Trees are smaller than texts, and can be stored and compared without retaining the texts.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from larder.functions.parsing import let

_SECTION_BOUNDARY_THRESHOLD = "2"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_COMPARISON_TYPE = pa.struct(
    {"likeness": pa.float64(), "removed": _SPANS_TYPE, "added": _SPANS_TYPE}
)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the hex root hash) and the Merkle ``tree`` for each row.

    Null text is treated as empty, and texts are never truncated. Rows are processed independently,
    so null ids and duplicates pass through. Other columns are ignored, and empty input gives empty
    output.
    """
    trees = docs.select("doc_id", merkle_tree(F.col("text")).alias("tree"))
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two snapshots, returning the :func:`compare_trees` fields for each changed ``doc_id``.

    Both snapshots come from :func:`fingerprint_documents`. Ids that are null or in only one
    snapshot are dropped, and rows are deduplicated. If an id has several texts, those in both
    snapshots are unchanged, and the rest are paired one-to-one in root hash order. Only changed
    trees go beyond the first shuffle.
    """

    def tag_snapshot(snapshot: DataFrame, as_new: bool) -> DataFrame:
        return snapshot.select(
            "doc_id", "fingerprint", "tree", F.lit(as_new).alias("is_new")
        )

    is_new = F.col("is_new")
    unmatched = (
        tag_snapshot(old, as_new=False)
        .union(tag_snapshot(new, as_new=True))
        .dropna(subset="doc_id")
        .groupBy("doc_id", "fingerprint")
        .agg(
            F.any_value("tree").alias("tree"),
            F.bool_or(is_new).alias("is_new"),
            F.bool_or(~is_new).alias("is_old"),
        )
        .where(is_new != F.col("is_old"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "is_new").orderBy("fingerprint")
    )
    sides = {
        "old": F.when(~is_new, F.col("tree")),
        "new": F.when(is_new, F.col("tree")),
    }
    changed = (
        unmatched.withColumn("turn", row_number)
        .groupBy("doc_id", "turn")
        .agg(
            *(
                F.first(tree, ignorenulls=True).alias(name)
                for name, tree in sides.items()
            )
        )
        .dropna()
    )
    comparison = compare_trees(F.col("old"), F.col("new"))
    return changed.select("doc_id", comparison.alias("edits")).select(
        "doc_id", "edits.*"
    )


def compare_versions(docs: DataFrame, versions: Mapping[str, Column]) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text`` and a diff against each of its ``versions``.

    Each version adds a column of the same name holding the :func:`compare_trees` struct plus that
    version's ``fingerprint``. Existing columns with these names are overwritten. Null text is
    treated as empty.
    """
    trees = docs.select(
        F.struct("*").alias("row"),
        merkle_tree(F.col("text")).alias("own"),
        F.transform(F.array(*versions.values()), merkle_tree).alias("others"),
    )
    row = F.col("row").withField("fingerprint", F.col("own.root"))
    for i, name in enumerate(versions):
        version_tree = F.col("others")[i]
        comparison = compare_trees(F.col("own"), version_tree)
        row = row.withField(
            name, comparison.withField("fingerprint", version_tree["root"])
        )
    return trees.select(row.alias("row")).select("row.*")


def merkle_tree(text: Column) -> Column:
    """Build a struct of the ``root``, ``sections`` and ``paragraphs`` digests and their boundaries.

    ``section_ends`` holds the cumulative paragraph count at the end of each section, and
    ``lengths`` holds each paragraph's length in code points. Null text is treated as empty.
    """

    def build_leaves(lines: Column) -> Column:
        return F.struct(
            F.transform(lines, lambda line: _digest("paragraph:", line)).alias(
                "digests"
            ),
            F.transform(lines, lambda line: F.length(line)).alias("lengths"),
        )

    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return let(
        let(lines, build_leaves),
        lambda leaves: _build_tree(leaves["digests"], leaves["lengths"]),
    )


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two trees into a struct of a ``likeness`` score and ``removed`` and ``added`` spans.

    Spans are ``(start, end)`` code point offsets into the old and new text respectively, and cover
    runs of whole paragraphs. ``likeness`` is the fraction of both texts covered by shared
    paragraphs. Moving a paragraph is not an edit. For duplicate paragraphs, the last occurrences
    are the ones reported as changed.
    """

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = zip(old_trees, new_trees, strict=True)
        return pa.array(
            [_diff_trees(left.as_py(), right.as_py()) for left, right in pairs],
            _COMPARISON_TYPE,
        )

    return F.arrow_udf(compare, from_arrow_type(_COMPARISON_TYPE))(old, new)


def _digest(level: str, content: Column) -> Column:
    """Hash ``content`` with a ``level`` prefix for domain separation of paragraphs and sections."""
    return F.sha2(F.concat_ws("", F.lit(level), content), 256)


def _build_tree(paragraphs: Column, lengths: Column) -> Column:
    def is_section_end(pos: Column) -> Column:
        is_boundary = (lengths[pos - 1] == 0) | (
            paragraphs[pos - 1] < _SECTION_BOUNDARY_THRESHOLD
        )
        return is_boundary | (pos == F.size(paragraphs))

    def build_tree_struct(ends: Column) -> Column:
        def hash_section(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1), F.lit(0))
            return _digest("section:", F.slice(paragraphs, start + 1, end - start))

        return let(
            F.transform(ends, hash_section),
            lambda sections: F.struct(
                _digest("root:", sections).alias("root"),
                sections.alias("sections"),
                ends.alias("section_ends"),
                paragraphs.alias("paragraphs"),
                lengths.alias("lengths"),
            ),
        )

    return let(
        F.filter(F.sequence(F.lit(1), F.size(paragraphs)), is_section_end),
        build_tree_struct,
    )


def _diff_trees(old: dict, new: dict) -> dict:
    if old["root"] == new["root"]:
        return {"likeness": 1.0, "removed": [], "added": []}
    old_leaves = _paragraphs_in_changed_sections(old, new)
    new_leaves = _paragraphs_in_changed_sections(new, old)
    removed = _spans(old, _unmatched_positions(old_leaves.items(), new_leaves.values()))
    added = _spans(new, _unmatched_positions(new_leaves.items(), old_leaves.values()))
    # Include the newline in each paragraph's length so that blank paragraphs count too.
    changed_length = sum(span["end"] - span["start"] + 1 for span in removed + added)
    total_length = sum(length + 1 for length in old["lengths"] + new["lengths"])
    return {
        "likeness": 1 - changed_length / total_length,
        "removed": removed,
        "added": added,
    }


def _paragraphs_in_changed_sections(tree: dict, other: dict) -> dict[int, str]:
    """Return paragraph digests by position for the sections with no match in ``other``."""
    offsets = [0, *tree["section_ends"]]
    return {
        pos: tree["paragraphs"][pos]
        for section in _unmatched_positions(
            enumerate(tree["sections"]), other["sections"]
        )
        for pos in range(offsets[section], offsets[section + 1])
    }


def _unmatched_positions(
    nodes: Iterable[tuple[int, str]], other_digests: Iterable[str]
) -> list[int]:
    """Return the positions of the nodes left after subtracting ``other_digests`` as a multiset."""
    available = Counter(other_digests)
    unmatched = []
    for pos, digest in nodes:
        available[digest] -= 1
        if available[digest] < 0:
            unmatched.append(pos)
    return unmatched


def _spans(tree: dict, paragraph_positions: list[int]) -> list[dict]:
    starts = [0, *accumulate(length + 1 for length in tree["lengths"])]
    spans: list[dict] = []
    for pos in paragraph_positions:
        if not spans or spans[-1]["end"] + 1 != starts[pos]:
            spans.append({"start": starts[pos]})
        spans[-1]["end"] = starts[pos + 1] - 1
    return spans
