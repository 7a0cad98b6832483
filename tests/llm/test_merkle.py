"""Tests for Merkle tree fingerprinting and paragraph-level diffs."""

import hashlib

import pytest
from pyspark.sql import functions as F

from larder.llm.merkle import compare_versions, fingerprint_documents, locate_edits
from larder.llm.queries import read_documents
from tests.llm.corpus import (
    collect_by_doc_id,
    document,
    create_documents_df,
    create_df_from_texts,
    generate_prose,
    read_corpus,
)
from tests.support import rows


def reference_merkle_root(text: str) -> str:
    def digest(content: str) -> str:
        return hashlib.sha256(content.encode()).hexdigest()

    sections = [""]
    for paragraph in text.split("\n"):
        sections[-1] += (leaf := digest(f"paragraph:{paragraph}"))
        if not paragraph or leaf[0] in "01":
            sections.append("")
    return digest(
        "root:" + "".join(digest(f"section:{leaves}") for leaves in sections if leaves)
    )


def test_merkle_roots_match_python_reference(spark, corpus_dir):
    actual = rows(
        fingerprint_documents(read_documents(spark, corpus_dir)),
        "doc_id",
        "fingerprint",
    )
    texts = {row["doc_id"]: row["text"] or "" for row in read_corpus(corpus_dir)}
    assert actual == sorted(
        (doc_id, reference_merkle_root(text)) for doc_id, text in texts.items()
    )
    assert len({root for _, root in actual}) == len(set(texts.values()))


def test_locate_edits_finds_changed_paragraphs(spark):
    lines = ["🙂 ünï", *generate_prose(1, words=2000).split("\n")]
    old_text = "\n".join(lines)
    cases = [
        (lines, None),
        (
            [*lines[:40], "changed", "twice", *lines[41:]],
            ([lines[40]], ["changed\ntwice"]),
        ),
        (["new start", *lines, "new end"], ([], ["new start", "new end"])),
        (lines[:10] + lines[12:], (["\n".join(lines[10:12])], [])),
        ([*lines, lines[3]], ([], [lines[3]])),
        (lines[::-1], ([], [])),
        ([""], ([old_text], [""])),
    ]
    new_texts = ["\n".join(edited) for edited, _ in cases]
    before, after = (
        fingerprint_documents(create_df_from_texts(spark, texts))
        for texts in ([old_text] * 7, new_texts)
    )
    actual = collect_by_doc_id(locate_edits(before.union(before), after))
    assert sorted(actual) == [1, 2, 3, 4, 5, 6]
    for doc_id, row in actual.items():
        removed = [old_text[start:end] for start, end in row.removed]
        added = [new_texts[doc_id][start:end] for start, end in row.added]
        assert (removed, added) == cases[doc_id][1]
    assert 0.98 < actual[1].likeness < 1 and actual[6].likeness == 0


def test_texts_with_duplicate_ids_are_paired_one_to_one(spark):
    def build_snapshot(prefix: str, count: int):
        texts = ["kept", *(f"{prefix} {n}" for n in range(count))]
        docs = (document(doc_id, text) for doc_id in (7, None) for text in texts)
        return fingerprint_documents(create_documents_df(spark, docs))

    edits = locate_edits(build_snapshot("old", 5), build_snapshot("newer", 6))
    assert rows(edits) == [(7, 0, [(0, 5)], [(0, 7)])] * 5


def test_insertion_preserves_other_section_hashes(spark):
    text = generate_prose(2, words=4000)
    old, new = collect_by_doc_id(
        fingerprint_documents(create_df_from_texts(spark, [text, f"title\n{text}"]))
    ).values()
    assert len(old.tree.sections) > 10
    assert len(set(old.tree.sections) ^ set(new.tree.sections)) <= 2


def test_compares_versions_per_row_and_preserves_other_columns(unruly):
    text = F.coalesce("text", F.lit(""))
    result = compare_versions(
        unruly, {"same": text, "own": F.concat(text, F.lit("\nmore"))}
    )
    assert result.columns == [*unruly.columns, "same"]
    actual = result.collect()
    assert len(actual) == unruly.count()
    for row in actual:
        size = len(row.text or "") + 1
        assert (
            row.fingerprint
            == row.same.fingerprint
            == reference_merkle_root(row.text or "")
        )
        assert (row.same.likeness, row.others) == (1, "others")
        assert row.own.likeness == pytest.approx(2 * size / (2 * size + 5))
