"""Test quality rules against Python and SQL reference implementations and worked examples."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from larder.llm.quality import Threshold, assess_quality, keep_good_documents
from larder.llm.quality_sql import QUALITY_RULES
from larder.llm.queries import quality_rules
from tests.llm.corpus import (
    create_df_from_texts,
    get_physical_plan,
    generate_prose,
    read_corpus,
)
from tests.support import assert_same_rows, rows, run_sql


def reference_quality_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + j for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for j in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_report_matches_python_and_sql_references(spark, corpus_dir):
    report = quality_rules(spark, corpus_dir).toArrow()
    expected = {
        row["doc_id"]: reference_quality_counts(row["text"] or "")
        for row in read_corpus(corpus_dir)
    }
    assert {
        row["doc_id"]: tuple(row.values())[1:6] for row in report.to_pylist()
    } == expected
    documents = pq.read_table(f"{corpus_dir}/documents.parquet")
    assert_same_rows(report, run_sql(QUALITY_RULES, corpus_dir, documents=documents))


def test_each_low_quality_text_fails_only_the_expected_rule(spark):
    valid_text = generate_prose(3)
    lines = valid_text.split("\n")
    words = valid_text.split()
    failing_texts = {
        "n_words": generate_prose(3, words=49),
        "mean_word_length": " ".join(
            word * 3 if len(word) > 4 else word for word in words
        ),
        "symbol_ratio": valid_text.replace("a", "a#"),
        "stop_word_ratio": " ".join(f"{word}x" for word in words),
        "letter_word_ratio": " ".join(
            f"{word} {i + 1000}" for i, word in enumerate(words)
        ),
        "capital_ratio": valid_text.upper(),
        "repeat_word_ratio": " ".join(words * 2),
        "dup_line_ratio": "\nmenu\n".join(lines) + "\nmenu\nmenu",
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}.." for line in lines),
    }
    actual = rows(
        assess_quality(
            create_df_from_texts(spark, [valid_text, *failing_texts.values()])
        ),
        "doc_id",
        "failed_rules",
    )
    assert [failed for _, failed in actual] == [[], *([rule] for rule in failing_texts)]


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    """Among 300,000 distinct trigrams, about ten pairs collide on 32 bits of their hash."""
    text = " ".join(f"w{i}" for i in range(300_000))
    assert (
        assess_quality(create_df_from_texts(spark, [f"{text} w7 w8 w9"]))
        .first()
        .n_repeat_words
        == 6
    )


def test_thresholds_are_inclusive(spark):
    docs = create_df_from_texts(spark, ["a", "a b", "a b c", "a b c d"])
    filtered_df = keep_good_documents(
        docs, [Threshold("n_words", minimum=2, maximum=3)]
    )
    assert rows(filtered_df, "doc_id") == [(1,), (2,)]
    assert keep_good_documents(docs, thresholds=[]).count() == 4


def test_rejects_unknown_metric():
    with pytest.raises(ValueError, match="n_wrds"):
        Threshold("n_wrds", minimum=1)


def test_preserves_duplicate_rows_null_ids_and_conflicting_columns(unruly):
    assert assess_quality(unruly).count() == unruly.count()
    assert rows(keep_good_documents(unruly)) == rows(unruly.where("length(text) > 0"))


def test_computes_metrics_once_without_shuffle_or_python_udfs(spark, given_dir):
    plan = get_physical_plan(quality_rules(spark, given_dir))
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert plan.count("xxhash64") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
