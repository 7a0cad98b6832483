"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches the type read back from Parquet. Any other join key type adds a cast and loses partitioning.
KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, replacing invalid UTF-8 with U+FFFD."""
    return docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Return a compact key for joining results back to their documents.

    The key is never null, distinguishes texts that share an id, and sorts by id with nulls last.
    """
    return F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")).cast(KEY_TYPE)


def uniform_draw(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)
