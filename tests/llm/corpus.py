"""Small test corpora and helpers. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key first new own others size copies origin stratum draw position rank shard slot task "
    "group ids length start kinds fingerprint tree label toxic text_hash score assessment odd.name "
    "set_id digest shingles family token term count value item part code error point"
).split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu zé ño".split()


def generate_prose(seed: int, words: int = 120) -> str:
    """Generate random pseudo-words mixed with stop words, in paragraphs of 20 words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "with", "that"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    lengths = (min(20, words - offset) for offset in range(0, words, 20))
    return "\n".join(
        " ".join(generate_word() for _ in range(length)) + "." for length in lengths
    )


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> dict:
    """Build one row of the ``documents`` table."""
    lang, n_chars = (None, None) if text is None else ("en", len(text))
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two WORDS",
    "two words",
    "\n\nblank  lines \n\n\nand   spaces \n",
    "no\u00a0break\u2003spaces\u0085and\u2028separators\x1c here",
    "Ünï ÇÖDÉ İstanbul ΟΔΟΣ 日本語のテキスト 🙂🙂 e\u0301 \x00 nul",
    "it's <|endoftext|> 12345 #$% a|b <tag>",
    "same line\nsame line\nsame line\r\n",
    "ho " * 300,
    "x" * 20_000,
    generate_prose(1),
    generate_prose(1),
    generate_prose(2, words=30_000),
]
_SOURCES = ["web", "books", None, "Web", "", "ünï"]

# IDs are unique, as in a stored corpus, but unordered, non-contiguous and not all positive.
EDGE_CASE_DOCUMENTS = [
    document((i * 7919) % 101 * 10**10 - 7, text, _SOURCES[i % len(_SOURCES)])
    for i, text in enumerate(
        [*EDGE_CASE_TEXTS, *(generate_prose(seed, 60 + seed) for seed in range(10, 50))]
    )
]

# Cases an operator may see in an arbitrary DataFrame: duplicate rows, duplicate IDs and null IDs.
DIRTY_DOCUMENTS = [
    document(1, generate_prose(1)),
    document(1, generate_prose(1)),
    document(2, generate_prose(2), None),
    document(2, generate_prose(3), None),
    document(None, generate_prose(4)),
    document(None, None, None),
    document(5, ""),
]


def create_documents_df(spark: SparkSession, documents: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from document rows."""
    return spark.createDataFrame(pa.Table.from_pylist(list(documents), SCHEMA))


def create_df_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return create_documents_df(
        spark, (document(doc_id, text) for doc_id, text in enumerate(texts))
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS``, using the column name as its value."""
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def write_corpus(
    data_dir: Path, documents: list[dict], labels_by_id: dict | None = None
) -> str:
    """Write ``documents`` and toxicity ``labels`` (0 or 1 per ID) as Parquet and return the path."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(documents, SCHEMA), data_dir / "documents.parquet"
    )
    labels = [
        {"doc_id": doc_id, "toxic": label}
        for doc_id, label in (labels_by_id or {}).items()
    ]
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(pa.Table.from_pylist(labels, schema), data_dir / "labels.parquet")
    return str(data_dir)


def read_corpus(data_dir: str) -> list[dict]:
    """Read the ``documents`` table from a data directory."""
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def spark_xxhash64(*values: str | np.integer | None) -> int:
    """Reproduce Spark's ``xxhash64`` for strings and NumPy integers."""
    state = 42
    for value in values:
        if value is not None:
            encoded = value.encode() if isinstance(value, str) else value.tobytes()
            state = xxhash.xxh64_intdigest(encoded, state)
    return (state + 2**63) % 2**64 - 2**63


def spark_uniform_draw(*values: str | np.integer | None) -> float:
    """Reproduce the operators' hash-based uniform draw in [0, 1) for the given values."""
    return (spark_xxhash64(*values) % 2**64 >> 11) / 2**53


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
