"""Build training sequences from raw documents: filter, deduplicate, pseudonymize, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the ``documents`` schema. Command-line usage::

    python corpus_pipeline.py run --input data/ --output out/
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from larder.llm.cli import main
from larder.llm.mixing import apply_mixture, plan_mixture
from larder.llm.pseudonyms import pseudonymize
from larder.llm.quality import keep_good_documents
from larder.llm.queries import (
    SOURCE_WEIGHTS,
    get_pseudonym_secret,
    read_documents,
    build_training_sequences,
)
from larder.llm.simhash import drop_near_duplicates
from larder.storage.scratch import materialize, materialized_meanwhile


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Long texts are evaluated in full, and duplicate rows get the same result. Other columns are
    unchanged. Empty input produces empty output.
    """
    return keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates.

    Null and empty texts form one group, and long texts are processed in full. If ids tie, only one
    row is kept. Other columns are unchanged. Empty input produces empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same length, keeping all rows, even those with null text.

    Long texts are scanned in full, and duplicate rows get the same replacements. Other columns are
    unchanged. Empty input produces empty output.
    """
    return pseudonymize(docs, get_pseudonym_secret(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that each source, including the null source, matches its target weight.

    Upsampled rows keep their id. Null and empty texts have zero weight, long texts are never
    truncated, and duplicate rows are sampled equally often. Other columns are unchanged. Empty
    input produces empty output.
    """
    return apply_mixture(docs, plan_mixture(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into training sequences.

    A null text yields only the end-of-document token, and a long text spans as many sequences as
    needed. Other columns are dropped. Empty input produces empty output.
    """
    return build_training_sequences(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the ``documents`` table in a data directory.

    Each stage is materialized as Parquet in the shared directory and read back by the next, so
    losing an executor does not recompute completed stages. Only the final result is retained. It
    is empty if all documents are filtered out.
    """
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in intermediate_stages:
            docs = stack.enter_context(
                materialized_meanwhile(stage(spark, docs, sf_dir), spark)
            )
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    raise SystemExit(main(jobs=[run]))
