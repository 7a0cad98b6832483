"""Queries that run the corpus operators with default settings on the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.divergence import audit_sources
from larder.llm.expressions import text_or_empty
from larder.llm.jaccard import jaccard_groups
from larder.llm.merkle import fingerprint_documents
from larder.llm.mixing import plan_mixture
from larder.llm.packing import pack_sequences
from larder.llm.pseudo_likelihood import score_documents, train_masked_model
from larder.llm.pseudonyms import pseudonymize
from larder.llm.quality import assess_quality
from larder.llm.sharding import assign_shards
from larder.llm.simhash import near_duplicate_groups
from larder.llm.token_files import read_token_files, write_token_files
from larder.llm.tokenizing import Vocabulary
from larder.llm.toxicity import fit_toxicity, score_toxicity
from larder.llm.vector_codes import encode_vectors, train_codebooks
from larder.operators.keyed import lookup
from larder.sources.tables import read_table
from larder.storage.scratch import materialize, create_scratch_dir

logger = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5, 2, 1)
SECRET_SETTING = "spark.larder.pseudonyms.secret"
# This secret is public and provides no protection. Configure SECRET_SETTING for real data.
_DEMO_SECRET = "demonstration only"
_TOXICITY_THRESHOLD = 0.3
_NUM_SHARDS = 8


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``source`` and any other columns."""
    return read_table(spark, data_dir, "documents")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonym secret, or warn and fall back to the public demo secret."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        logger.warning(
            "%s is not set, so anyone can reverse these pseudonyms", SECRET_SETTING
        )
    return secret or _DEMO_SECRET


def feistel_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text and report the number and kinds of values replaced."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_secret(spark), kinds_column="kinds").select(
        "doc_id",
        "text",
        F.size("kinds").cast("long").alias("n_replaced"),
        F.array_join(F.array_sort(F.array_distinct("kinds")), ",").alias("kinds"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, whether it passes the filter, and its failed rules.

    ``base_failed`` flags the most basic failures: under 50 words, or more than half repeated.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < 50) | (100 * F.col("n_repeat_words") > 50 * n_words)
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.size("failed_rules") == 0)).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked model on the full corpus and score each document's pseudo-likelihood."""
    docs = read_documents(spark, data_dir)
    return score_documents(docs, train_masked_model(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest example, holding out 25% of ``labels``."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    nearest = F.get("evidence", 0)
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= _TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        nearest["doc_id"].alias("nearest_example"),
        nearest["similarity"].alias("nearest_similarity"),
    )


def pivotal_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mixture and report the word count ``taken`` from each document."""
    plan = plan_mixture(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards with equal row counts and source mixes.

    ``grown_shard`` is null because adding a shard would move rows between the existing shards.
    """
    manifest = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(manifest, _NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def coded_token_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as token files and report each document's offset and checksum."""
    folder = folder or create_scratch_dir(spark)
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    write_token_files(read_documents(spark, data_dir), folder, vocabulary)
    decoded = read_token_files(spark, folder)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the first document it is linked to.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least 0.8.
    """
    return jaccard_groups(read_documents(spark, data_dir))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's divergence from same-language sources and its overrepresented terms."""
    return audit_sources(read_documents(spark, data_dir))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize ``embeddings`` to four-byte codes and report the error per vector and per label."""
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    codebooks = train_codebooks(embeddings)
    # Wrap the label in a struct to make the join key null-safe.
    codes = materialize(encode_vectors(embeddings, codebooks)).withColumn(
        "key", F.struct("label")
    )
    label_errors = codes.groupBy("key").agg(F.sum("error").alias("label_error"))
    return lookup(codes, label_errors, ["key"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def merkle_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint and Merkle tree for comparison with a later snapshot."""
    return fingerprint_documents(read_documents(spark, data_dir))


def binary_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of every training sequence in the corpus."""
    return build_training_sequences(read_documents(spark, data_dir)).drop("ids")


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Build sequences of up to 2,048 token ids, with checksums.

    Each sequence holds a single chunk, so ``offset`` is always 0.
    """
    return pack_sequences(docs, Vocabulary.load("word_bpe_49k.json", end_id=1)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "ids",
    )
