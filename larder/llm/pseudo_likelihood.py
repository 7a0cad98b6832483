"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) under a model of the corpus.

Each token is masked in turn and predicted from its left and right context; a document's score is
the sum of those log-probabilities. Tokens are lowercased words and single punctuation marks,
identified by their 64-bit hashes. The most frequent tokens get dedicated ids. Out-of-vocabulary
(OOV) tokens are assigned by last character and hash to one of some thousand buckets, which the
network treats as ordinary ids, both as targets and as context. A bucket's probability is split
among its tokens in proportion to their counts, as in a class-based model (Brown et al., 1992).
Counts are stored for every token, so the count table grows with the corpus. Add-one smoothing
reserves probability mass for unseen tokens.

The model is trained on all documents by iterative parameter mixing (McDonald et al., 2010): tasks
train replicas on shards of the corpus, and the replicas are averaged by tree aggregation.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import Batches, to_binary_array, flatten_values, slice_batches
from larder.llm.expressions import select_texts
from larder.llm.hashed_tokens import tokenize_and_hash
from larder.llm.saved_arrays import load_arrays, save_arrays
from larder.llm.window_network import WindowNetwork
from larder.storage.scratch import materialize, materialized_meanwhile

_SUFFIX_CLASSES = 64
_TOKENIZE_BATCH_BYTES = 2**19
_COUNT_BUFFER_TOKENS = 2**23
_REPLICA_SCHEMA = "shard long, tokens long, state binary"
_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, log_likelihood double, pending array<long>"
)
_ADAGRAD_INITIAL_ACCUMULATOR = 10.0


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters for the masked model.

    Attributes:
        network: Network architecture, which also determines the vocabulary size.
        stages: Number of splits of the corpus. Replicas are averaged after each one.
        epochs: Number of passes over the corpus.
        shard_tokens: Approximate number of tokens each replica trains on per stage.
        batch_tokens: Number of tokens per gradient step.
        learning_rate: AdaGrad step size.
        fan_in: Number of replicas averaged at each node of the aggregation tree.
        seed: Seed for weight initialization and shard assignment.
    """

    network: WindowNetwork = WindowNetwork()
    stages: int = 3
    epochs: int = 1
    shard_tokens: int = 1_500_000
    batch_tokens: int = 4096
    learning_rate: float = 0.1
    fan_in: int = 16
    seed: int = 42

    def __post_init__(self):
        if self.network.n_ids >= 2**16:
            raise ValueError("the network must have fewer than 65,536 ids")
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model.

    Attributes:
        network: Architecture of the network that predicts token ids.
        weights: Network weights.
        vocabulary: Tokens that have dedicated ids.
        shared_uses: Sum of the smoothed token counts for each bucket id; 1 for other ids.
        token_counts: Every ``token`` in the corpus with its count in ``uses``.
    """

    network: WindowNetwork
    weights: np.ndarray
    vocabulary: np.ndarray
    shared_uses: np.ndarray
    token_counts: DataFrame

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        arrays = {
            name: getattr(self, name)
            for name in ("weights", "vocabulary", "shared_uses")
        }
        save_arrays(spark, f"{path}/arrays", network=[asdict(self.network)], **arrays)
        self.token_counts.write.parquet(f"{path}/token_counts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MaskedModel":
        """Load a model written by :meth:`save`."""
        saved = load_arrays(spark, f"{path}/arrays")
        arrays = (
            saved[name].to_numpy() for name in ("weights", "vocabulary", "shared_uses")
        )
        network = WindowNetwork(**saved["network"][0].as_py())
        token_counts = spark.read.parquet(f"{path}/token_counts")
        return cls(network, *arrays, token_counts)


def train_masked_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> MaskedModel:
    """Count tokens and train a masked model on every ``text``, including duplicate rows.

    Shards are assigned by hash, so the model is independent of the partitioning and the cluster.
    Frequency ties at the vocabulary cutoff go to the lower hash. Null texts are treated as empty,
    and a corpus with no tokens yields a near-uniform distribution over ids.
    """
    texts = select_texts(docs)
    model, n_tokens = _initialize_model(texts, settings)
    n_shards = max(-(-n_tokens // (settings.stages * settings.shard_tokens)), 1)
    hashed = texts.select(
        F.xxhash64(F.lit(settings.seed), "doc_id", "text").alias("draw"), "text"
    )
    split = F.pmod("draw", F.lit(settings.stages * n_shards))
    encode = partial(_encode_rows, network=model.network, vocabulary=model.vocabulary)
    encoded = hashed.mapInArrow(encode, "draw long, ids binary")
    encoded = encoded.withColumns(
        {"stage": F.floor(split / n_shards), "shard": split % n_shards}
    )
    state = np.stack(
        [model.weights, np.full_like(model.weights, _ADAGRAD_INITIAL_ACCUMULATOR)]
    )
    with materialized_meanwhile(
        encoded, docs.sparkSession, partition_by="stage"
    ) as corpus:
        for stage in list(range(settings.stages)) * settings.epochs:
            stage_df = corpus.where((F.col("stage") == stage) & (F.length("ids") > 0))
            state = _train_stage(stage_df, state, n_shards, settings)
    return replace(model, weights=state[0])


def score_documents(
    docs: DataFrame, model: MaskedModel, cached_counts: int = 2**18
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` for each row.

    Perplexity is per token, and lower for text that resembles the corpus. A null text or one with
    no tokens has log-likelihood 0 and null perplexity. Long texts are not truncated. Rows are
    scored independently, so null ids and duplicate rows pass through. Other columns are ignored,
    and empty input gives empty output.

    Up to ``cached_counts`` of the highest token counts are shipped in the task closure, and the
    rest are joined. This keeps frequent tokens out of the shuffle and does not affect the scores.
    """
    score_batches = partial(
        _partial_scores,
        network=model.network,
        weights=model.weights,
        vocabulary=model.vocabulary,
        shared_uses=model.shared_uses,
        cached=_top_token_counts(model.token_counts, cached_counts),
    )
    partial_df = select_texts(docs).mapInArrow(score_batches, _PARTIAL_SCORE_SCHEMA)
    partial_df = materialize(
        partial_df.withColumn("row", F.monotonically_increasing_id())
    )
    # Sum as decimals so the result does not depend on aggregation order.
    log_counts = F.log1p("uses").cast("decimal(28, 12)")
    corrections = (
        partial_df.select("row", F.explode("pending").alias("token"))
        .join(model.token_counts, "token")
        .groupBy("row")
        .agg(F.sum(log_counts).cast("double").alias("log_counts"))
    )
    log_likelihood = F.col("log_likelihood") + F.coalesce("log_counts", F.lit(0.0))
    scores = partial_df.join(corrections, "row", "left").select(
        "doc_id", "n_tokens", log_likelihood.alias("log_likelihood")
    )
    mean_log_likelihood = F.try_divide("log_likelihood", "n_tokens")
    return scores.withColumn("pseudo_perplexity", F.exp(-mean_log_likelihood))


def _top_token_counts(token_counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent tokens, without a global sort.

    Tokens with the same count are either all included or all excluded.
    """
    cutoff = 0
    for count, n_tokens in sorted(
        token_counts.groupBy("uses").count().collect(), reverse=True
    ):
        limit -= n_tokens
        if limit < 0:
            cutoff = count
            break
    return token_counts.where(F.col("uses") > cutoff).toArrow().combine_chunks()


def _partial_scores(
    batches: Batches,
    network: WindowNetwork,
    weights: np.ndarray,
    vocabulary: np.ndarray,
    shared_uses: np.ndarray,
    cached: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Score rows, treating OOV tokens not in ``cached`` as unseen and listing them as ``pending``."""
    log_bucket_totals = np.log(shared_uses)
    log_counts = np.log1p(cached["uses"].to_numpy())
    vocab_index = pd.Index(vocabulary)
    cache_index = pd.Index(cached["token"].to_numpy())
    for batch, tokens, offsets in _tokenize_batches(batches):
        ids = _ids_of(tokens, network, vocab_index)
        log_probs = (
            network.log_probabilities(weights, ids, offsets) - log_bucket_totals[ids]
        )
        oov_pos = np.flatnonzero(ids >= network.n_own_ids)
        cache_pos = cache_index.get_indexer(tokens[oov_pos])
        log_probs[oov_pos[cache_pos >= 0]] += log_counts[cache_pos[cache_pos >= 0]]
        pending = oov_pos[cache_pos < 0]
        row_indices = np.arange(batch.num_rows).repeat(np.diff(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "log_likelihood": np.bincount(
                    row_indices, log_probs, batch.num_rows
                ).astype(float),
                "pending": pa.ListArray.from_arrays(
                    pending.searchsorted(offsets), tokens[pending]
                ),
            }
        )


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return the model's token keys and each text's offsets.

    A key is the token's hash with its low bits replaced by those of the token's last byte.
    """
    hashes, last_bytes, offsets = tokenize_and_hash(texts)
    return hashes & -_SUFFIX_CLASSES | last_bytes & (_SUFFIX_CLASSES - 1), offsets


def _tokenize_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in slice_batches(batches, "text", _TOKENIZE_BATCH_BYTES):
        yield batch, *token_keys(batch["text"])


def _hash_bucket_ids(tokens: np.ndarray, network: WindowNetwork) -> np.ndarray:
    return network.n_own_ids + tokens % (network.n_ids - network.n_own_ids)


def _ids_of(
    tokens: np.ndarray, network: WindowNetwork, vocab_index: pd.Index
) -> np.ndarray:
    """Map each token to its vocabulary id, falling back to its hash bucket id."""
    ids = vocab_index.get_indexer(tokens)
    oov_pos = np.flatnonzero(ids < 0)
    ids[oov_pos] = _hash_bucket_ids(tokens[oov_pos], network)
    return ids.astype("<u2")


def _count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts within the task, buffering millions of tokens at a time."""
    chunks = (tokens for _, tokens, _ in _tokenize_batches(batches))
    for first_chunk in chunks:
        buffer, size = [first_chunk], len(first_chunk)
        while (
            size < _COUNT_BUFFER_TOKENS
            and (next_chunk := next(chunks, None)) is not None
        ):
            buffer.append(next_chunk)
            size += len(next_chunk)
        counts = pa.chunked_array(buffer).value_counts()
        yield pa.record_batch(counts.flatten(), names=["token", "uses"])


def _initialize_model(
    texts: DataFrame, settings: TrainingSettings
) -> tuple[MaskedModel, int]:
    """Return a model initialized from token frequencies, and the total token count."""
    network = settings.network
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token long, uses long"
    )
    token_counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("uses").alias("uses"))
    )
    top_tokens = token_counts.orderBy(F.desc("uses"), "token").take(network.n_own_ids)
    vocabulary, vocab_counts = np.array(top_tokens, np.int64).reshape(-1, 2).T.copy()
    by_bucket = token_counts.groupBy(
        F.pmod("token", F.lit(network.n_ids - network.n_own_ids))
    )
    bucket_stats = by_bucket.agg(F.sum("uses"), F.count("*")).toArrow()
    buckets, totals, n_distinct = (column.to_numpy() for column in bucket_stats.columns)

    def sum_oov_by_bucket(
        all_values: np.ndarray, vocab_values: np.ndarray | None
    ) -> np.ndarray:
        all_ids, vocab_ids = (
            _hash_bucket_ids(tokens, network) for tokens in (buckets, vocabulary)
        )
        size = network.n_ids
        return np.bincount(all_ids, all_values, size) - np.bincount(
            vocab_ids, vocab_values, size
        )

    id_counts = sum_oov_by_bucket(totals, vocab_counts)
    # Add-one smoothing, with one extra count per bucket reserved for an unseen token.
    shared_uses = 1.0 + id_counts + sum_oov_by_bucket(n_distinct, None)
    id_counts[: len(vocabulary)] = vocab_counts
    weights = network.initial_weights(id_counts, settings.seed)
    return MaskedModel(network, weights, vocabulary, shared_uses, token_counts), int(
        totals.sum()
    )


def _encode_rows(
    batches: Batches, network: WindowNetwork, vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    vocab_index = pd.Index(vocabulary)
    for batch, tokens, offsets in _tokenize_batches(batches):
        ids = to_binary_array(_ids_of(tokens, network, vocab_index), offsets)
        yield pa.record_batch({"draw": batch["draw"], "ids": ids})


def _train_stage(
    stage_df: DataFrame, state: np.ndarray, n_shards: int, settings: TrainingSettings
) -> np.ndarray:
    """Train a replica of ``state`` on each shard of ``stage_df`` and return the averaged state."""

    def train_replica(shard: pa.Table) -> pa.Table:
        ids, offsets = flatten_values(
            shard.sort_by("draw")["ids"].combine_chunks(), "<u2"
        )
        replica = state.copy()
        settings.network.train(
            replica, ids, offsets, settings.batch_tokens, settings.learning_rate
        )
        return _replica_row(shard["shard"][0].as_py(), len(ids), replica)

    replicas = stage_df.groupBy("shard").applyInArrow(train_replica, _REPLICA_SCHEMA)
    span = 1
    while n_shards > span:
        span *= settings.fan_in
        by_node = replicas.withColumn("node", F.floor(F.col("shard") / span)).groupBy(
            "node"
        )
        replicas = by_node.applyInArrow(_average_replicas, _REPLICA_SCHEMA)
    root = replicas.toArrow()["state"]
    return (
        np.frombuffer(root[0].as_py(), "<f4").reshape(state.shape)
        if len(root)
        else state
    )


def _average_replicas(copies: pa.Table) -> pa.Table:
    """Average replicas into one, weighting each by the number of tokens it was trained on."""
    copies = copies.sort_by("shard")
    states, _ = flatten_values(copies["state"].combine_chunks(), "<f4")
    n_tokens = copies["tokens"].to_numpy()
    mean = n_tokens / n_tokens.sum() @ states.reshape(len(n_tokens), -1)
    return _replica_row(copies["shard"][0].as_py(), int(n_tokens.sum()), mean)


def _replica_row(shard: int, n_tokens: int, state: np.ndarray) -> pa.Table:
    row = {"shard": shard, "tokens": n_tokens, "state": state.astype("<f4").tobytes()}
    return pa.Table.from_pylist([row])
