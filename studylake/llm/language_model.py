"""Score texts with a log-bilinear language model trained on the corpus.

Texts are lowercased (A-Z only), split on ASCII whitespace and terminated with an EOS token. The
model is class-based: P(token) = P(class | context) * P(token | class).

- The neural model predicts the class. EOS and the most frequent words have singleton classes; other
  words are bucketed by a hash of their last three bytes. This allows a full, fixed-size softmax.
- P(token | class) uses add-one smoothing, with one unseen word reserved in each suffix class.
  Every word in the training texts is counted, so the vocabulary is never truncated.

The word count table grows with the corpus. Counts for a bounded number of the most frequent words
are broadcast, and the rest are looked up with a join.
"""

import copy
import json
import math
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from studylake.llm.arrays import to_flat_bytes, index_in, split_words, chunk_texts
from studylake.llm.log_bilinear import BOUNDARY, LogBilinear
from studylake.llm.tables import stage, text_or_empty
from studylake.llm.tasks import map_texts
from studylake.operators.joins import lookup
from studylake.sources.files import Location
from studylake.workers import Batches, map_batches

_SUFFIX_BYTES = 3
_WORD_COUNTS_SCHEMA = pa.schema(
    [("word", pa.string()), ("ending", pa.int64()), ("count", pa.int64())]
)
_TRAINED_STATE_SCHEMA = pa.schema(
    [("tokens", pa.int64()), ("state", pa.list_(pa.float32()))]
)
_PARTIAL_SCORES_TYPE = pa.struct(
    [
        ("n_tokens", pa.int64()),
        ("n_known", pa.int64()),
        ("log_counts", pa.float64()),
        ("log_classes", pa.float64()),
        ("rare_words", pa.list_(pa.string())),
    ]
)


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters.

    The top `word_classes` words get singleton classes; the rest are hashed into `ending_classes` suffix
    classes. Each text is used in exactly one of `steps` training steps. In each step, every task trains
    a model replica on its partition, and the replicas are averaged. A larger `broadcast_words` uses
    more memory to reduce shuffle, and does not affect scores.
    """

    word_classes: int = 127
    ending_classes: int = 256
    context: int = 4
    dimensions: int = 16
    steps: int = 3
    broadcast_words: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """The top words in descending frequency order, their counts, and the word-to-class mapping."""

    words: pa.Array
    counts: np.ndarray
    word_classes: int
    ending_classes: int

    def head(self, size: int) -> "Lexicon":
        """Return a copy with the top `size` words. Class ids are unchanged if `size >= word_classes`."""
        return replace(
            self, words=pa.concat_arrays([self.words[:size]]), counts=self.counts[:size]
        )

    def classes(
        self, words: pa.Array, ranks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' class ids, with EOS appended to each text, and the updated text offsets."""
        suffix_class_ids = (
            1 + self.word_classes + _hash_suffixes(words, self.ending_classes)
        )
        class_ids = np.where(
            (ranks >= 0) & (ranks < self.word_classes), 1 + ranks, suffix_class_ids
        )
        return np.insert(class_ids, offsets[1:], BOUNDARY), offsets + np.arange(
            len(offsets)
        )


@dataclass(frozen=True)
class LanguageModel:
    """The result of `train_language_model`. `counts` has one row per word; other fields are bounded in size."""

    counts: DataFrame
    lexicon: Lexicon
    class_totals: np.ndarray
    network: LogBilinear
    texts: int
    tokens: int
    distinct_tokens: int
    shape: ModelConfig


def train_language_model(
    docs: DataFrame, config: ModelConfig = ModelConfig(), text_col: str = "text"
) -> LanguageModel:
    """Train a model on all tokens in `docs`, including duplicate rows. Empty input gives a uniform model."""
    texts = docs.select(make_valid_utf8(text_or_empty(text_col)).alias("text"))
    model = _init_model(
        stage(_count_words(texts, config.ending_classes), "word-counts"),
        texts.count(),
        config,
    )
    class_lexicon = model.lexicon.head(model.lexicon.word_classes)
    for step in range(config.steps):
        step_texts = texts.filter(pmod(xxhash64("text"), lit(config.steps)) == step)
        model.network.state = _train_step(
            step_texts, class_lexicon, model.network, (config.seed, step)
        )
    return model


def save_language_model(model: LanguageModel, path: str) -> None:
    """Save a model to a new directory. Unsaved counts are lost when the shared staging directory is cleaned up."""
    model_dir = Location(model.counts.sparkSession, path)
    model.counts.write.parquet(str(model_dir / "counts"))
    metadata = {
        "shape": asdict(model.shape),
        "texts": model.texts,
        "state": model.network.state.tolist(),
    }
    (model_dir / "model.json").write_text(json.dumps(metadata))


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by `save_language_model`. It produces the same scores as the original."""
    model_dir = Location(spark, path)
    metadata = json.loads((model_dir / "model.json").read_text())
    counts = spark.read.parquet((model_dir / "counts").literal)
    model = _init_model(counts, metadata["texts"], ModelConfig(**metadata["shape"]))
    model.network.state = np.array(metadata["state"], np.float32)
    return model


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `n_tokens`, `n_known`, `unigram_score`, `score` and `perplexity` of each input row.

    `score` is the log10 probability of the full text, and `unigram_score` is its add-one smoothed
    unigram baseline. `n_known` counts tokens seen in training. A null or empty text is scored as a
    single EOS token. Rows with null or duplicate ids are scored independently. Other columns are
    ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(
        (model.lexicon, model.network, np.log10(model.class_totals), model.texts)
    )
    partial = map_texts(
        spark,
        lambda texts: _compute_partial_scores(texts, *model_bc.value),
        _PARTIAL_SCORES_TYPE,
        text_col,
    )
    partial_df = docs.select(col(id_col).alias("id"), partial.alias("partial"))
    partial_df = stage(
        partial_df.select(
            "id", "partial.*", monotonically_increasing_id().alias("row")
        ),
        "scores",
    )

    rare_words = partial_df.select("row", explode("rare_words").alias("word"))
    matched = lookup(rare_words, model.counts.select("word", "count"), "word", "inner")
    rare_stats = matched.groupBy("row").agg(
        count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("logs")
    )

    log_counts = col("log_counts") + coalesce("logs", lit(0.0))
    score = log_counts + col("log_classes")
    return partial_df.join(rare_stats, "row", "left").select(
        col("id").alias(id_col),
        "n_tokens",
        (col("n_known") + coalesce("known", lit(0))).alias("n_known"),
        (
            log_counts
            - col("n_tokens") * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("unigram_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _init_model(counts: DataFrame, n_texts: int, config: ModelConfig) -> LanguageModel:
    """Build the lexicon, class totals and an untrained network from word counts."""
    lexicon = _build_lexicon(counts, config)
    suffix_stats = np.zeros((config.ending_classes, 2), np.int64)
    for suffix_class, occurrences, n_distinct in (
        counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        suffix_stats[suffix_class] = occurrences, n_distinct
    word_totals = lexicon.counts[: lexicon.word_classes] + 1
    suffix_totals = suffix_stats.sum(axis=1) + 1
    np.subtract.at(
        suffix_totals,
        _hash_suffixes(lexicon.words[: lexicon.word_classes], config.ending_classes),
        word_totals,
    )
    totals = np.concatenate([[n_texts + 1], word_totals, suffix_totals])

    network = LogBilinear(
        totals / totals.sum(), config.context, config.dimensions, config.seed
    )
    n_words, n_distinct = suffix_stats.sum(axis=0).tolist()
    return LanguageModel(
        counts,
        lexicon,
        totals,
        network,
        n_texts,
        n_words + n_texts,
        n_distinct + (n_texts > 0),
        config,
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts))


def _hash_suffixes(words: pa.Array, n_buckets: int) -> np.ndarray:
    data, offsets = to_flat_bytes(words)
    suffixes = np.zeros(len(words), np.uint32)
    for i in range(1, _SUFFIX_BYTES + 1):
        suffixes = suffixes << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
    return (suffixes * np.uint32(0x9E3779B1)).astype(np.int64) * n_buckets >> 32


def _count_words(texts: DataFrame, n_suffix_classes: int) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            words = pa.chunked_array(
                _tokenize(batch["text"][chunk])[0]
                for chunk in chunk_texts(batch["text"])
            )
            vocab, counts = pc.value_counts(words).flatten()
            yield pa.record_batch(
                [vocab, _hash_suffixes(vocab, n_suffix_classes), counts],
                schema=_WORD_COUNTS_SCHEMA,
            )

    return (
        map_batches(texts, count_partition, _WORD_COUNTS_SCHEMA)
        .groupBy("word", "ending")
        .agg(F.sum("count").alias("count"))
    )


def _build_lexicon(counts: DataFrame, config: ModelConfig) -> Lexicon:
    """Collect the most frequent words, prefiltering by count so that tasks do not each send a full top-k list."""
    top_k = max(config.broadcast_words, config.word_classes)
    min_count, n_words = 0, 0
    for min_count, n_tied in (
        counts.groupBy("count")
        .agg(count("*"))
        .orderBy(desc("count"))
        .limit(top_k)
        .collect()
    ):
        n_words += n_tied
        if n_words >= top_k:
            break
    top_words = (
        counts.filter(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(top_k)
        .toArrow()
    )
    vocab = top_words["word"].combine_chunks().cast(pa.string())
    return Lexicon(
        vocab,
        top_words["count"].to_numpy(),
        min(config.word_classes, len(top_words)),
        config.ending_classes,
    )


def _train_step(
    texts: DataFrame, lexicon: Lexicon, network: LogBilinear, seed: tuple[int, int]
) -> np.ndarray:
    """Train a replica of `network` on each partition and return the token-weighted mean of their states."""

    def train_partition(batches: Batches) -> Batches:
        replica, n_tokens = copy.deepcopy(network), 0
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                words, offsets = _tokenize(batch["text"][chunk])
                class_ids, offsets = lexicon.classes(
                    words, index_in(words, lexicon.words), offsets
                )
                replica.train(class_ids, offsets, rng)
                n_tokens += len(class_ids)
        if n_tokens:
            yield pa.record_batch(
                [[n_tokens], [replica.state]], schema=_TRAINED_STATE_SCHEMA
            )

    replicas = map_batches(texts, train_partition, _TRAINED_STATE_SCHEMA).select(
        "tokens", posexplode("state").alias("place", "value")
    )
    weighted_mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum("tokens")
    averaged = replicas.groupBy("place").agg(weighted_mean.alias("value")).toArrow()
    state = network.state.copy()
    state[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
    return state


def _compute_partial_scores(
    texts: pa.Array,
    lexicon: Lexicon,
    network: LogBilinear,
    log_totals: np.ndarray,
    eos_count: int,
) -> pa.Array:
    """Compute every score term except the counts of words missing from the lexicon, which are joined later."""
    words, word_offsets = _tokenize(texts)
    ranks = index_in(words, lexicon.words)
    class_ids, offsets = lexicon.classes(words, ranks, word_offsets)
    counts = np.insert(np.append(lexicon.counts, 0)[ranks], word_offsets[1:], eos_count)
    log_classes = (
        network.log_probabilities(class_ids, offsets) / math.log(10)
        - log_totals[class_ids]
    )
    rare_indices = np.flatnonzero(ranks < 0)
    sums = [
        np.add.reduceat(values, offsets[:-1])
        for values in (np.sign(counts), np.log10(counts + 1), log_classes)
    ]
    rare_words = pa.ListArray.from_arrays(
        np.searchsorted(rare_indices, word_offsets), words.take(rare_indices)
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), *sums, rare_words], _PARTIAL_SCORES_TYPE.names
    )
