"""Language identification by word frequencies, backing off to character n-grams (Jauhiainen et al., 2016).

Words are lowercased sequences of letters and marks. A word in any language's vocabulary is scored by its
log frequency in each language. An out-of-vocabulary (OOV) word is scored by the mean log frequency of its
longest n-grams seen in any language. A feature missing from a language gets a floor value for that
language, lower than every observed frequency.

The frequency table grows with the corpus, so a bounded number of the most frequent features are
broadcast and the rest are looked up with a join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log10,
    make_valid_utf8,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
    transform,
    unhex,
    zip_with,
)

from studylake.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    code_points,
    index_in,
    parent_indices,
    split_normalized_words,
    expand_ranges,
    chunk_texts,
)
from studylake.llm.tables import stage, text_or_empty
from studylake.llm.tasks import map_texts
from studylake.operators.joins import lookup, split_by_bloom_filter
from studylake.workers import Batches, map_batches

UNDETERMINED = "und"

_LETTERS_AND_MARKS = "LM"
_WHOLE_WORD = 0
# Cap the floor so that unseen features score well below observed ones, even in a small corpus.
_MAX_FREQUENCY_FLOOR = 5e-7
_WORD_COUNTS_SCHEMA = pa.schema(
    [("lang", pa.string()), ("word", pa.string()), ("count", pa.int64())]
)
_NGRAM_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "length": pa.int64(),
        "feature": pa.binary(),
        "count": pa.int64(),
    }
)
_ENTRIES_SCHEMA = pa.schema(
    {
        "length": pa.int64(),
        "feature": pa.binary(),
        "rank": pa.int32(),
        "gain": pa.float64(),
    }
)
_GAINS_TYPE = pa.list_(pa.float64())
_PARTIAL_SUMS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "lettered": pa.bool_(),
        "sums": _GAINS_TYPE,
        "rest": pa.list_(pa.string()),
    }
)
_BACKOFF_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "length": pa.int64(),
        "known": pa.int64(),
        "sums": _GAINS_TYPE,
        "rest": pa.list_(pa.binary()),
    }
)
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class SparseFrequencies:
    """Gains (log10 frequencies above the floor) in CSR layout: feature `i` has entries `bounds[i]:bounds[i + 1]`."""

    features: pa.Array
    bounds: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def summed_gains(
        self, features: pa.Array, word_idx: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, ...]:
        """Return the feature gains summed by word and language, and a mask of the features that were found."""
        rows = index_in(features, self.features)
        found = rows >= 0
        rows, word_idx = rows[found], word_idx[found]
        match_idx, entry_idx = expand_ranges(
            self.bounds[rows], self.bounds[rows + 1] - self.bounds[rows]
        )
        sums = np.bincount(
            word_idx[match_idx] * shape[1] + self.language[entry_idx],
            self.gain[entry_idx],
            shape[0] * shape[1],
        )
        return sums.reshape(shape), found


@dataclass(frozen=True)
class LanguageProfiles:
    """The trained languages, in descending order of word count, and their frequencies by n-gram length.

    Each feature is stored, for all languages it occurs in, either in `frequencies` or as a row of `rare`.
    `rare` has `length`, `feature` and a `gains` map keyed by language rank, or is None if no feature is rare.
    """

    languages: tuple[str, ...]
    frequencies: dict[int, SparseFrequencies]
    rare: DataFrame | None = None

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict the language and score of each text. Runs on Spark if there are rare features."""
        if self.rare is not None:
            docs = self.rare.sparkSession.createDataFrame(
                pa.table({"place": np.arange(len(texts)), "text": texts})
            )
            predictions = (
                identify_languages(docs, self).drop("text").toArrow().sort_by("place")
            )
            return pa.array(
                predictions.select(_PREDICTION_TYPE.names).to_pylist(), _PREDICTION_TYPE
            )
        words, offsets = split_normalized_words(texts, _LETTERS_AND_MARKS)
        encoded = words.dictionary_encode()
        sums = _sum_gains_by_text(
            self._word_gains(encoded.dictionary), encoded.indices.to_numpy(), offsets
        )
        return _build_predictions(
            self.languages, sums, np.diff(offsets), _has_letters(texts)
        )

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains = np.zeros((len(words), len(self.languages)))
        unmatched_idx = np.arange(len(words))
        for length in sorted(
            self.frequencies, key=lambda length: (length != _WHOLE_WORD, -length)
        ):
            features, word_idx = _extract_features(words.take(unmatched_idx), length)
            sums, found = self.frequencies[length].summed_gains(
                features, word_idx, (len(unmatched_idx), gains.shape[1])
            )
            match_counts = np.bincount(word_idx[found], minlength=len(unmatched_idx))
            gains[unmatched_idx] = sums / np.maximum(match_counts, 1)[:, None]
            unmatched_idx = unmatched_idx[match_counts == 0]
        return gains


def learn_languages(
    docs: DataFrame,
    max_ngram_length: int = 4,
    min_frequency: float = 5e-6,
    max_entries: int = 5_000_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Train language profiles from the word and n-gram counts of all labelled rows, including duplicates.

    No features are pruned. A feature is broadcast if its relative frequency among words, or among n-grams
    of the same length, is at least `min_frequency` in some language. That threshold is doubled until the
    broadcast fits in `max_entries`. Both settings trade memory against shuffle and do not affect scores.
    The floor for each feature type is a tenth of the frequency of a single occurrence in the largest
    language, or lower in a small corpus.
    """
    labelled = docs.filter(col(lang_col).isNotNull()).select(
        col(lang_col).cast("string").alias("lang"),
        make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    word_counts = (
        map_batches(labelled, _count_words, _WORD_COUNTS_SCHEMA)
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    words = stage(word_counts, "language-words")

    ngrams = map_batches(
        words,
        lambda batches: _count_ngrams(batches, max_ngram_length),
        _NGRAM_COUNTS_SCHEMA,
    )
    ngrams = stage(
        ngrams.groupBy("lang", "length", "feature").agg(F.sum("count").alias("count")),
        "language-ngrams",
    )
    word_features = words.select(
        "lang", lit(_WHOLE_WORD), col("word").cast("binary"), "count"
    )
    features = ngrams.filter(col("feature") != lit(code_points(" ").tobytes())).union(
        word_features
    )
    totals = (
        features.groupBy("lang", "length").agg(F.sum("count").alias("total")).collect()
    )
    if not totals:
        return LanguageProfiles((), {})
    word_totals = {
        lang: total for lang, length, total in totals if length == _WHOLE_WORD
    }
    languages = sorted(word_totals, key=lambda lang: (-word_totals[lang], lang))
    floors = {}
    for _, length, total in totals:
        floors[length] = min(floors.get(length, _MAX_FREQUENCY_FLOOR), 0.1 / total)
    group_stats = [
        dict(
            row.asDict(),
            rank=languages.index(row.lang),
            floor=math.log10(floors[row.length]),
        )
        for row in totals
    ]
    group_stats = broadcast(
        docs.sparkSession.createDataFrame(pa.Table.from_pylist(group_stats))
    )

    frequency = col("count") / col("total")
    gains = map_from_entries(
        collect_list(struct(col("rank").cast("int"), log10(frequency) - col("floor")))
    )
    scored = features.join(group_stats, ["lang", "length"]).groupBy("length", "feature")
    scored = stage(
        scored.agg(gains.alias("gains"), F.max(frequency).alias("frequency")),
        "language-gains",
    )

    while (
        frequent := _entries(scored.filter(col("frequency") >= min_frequency))
    ).count() > max_entries:
        min_frequency *= 2
    rare = scored.filter(col("frequency") < min_frequency).drop("frequency")
    return _build_profiles(
        frequent.toArrow(), languages, list(floors), None if rare.isEmpty() else rare
    )


def save_profiles(spark: SparkSession, profiles: LanguageProfiles, path: str) -> None:
    """Write the profiles to a new Parquet table with one row per language and feature.

    Until saved, rare features are available only while their staged files remain in the shared folder.
    """
    batches = [pa.RecordBatch.from_pylist([], _ENTRIES_SCHEMA)]
    for length, frequencies in profiles.frequencies.items():
        features = frequencies.features.take(parent_indices(frequencies.bounds))
        columns = [
            pa.repeat(length, len(features)),
            features,
            frequencies.language,
            frequencies.gain,
        ]
        batches.append(pa.record_batch(columns, schema=_ENTRIES_SCHEMA))
    # Combine the chunks because Spark drops any rows that follow an empty batch.
    entries = spark.createDataFrame(
        pa.Table.from_batches(batches).combine_chunks()
    ).withColumn("rare", lit(False))
    if profiles.rare is not None:
        entries = entries.unionByName(
            _entries(profiles.rare).withColumn("rare", lit(True))
        )
    lang_names = array(*map(lit, profiles.languages)).cast("array<string>")
    entries.withColumn("lang", lang_names[col("rank")]).write.parquet(path)


def load_profiles(spark: SparkSession, path: str) -> LanguageProfiles:
    """Load profiles written by `save_profiles`. They give exactly the same predictions as the originals."""
    entries = spark.read.parquet(path)
    is_rare = col("rare") if "rare" in entries.columns else lit(False)
    groups = (
        entries.select("rank", "lang", "length", is_rare.alias("rare"))
        .distinct()
        .collect()
    )
    languages = [lang for _, lang in sorted({(row.rank, row.lang) for row in groups})]
    gains = map_from_entries(collect_list(struct("rank", "gain"))).alias("gains")
    rare = (
        entries.filter(is_rare).groupBy("length", "feature").agg(gains)
        if any(row.rare for row in groups)
        else None
    )
    return _build_profiles(
        entries.filter(~is_rare).toArrow(),
        languages,
        sorted({row.length for row in groups}),
        rare,
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` columns, based only on each row's full text.

    Predicts the language with the highest mean word score, breaking ties by most training words, then
    by name. `score` is that language's normalised likelihood for an average word: near 1 for unambiguous
    text and lower for mixed-language text. It is 0 if none of the characters were seen in training.

    Null texts and texts without letters get `und` with score 0, as do all texts if the profiles are
    empty. Duplicate rows get identical results, and empty input returns no rows. Other columns are
    preserved unless an output column overwrites them. If there are rare features, the predictions are
    joined back to the input rows.
    """
    if profiles.rare is None:
        predictions = docs.withColumn(
            "lang_pred", _build_prediction_column(docs.sparkSession, profiles, text_col)
        )
    else:
        rows = docs.withColumn("lang_pred", _text_digest(text_col)).select(
            struct("*").alias("row")
        )
        rows = rows.withColumn("digest", col("row.lang_pred"))
        joined = lookup(rows, _predict_with_join(docs, profiles, text_col), "digest")
        predictions = joined.select(
            col("row").withField("lang_pred", col("prediction")).alias("row")
        ).select("row.*")
    return predictions.withColumns(
        {name: col("lang_pred")[name] for name in _PREDICTION_TYPE.names}
    )


def filter_by_language_score(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows identified as a trained language with a score of at least `min_score`, unchanged.

    The default requires one language to be at least as likely as all others combined, which tolerates
    quoted foreign passages. If the profiles are empty, only rows without letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(text_or_empty(text_col).rlike(r"\p{L}"))

    def is_confident(prediction: Column) -> Column:
        return (prediction["lang_pred"] != UNDETERMINED) & (
            prediction["score"] >= min_score
        )

    if profiles.rare is None:
        return docs.filter(
            is_confident(
                _build_prediction_column(docs.sparkSession, profiles, text_col)
            )
        )
    rejected = (
        _predict_with_join(docs, profiles, text_col)
        .filter(~is_confident(col("prediction")))
        .select("digest")
    )
    rows = docs.select(struct("*").alias("row"), _text_digest(text_col).alias("digest"))
    maybe_rejected, accepted = split_by_bloom_filter(rows, rejected, ["digest"])
    return accepted.unionByName(
        lookup(maybe_rejected, rejected, "digest", "left_anti")
    ).select("row.*")


def _build_prediction_column(
    spark: SparkSession, profiles: LanguageProfiles, text_col: str
) -> Column:
    profiles_bc = spark.sparkContext.broadcast(profiles)
    return map_texts(
        spark,
        lambda texts: profiles_bc.value.predict(texts),
        _PREDICTION_TYPE,
        text_col,
    )


def _predict_with_join(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str
) -> DataFrame:
    """Return the `digest` and `prediction` of each distinct text, using both broadcast and rare features."""
    spark = docs.sparkSession
    languages = profiles.languages
    n_languages = len(profiles.languages)
    profiles_bc = spark.sparkContext.broadcast(replace(profiles, rare=None))
    partial_sums = map_texts(
        spark,
        lambda texts: _compute_partial_sums(texts, profiles_bc.value),
        _PARTIAL_SUMS_TYPE,
        text_col,
    )
    rows = docs.select(
        _text_digest(text_col).alias("digest"), partial_sums.alias("partial")
    )
    rows = stage(
        rows.select("digest", "partial.*", monotonically_increasing_id().alias("row")),
        "language-sums",
    )
    unmatched_words = rows.select("row", explode("rest").alias("word"))

    dense_gains = array(
        *(coalesce(col("gains")[rank], lit(0.0)) for rank in range(n_languages))
    )
    rare = profiles.rare.withColumn("gains", dense_gains)
    is_word = col("length") == _WHOLE_WORD
    rare_words = rare.filter(is_word).select(
        col("feature").cast("string").alias("word"), "gains"
    )
    oov_words = lookup(
        unmatched_words.select("word").distinct(),
        rare_words.select("word"),
        "word",
        "left_anti",
    )
    partial_backoff = map_batches(
        oov_words,
        lambda batches: _begin_backoff(batches, profiles_bc.value),
        _BACKOFF_SCHEMA,
    )
    oov_gains = _finish_backoff(
        stage(partial_backoff, "language-back-off"), rare.filter(~is_word), n_languages
    )
    gains = rare_words.unionByName(stage(oov_gains, "language-unseen"))
    remaining_sums = (
        lookup(unmatched_words, gains, "word", "inner")
        .groupBy("row")
        .agg(_sum_gains(n_languages).alias("gains"))
    )

    sums = coalesce(zip_with("sums", "gains", lambda left, right: left + right), "sums")
    text_totals = rows.join(remaining_sums, "row", "left").select(
        "digest", "n_words", "lettered", sums.alias("sums")
    )
    schema = pa.schema(
        {"digest": pa.binary(), "lang_pred": pa.string(), "score": pa.float64()}
    )

    def predict_batches(batches: Batches) -> Batches:
        for batch in batches:
            totals = batch["sums"].flatten().to_numpy().reshape(-1, n_languages)
            has_letters = batch["lettered"].to_numpy(zero_copy_only=False)
            predictions = _build_predictions(
                languages, totals, batch["n_words"].to_numpy(), has_letters
            )
            yield pa.record_batch(
                [batch["digest"], *predictions.flatten()], schema=schema
            )

    by_digest = map_batches(text_totals, predict_batches, schema).groupBy("digest")
    return stage(
        by_digest.agg(F.max(struct(*_PREDICTION_TYPE.names)).alias("prediction")),
        "language-predictions",
    )


def _compute_partial_sums(texts: pa.Array, profiles: LanguageProfiles) -> pa.Array:
    """For each text, sum the gains of words in the broadcast vocabulary and list the unmatched words."""
    words, offsets = split_normalized_words(texts, _LETTERS_AND_MARKS)
    encoded = words.dictionary_encode()
    shape = (len(encoded.dictionary), len(profiles.languages))
    word_idx = encoded.indices.to_numpy()
    gains, found = profiles.frequencies[_WHOLE_WORD].summed_gains(
        *_extract_features(encoded.dictionary, _WHOLE_WORD), shape
    )
    unmatched_idx = np.flatnonzero(~found[word_idx])
    unmatched = pa.ListArray.from_arrays(
        np.searchsorted(unmatched_idx, offsets), words.take(unmatched_idx)
    )
    sums = _to_list_array(_sum_gains_by_text(gains, word_idx, offsets))
    return pa.StructArray.from_arrays(
        [np.diff(offsets), _has_letters(texts), sums, unmatched],
        _PARTIAL_SUMS_TYPE.names,
    )


def _begin_backoff(batches: Batches, profiles: LanguageProfiles) -> Batches:
    """Yield the summed gains of broadcast n-grams, and the unmatched n-grams, for each word and length.

    Lengths are tried longest first, stopping for each word at the first length with a broadcast match.
    """
    for words in (
        batch["word"][chunk]
        for batch in batches
        for chunk in chunk_texts(batch["word"])
    ):
        for length in sorted(profiles.frequencies.keys() - {_WHOLE_WORD}, reverse=True):
            ngrams, word_idx = _extract_features(words, length)
            sums, found = profiles.frequencies[length].summed_gains(
                ngrams, word_idx, (len(words), len(profiles.languages))
            )
            match_counts = np.bincount(word_idx[found], minlength=len(words))
            offsets = np.searchsorted(word_idx[~found], np.arange(len(words) + 1))
            unmatched = pa.ListArray.from_arrays(
                offsets, ngrams.filter(~found).cast(pa.binary())
            )
            yield pa.record_batch(
                [
                    words,
                    pa.repeat(length, len(words)),
                    match_counts,
                    _to_list_array(sums),
                    unmatched,
                ],
                schema=_BACKOFF_SCHEMA,
            )
            if match_counts.all():
                break
            words = words.filter(match_counts == 0)


def _finish_backoff(
    partial_backoff: DataFrame, rare_ngrams: DataFrame, n_languages: int
) -> DataFrame:
    """Return each `word` with the mean `gains` of its longest known n-grams, omitting words that have none."""
    # A word can be as long as the entire text, so key its n-grams by digest instead.
    partial_backoff = partial_backoff.withColumn("digest", _text_digest("word"))
    unmatched = partial_backoff.select(
        "digest", "length", explode("rest").alias("feature")
    )
    rare_matches = lookup(
        unmatched, rare_ngrams, ["length", "feature"], "inner"
    ).select("digest", "length", lit(1), "gains")
    partial_sums = partial_backoff.filter(col("known") > 0).select(
        "digest", "length", "known", col("sums").alias("gains")
    )
    partial_sums = partial_sums.union(rare_matches).groupBy("digest", "length")
    totals = partial_sums.agg(
        F.sum("known").alias("known"), _sum_gains(n_languages).alias("gains")
    )
    mean_gains = transform("gains", lambda gain: gain / col("known"))
    word_gains = totals.groupBy("digest").agg(
        max_by(mean_gains, "length").alias("gains")
    )
    return lookup(
        partial_backoff.select("digest", "word").distinct(),
        word_gains,
        "digest",
        "inner",
    ).drop("digest")


def _sum_gains(n_languages: int) -> Column:
    return array(*(F.sum(col("gains")[rank]) for rank in range(n_languages)))


def _text_digest(text_col: str) -> Column:
    return unhex(sha2(text_or_empty(text_col), 256))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel().astype(np.float64)
    )


def _has_letters(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _sum_gains_by_text(
    gains: np.ndarray, word_idx: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum word gains by text and language. `word_idx` maps each word occurrence to its row in `gains`."""
    text_idx = parent_indices(offsets)
    word_idx = word_idx.astype(np.intp)
    sums = np.zeros((len(offsets) - 1, gains.shape[1]))
    for rank, column in enumerate(gains.T):
        sums[:, rank] = np.bincount(text_idx, column[word_idx], len(sums))
    return sums


def _build_predictions(
    languages: Sequence[str],
    sums: np.ndarray,
    n_words: np.ndarray,
    has_letters: np.ndarray,
) -> pa.Array:
    best_idx = np.zeros(len(sums), int)
    score = np.zeros(len(sums))
    if languages:
        means = sums / np.maximum(n_words, 1)[:, None]
        best_idx = np.where(has_letters, means.argmax(axis=1) + 1, 0)
        confidence = 1 / np.sum(
            10 ** (means - means.max(axis=1, keepdims=True)), axis=1
        )
        score = np.where(has_letters & means.any(axis=1), confidence, 0.0)
    labels = pa.array([UNDETERMINED, *languages]).take(best_idx)
    return pa.StructArray.from_arrays([labels, score], _PREDICTION_TYPE.names)


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            words = pa.chunked_array(
                split_normalized_words(texts[chunk], _LETTERS_AND_MARKS)[0]
                for chunk in chunk_texts(texts)
            )
            unique_words, counts = pc.value_counts(words).flatten()
            yield pa.record_batch(
                [pa.repeat(lang, len(unique_words)), unique_words, counts],
                schema=_WORD_COUNTS_SCHEMA,
            )


def _count_ngrams(batches: Batches, max_ngram_length: int) -> Batches:
    for words in (
        batch[chunk] for batch in batches for chunk in chunk_texts(batch["word"])
    ):
        for length in range(1, max_ngram_length + 1):
            ngrams, word_idx = _extract_features(words["word"], length)
            rows = pa.table(words.drop_columns("word").take(word_idx)).append_column(
                "feature", ngrams
            )
            counts = rows.group_by(["lang", "feature"], use_threads=False).aggregate(
                [("count", "sum")]
            )
            columns = [
                counts["lang"],
                pa.repeat(length, len(counts)),
                counts["feature"],
                counts["count_sum"],
            ]
            yield from pa.table(columns, schema=_NGRAM_COUNTS_SCHEMA).to_batches()


def _entries(features: DataFrame) -> DataFrame:
    return features.select("length", "feature", explode("gains").alias("rank", "gain"))


def _build_profiles(
    entries: pa.Table,
    languages: Sequence[str],
    lengths: Sequence[int],
    rare: DataFrame | None,
) -> LanguageProfiles:
    frequencies = {}
    for length in lengths:
        rows = entries.filter(pc.field("length") == length).sort_by("feature")
        features, counts = pc.value_counts(
            rows["feature"].cast(pa.large_binary())
        ).flatten()
        lang_ranks = rows["rank"].to_numpy()
        frequencies[length] = SparseFrequencies(
            features,
            sizes_to_offsets(counts.to_numpy()),
            lang_ranks,
            rows["gain"].to_numpy(),
        )
    return LanguageProfiles(tuple(languages), frequencies, rare)


def _extract_features(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return the features (UTF-8 words, or UTF-32 n-grams of space-padded words) and each feature's word index."""
    if length == _WHOLE_WORD:
        return words.cast(pa.large_binary()), np.arange(len(words))
    word_lengths = pc.utf8_length(words).to_numpy()
    word_idx, starts = expand_ranges(
        sizes_to_offsets(word_lengths + 1)[:-1],
        np.maximum(word_lengths + 3 - length, 0),
    )
    ngrams = code_points(f" {' '.join(words.to_pylist())} ")[
        starts[:, None] + np.arange(length)
    ]
    return (
        to_binary_array(ngrams.ravel(), length * np.arange(len(word_idx) + 1)),
        word_idx,
    )
