"""Detect benchmark contamination in documents using fuzzy matching.

Texts are tokenized into lowercase alphanumeric words, and an edit inserts, deletes or substitutes
one word. In scripts written without spaces, each character counts as a word. An item-sized sliding
window starts at every word of every document. Windows that provably share too few n-grams with the
benchmark are pruned; the rest are embedded and looked up as described in `edit_search`, and every
candidate is verified by its exact edit distance.

The benchmark is indexed in blocks of bounded size. Each block is broadcast for one pass over the
documents, so the documents are never shuffled.
"""

import math
import unicodedata
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
)

from studylake.llm.arrays import index_in, split_normalized_words
from studylake.llm.edit_search import LengthBandIndex, HashFilter, Stream, hash_ngrams
from studylake.llm.tables import stage, text_or_empty
from studylake.llm.tasks import map_texts
from studylake.operators.ordered import with_running_aggregates, running_sum

_LETTERS_MARKS_AND_DIGITS = "LMN"
_BAND_RATIO = 1.25
# The last four code points are kana length and voicing marks, which Unicode assigns to no specific script.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tai_Le}\p{New_Tai_Lue}"
    r"\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}\x{30FC}\x{FF70}\x{FF9E}\x{FF9F}]"
)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching benchmark items against documents.

    A match has at most `edit_rate` edits per word of the item. Embeddings are added until the target
    `recall` is reached for copies with that many edits, whether scattered or contiguous. Recall is higher
    for closer copies, and exact copies are always found. Items longer than `passage_words` words are split
    into evenly sized passages, and a match on any passage counts as a match on the item. Each index holds
    up to `block_bytes` of items, plus at most one more item.

    Items shorter than `min_words` words require an exact match. Items with fewer than `min_words`
    alphanumeric runs and fewer than `min_characters` alphanumeric characters are indistinguishable from
    ordinary text and never match. Wide East Asian characters represent whole syllables, so they count twice.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    min_words: int = 4
    passage_words: int = 64
    block_bytes: int = 4 << 20
    min_characters: int = 12

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate <= 0.3
            and 0 < self.recall < 1
            and 1 <= self.min_words <= self.passage_words
        ):
            raise ValueError(
                "Need 0 <= edit_rate <= 0.3, 0 < recall < 1 and 1 <= min_words <= passage_words"
            )


class BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, rules: MatchRules):
        words, offsets = _tokenize(texts)
        self._item_ids = item_ids
        self._vocabulary = words.unique()
        symbols = index_in(words, self._vocabulary)
        passages_by_band = defaultdict(list)
        for item_idx in np.flatnonzero(_meets_min_length(texts, rules)):
            item_symbols = symbols[offsets[item_idx] : offsets[item_idx + 1]]
            edit_rate = rules.edit_rate if len(item_symbols) >= rules.min_words else 0
            for passage in np.array_split(
                item_symbols, math.ceil(len(item_symbols) / rules.passage_words)
            ):
                passages_by_band[
                    int(math.log(len(passage), _BAND_RATIO)), edit_rate
                ].append((item_idx, passage))
        self._bands = []
        for (_, edit_rate), entries in passages_by_band.items():
            item_indices, passages = zip(*entries)
            self._bands.append(
                (
                    np.array(item_indices),
                    LengthBandIndex(passages, edit_rate, rules.recall),
                )
            )
        self._grams = {
            n: HashFilter(hash_ngrams(symbols, n))
            for n in {band.gram for _, band in self._bands}
        }
        metric_fields = [
            (name, pa.int64()) for name in ("edits", "first_word", "n_words")
        ]
        self.result_type = pa.list_(
            pa.struct([("item_id", item_ids.type), *metric_fields])
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's best match per item, ranked by edit distance and then by position."""
        words, offsets = _tokenize(texts)
        padding = max((int(band.allowed.max()) for _, band in self._bands), default=0)
        stream = Stream.padded(index_in(words, self._vocabulary), offsets, padding)
        ngram_hits = {}
        for n, ngram_filter in self._grams.items():
            hashes = hash_ngrams(stream.symbols, n)
            positions = np.flatnonzero(ngram_filter.holds(hashes))
            ngram_hits[n] = positions, hashes[positions]
        match_batches = [np.zeros((0, 5), np.int64)]
        for item_indices, band in self._bands:
            for matches in band.search(
                stream, band.possible_starts(*ngram_hits[band.gram])
            ):
                passage_idx, edits, start, end = matches.T
                text_idx = stream.text_at(start)
                first_word = start - stream.bounds[text_idx] - padding
                match_batches.append(
                    np.column_stack(
                        [
                            text_idx,
                            item_indices[passage_idx],
                            edits,
                            first_word,
                            end - start,
                        ]
                    )
                )
        ranked = np.unique(np.concatenate(match_batches), axis=0)
        text_idx, item_idx, *metrics = ranked[
            np.unique(ranked[:, :2], axis=0, return_index=True)[1]
        ].T
        best = pa.StructArray.from_arrays(
            [self._item_ids.take(item_idx), *metrics], self.result_type.value_type.names
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(offsets))), best
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    text_col: str = "text",
) -> DataFrame:
    """Add `leaks`, the `benchmark` items (`item_id`, `text`) found anywhere in each text, and a `contaminated` flag.

    Each leak has an `item_id`, the exact number of `edits`, and a span given by `first_word` (zero-based)
    and `n_words`. If an item matches more than once, the earliest match with the fewest edits is returned.

    Null or empty texts and items never match, and an empty benchmark produces no matches. Benchmark items
    are deduplicated, and those with a null ID are still searched for. Duplicate documents get identical
    results, and empty input produces empty output. Other columns pass through unless a result column
    overwrites them.
    """
    results = _search_documents(docs, benchmark, rules, text_col)
    results = results.withColumn("row", col("row").dropFields("leaks", "contaminated"))
    return results.select(
        "row.*",
        sort_array("leaks").alias("leaks"),
        (size("leaks") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    return (
        _search_documents(docs, benchmark, rules, text_col)
        .filter(size("leaks") == 0)
        .select("row.*")
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_normalized_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 "),
        _LETTERS_MARKS_AND_DIGITS,
    )


def _meets_min_length(items: pa.Array, rules: MatchRules) -> np.ndarray:
    """Return a mask of the items that are long enough to distinguish from ordinary text."""
    words, offsets = split_normalized_words(items, _LETTERS_MARKS_AND_DIGITS)
    is_long_enough = np.diff(offsets) >= rules.min_words
    for item_idx in np.flatnonzero(~is_long_enough & (np.diff(offsets) > 0)):
        characters = "".join(
            words[offsets[item_idx] : offsets[item_idx + 1]].to_pylist()
        )
        num_wide_chars = sum(
            unicodedata.east_asian_width(char) == "W" for char in characters
        )
        is_long_enough[item_idx] = (
            len(characters) + num_wide_chars >= rules.min_characters
        )
    return is_long_enough


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules, text_col: str
) -> DataFrame:
    """Return each input document as a `row` struct, with its benchmark matches in `leaks`."""
    items = benchmark.select(
        "item_id", make_valid_utf8(text_or_empty("text")).alias("text")
    ).distinct()
    item_bytes = octet_length("text") + 1
    items = with_running_aggregates(
        items, [], ["item_id", "text"], {"end": running_sum(item_bytes)}
    )
    items = stage(
        items.withColumn("block", floor((col("end") - item_bytes) / rules.block_bytes)),
        "benchmark",
    )
    first_block, *remaining_blocks = sorted(
        row.block for row in items.select("block").distinct().collect()
    ) or [0]

    def find_leaks(block: int) -> Column:
        return _build_leaks_column(
            docs.sparkSession,
            items.filter(col("block") == block).toArrow(),
            rules,
            f"row.{text_col}",
        )

    results = docs.select(struct("*").alias("row")).withColumn(
        "leaks", find_leaks(first_block)
    )
    for block in remaining_blocks:
        results = stage(results, "searched").withColumn(
            "leaks", concat("leaks", find_leaks(block))
        )
    return results


def _build_leaks_column(
    spark: SparkSession, items: pa.Table, rules: MatchRules, text_col: str
) -> Column:
    index = BenchmarkIndex(
        items["item_id"].combine_chunks(), items["text"].combine_chunks(), rules
    )
    broadcast_index = spark.sparkContext.broadcast(index)
    return map_texts(
        spark,
        lambda texts: broadcast_index.value.search(texts),
        index.result_type,
        text_col,
    )
