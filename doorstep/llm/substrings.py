"""Remove duplicate substrings using relative Lempel-Ziv parsing (Kuruppu et al. 2010).

The corpus is its own reference, partitioned into blocks small enough for one task to index. Parsing
all text against all blocks would be quadratic, so text is routed only to the block that can contain
a long factor of it:

1. The *anchor* of a window is its minimizer, the minimum hash of its word n-grams, so equal windows
   have equal anchors. Consecutive windows around one occurrence of an anchor form a *passage*.
2. A passage with a unique anchor has no long factor. The remaining passages are deduplicated and
   hash-partitioned into reference blocks by anchor.
3. Each block is indexed with a suffix array, and its passages are greedily factorized against it.
   Factors at least one window long become duplicate spans. Parsing resumes at the first window that
   crosses a factor's end, so no duplicate is missed at a boundary.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from doorstep.arrays import counts_to_offsets, mix64, expand_ranges
from doorstep.batches import (
    to_list_array,
    batch_udf,
    limit_arrow_batch_size,
    map_batches,
)
from doorstep.functions.columns import evaluate_once
from doorstep.llm.tables import Stage, materialize, workspace
from doorstep.llm.words import Words, split_batches
from doorstep.operators.joins import broadcast_if_small, prevent_broadcast
from doorstep.operators.ordering import top_n_per_group
from doorstep.session import ship_package

_TEXT_KEY = ["doc", "text_hash"]
_PASSAGE_KEY = ["anchor", "digest"]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``window`` is the minimum duplicate length in words. Other fields affect only performance.

    Longer anchors match less often by chance, but produce more passages. A reference block holds
    about ``block_passages`` passages. An anchor with more than ``crowd`` distinct passages would
    skew its block, so those are parsed as a separate corpus, with the whole window as the anchor.
    """

    window: int = 35
    anchor_words: int = 10
    block_passages: int = 2_000
    crowd: int = 500

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.window:
            raise ValueError(
                "An anchor has at least one word, and no more than a window."
            )


def remove_repeats(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove from each ``text`` all words covered by a window that occurs more than once.

    Duplicates within the same text count, and every occurrence is removed. Words are compared
    without normalization. Remaining words keep their whitespace; a removed word is dropped with its
    trailing whitespace. Adds ``n_words`` and ``n_removed``, overwriting any columns of those names;
    all other columns pass through.

    Returns one row per input row. Null and empty texts are unchanged and have zero words. Duplicate
    rows count as duplicate text, ``doc_id`` may be null or non-unique, and empty input returns an
    empty DataFrame.
    """
    df = docs.select(*_text_key_columns(), struct("*").alias("row"))
    df = df.join(
        prevent_broadcast(find_duplicate_spans(docs, repeats)), _TEXT_KEY, "left"
    )
    df = df.select(
        "row", evaluate_once(_remove_spans("row.text", "spans").alias("cut"))
    )
    row = col("row")
    for name in ("text", "n_words", "n_removed"):
        row = row.withField(name, col("cut")[name])
    return df.select(row.alias("row")).select("row.*")


def find_duplicate_spans(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return the duplicate ``spans`` of each text that has any, as ``start`` and ``length`` in words.

    Spans may overlap. Texts are keyed by ``doc`` (``doc_id``, or 0 if null) and ``text_hash``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return _compute_duplicate_spans(docs.select(*_text_key_columns(), "text"), repeats)


class ReferenceBlock:
    """A word-level suffix array over a block of passages, built by prefix doubling.

    Each passage ends with a unique sentinel, so matches never cross passage boundaries.
    """

    def __init__(self, passages: pa.Array):
        words = Words.verbatim(passages)
        offsets = counts_to_offsets(words.counts + 1)
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        word_ids = words.strings().dictionary_encode().indices.to_numpy()
        keys = np.insert(word_ids, words.bounds[1:], -1 - np.arange(len(passages)))

        # Level k ranks every suffix by its first 2**k symbols.
        self._levels = []
        while True:
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            self._levels.append(ranks)
            if len(unique_keys) == len(keys):
                break
            keys = ranks * len(keys) + np.roll(ranks, -(1 << len(self._levels) - 1))
        self._suffixes = np.argsort(ranks)

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return each position's longest common prefix with any other suffix, in words."""
        ranks = self._levels[-1][positions]
        neighbours = self._suffixes.take([ranks - 1, ranks + 1], mode="wrap")
        lengths = np.zeros_like(neighbours)
        for level, ranks in reversed(list(enumerate(self._levels))):
            lengths += (
                ranks[positions + lengths] == ranks[neighbours + lengths]
            ) << level
        return lengths.max(axis=0)

    def long_factors(self, window: int, is_duplicate: np.ndarray) -> np.ndarray:
        """Parse all passages in lockstep and return each long factor's passage, offset and length.

        A passage flagged in ``is_duplicate`` represents several identical ones, so it matches in full.
        """
        passage_ids = np.arange(len(self.starts))
        positions = self.starts
        factors = [np.empty((3, 0), np.int64)]
        while (is_active := positions + window <= self.ends[passage_ids]).any():
            passage_ids = passage_ids[is_active]
            positions = positions[is_active]
            remaining = self.ends[passage_ids] - positions
            lengths = np.where(
                is_duplicate[passage_ids], remaining, self.longest_matches(positions)
            )
            matches = np.stack(
                [passage_ids, positions - self.starts[passage_ids], lengths]
            )
            factors.append(matches[:, lengths >= window])
            positions = positions + np.maximum(lengths - window + 1, 1)
        return np.hstack(factors)


def _text_key_columns() -> list:
    """Return the join key columns that identify a text.

    Spans depend only on the text. Including the id spreads duplicates across tasks and guards
    against hash collisions.
    """
    doc = coalesce(col("doc_id").cast("bigint"), lit(0))
    return [doc.alias("doc"), xxhash64("text").alias("text_hash")]


def _compute_duplicate_spans(
    texts: DataFrame, repeats: SubstringDedupConfig
) -> DataFrame:
    with workspace(texts.sparkSession) as stage:
        shared_passages = _find_shared_passages(texts, repeats, stage)
        factors = _find_long_factors(
            stage(_extract_distinct_passages(shared_passages, texts)), repeats, stage
        )
        span = struct((col("start") + col("offset")).alias("start"), "length")
        by_text = (
            shared_passages.drop("length")
            .join(prevent_broadcast(factors), _PASSAGE_KEY)
            .groupBy(*_TEXT_KEY)
        )
        return materialize(by_text.agg(sort_array(collect_set(span)).alias("spans")))


def _find_shared_passages(
    texts: DataFrame, repeats: SubstringDedupConfig, stage: Stage
) -> DataFrame:
    """Locate the passages whose anchor occurs more than once, without shuffling any text."""
    schema = "doc bigint, text_hash bigint, start int, length int, anchor bigint, digest bigint"
    passages = stage(map_batches(texts, partial(_find_passages, repeats), schema))
    duplicate_anchors = stage(
        passages.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return stage(passages.join(prevent_broadcast(duplicate_anchors), "anchor"))


def _extract_distinct_passages(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``text`` of each distinct passage, with ``copied`` set if it has duplicates."""
    first_occurrence = F.min(struct(*_TEXT_KEY, "start", "length")).alias("first")
    distinct_passages = passages.groupBy(*_PASSAGE_KEY).agg(
        first_occurrence, (count("*") > 1).alias("copied")
    )
    passage_span = struct("first.start", "first.length", *_PASSAGE_KEY, "copied")
    by_text = distinct_passages.groupBy("first.doc", "first.text_hash")
    spans_by_text = by_text.agg(collect_list(passage_span).alias("quotes"))
    deduplicated_texts = top_n_per_group(texts, _TEXT_KEY, ["doc"], 1)
    sources = deduplicated_texts.join(
        prevent_broadcast(spans_by_text), _TEXT_KEY
    ).select("text", "quotes")
    return map_batches(
        sources,
        _extract_passage_text,
        "anchor bigint, digest bigint, copied boolean, text string",
    )


def _find_long_factors(
    passages: DataFrame, repeats: SubstringDedupConfig, stage: Stage
) -> DataFrame:
    """Find the ``offset`` and ``length`` of each passage's long factors, using bounded-size blocks."""
    anchor_counts = passages.groupBy("anchor").count()
    skewed_anchors = stage(
        anchor_counts.filter(col("count") > repeats.crowd).select("anchor")
    )
    if repeats.anchor_words == repeats.window or skewed_anchors.isEmpty():
        return stage(_factorize_in_blocks(passages, repeats))

    skewed_anchors = broadcast_if_small(skewed_anchors)
    unskewed_factors = stage(
        _factorize_in_blocks(
            passages.join(skewed_anchors, "anchor", "left_anti"), repeats
        )
    )
    skewed_passages = stage(passages.join(skewed_anchors, "anchor").hint("rebalance"))
    corpus = skewed_passages.union(skewed_passages.filter("copied")).select(
        *_PASSAGE_KEY, "text"
    )
    full_window_config = replace(repeats, anchor_words=repeats.window)
    spans = _compute_duplicate_spans(
        corpus.toDF(*_TEXT_KEY, "text"), full_window_config
    )
    return unskewed_factors.union(spans.select(*_TEXT_KEY, inline("spans")))


def _factorize_in_blocks(
    passages: DataFrame, repeats: SubstringDedupConfig
) -> DataFrame:
    def factorize_block(block: pa.Table) -> pa.Table:
        reference = ReferenceBlock(block["text"].combine_chunks())
        rows, offsets, lengths = reference.long_factors(
            repeats.window, block["copied"].to_numpy()
        )
        factors = block.select(_PASSAGE_KEY).take(rows)
        factors = factors.append_column("offset", [offsets.astype(np.int32)])
        return factors.append_column("length", [lengths.astype(np.int32)])

    ship_package(passages.sparkSession)
    n_blocks = max(ceil(passages.count() / repeats.block_passages), 1)
    by_block = passages.withColumn("block", pmod(xxhash64("anchor"), n_blocks)).groupBy(
        "block"
    )
    return by_block.applyInArrow(
        factorize_block, "anchor bigint, digest bigint, offset int, length int"
    )


def _find_passages(
    repeats: SubstringDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    window = repeats.window
    ngram_size = repeats.anchor_words
    ngrams_per_window = window - ngram_size + 1
    for batch in split_batches(batches):
        words = Words.verbatim(batch["text"])
        ngram_hashes = words.run_hashes(ngram_size)
        window_starts = words.followed_by(window - 1)
        anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[window_starts]
        rows = words.owners[window_starts]
        # Each new occurrence of an anchor also starts a passage, so none contains a window twice.
        is_boundary = (anchors != np.roll(anchors, 1)) | (
            anchors == ngram_hashes[window_starts + ngrams_per_window - 1]
        )
        first_windows = np.flatnonzero(
            is_boundary | (window_starts == words.bounds[rows])
        )
        lengths = np.diff(first_windows, append=len(window_starts)) + window - 1
        starts = window_starts[first_windows]
        rows = rows[first_windows]
        digests = lengths.astype(np.uint64)
        for offset in range(0, window + ngrams_per_window, ngram_size):
            digests = mix64(
                digests
                + ngram_hashes[starts + np.minimum(offset, lengths - ngram_size)]
            )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(rows),
                "text_hash": batch["text_hash"].take(rows),
                "start": (starts - words.bounds[rows]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors[first_windows].view(np.int64),
                "digest": digests.view(np.int64),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_passage_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.verbatim(batch["text"])
        passages = pa.RecordBatch.from_struct_array(batch["quotes"].flatten())
        starts, ends = _spans_to_word_ranges(words, batch["quotes"])
        passage_words = to_list_array(
            ends - starts, words.strings().take(expand_ranges(starts, ends)[1])
        )
        texts = pc.binary_join(passage_words, " ")
        yield passages.select([*_PASSAGE_KEY, "copied"]).append_column("text", texts)


@batch_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    batches = split_batches([pa.record_batch({"text": texts, "spans": spans})])
    return pa.concat_arrays(
        [_remove_spans_from_batch(*batch.columns) for batch in batches]
    )


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.verbatim(texts)
    n_positions = len(words.starts) + 1
    start_counts, end_counts = (
        np.bincount(idx, minlength=n_positions)
        for idx in _spans_to_word_ranges(words, spans)
    )
    removed_idx = np.flatnonzero(np.cumsum(start_counts - end_counts))
    rows = words.owners[removed_idx]
    removed_ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_idx + 1], words.text_ends[rows]
    )
    retained_starts = np.sort(np.append(words.text_starts, removed_ends))
    retained_ends = np.sort(np.append(words.starts[removed_idx], words.text_ends))
    n_removed = np.bincount(rows, minlength=len(texts))
    cleaned_texts = pc.binary_join(
        to_list_array(n_removed + 1, words.slices(retained_starts, retained_ends)), ""
    )
    columns = [
        pc.if_else(texts.is_valid(), cleaned_texts, None),
        words.counts,
        n_removed,
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _spans_to_word_ranges(
    words: Words, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each text's spans to start and end word indices within the batch."""
    flat_spans = spans.flatten()
    counts = spans.value_lengths().fill_null(0).to_numpy()
    starts = np.repeat(words.bounds[:-1], counts) + flat_spans.field("start").to_numpy()
    return starts, starts + flat_spans.field("length").to_numpy()
