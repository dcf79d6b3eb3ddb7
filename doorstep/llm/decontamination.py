"""Find exact and lightly edited copies of benchmark items in training documents.

For each item size, a sliding window over every document is fingerprinted with a SimHash of its
weighted shingles. Multi-index hashing (Norouzi et al. 2012) retrieves all candidate items within a
Hamming radius, and candidates are verified by exact weighted Jaccard similarity. Windows that
cannot reach the similarity threshold with any item are pruned before fingerprinting, which does
not affect the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from doorstep.arrays import counts_to_offsets, mix64, expand_ranges
from doorstep.batches import limit_arrow_batch_size, map_batches
from doorstep.llm.tables import materialize
from doorstep.llm.words import Words, lookup_sorted_hashes, split_batches
from doorstep.operators.joins import attach, broadcast_if_small, union_by_name
from doorstep.operators.ordering import with_exclusive_cumsum

_FINGERPRINT_BITS = 64
_WINDOWS_PER_CHUNK = 256
_MATCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, item_id bigint, start bigint, n_words bigint,"
    " distance bigint, similarity double"
)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds, and the size of the benchmark shard searched in each corpus scan.

    At similarity 0.75, fingerprints differ in 11 of 64 bits on average and exceed the default
    ``radius`` in about 1 of 200 cases. The false negative rate is much lower for more similar
    passages, and zero for exact matches.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    radius: int = 19
    blocks: int = 5
    shard_bytes: int = 32 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the most similar window for each document and each ``benchmark`` item it contains.

    Returns ``doc_id``, the document's ``text_hash``, ``item_id``, the window's ``start`` and
    ``n_words``, the Hamming ``distance`` and the ``similarity``. Case and punctuation are ignored,
    and each occurrence of a shingle is weighted by the byte length of its words. A document shorter
    than an item is treated as a single window. Ties in similarity go to the earliest window.

    Texts and items that are null or shorter than a shingle never match. Duplicate rows in either
    table produce duplicate matches, and null ids are passed through. Other columns are ignored, and
    empty input gives empty output. Documents are not shuffled: the benchmark is measured and
    broadcast in shards of bounded size, with one corpus scan per shard.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("hash"), "text"
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    indexes = (
        broadcast(_BenchmarkIndex(shard, config))
        for shard in _iter_benchmark_shards(benchmark, config)
    )
    return union_by_name(
        *(
            map_batches(texts_df, partial(_search_batches, index), _MATCH_SCHEMA)
            for index in indexes
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    join_keys = ["doc_id", "text_hash"]
    contaminated_df = materialize(
        find_contamination(docs, benchmark, config).select(*join_keys).distinct()
    )
    keyed_df = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    return attach(
        keyed_df, broadcast_if_small(contaminated_df), join_keys, "left_anti"
    ).select("row.*")


class HammingIndex:
    """A multi-index hash table that finds all 64-bit fingerprints within a Hamming radius.

    Two fingerprints within the radius differ by at most ``radius // blocks`` bits in at least one
    block, so it is enough to probe each block with up to that many bits flipped.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int):
        self._prints = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(
            _FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)
        ):
            values = _block(fingerprints, low, high)
            order = np.argsort(values)
            self._tables.append((low, high, values[order], order))

    def within(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, stored index and distance of each pair within the radius."""
        pairs = []
        max_flips = self._radius // len(self._tables)
        for low, high, values, order in self._tables:
            probes = _block(queries, low, high)[:, None] ^ _bit_flip_masks(
                high - low, max_flips
            )
            lower_bounds = np.searchsorted(values, probes)
            hits = np.nonzero(values.take(lower_bounds, mode="clip") == probes)
            hit_idx, positions = expand_ranges(
                lower_bounds[hits], np.searchsorted(values, probes[hits], "right")
            )
            pairs.append(hits[0][hit_idx] * len(order) + order[positions])
        query_idx, stored_idx = np.divmod(
            np.unique(np.concatenate(pairs)), len(self._prints)
        )
        distances = np.bitwise_count(
            queries[query_idx] ^ self._prints[stored_idx]
        ).astype(np.int64)
        in_radius = distances <= self._radius
        return query_idx[in_radius], stored_idx[in_radius], distances[in_radius]


class _Shingles:
    """The ordered, weighted shingles of a batch; text ``t`` spans ``bounds[t]:bounds[t + 1]``."""

    def __init__(self, texts: pa.Array, width: int):
        words = Words.folded(texts)
        first_words = words.followed_by(width - 1)
        byte_offsets = counts_to_offsets(words.ends - words.starts)
        self.hashes = words.run_hashes(width)[first_words]
        self.weights = byte_offsets[first_words + width] - byte_offsets[first_words]
        self.bounds = np.searchsorted(first_words, words.bounds)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each shingle range from per-bit prefix sums of signed weights."""
        simhashes = np.zeros(len(starts), np.uint64)
        for bit in range(_FINGERPRINT_BITS):
            prefix_sums = counts_to_offsets(
                np.where(self.hashes >> bit & 1, self.weights, -self.weights)
            )
            simhashes |= (prefix_sums[ends] > prefix_sums[starts]).astype(
                np.uint64
            ) << bit
        return simhashes


class _BenchmarkIndex:
    """A search index over one benchmark shard, with one Hamming index per item size."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self.ids = items["item_id"].combine_chunks()
        self._matching = config
        self._items = shingles = _Shingles(
            items["text"].combine_chunks(), config.shingle_words
        )
        sizes = np.diff(shingles.bounds)
        fingerprints = shingles.fingerprints(shingles.bounds[:-1], shingles.bounds[1:])
        self._by_size = {}
        for size in np.unique(sizes[sizes > 0]):
            members = np.flatnonzero(sizes == size)
            index = HammingIndex(fingerprints[members], config.radius, config.blocks)
            self._by_size[size] = members, index

        self._lightest = np.full(sizes.max(initial=0) + 1, np.inf)
        np.minimum.at(
            self._lightest,
            sizes,
            np.diff(counts_to_offsets(shingles.weights)[shingles.bounds]),
        )
        self._known, shingle_ids = np.unique(shingles.hashes, return_inverse=True)
        postings = np.unique(shingle_ids << 32 | np.repeat(sizes, sizes))
        self._sizes_using = postings & 0xFFFFFFFF
        self._use_bounds = counts_to_offsets(np.bincount(postings >> 32))

    def search(self, texts: pa.Array) -> list[np.ndarray] | None:
        """Find the best match for each text and item, or return None if no window is a candidate.

        The arrays hold the text index, item index, start, word count, distance and similarity.
        """
        words = Words.folded(texts)
        width = self._matching.shingle_words
        hits, _ = lookup_sorted_hashes(self._known, words.run_hashes(width))
        candidate_texts = np.unique(np.searchsorted(words.bounds, hits, "right") - 1)
        shingles = _Shingles(texts.take(candidate_texts), width)
        text_idx, starts, ends, sizes = self._possible_windows(shingles)
        if not len(text_idx):
            return None
        match_chunks = zip(*self._verified(shingles, starts, ends, sizes))
        windows, items, distances, similarities = map(np.concatenate, match_chunks)
        text_idx = text_idx[windows]
        starts = starts[windows]
        ends = ends[windows]
        order = np.lexsort((starts, -similarities))
        best = order[
            np.unique((text_idx * len(self.ids) + items)[order], return_index=True)[1]
        ]
        word_spans = starts - shingles.bounds[text_idx], ends - starts + width - 1
        columns = candidate_texts[text_idx], items, *word_spans, distances, similarities
        return [column[best] for column in columns]

    def _possible_windows(self, shingles: _Shingles) -> list[np.ndarray]:
        """Return the text index, start, end and item size of each candidate window.

        To match, the weight that a window shares with an item must be at least the similarity
        threshold times the weight of either. The shared weight is bounded above by the weight of
        the window's hits: the shingles that occur in any item of that size. Each window is
        enumerated from its first hit.
        """
        threshold = self._matching.similarity
        weights = shingles.weights
        n_shingles = len(shingles.weights)
        positions, shingle_ids = lookup_sorted_hashes(self._known, shingles.hashes)
        position_idx, posting_idx = expand_ranges(
            self._use_bounds[shingle_ids], self._use_bounds[shingle_ids + 1]
        )
        hits = np.sort(
            self._sizes_using[posting_idx] * n_shingles + positions[position_idx]
        )
        sizes, positions = np.divmod(hits, n_shingles)
        text_idx = np.searchsorted(shingles.bounds, positions, "right") - 1
        text_starts = shingles.bounds[text_idx]
        text_ends = shingles.bounds[text_idx + 1]
        cum_hit_weights = counts_to_offsets(weights[positions])
        cum_weights = counts_to_offsets(weights)

        def sum_hit_weights(hit_idx: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return (
                cum_hit_weights[
                    np.searchsorted(hits, sizes[hit_idx] * n_shingles + ends)
                ]
                - cum_hit_weights[hit_idx]
            )

        max_overlap = sum_hit_weights(
            np.arange(len(hits)), np.minimum(positions + sizes, text_ends)
        )
        hit_gaps = np.diff(hits, prepend=-1)
        min_starts = np.maximum(
            positions - np.minimum(hit_gaps, sizes) + 1, text_starts
        )
        max_starts = np.clip(text_ends - sizes, text_starts, positions)
        max_starts[max_overlap / self._lightest[sizes] < threshold] = -1
        first_hits, starts = expand_ranges(min_starts, max_starts + 1)
        ends = np.minimum(starts + sizes[first_hits], text_ends[first_hits])
        is_candidate = (
            sum_hit_weights(first_hits, ends)
            / (cum_weights[ends] - cum_weights[starts])
            >= threshold
        )
        return [
            column[is_candidate]
            for column in (text_idx[first_hits], starts, ends, sizes[first_hits])
        ]

    def _verified(
        self,
        shingles: _Shingles,
        starts: np.ndarray,
        ends: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[list[np.ndarray]]:
        """Verify windows in chunks, yielding each match's window, item, distance and similarity."""
        fingerprints = shingles.fingerprints(starts, ends)
        for size in np.unique(sizes):
            (members, index), windows_of_size = self._by_size[size], np.flatnonzero(
                sizes == size
            )
            for windows in np.array_split(
                windows_of_size, len(windows_of_size) // _WINDOWS_PER_CHUNK + 1
            ):
                query_idx, stored_idx, distances = index.within(fingerprints[windows])
                windows, items = windows[query_idx], members[stored_idx]
                similarities = self._similarities(
                    shingles, starts[windows], ends[windows], items
                )
                is_match = similarities >= self._matching.similarity
                yield [
                    column[is_match]
                    for column in (windows, items, distances, similarities)
                ]

    def _similarities(
        self,
        shingles: _Shingles,
        starts: np.ndarray,
        ends: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Compute each pair's weighted Jaccard similarity from its total and unmatched weight."""
        pair_ids, window_positions = expand_ranges(starts, ends)
        item_pair_ids, item_positions = expand_ranges(
            self._items.bounds[items], self._items.bounds[items + 1]
        )
        pair_ids = np.append(pair_ids, item_pair_ids)
        hashes = np.append(
            shingles.hashes[window_positions], self._items.hashes[item_positions]
        )
        keys = hashes + mix64(pair_ids.view(np.uint64))
        signed_weights = np.append(
            shingles.weights[window_positions], -self._items.weights[item_positions]
        )
        _, first_idx, key_ids = np.unique(keys, return_index=True, return_inverse=True)
        unmatched = np.bincount(
            pair_ids[first_idx], abs(np.bincount(key_ids, signed_weights)), len(items)
        )
        total = np.bincount(pair_ids, abs(signed_weights), len(items))
        return (total - unmatched) / (total + unmatched)


def _iter_benchmark_shards(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[pa.Table]:
    """Yield one or more shards of items, each exceeding the shard size by at most its last item."""
    items_df = benchmark.select(col("item_id").cast("bigint"), "text").filter(
        "text IS NOT NULL"
    )
    item_bytes = octet_length("text") + 16
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= config.shard_bytes:
        yield items_df.toArrow()
        return
    numbered_df = materialize(
        items_df.withColumn("number", monotonically_increasing_id())
    )
    items_df = with_exclusive_cumsum(numbered_df, ["number"], item_bytes, "before")
    for start in range(0, total_bytes, config.shard_bytes):
        in_shard = col("before").between(start, start + config.shard_bytes - 1)
        yield items_df.filter(in_shard).toArrow()


def _search_batches(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = [column.split()[0] for column in _MATCH_SCHEMA.split(",")]
    for batch in split_batches(batches):
        if matches := index.value.search(batch["text"]):
            rows, items, *match_cols = matches
            id_cols = (
                batch["doc_id"].take(rows),
                batch["hash"].take(rows),
                index.value.ids.take(items),
            )
            yield pa.record_batch([*id_cols, *match_cols], column_names)


def _block(fingerprints: np.ndarray, low: int, high: int) -> np.ndarray:
    return fingerprints >> low & (1 << high - low) - 1


@cache
def _bit_flip_masks(bits: int, most: int) -> np.ndarray:
    """Return all masks of width ``bits`` with up to ``most`` bits set."""
    single_bits = [1 << bit for bit in range(bits)]
    masks = (
        sum(subset)
        for count in range(most + 1)
        for subset in combinations(single_bits, count)
    )
    return np.fromiter(masks, np.uint64)
