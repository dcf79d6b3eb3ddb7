"""Shingle sets and their token-combination prefixes (Wang et al. 2016).

Shingles are globally ordered by frequency class, rarest first. A set's prefix is long enough that
any similar set shares one of its *signatures*. A rare shingle is a signature by itself. Frequent
shingles would generate too many candidates, so they are hash-partitioned, and a signature is a
combination of several shingles from one partition. The prefix is extended to compensate for the
shingles in each partition that two sets can share without sharing a combination.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from doorstep.arrays import (
    to_binary_array,
    counts_to_offsets,
    expand_counts,
    flatten_bytes,
    mix64,
)
from doorstep.batches import to_list_array, batch_udf, map_batches
from doorstep.llm.words import Words, split_batches

_SLICE_BITS = 14
_SKETCH_SLICE_SCHEMA = "slice int, counts binary"
_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, size int, digest_a bigint, digest_b bigint, rarity int, parities binary,"
    " prefix array<struct<signature: bigint, reach: int>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Shingles are ``shingle_words`` words long, and two sets match if their Jaccard similarity is at
    least ``percent`` percent.

    The other fields affect only performance. ``frequent_from`` gives the minimum document frequency
    of each class of frequent shingles, which are indexed in combinations of ``combination``
    shingles. Frequencies are estimated with a sketch of ``2 ** sketch_bits`` counters, whose noise
    grows with the square root of the corpus size; a larger sketch misclassifies fewer frequent
    shingles as rare.
    """

    shingle_words: int = 5
    percent: int = 75
    combination: int = 2
    frequent_from: tuple[int, ...] = (32, 1_024)
    sketch_bits: int = 22

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and self.combination > 1 and self.frequent_from
        ):
            raise ValueError(
                "Give 1 to 100 percent, combinations of two or more, and a class."
            )
        if not _SLICE_BITS <= self.sketch_bits <= 28:
            raise ValueError(f"The sketch has {_SLICE_BITS} to 28 bits.")

    def least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum number of shingles a set of this size shares with any similar set."""
        return -(-size * self.percent // 100)


class ShingleSets:
    """Sorted shingle hashes for a batch of texts; text ``t`` spans ``bounds[t]:bounds[t + 1]``.

    ASCII letters are lowercased. A text shorter than ``width`` words yields a single shingle of all
    its words.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words.verbatim(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - width + 1, np.sign(words.counts))
        set_indices, positions = expand_counts(counts)
        hashes = words.run_hashes(width)[words.bounds[set_indices] + positions]
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        is_distinct = (positions == 0) | (hashes != np.roll(hashes, 1))
        self.hashes = hashes[is_distinct]
        self.owners = set_indices[is_distinct]
        self.bounds = np.searchsorted(self.owners, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.bounds)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum unsigned values per set, wrapping to a signed 64-bit integer."""
        cumulative_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        return np.diff(cumulative_sums[self.bounds]).view(np.int64)

    def parities(self) -> pa.Array:
        """Build a parity bitmap for each set, in which each shingle toggles one bit.

        The number of bits is a power of two close to the set size.
        """
        lengths = 1 << np.frexp(self.sizes // 8)[1].astype(np.int64)
        offsets = counts_to_offsets(lengths)
        byte_indices = (self.hashes >> 3).view(np.int64)
        bitmaps = np.zeros(offsets[-1], np.uint8)
        bit_masks = (1 << (self.hashes & 7)).astype(np.uint8)
        np.bitwise_xor.at(
            bitmaps,
            offsets[self.owners] + (byte_indices & lengths[self.owners] - 1),
            bit_masks,
        )
        return to_binary_array(bitmaps, offsets)


@batch_udf("bigint")
def least_difference(one: pa.Array, other: pa.Array) -> pa.Array:
    """Return a lower bound on the size of two sets' symmetric difference.

    The bound is the Hamming distance between their parity bitmaps, after XOR-folding the longer
    bitmap to the length of the shorter (Sandes et al. 2020).
    """
    sides = flatten_bytes(one), flatten_bytes(other)
    lengths = np.minimum(*(np.diff(offsets) for _, offsets in sides))
    folded_offsets = counts_to_offsets(lengths)
    folded = np.zeros(folded_offsets[-1], np.uint8)
    for bitmaps, offsets in sides:
        pair_indices, positions = expand_counts(np.diff(offsets))
        np.bitwise_xor.at(
            folded,
            folded_offsets[pair_indices] + positions % lengths[pair_indices],
            bitmaps,
        )
    return pa.array(
        np.diff(counts_to_offsets(np.bitwise_count(folded))[folded_offsets])
    )


def summarize_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Summarize the shingle set of each ``doc_id`` and ``text`` for the similarity join.

    The summary has the set's ``size``, a 128-bit digest, its ``rarity`` (the percentage of rare
    shingles), its ``parities`` bitmap and its ``prefix``. Each prefix signature has a ``reach``: an
    upper bound on the overlap with any set for which this is the first common signature.
    """
    broadcast_classes = texts.sparkSession.sparkContext.broadcast(
        _compute_frequency_classes(texts, similarity)
    )

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = ShingleSets(batch["text"], similarity.shingle_words)
            freq_classes = broadcast_classes.value[
                _sketch_cell_indices(sets, similarity)
            ]
            n_rare = np.bincount(sets.owners[freq_classes == 0], minlength=len(batch))
            set_indices, signatures, overlap_bounds = compute_signatures(
                sets, freq_classes, similarity
            )
            fields = signatures.view(np.int64), overlap_bounds.astype(np.int32)
            prefixes = pa.StructArray.from_arrays(fields, ["signature", "reach"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sets.sizes.astype(np.int32),
                    "digest_a": sets.sums(sets.hashes),
                    "digest_b": sets.sums(mix64(sets.hashes)),
                    "rarity": (100 * n_rare // np.maximum(sets.sizes, 1)).astype(
                        np.int32
                    ),
                    "parities": sets.parities(),
                    "prefix": to_list_array(
                        np.bincount(set_indices, minlength=len(batch)), prefixes
                    ),
                }
            )

    return map_batches(texts, summarize_batches, _SHINGLE_SET_SCHEMA)


def compute_signatures(
    sets: ShingleSets, freq_classes: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash and overlap bound (``reach``) of every signature, sorted by set.

    ``freq_classes`` holds the frequency class of each shingle.
    """
    min_overlap = similarity.least_overlap(sets.sizes)
    rare_indices = np.flatnonzero(freq_classes == 0)
    n_rare = np.bincount(sets.owners[rare_indices], minlength=len(min_overlap))
    n_frequent = sets.sizes - n_rare
    set_indices, positions = expand_counts(
        np.minimum(n_rare, sets.sizes - min_overlap + 1)
    )
    rare_signatures = sets.hashes[
        rare_indices[counts_to_offsets(n_rare)[set_indices] + positions]
    ]
    results = [(set_indices, rare_signatures, sets.sizes[set_indices] - positions)]

    # Both sets must use the same partition count, so it derives from the smaller set's size rounded
    # down to a power of two. Each set emits signatures for every scale that a match could require.
    frequent_indices = np.flatnonzero(
        (freq_classes > 0) & (n_frequent >= min_overlap)[sets.owners]
    )
    for exponent in range(int(sets.sizes.max(initial=0)).bit_length()):
        uses_scale = (1 << exponent <= sets.sizes) & (min_overlap < 2 << exponent)
        if len(selected := frequent_indices[uses_scale[sets.owners[frequent_indices]]]):
            shingles = (
                sets.owners[selected],
                freq_classes[selected],
                sets.hashes[selected],
            )
            results.append(
                _extend_prefixes(
                    *shingles, n_frequent, min_overlap, 1 << exponent, similarity
                )
            )
    set_indices, signatures, overlap_bounds = map(np.concatenate, zip(*results))
    order = np.argsort(set_indices, kind="stable")
    return set_indices[order], signatures[order], overlap_bounds[order]


def _extend_prefixes(
    set_indices: np.ndarray,
    freq_classes: np.ndarray,
    hashes: np.ndarray,
    n_frequent: np.ndarray,
    min_overlap: np.ndarray,
    scale: int,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend prefixes with frequent shingles, for overlap bounds ``n_frequent`` down to ``min_overlap``."""
    # By the pigeonhole principle, similar sets must share a full combination in some partition.
    n_extra = similarity.combination - 1
    n_partitions = (similarity.least_overlap(scale) - 1) // n_extra
    if not n_partitions:
        n_extra, n_partitions = 0, 1
    partition_ids = set_indices * n_partitions + (hashes % n_partitions).view(np.int64)
    order = np.lexsort((freq_classes, partition_ids))
    set_indices = set_indices[order]
    freq_classes = freq_classes[order]
    hashes = hashes[order]
    _, positions = expand_counts(np.unique(partition_ids, return_counts=True)[1])

    # A shingle lowers the bound only if it completes a combination with earlier ones in its partition.
    end_indices = np.flatnonzero(positions >= n_extra)
    end_indices = end_indices[
        np.lexsort((freq_classes[end_indices], set_indices[end_indices]))
    ]
    overlap_bounds = (
        n_frequent[set_indices[end_indices]]
        - expand_counts(np.bincount(set_indices[end_indices]))[1]
    )
    in_prefix = overlap_bounds >= min_overlap[set_indices[end_indices]]
    shingle_indices = end_indices[in_prefix]
    overlap_bounds = overlap_bounds[in_prefix]
    signatures = mix64(hashes[shingle_indices] + np.uint64(scale))
    for _ in range(n_extra):
        parent_indices, lookback = expand_counts(positions[shingle_indices])
        shingle_indices = shingle_indices[parent_indices] - 1 - lookback
        overlap_bounds = overlap_bounds[parent_indices]
        signatures = mix64(signatures[parent_indices] + hashes[shingle_indices])
    return set_indices[shingle_indices], signatures, overlap_bounds


def _sketch_cell_indices(sets: ShingleSets, similarity: SimilarityConfig) -> np.ndarray:
    return (sets.hashes >> 64 - similarity.sketch_bits).view(np.int64)


def _compute_frequency_classes(
    texts: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Build a sketch of shingle counts over all documents and return each cell's frequency class.

    Each task builds a local sketch, and the sketches are summed slice by slice across the cluster.
    """
    slices = map_batches(
        texts.select("text"), partial(_count_shingles, similarity), _SKETCH_SLICE_SCHEMA
    )
    totals = map_batches(
        slices.repartition("slice"), _merge_sketch_slices, _SKETCH_SLICE_SCHEMA
    )
    counts = np.zeros(
        (1 << similarity.sketch_bits - _SLICE_BITS, 1 << _SLICE_BITS), np.float32
    )
    for slice_id, compressed in totals.collect():
        counts[slice_id] = _decompress_slice(compressed)
    noise_floor = np.quantile(counts, 0.9)
    return sum(
        (counts.ravel() >= noise_floor + n).view(np.uint8)
        for n in similarity.frequent_from
    )


def _count_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sketch = np.zeros(1 << similarity.sketch_bits, np.uint32)
    for batch in split_batches(batches):
        sets = ShingleSets(batch["text"], similarity.shingle_words)
        np.add.at(sketch, _sketch_cell_indices(sets, similarity), np.uint32(1))
    yield _compress_slices(dict(enumerate(sketch.reshape(-1, 1 << _SLICE_BITS))))


def _merge_sketch_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for slice_id, compressed in zip(*batch.to_pydict().values()):
            totals[slice_id] = totals.get(slice_id, 0) + _decompress_slice(
                compressed
            ).astype(np.int64)
    yield _compress_slices(
        {slice_id: counts.clip(max=2**32 - 1) for slice_id, counts in totals.items()}
    )


def _compress_slices(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = [
        pa.compress(counts.astype(np.uint32), "zstd", True)
        for counts in slices.values()
    ]
    columns = [pa.array(slices, pa.int32()), pa.array(compressed, pa.binary())]
    return pa.record_batch(columns, ["slice", "counts"])


def _decompress_slice(compressed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, 4 << _SLICE_BITS, "zstd"), np.uint32)
