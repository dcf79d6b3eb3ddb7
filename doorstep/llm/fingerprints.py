"""SimHash fingerprints (Charikar 2002) and near-duplicate search (Manku et al. 2007).

Only built-in Spark expressions are used.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    lower,
    lpad,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from doorstep.functions.columns import constant_array
from doorstep.llm.tables import materialize
from doorstep.llm.words import SPACE_PATTERN
from doorstep.operators.joins import attach, prevent_broadcast

FINGERPRINT_BITS = 64
_HALF_BITS = FINGERPRINT_BITS // 2
_MAX_WORD_WEIGHT = 16


def simhash(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keys`` and a 64-bit SimHash ``fingerprint`` of each full ``text``.

    Each distinct lowercased word is hashed, and each fingerprint bit is the weighted majority of
    that bit across the hashes. A word's weight is its length in bytes, capped at 16, because short
    words are common and carry little information. A fingerprint therefore depends only on its own
    text and can be compared across corpora.

    A null or blank text has fingerprint 0, and a tie gives a 0 bit. Rows with equal keys, including
    null keys, are aggregated together, so exact duplicates give the same result as a single row.
    Other columns are ignored, and empty input gives empty output.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    words = array_distinct(split(lower("text"), SPACE_PATTERN))
    terms_df = docs.select(*keys, explode_outer(words)).toDF(*key_aliases, "term")
    weight = least(coalesce(octet_length("term"), lit(0)), lit(_MAX_WORD_WEIGHT))
    hashed_df = terms_df.select(
        *key_aliases, xxhash64("term").alias("hash"), weight.alias("weight")
    )

    # Each sum packs the counters for two bits, 32 positions apart. Neither half can overflow
    # because the weights add up to at most the size of the text.
    packed_sums = (
        expr(
            f"sum((shiftright(hash, {bit}) & {1 << _HALF_BITS | 1}) * weight) AS ayes_{bit}"
        )
        for bit in range(_HALF_BITS)
    )
    bit_weights = [
        f"(ayes_{bit} & {(1 << _HALF_BITS) - 1})" for bit in range(_HALF_BITS)
    ]
    bit_weights += [
        f"shiftright(ayes_{bit}, {_HALF_BITS})" for bit in range(_HALF_BITS)
    ]
    majority_bits = (
        f"if(2 * {bit_weight} > total, shiftleft(1L, {bit}), 0L)"
        for bit, bit_weight in enumerate(bit_weights)
    )
    sums_df = hashed_df.groupBy(*key_aliases).agg(
        F.sum("weight").alias("total"), *packed_sums
    )
    return sums_df.select(*key_aliases, expr(" | ".join(majority_bits))).toDF(
        *keys, "fingerprint"
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of bits on which two fingerprints agree (about 0.5 if unrelated)."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def to_hex(fingerprint: Column) -> Column:
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def find_neighbours(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6, slice_size: int = 1_024
) -> DataFrame:
    """Find each ``fingerprint``'s ``neighbours``: other fingerprints within ``radius`` bits.

    A distinct fingerprint may span several output rows, which together list each neighbour exactly
    once. Neighbours differ in at most ``radius`` of the ``blocks``, so with one hash table per
    combination of ``blocks - radius`` blocks, they collide in at least one table. To handle skew,
    large buckets are salted into slices of about ``slice_size`` that are searched in parallel.
    Null fingerprints are dropped.
    """
    masks = constant_array(_table_masks(radius, blocks))
    fingerprint = col("fingerprint")
    entries_df = (
        fingerprints.select(fingerprint)
        .dropna()
        .distinct()
        .select(fingerprint, posexplode(masks).alias("table", "mask"))
        .select(
            fingerprint,
            "table",
            xxhash64("table", fingerprint.bitwiseAND(col("mask"))).alias("bucket"),
        )
    )
    collisions_df = entries_df.groupBy("bucket").count().filter("count > 1")
    collisions_df = collisions_df.select(
        "bucket", ceil(col("count") / slice_size).alias("slices")
    )
    entries_df = materialize(
        attach(entries_df, prevent_broadcast(collisions_df), ["bucket"], "inner")
    )

    join_keys = ["bucket", "table", "slice"]
    members_df = entries_df.withColumn("slice", pmod(xxhash64(fingerprint), "slices"))
    members_df = members_df.groupBy(*join_keys).agg(
        collect_list(fingerprint).alias("members")
    )
    probes_df = entries_df.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )

    def is_first_match(candidate: Column) -> Column:
        differing_bits = fingerprint.bitwiseXOR(candidate)
        table_matches = transform(
            masks, lambda mask: differing_bits.bitwiseAND(mask) == 0
        )
        in_radius = bit_count(differing_bits).between(1, radius)
        return in_radius & (array_position(table_matches, True) == col("table") + 1)

    candidates_df = probes_df.join(prevent_broadcast(members_df), join_keys)
    return candidates_df.select(
        fingerprint, F.filter("members", is_first_match).alias("neighbours")
    )


def with_neighbour_counts(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add counts of exact and near-duplicate fingerprints.

    ``n_equal`` counts the other rows with the same ``fingerprint``, and ``n_near`` counts the other
    distinct fingerprints within ``radius`` bits. Existing columns with those names are replaced.
    ``fingerprints`` is scanned several times, so it should be materialized.
    """
    near_counts_df = find_neighbours(fingerprints, radius, blocks).select(
        "fingerprint", lit(0).alias("equal"), size("neighbours").alias("near")
    )
    counts_df = (
        near_counts_df.union(fingerprints.select("fingerprint", lit(1), lit(0)))
        .groupBy("fingerprint")
        .agg((F.sum("equal") - 1).alias("n_equal"), F.sum("near").alias("n_near"))
    )
    keyed_df = fingerprints.drop("n_equal", "n_near").select(
        "fingerprint", struct("*").alias("row")
    )
    return attach(keyed_df, prevent_broadcast(counts_df), ["fingerprint"]).select(
        "row.*", "n_equal", "n_near"
    )


def _table_masks(radius: int, blocks: int) -> list[int]:
    """Return the bitmask that selects each hash table's key, as a signed 64-bit integer."""
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"There must be more blocks than the radius, and at most {FINGERPRINT_BITS}."
        )
    boundaries = [
        1 << FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)
    ]
    block_masks = [high - low for low, high in pairwise(boundaries)]
    masks = map(sum, combinations(block_masks, blocks - radius))
    return [mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS) for mask in masks]
