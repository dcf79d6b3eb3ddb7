"""Bin-pack document chunks into as few training sequences as possible, without further splitting.

Chunks are packed in bounded-size groups using best-fit decreasing. Nearly full sequences are final.
The rest become the items of the next level, where each group mixes items from many earlier groups.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from doorstep.llm.tables import Stage, materialize, workspace
from doorstep.operators.joins import prevent_broadcast
from doorstep.session import ship_package

_PLACEMENT_SCHEMA = "item bigint, sequence_id bigint, offset bigint, fill bigint"


def pack_pieces(
    chunks: DataFrame,
    capacity: int = 2_048,
    min_fill_ratio: float = 0.99,
    group_size: int = 100_000,
) -> DataFrame:
    """Pack rows by ``length``, adding each row's ``sequence_id`` and ``offset`` in that sequence.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Each task packs about
    ``group_size`` items, and sequences filled to ``min_fill_ratio`` are not repacked. Packing uses
    only row IDs and lengths; the other columns are materialized and never pass through Python.

    Duplicate rows are packed separately, ties in length are broken by input order, and a null
    length counts as 0. A negative length or one above the capacity raises an error. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Empty input produces empty output.
    """
    length = coalesce(col("length").cast("bigint"), lit(0)).alias("length")
    indexed = chunks.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("item"), length, struct("*").alias("row")
    )
    rows = materialize(indexed)
    with workspace(chunks.sparkSession) as stage:
        items = rows.select("item", "length")
        placements = materialize(
            _pack_levels(items, stage, capacity, capacity * min_fill_ratio, group_size)
        )
    return rows.join(prevent_broadcast(placements), "item").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that has room for it.

    Returns each item's bin ID (the index of the bin's first item) and its offset in that bin.
    """
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r tokens of free space.
    )
    bins, offsets = [], []
    for item, length in enumerate(lengths):
        if not 0 <= length <= capacity:
            raise ValueError(
                f"A piece of length {length} does not fit {capacity} tokens."
            )
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << free_space - length
        bins.append(bin_id)
        offsets.append(capacity - free_space)
    return bins, offsets


def _pack_levels(
    items: DataFrame, stage: Stage, capacity: int, min_fill: float, group_size: int
) -> DataFrame:
    """Repack until there is no further gain, and return ``item``, ``sequence_id`` and ``offset``."""
    n_groups = ceil(items.count() / group_size)
    level = 0
    placements = packed = stage(_pack_groups(items, n_groups, level, capacity))
    while n_groups > 1:
        underfull = packed.filter(
            (col("item") == col("sequence_id")) & (col("fill") < min_fill)
        )
        # A sequence that cannot fit even the shortest underfull sequence is also final.
        shortest = underfull.agg(F.min("fill")).first()[0] or 0
        items = underfull.filter(col("fill") + shortest <= capacity)
        if (count := items.count()) < 2:
            break
        n_groups = ceil(count / group_size)
        level = level + 1
        packed = stage(
            _pack_groups(items.select("item", "fill"), n_groups, level, capacity)
        )
        merges = packed.filter("item != sequence_id").drop("fill")
        if merges.isEmpty():
            break
        merges = prevent_broadcast(merges.toDF("sequence_id", "merged", "shift"))
        placements = placements.join(merges, "sequence_id", "left").select(
            "item",
            coalesce("merged", "sequence_id").alias("sequence_id"),
            (col("offset") + zeroifnull("shift")).alias("offset"),
        )
    return placements.select("item", "sequence_id", "offset")


def _pack_groups(
    items: DataFrame, n_groups: int, level: int, capacity: int
) -> DataFrame:
    """Hash-partition items into groups with similar length distributions, and pack each group."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bins, offsets = pack_best_fit(lengths.tolist(), capacity)
        fills = np.bincount(bins, lengths).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "sequence_id": item_ids[bins],
                "offset": offsets,
                "fill": fills[bins],
            }
        )

    ship_package(items.sparkSession)
    group_id = pmod(xxhash64("item", lit(level)), max(n_groups, 1))
    bucketed = items.toDF("item", "length").withColumn("group", group_id)
    return bucketed.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
