"""Balanced, stable sharding with Maglev consistent hashing (Eisenbud et al. 2016)."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, pmod, posexplode, xxhash64

from doorstep.functions.columns import constant_array

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 1 << 21


def build_lookup_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Build the slot-to-shard table, assigning each shard its next preferred free slot round-robin.

    Slot counts differ by at most one between shards. A shard's preference list depends only on its
    ID, so adding or removing a shard reassigns very few of the other shards' slots, provided there
    are at least 100 slots per shard.
    """
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime of at most {MAX_SLOTS}.")
    if not 1 <= len(shards) <= slots:
        raise ValueError(
            "There must be at least one shard, and no more shards than slots."
        )
    table: list[int | None] = [None] * slots
    round_robin = cycle([(shard, _slot_permutation(shard, slots)) for shard in shards])
    for shard, preferred_slots in islice(round_robin, slots):
        table[next(slot for slot in preferred_slots if table[slot] is None)] = shard
    return table


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add the ``slot`` that each row's key hashes to, and the ``shard`` that owns the slot.

    The lookup table has at most ``MAX_SLOTS`` rows regardless of input size and is broadcast to
    avoid a shuffle. All rows are kept. Equal keys, including nulls, map to the same shard. Existing
    ``slot`` and ``shard`` columns are replaced, and other columns pass through. Empty input
    produces empty output.
    """
    shard_by_slot = constant_array(build_lookup_table(shards, slots), "int")
    lookup = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(shard_by_slot).alias("slot", "shard")
    )
    with_slot = df.withColumn("slot", pmod(xxhash64(key), slots).cast("int")).drop(
        "shard"
    )
    return with_slot.join(broadcast(lookup), "slot").select(
        with_slot["*"], lookup["shard"]
    )


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory partitioned by ``shard``, and read them back.

    A shard that is too large for one task is split across several.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Yield every slot once. Any stride gives a permutation because the table size is prime."""
    digest = sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1)
    return ((offset + i * (stride + 1)) % slots for i in range(slots))
