"""Join helpers that handle skewed keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from doorstep.functions.columns import sums
from doorstep.session import ship_package, stage, get_parallelism

MAX_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 96


@dataclass(frozen=True)
class BlockSize:
    """Approximate input size of one Python call: number of rows, and bytes of target data."""

    rows: int = 250_000
    bytes: int = 32 << 20


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a DataFrame that grows with the input is not broadcast.

    Spark estimates sizes from compressed files, so millions of rows can look like a few megabytes.
    """
    return df.hint("merge")


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure a DataFrame and hint a broadcast join if it fits, or a sort-merge join otherwise."""
    row_bytes = sum(map(_estimate_value_bytes, df.schema), lit(ROW_OVERHEAD_BYTES))
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if size <= max_bytes else prevent_broadcast(df)


def attach(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-group ``facts`` onto ``rows`` with a null-safe key comparison.

    AQE splits a skewed partition only if both join sides come directly from a shuffle, which is not
    the case for an aggregate joined on its own grouping columns. Joining on a struct of the keys
    forces that shuffle, and using their hash as the first join key keeps the sort cheap.
    """
    key, key_hash = struct(*keys), xxhash64(*keys)
    dtypes = dict(rows.dtypes)
    facts = facts.withColumns({name: col(name).cast(dtypes[name]) for name in keys})
    keyed = facts.select(
        key_hash.alias("_hash"), key.alias("_key"), *facts.drop(*keys).columns
    )
    join_condition = (key_hash == col("_hash")) & (key == col("_key"))
    return rows.join(keyed, join_condition, how).drop("_hash", "_key")


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like :func:`attach`, but broadcast ``summary`` if it is small to avoid shuffling ``rows``."""
    return attach(rows, broadcast_if_small(stage(summary)), keys, how)


def _estimate_value_bytes(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value = to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(8)
    return 8 + zeroifnull(octet_length(value))


class BlockJoin:
    """Cogroup rows and targets by join key into blocks of bounded size.

    Small keys share a block. A skewed key is salted into slices on either side, and the slices are
    replicated so that every slice of rows is paired with every slice of targets.
    """

    def __init__(
        self,
        rows: DataFrame,
        targets: DataFrame,
        key: str,
        target_bytes: Column,
        size: BlockSize,
    ):
        key_sizes = union_by_name(
            rows.select(key, lit(1).alias("rows")),
            targets.select(key, target_bytes.alias("bytes")),
        )
        key_sizes = stage(
            key_sizes.groupBy(key)
            .agg(*sums("rows", "bytes"))
            .withColumn("_slices", greatest(lit(1), F.ceil(col("rows") / size.rows)))
            .withColumn("_copies", greatest(lit(1), F.ceil(col("bytes") / size.bytes)))
        )
        row_blocks, target_blocks = key_sizes.agg(
            F.sum(col("rows") / size.rows * col("_copies")),
            F.sum(col("bytes") / size.bytes * col("_slices")),
        ).first()
        min_blocks = ceil(max(row_blocks or 0, target_blocks or 0))

        self._key = key
        self._count = max(min_blocks, 4 * get_parallelism(rows.sparkSession))
        self._large = broadcast_if_small(
            key_sizes.filter("_slices > 1 OR _copies > 1").select(
                key, "_slices", "_copies"
            )
        )
        self._rows = self._deal(rows, cut_by="_slices", repeat_by="_copies")
        self._targets = self._deal(targets, cut_by="_copies", repeat_by="_slices")

    def apply(
        self, func: Callable[..., pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Call ``func(rows, targets)`` once per block, passing both sides as Arrow tables."""
        ship_package(self._rows.sparkSession)
        cogrouped = self._rows.groupBy("_block").cogroup(
            self._targets.groupBy("_block")
        )
        return cogrouped.applyInArrow(func, schema)

    def _deal(self, df: DataFrame, cut_by: str, repeat_by: str) -> DataFrame:
        salts = {
            cut_by: pmod(xxhash64(*df.columns), cut_by) + 1,
            repeat_by: col("_turn"),
        }
        block_id = pmod(
            xxhash64(self._key, salts["_slices"], salts["_copies"]), self._count
        )
        # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
        columns = (col(name).alias(name) for name in df.columns)
        return (
            attach(df, self._large, [self._key])
            .fillna(1, ["_slices", "_copies"])
            .withColumn("_turn", explode(sequence(lit(1), repeat_by)))
            .select(*columns, block_id.alias("_block"))
        )
