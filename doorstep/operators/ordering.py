"""Row indexes, nearest non-nulls, top-N and medians without sorting a large group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    get,
    last,
    lit,
    max_by,
    median,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    split_part,
    when,
    xxhash64,
)

from doorstep.functions.columns import constant_array
from doorstep.operators.joins import attach, join_summary, broadcast_if_small
from doorstep.session import stage

_POSITION_BITS = 33
_BLOCK_BITS = 15


def sort_globally(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort within and across partitions. Unlike ``orderBy``, this is never optimised away."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive 0-based index. The result is staged and partitioned by ``order_by``."""
    # The ID holds the partition ID in its upper bits and the row position in its lower bits.
    sorted_df = stage(
        sort_globally(df, *order_by).withColumn(
            output_col, monotonically_increasing_id()
        )
    )
    position = col(output_col).bitwiseAND(2**_POSITION_BITS - 1)
    return _with_global_index(
        sorted_df, output_col, shiftright(output_col, _POSITION_BITS), position
    )


def with_stored_row_index(parquet_df: DataFrame, output_col: str) -> DataFrame:
    """Index the rows of a Parquet table in stored order. Assumes each task wrote one file."""
    partition_id = split_part("_metadata.file_name", lit("-"), lit(2))
    return _with_global_index(
        parquet_df, output_col, partition_id, col("_metadata.row_index")
    )


def with_exclusive_cumsum(
    df: DataFrame, order_by: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``amount`` over preceding rows. ``order_by`` must have no ties."""
    sorted_df = stage(
        sort_globally(df, *order_by).withColumn(output_col, spark_partition_id())
    )
    running_total = F.sum(amount).over(
        Window.partitionBy(output_col).orderBy(*order_by)
    )
    return _with_global_index(
        sorted_df, output_col, col(output_col), running_total - amount, amount
    )


def _with_global_index(
    df: DataFrame,
    output_col: str,
    partition_id: Column,
    position: Column,
    row_size: Column | int = 1,
) -> DataFrame:
    """Offset each position by the total size of all preceding partitions (one per task)."""
    partition_id = partition_id.cast("int")
    row_sizes = df.select(partition_id.alias("part"), lit(row_size).alias("size"))
    sizes = dict(row_sizes.groupBy("part").sum("size").collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return df.withColumn(
        output_col, get(constant_array(offsets), partition_id) + position
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies limits of up to 1,000 before the shuffle, so a large group shuffles few rows
    per task. For a larger ``n``, raise ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def with_nearest_non_null(
    df: DataFrame, keys: Sequence[str], position_col: str, value_col: str
) -> DataFrame:
    """Add the previous (``below``) and next (``above``) non-null value within each group.

    ``position_col`` must be an integer that is unique in its group. Each window covers one block
    of positions or one row per block, so with nine-digit positions none exceeds 32,768 rows.
    """
    rows = stage(df.withColumn("_block", shiftright(position_col, _BLOCK_BITS)))
    block_keys = [*keys, "_block"]

    def previous_non_null(
        column: Column | str, partition_by: Sequence[str], order_by: Column
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    non_null_position = when(col(value_col).isNotNull(), col(position_col))
    block_fallbacks = (
        rows.groupBy(*block_keys)
        .agg(
            min_by(value_col, non_null_position).alias("_first"),
            max_by(value_col, non_null_position).alias("_last"),
        )
        .select(
            *block_keys,
            previous_non_null("_last", keys, asc("_block")).alias("below"),
            previous_non_null("_first", keys, desc("_block")).alias("above"),
        )
        .filter("below IS NOT NULL OR above IS NOT NULL")
    )
    return join_summary(rows, block_fallbacks, block_keys).select(
        *df.columns,
        coalesce(
            previous_non_null(value_col, block_keys, asc(position_col)), "below"
        ).alias("below"),
        coalesce(
            previous_non_null(value_col, block_keys, desc(position_col)), "above"
        ).alias("above"),
    )


class GroupMedians:
    """Compute exact per-group medians of a DataFrame. Reusable after columns are added to it.

    Groups of up to ``task_rows`` rows use a window function. Larger groups are range-partitioned
    and sorted across the cluster, and their middle rows are selected by index.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], task_rows: int = 200_000):
        self._keys = list(keys)
        group_sizes = df.groupBy(*keys).agg(count("*").alias("group_size"))
        large_groups = stage(group_sizes.filter(col("group_size") > task_rows))
        self._large = (
            None if large_groups.isEmpty() else broadcast_if_small(large_groups)
        )

    def add(self, df: DataFrame, **medians: str) -> DataFrame:
        """Add ``group_size`` and, for each ``name=column``, the median of that non-null column."""
        df = df.drop("group_size")
        if self._large is None:
            return self._by_window(df, medians)
        large_df = large_rows = attach(df, self._large, self._keys, "inner")
        for output_col, input_col in medians.items():
            large_df = join_summary(
                large_df, self._by_index(large_rows, input_col, output_col), self._keys
            )
        small_df = attach(df, self._large, self._keys, "left_anti")
        return stage(self._by_window(small_df, medians).unionByName(large_df))

    def _by_window(self, df: DataFrame, medians: dict[str, str]) -> DataFrame:
        window = Window.partitionBy(*self._keys)
        median_cols = {
            name: median(column).over(window) for name, column in medians.items()
        }
        return df.withColumns({"group_size": count("*").over(window), **median_cols})

    def _by_index(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        values = df.select(*self._keys, input_col, xxhash64(*df.columns).alias("_tie"))
        ranked = with_row_index(values, values.columns, "_index")
        midpoints = ranked.groupBy(*self._keys).agg(
            (F.min("_index") + F.max("_index")).alias("_twice_middle")
        )
        return (
            join_summary(ranked, midpoints, self._keys, "inner")
            .filter(F.abs(2 * col("_index") - col("_twice_middle")) <= 1)
            .groupBy(*self._keys)
            .agg(avg(input_col).alias(output_col))
        )
