"""Sort and partition points along a Hilbert curve so that nearby points are stored together."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    percentile_approx,
    pmod,
    shiftleft,
    when,
    xxhash64,
)

from doorstep.functions.columns import constant_array
from doorstep.functions.hilbert import hilbert_key
from doorstep.operators.ordering import sort_globally, with_row_index
from doorstep.session import stage, get_parallelism

# Files only shrink towards the lower bound when needed to keep all cores busy.
_ROWS_PER_FILE_RANGE = (5_000, 4_000_000)
_SAMPLES_PER_FILE = 400
_SORTED_LOCALLY = 200_000
_TIEBREAK_BITS = 20


def sort_by_hilbert_index(
    points: DataFrame, tiebreakers: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Sort points by Hilbert index. ``tiebreakers`` lets a dense cell span multiple partitions."""
    keyed = points.withColumn("_hilbert_key", hilbert_key())
    return sort_globally(keyed, *within, "_hilbert_key", *tiebreakers).drop(
        "_hilbert_key"
    )


def partition_by_hilbert_index(
    addresses: DataFrame,
    source: DataFrame,
    row_count: int,
    tiebreakers: Sequence[str] = ("row_id",),
    within: Sequence[str] = (),
) -> DataFrame:
    """Range-partition and sort all addresses by Hilbert index to produce evenly sized files.

    A range shuffle would run the name lookup and validation twice, once just to sample partition
    boundaries. Instead, the boundaries are sampled from a few columns of ``source``, the rows with
    coordinates that the addresses were derived from. ``row_count`` is an upper bound on the number
    of those rows. The ``within`` columns must be integers.
    """
    max_files, min_files = (
        ceil(row_count / rows_per_file) for rows_per_file in _ROWS_PER_FILE_RANGE
    )
    num_files = max(1, min_files, min(max_files, get_parallelism(source.sparkSession)))
    tiebreak_hash = pmod(xxhash64(*tiebreakers), 2**_TIEBREAK_BITS)
    sort_key = (shiftleft(hilbert_key(), _TIEBREAK_BITS) + tiebreak_hash).alias(
        "_place"
    )
    sort_columns = [*within, "_place"]
    # Unlike sample(), this filter can be pushed down below the coordinate parsing.
    is_sampled = (
        pmod(xxhash64(lit(1), *tiebreakers), max(row_count, 1))
        < _SAMPLES_PER_FILE * num_files
    )
    boundaries = _boundaries_from_sample(
        source.filter(is_sampled).select(*within, sort_key), num_files
    )
    return (
        with_range_no(addresses.select("*", sort_key), sort_columns, boundaries)
        .repartitionById(num_files, "range_no")
        .sortWithinPartitions(*sort_columns, *tiebreakers)
        .drop("_place", "range_no")
    )


def compute_range_boundaries(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return boundaries that split an integer column into ranges of roughly equal row count."""
    fractions = constant_array((i / num_ranges for i in range(num_ranges)), "double")
    quantiles = df.agg(percentile_approx(column, fractions, 100 * num_ranges)).first()[
        0
    ]
    return (quantiles or [0] * num_ranges)[1:]


def with_range_no(
    df: DataFrame, columns: Sequence[str], boundaries: Sequence[tuple]
) -> DataFrame:
    """Add ``range_no``, the number of boundaries at or below the row's integer ``columns``.

    Uses binary search, so ``boundaries`` must be in ascending order.
    """
    boundary_arrays = [constant_array(values) for values in zip(*boundaries)]
    range_no = col("range_no")
    df = df.withColumn("range_no", lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate = range_no + 2**bit
        is_at_or_above = lit(True)
        for boundary_array, column in zip(
            reversed(boundary_arrays), map(col, reversed(columns))
        ):
            boundary = get(boundary_array, candidate - 1)
            is_at_or_above = (boundary < column) | (
                (boundary == column) & is_at_or_above
            )
        df = df.withColumn(
            "range_no", when(is_at_or_above, candidate).otherwise(range_no)
        )
    return df


def _boundaries_from_sample(sample: DataFrame, num_ranges: int) -> list[tuple]:
    """Return evenly spaced rows of the sorted sample, using a distributed sort if it is large."""
    if num_ranges == 1:
        return []
    if num_ranges * _SAMPLES_PER_FILE <= _SORTED_LOCALLY:
        rows = sorted(sample.collect())
        return [
            row
            for i, row in enumerate(rows)
            if i and i * num_ranges % len(rows) < num_ranges
        ]
    ranked = with_row_index(stage(sample), sample.columns, "_at")
    row_index = col("_at")
    boundaries = ranked.filter(
        (row_index > 0) & (row_index * num_ranges % max(ranked.count(), 1) < num_ranges)
    )
    return sorted(boundaries.drop("_at").collect())
