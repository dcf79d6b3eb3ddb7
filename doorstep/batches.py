"""Helpers for passing data from the JVM to Python workers, always as Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import wraps
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from doorstep.session import changed_settings, ship_package, stage

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_LIMIT = "8m"
_MAX_BATCH_BYTES = 8 << 20
_MAX_BATCH_ROWS = 1_000

# Decoding shapes or encoding tiles allocates intermediate arrays of 10x the input size or more.
_SLICE_BYTES = 1 << 20


def batch_udf(return_type: str) -> Callable:
    """Wrap a function of Arrow arrays as an Arrow UDF that runs on size-limited slices."""

    def decorator(func: Callable[..., pa.Array]) -> Callable[..., Column]:
        @wraps(func)
        def apply_sliced(*arrays: pa.Array) -> pa.Array:
            return apply_in_slices(func, *arrays)

        @wraps(func)
        def wrapper(*columns: Column | str) -> Column:
            spark = SparkSession.active()
            ship_package(spark)
            limit_arrow_batch_size(spark)
            return arrow_udf(apply_sliced, return_type)(*columns)

        return wrapper

    return decorator


def apply_in_slices(func: Callable[..., pa.Array], *arrays: pa.Array) -> pa.Array:
    """Apply a row-wise function to slices of at most 1 MB; a larger row gets its own slice."""

    def split_and_apply(slices: Sequence[pa.Array]) -> Iterator[pa.Array]:
        midpoint = len(slices[0]) // 2
        if midpoint and sum(array.nbytes for array in slices) > _SLICE_BYTES:
            yield from split_and_apply([array[:midpoint] for array in slices])
            yield from split_and_apply([array[midpoint:] for array in slices])
        else:
            yield func(*slices)

    return pa.concat_arrays(list(split_and_apply(arrays)))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 8 MB, unless a limit is already configured.

    With Spark's default, each task would hold several copies of a 64 MB batch in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _DEFAULT_BATCH_LIMIT)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches to 1 MB, unless a custom limit is set.

    Shapes pass through several Python workers per task, each holding multiple copies of a batch.
    """
    limit_arrow_batch_size(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY) != _DEFAULT_BATCH_LIMIT:
        return nullcontext()
    return changed_settings(spark, {_BATCH_BYTES_CONFIG_KEY: _SLICE_BYTES})


def stage_shapes(df: DataFrame) -> DataFrame:
    """Stage a DataFrame derived from shapes, with :func:`use_small_batches` in effect."""
    with use_small_batches(df.sparkSession):
        return stage(df)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Call ``mapInArrow`` after shipping this package to executors and limiting the batch size."""
    ship_package(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def for_each_batch(df: DataFrame, action: Callable[[pa.RecordBatch], object]) -> None:
    """Run a side-effecting action on each batch on the executors. The action must be idempotent."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            action(batch)
        yield from ()

    map_batches(df, process_batches, df.schema).write.format("noop").mode(
        "append"
    ).save()


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str | None
) -> Iterator[tuple]:
    """Yield ``(value, batches)`` per value of a sorted key column, or one group if key is None."""

    def split_into_runs(batch: pa.RecordBatch) -> Iterator[tuple]:
        runs = pc.run_end_encode(batch[key] if key else pa.nulls(len(batch)))
        ends = runs.run_ends.to_pylist()
        for value, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield value, batch[start:end]

    for value, group in groupby(
        chain.from_iterable(map(split_into_runs, batches)), itemgetter(0)
    ):
        yield value, map(itemgetter(1), group)


def unpack_content(
    downloads_df: DataFrame, unpack: Callable[[dict], Iterable[dict]], columns_ddl: str
) -> DataFrame:
    """Explode each row's ``content`` into the rows that ``unpack`` yields for it.

    Other columns are copied to each output row. Output batches are size-limited regardless of the
    size of a download.
    """
    schema = StructType(
        downloads_df.drop("content").schema.fields
        + DataType.fromDDL(columns_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for download in (row for batch in batches for row in batch.to_pylist()):
            for row in unpack(download):
                rows.append({**download, "content": None, **row})
                buffered_bytes += _binary_size(list(row.values()))
                if buffered_bytes >= _MAX_BATCH_BYTES or len(rows) >= _MAX_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(downloads_df, unpack_batches, schema)


def to_complex_points(
    x: pa.Array | pa.ChunkedArray, y: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Combine two coordinate columns into complex numbers ``x + iy``; nulls become NaN."""
    points = np.empty(len(x), complex)
    points.real = x.to_numpy(zero_copy_only=False)
    points.imag = y.to_numpy(zero_copy_only=False)
    return points


def to_list_array(sizes: Iterable[int], values: pa.Array) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), values)


def _binary_size(value: object) -> int:
    if isinstance(value, bytes):
        return len(value)
    return sum(map(_binary_size, value)) if isinstance(value, list) else 0
