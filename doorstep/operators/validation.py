"""Validate points against their declared boundaries using containment and distance checks."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from doorstep import files
from doorstep.batches import to_complex_points, batch_udf
from doorstep.functions.columns import evaluate_once
from doorstep.functions.shape_batch import ShapeBatch
from doorstep.geometry.segments import SegmentTree
from doorstep.operators.joins import ROW_OVERHEAD_BYTES, broadcast_if_small
from doorstep.schema import CODE_COLUMN, POINT_COLUMNS
from doorstep.session import fresh_folder, get_parallelism
from doorstep.units import EPSILON_M, METRES_PER_DEGREE, TOLERANCE_M

# In every Python worker, an index uses about ten times as much memory as its shapes.
BROADCAST_SETTING = "spark.doorstep.boundaries.broadcastBytes"
_MAX_INDEXED_BYTES = 16 << 20
_BLOCK_BYTES = 4 << 20
_INSIDE_SENTINEL = -1.0


class Boundaries:
    """Spatial index for comparing each row's point with the shapes that share its key.

    Geometry is never joined onto address rows, and only a row's key and point are sent to Python.
    If the shapes' total size is at most ``BROADCAST_SETTING``, they are broadcast and the rows are
    not shuffled. Otherwise they are hash-partitioned by key and written out as blocks. The rows are
    then shuffled by block, with Spark splitting skewed partitions, and each task indexes only its
    current block, at most ``block_bytes`` at a time.
    All shapes with the same key are evaluated together, as stored, each using the even-odd rule.
    """

    def __init__(
        self, shapes: DataFrame, key: str = CODE_COLUMN, block_bytes: int = _BLOCK_BYTES
    ):
        spark = shapes.sparkSession
        shapes = shapes.select(key, "geometry").dropna()
        total_bytes = (
            shapes.agg(F.sum(octet_length("geometry") + ROW_OVERHEAD_BYTES)).first()[0]
            or 0
        )
        self._key, self._block = key, None
        if total_bytes <= int(
            spark.conf.get(BROADCAST_SETTING, str(_MAX_INDEXED_BYTES))
        ):
            broadcast_index = spark.sparkContext.broadcast(
                _LocalShapeIndex(shapes.toArrow())
            )
            self._outlines_of = lambda _: [broadcast_index.value]
        else:
            num_blocks = max(
                ceil(2 * total_bytes / block_bytes), get_parallelism(spark)
            )
            blocks_dir = fresh_folder(spark, "boundaries")
            self._block = pmod(xxhash64(key), num_blocks)
            rebalanced = (
                shapes.distinct()
                .withColumn("block", self._block)
                .hint("rebalance", "block")
            )
            rebalanced.write.partitionBy("block").parquet(blocks_dir)
            self._outlines_of = lambda block: _load_block_indexes(
                f"{blocks_dir}/block={block}", block_bytes
            )

    def with_offset(self, df: DataFrame) -> DataFrame:
        """Add ``inside`` (strict containment) and ``offset_m``, the distance to the shapes in metres.

        The distance is 0 for a covered point. Both are null if the row has no point or no shape.
        """
        signed_offset = col("offset_m")
        return self._measure(
            df, "offset_m", _LocalShapeIndex.metres_outside
        ).withColumns(
            {
                "inside": signed_offset < 0,
                "offset_m": when(signed_offset < 0, 0.0).otherwise(signed_offset),
            }
        )

    def with_containment(self, df: DataFrame) -> DataFrame:
        """Add ``inside`` (edges excluded) and ``covered`` (edges included), computing no distances."""
        side = col("inside")
        return self._measure(df, "inside", _LocalShapeIndex.side).withColumns(
            {"inside": side < 0, "covered": side <= 0}
        )

    def with_edge_distance(self, df: DataFrame) -> DataFrame:
        """Add ``edge_m``, the distance in metres to the nearest edge, from inside or outside."""
        return self._measure(df, "edge_m", _LocalShapeIndex.metres_to_edge)

    def with_ground_distance(self, df: DataFrame) -> DataFrame:
        """Add ``ground_m``: like ``edge_m``, with longitude scaled by the cosine of the latitude."""
        return self._measure(df, "ground_m", _LocalShapeIndex.ground_metres_to_edge)

    def _measure(
        self, df: DataFrame, output_column: str, measure_fn: Callable
    ) -> DataFrame:
        load_indexes = self._outlines_of

        @batch_udf("double")
        def measure_points(
            blocks: pa.Array, keys: pa.Array, x: pa.Array, y: pa.Array
        ) -> pa.Array:
            blocks = blocks.to_numpy()
            points = to_complex_points(x, y)
            min_values = np.full(len(keys), np.nan)
            for block in np.unique(blocks):
                row_indices = np.flatnonzero(blocks == block)
                for shape_index in load_indexes(block):
                    values = shape_index.apply(
                        measure_fn, keys.take(row_indices), points[row_indices]
                    )
                    min_values[row_indices] = np.fmin(min_values[row_indices], values)
            return pa.array(min_values, from_pandas=True)

        block = lit(0)
        if self._block is not None:
            block = self._block
            rebalanced = df.withColumn("_block", block).hint("rebalance", "_block")
            df = rebalanced.sortWithinPartitions("_block").drop("_block")
        return df.select(
            "*",
            evaluate_once(
                measure_points(block, self._key, *POINT_COLUMNS).alias(output_column)
            ),
        )


def is_flagged(
    tolerance_m: float | Column = TOLERANCE_M, distance: str = "offset_m"
) -> Column:
    """Return whether the unrounded distance exceeds the tolerance; null if the distance is null."""
    return col(distance) >= tolerance_m + EPSILON_M


def quality_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count total, located and flagged rows."""
    return [
        count("*").alias("address_count"),
        count("longitude").alias("located_count"),
        count_if(is_flagged()).alias("flagged_count"),
    ]


def with_flags(df: DataFrame, tolerance_m: float = TOLERANCE_M) -> DataFrame:
    """Replace the offset columns with the published ``oob_distance_m`` and ``out_of_bounds``."""
    return df.withColumns(
        {
            "oob_distance_m": when(~col("inside"), F.round("offset_m", 2)),
            "out_of_bounds": is_flagged(tolerance_m),
        }
    ).drop("inside", "offset_m")


def with_shape_ids(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Left join points to boundaries on code, adding ``shape_id`` (null if unmatched)."""
    return points.join(
        broadcast_if_small(shapes.select(CODE_COLUMN, "shape_id")), CODE_COLUMN, "left"
    )


def flag_per_shape(
    points: DataFrame, shapes: DataFrame, tolerance_m: float = TOLERANCE_M
) -> DataFrame:
    """Validate each point against every boundary with its code, returning one row per pair."""
    offsets = Boundaries(shapes, "shape_id").with_offset(with_shape_ids(points, shapes))
    return with_flags(offsets, tolerance_m)


class _LocalShapeIndex:
    """In-memory index of the shapes used by one task, built lazily on the worker."""

    def __init__(self, shapes: pa.Table):
        self._shapes = shapes.rename_columns(["key", "geometry"])

    def apply(
        self, measure_fn: Callable, keys: pa.Array, points: np.ndarray
    ) -> np.ndarray:
        """Evaluate ``measure_fn`` for each row, returning NaN if it has no point or no shape."""
        known_keys, _, _ = self._index
        key_indices = (
            pc.index_in(keys, known_keys.cast(keys.type)).fill_null(-1).to_numpy()
        )
        is_valid = (key_indices >= 0) & np.isfinite(points)
        values = np.full(len(points), np.nan)
        values[is_valid] = measure_fn(self, points[is_valid], key_indices[is_valid])
        return values

    def side(self, points: np.ndarray, key_indices: np.ndarray) -> np.ndarray:
        """Return a negative value for points inside, zero on an edge and a positive value outside."""
        _, tree, shape_indices = self._index
        inside, on_edge = tree.locate(points, key_indices, shape_indices)
        return np.where(inside, _INSIDE_SENTINEL, ~on_edge)

    def metres_outside(self, points: np.ndarray, key_indices: np.ndarray) -> np.ndarray:
        values = self.side(points, key_indices)
        outside = values > 0
        values[outside] = self.metres_to_edge(points[outside], key_indices[outside])
        return values

    def metres_to_edge(
        self, points: np.ndarray, key_indices: np.ndarray, x_scale=1.0
    ) -> np.ndarray:
        _, tree, _ = self._index
        return tree.distance(points, key_indices, x_scale) * METRES_PER_DEGREE

    def ground_metres_to_edge(
        self, points: np.ndarray, key_indices: np.ndarray
    ) -> np.ndarray:
        return self.metres_to_edge(points, key_indices, np.cos(np.radians(points.imag)))

    @cached_property
    def _index(self) -> tuple[pa.Array, SegmentTree, np.ndarray]:
        """The keys that have shapes, one segment tree per key, and the shape index of each edge."""
        deduplicated = self._shapes.group_by(
            ["key", "geometry"], use_threads=False
        ).aggregate([])
        keys, geometry = (
            column.combine_chunks() for column in deduplicated.sort_by("key").columns
        )
        shapes = ShapeBatch(geometry)
        start, end, _, shape_indices = shapes.edges()
        encoded_keys = keys.filter(shapes.present).dictionary_encode()
        edges_per_shape = np.bincount(shape_indices, minlength=shapes.count)[
            shapes.present
        ]
        edges_per_key = np.bincount(encoded_keys.indices.to_numpy(), edges_per_shape)
        return (
            encoded_keys.dictionary,
            SegmentTree(start, end, edges_per_key),
            shape_indices.astype(np.int32),
        )


def _load_block_indexes(block: str, part_bytes: int) -> Iterable[_LocalShapeIndex]:
    return _get_cached_index(block, part_bytes) or _iter_chunked_indexes(
        block, part_bytes
    )


@lru_cache(maxsize=1)
def _get_cached_index(block: str, part_bytes: int) -> list[_LocalShapeIndex]:
    """Cache the latest block's index for the next batch; return ``[]`` if it exceeds one chunk."""
    chunks = list(islice(_iter_chunked_indexes(block, part_bytes), 2))
    return chunks if len(chunks) == 1 else []


def _iter_chunked_indexes(block: str, part_bytes: int) -> Iterator[_LocalShapeIndex]:
    buffer, buffered_bytes = [], 0
    for file in files.part_files(block):
        with files.open_file(file) as stream:
            for batch in pq.ParquetFile(stream).iter_batches(max(1, part_bytes >> 18)):
                buffer.append(batch)
                if (buffered_bytes := buffered_bytes + batch.nbytes) >= part_bytes:
                    yield _LocalShapeIndex(pa.Table.from_batches(buffer))
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield _LocalShapeIndex(pa.Table.from_batches(buffer))
