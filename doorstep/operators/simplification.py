"""Simplify boundaries while keeping the shared borders of adjacent shapes identical."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set, inline, lit, struct

from doorstep.batches import batch_udf
from doorstep.functions.columns import expand_struct
from doorstep.functions.shapes import rings_from_arrow
from doorstep.geometry import rings, wkb
from doorstep.geometry.thinning import simplify_ring
from doorstep.operators.joins import attach
from doorstep.operators.shapes import to_segments, to_vertices
from doorstep.schema import POINT_COLUMNS


def junctions(shapes: DataFrame) -> DataFrame:
    """Return the points where borders meet or end, i.e. vertices whose degree is not 2."""
    endpoints = [
        struct(
            col(f"x{suffix}").alias("longitude"), col(f"y{suffix}").alias("latitude")
        )
        for suffix in "12"
    ]
    return (
        to_segments(shapes, [])
        .drop("direction")
        .distinct()
        .select(inline(array(*endpoints)))
        .groupBy(*POINT_COLUMNS)
        .count()
        .filter("count != 2")
        .drop("count")
    )


def simplify_shapes(shapes: DataFrame, tolerance_deg: float) -> DataFrame:
    """Simplify each shape between its junctions; add ``vertices_before`` and ``vertices_after``."""
    pinned = (
        attach(
            to_vertices(shapes, ["shape_id"]),
            junctions(shapes),
            POINT_COLUMNS,
            "left_semi",
        )
        .groupBy("shape_id")
        .agg(collect_set(struct(*POINT_COLUMNS)).alias("junctions"))
    )
    simplified = expand_struct(
        _simplify_batch("geometry", "junctions", lit(tolerance_deg))
    )
    return (
        shapes.join(pinned, "shape_id", "left")
        .select(*shapes.drop("geometry").columns, simplified)
        .filter("vertices_before > 0")
    )


@batch_udf("struct<vertices_before:bigint,vertices_after:bigint,geometry:binary>")
def _simplify_batch(
    geometries: pa.Array, pinned: pa.Array, tolerances: pa.Array
) -> pa.Array:
    original = [wkb.read(geometry) for geometry in geometries.to_pylist()]
    simplified = list(
        map(_simplify_shape, original, rings_from_arrow(pinned), tolerances.to_pylist())
    )
    vertex_counts = [
        pa.array(
            [sum(map(len, rings.flattened(shape))) for shape in shapes], pa.int64()
        )
        for shapes in (original, simplified)
    ]
    return pa.StructArray.from_arrays(
        [*vertex_counts, pa.array(map(wkb.write, simplified), pa.binary())],
        ["vertices_before", "vertices_after", "geometry"],
    )


def _simplify_shape(
    polygons: list[wkb.Polygon], pinned: np.ndarray, tolerance: float
) -> list[wkb.Polygon]:
    """Simplify each ring and drop degenerate ones. Dropping a shell also drops its holes."""
    result = []
    for polygon in filter(None, polygons):
        simplified = [
            simplify_ring(rings.to_open_ring(ring), pinned, tolerance)
            for ring in polygon
        ]
        keep_mask = [len(np.unique(ring)) >= 3 for ring in simplified]
        if keep_mask[0]:
            result.append(
                [
                    np.append(ring, ring[0])
                    for ring, keep in zip(simplified, keep_mask)
                    if keep
                ]
            )
    return result
