"""Dissolve shapes and find holes in their coverage.

Both operations first cancel shared edges with a grouped sum, so the task that builds an outline
only receives coastlines, gaps and overlaps, regardless of how many shapes the outline contains.
"""

from collections.abc import Iterator, Sequence
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from doorstep.batches import to_complex_points, batch_udf, use_small_batches
from doorstep.functions.columns import evaluate_once
from doorstep.functions.hilbert import hilbert_key
from doorstep.functions.shapes import envelope, interior_on_left, measures
from doorstep.geometry import rings, wkb
from doorstep.geometry.overlay import overlay
from doorstep.operators.graphs import connected_components
from doorstep.operators.joins import join_summary
from doorstep.operators.ordering import with_exclusive_cumsum
from doorstep.operators.shapes import SEGMENT_COLUMNS, to_segments
from doorstep.schema import BOUNDS_COLUMNS
from doorstep.session import stage, stage_table, get_parallelism
from doorstep.units import EPSILON_DEG

_CELL_KEY = ["cell_x", "cell_y"]
_MIN_CELL_SIZE_DEG = 0.125
_MAX_CELLS_PER_AXIS = 128

# Target edge count per overlay. Lower for cells, as clipped edges overlapping on a cell's sides
# are expensive to process.
_EDGES_PER_TASK = 48_000
_EDGES_PER_CELL = 12_000
_MERGE_GROWTH_FACTOR = 12


def dissolve(
    shapes: DataFrame, key: str, task_edges: int = _EDGES_PER_TASK
) -> DataFrame:
    """Union the valid shapes of each key into a single valid geometry."""
    oriented = shapes.select(key, interior_on_left("geometry").alias("geometry"))
    with use_small_batches(shapes.sparkSession):
        return stage(_build_outlines(_reduce_edges(oriented, [key], task_edges)))


def find_uncovered_holes(shapes: DataFrame, max_area_deg2: float) -> DataFrame:
    """Return the bounds and area of each hole up to ``max_area_deg2`` that no valid shape covers.

    Uncovered patches are computed per grid cell, then merged where they share an interval of a cell
    boundary. Cells are larger than any hole, so a patch adjacent to an empty cell is not a hole.
    """
    bbox = envelope("geometry")
    widths = shapes.select(
        greatest(bbox.xmax - bbox.xmin, bbox.ymax - bbox.ymin).alias("width")
    )
    max_width = widths.agg(F.max("width")).first()[0] or 0.0
    min_cell_size = max(
        _MIN_CELL_SIZE_DEG, 2 * sqrt(max_area_deg2), max_width / _MAX_CELLS_PER_AXIS
    )
    cell_size = 2.0 ** ceil(log2(min_cell_size))
    clipped = shapes.select(
        inline(_clip_to_cells(interior_on_left("geometry"), lit(cell_size)))
    )
    with use_small_batches(shapes.sparkSession):
        cells = stage(
            _collect_edges(_reduce_edges(clipped, _CELL_KEY, _EDGES_PER_CELL)).select(
                *_CELL_KEY,
                _find_uncovered_patches("edges", *_CELL_KEY, lit(cell_size)).alias(
                    "patches"
                ),
            )
        )
    patches = stage(
        cells.select(*_CELL_KEY, explode("patches").alias("geometry")).select(
            "*",
            monotonically_increasing_id().alias("node"),
            envelope("geometry").alias("box"),
            measures("geometry")["area_deg2"].alias("area_deg2"),
        )
    )
    intervals = stage(_cell_boundary_intervals(patches, cell_size))
    other_intervals = intervals.select(
        "side", *(col(name).alias(f"other_{name}") for name in ("node", "low", "high"))
    )
    overlap = least("high", "other_high") - greatest("low", "other_low")
    links = (
        intervals.join(other_intervals, "side")
        .filter("node < other_node")
        .filter(overlap > 4 * EPSILON_DEG)
    )
    exterior_nodes = intervals.select("node", "beyond.*").join(
        cells, _CELL_KEY, "left_anti"
    )
    exterior_nodes = exterior_nodes.select("node", lit(True).alias("leaks")).distinct()

    return (
        patches.join(
            connected_components(links.select("node", "other_node")), "node", "left"
        )
        .join(exterior_nodes, "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            *(F.min(f"box.{side}").alias(side) for side in ("xmin", "ymin")),
            *(F.max(f"box.{side}").alias(side) for side in ("xmax", "ymax")),
            F.sum("area_deg2").alias("area_deg2"),
            count("leaks").alias("leaks"),
        )
        .filter((col("leaks") == 0) & (col("area_deg2") <= max_area_deg2))
        .select(*BOUNDS_COLUMNS, "area_deg2")
    )


def _reduce_edges(shapes: DataFrame, keys: Sequence[str], task_edges: int) -> DataFrame:
    """Reduce each group's edges as far as is cheaply possible without changing the covered area.

    Overlapping shapes have no shared edges to cancel. If that leaves a group with too many edges,
    chunks of nearby shapes are unioned in parallel, and the results are merged in ever larger
    chunks.
    """
    edges_per_chunk = max(1, task_edges // _MERGE_GROWTH_FACTOR)
    while True:
        edges = stage(_cancel_shared_edges(shapes, keys))
        edge_counts = edges.groupBy(*keys).count()
        oversized_groups = stage(
            edge_counts.filter(col("count") > max(task_edges, edges_per_chunk))
        )
        if oversized_groups.isEmpty():
            return edges
        shapes_to_merge = join_summary(
            shapes, oversized_groups, keys, "left_semi"
        ).dropna(subset="geometry")
        bbox = envelope("geometry")
        keyed = shapes_to_merge.distinct().withColumns(
            {"longitude": bbox.xmin, "latitude": bbox.ymin}
        )
        keyed = keyed.withColumns({"place": hilbert_key(), "tie": xxhash64("geometry")})
        vertex_count = expr("octet_length(geometry) div 16")
        chunks = with_exclusive_cumsum(
            keyed, [*keys, "place", "tie"], vertex_count, "run"
        )
        chunks = chunks.withColumn("run", expr(f"run div {edges_per_chunk}"))
        chunk_edges = _cancel_shared_edges(chunks, [*keys, "run"])
        chunk_edges = chunk_edges.repartition(
            get_parallelism(shapes.sparkSession), *keys, "run"
        )
        other_shapes = join_summary(shapes, oversized_groups, keys, "left_anti")
        shapes = stage_table(
            other_shapes.unionByName(_build_outlines(chunk_edges).drop("run"))
        )
        edges_per_chunk *= _MERGE_GROWTH_FACTOR


def _cancel_shared_edges(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's remaining edges after cancelling pairs with opposite directions."""
    return (
        to_segments(shapes, keys)
        .groupBy(*keys, *SEGMENT_COLUMNS)
        .agg(F.sum("direction").alias("weight"))
        .filter("weight != 0")
    )


def _collect_edges(edges: DataFrame) -> DataFrame:
    keys = edges.drop(*SEGMENT_COLUMNS, "weight").columns
    return edges.groupBy(*keys).agg(
        collect_list(struct(*SEGMENT_COLUMNS, "weight")).alias("edges")
    )


def _build_outlines(edges: DataFrame) -> DataFrame:
    return (
        _collect_edges(edges)
        .withColumn("geometry", _union_edge_groups("edges"))
        .drop("edges")
    )


def _cell_boundary_intervals(patches: DataFrame, cell_size: float) -> DataFrame:
    """Return the intervals (``low``, ``high``) where patches touch adjacent cells (``beyond``)."""
    steps = {}
    for axis in "xy":
        cell_start = col(f"cell_{axis}") * cell_size
        on_min_side = greatest(f"{axis}1", f"{axis}2") <= cell_start + 2 * EPSILON_DEG
        on_max_side = (
            least(f"{axis}1", f"{axis}2") >= cell_start + cell_size - 2 * EPSILON_DEG
        )
        steps[f"step_{axis}"] = on_max_side.cast("int") - on_min_side.cast("int")
    is_vertical = col("step_x") != 0
    adjacent_cell = [
        expr(f"cell_{axis} + step_{axis}").alias(f"cell_{axis}") for axis in "xy"
    ]
    return (
        to_segments(patches, ["node", *_CELL_KEY])
        .select("*", evaluate_once(*(step.alias(name) for name, step in steps.items())))
        .filter("abs(step_x) + abs(step_y) = 1")
        .select(
            "node",
            struct(*adjacent_cell).alias("beyond"),
            expr("array(2 * cell_x + step_x, 2 * cell_y + step_y)").alias("side"),
            when(is_vertical, least("y1", "y2")).otherwise(col("x1")).alias("low"),
            when(is_vertical, greatest("y1", "y2")).otherwise(col("x2")).alias("high"),
        )
    )


@batch_udf("array<struct<cell_x:bigint,cell_y:bigint,geometry:binary>>")
def _clip_to_cells(geometry: pa.Array, sizes: pa.Array) -> pa.Array:
    shapes = map(rings.open_rings, geometry.to_pylist())
    cells = map(rings.cut_into_cells, shapes, sizes.to_pylist())
    clipped = [
        [(x, y, wkb.write([parts])) for x, y, parts in shape_cells]
        for shape_cells in cells
    ]
    fields = {"cell_x": pa.int64(), "cell_y": pa.int64(), "geometry": pa.binary()}
    return pa.array(clipped, pa.list_(pa.struct(fields)))


@batch_udf("binary")
def _union_edge_groups(groups: pa.Array) -> pa.Array:
    outlines = [
        overlay(start, end, weight[:, None]).polygons(lambda depth: depth[:, 0] > 0)
        for start, end, weight in _iter_edge_groups(groups)
    ]
    return pa.array(map(wkb.write_closed, outlines), pa.binary())


@batch_udf("array<binary>")
def _find_uncovered_patches(
    groups: pa.Array, cell_x: pa.Array, cell_y: pa.Array, sizes: pa.Array
) -> pa.Array:
    """Overlay each cell's shapes with its clockwise boundary, so uncovered areas have depth -1."""
    patches_per_cell = []
    cells = zip(
        _iter_edge_groups(groups), to_complex_points(cell_x, cell_y), sizes.to_pylist()
    )
    for edges, corner, cell_size in cells:
        cell_edges = (
            *rings.edges([(corner + np.array([0, 1j, 1 + 1j, 1])) * cell_size]),
            np.ones(4, int),
        )
        start, end, weight = map(np.concatenate, zip(edges, cell_edges))
        patches = overlay(start, end, weight[:, None]).polygons(
            lambda depth: depth[:, 0] < 0
        )
        patches_per_cell.append([wkb.write_closed([patch]) for patch in patches])
    return pa.array(patches_per_cell, pa.list_(pa.binary()))


def _iter_edge_groups(
    groups: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for group in groups:
        x1, y1, x2, y2, weight = group.values.flatten()
        yield to_complex_points(x1, y1), to_complex_points(x2, y2), weight.to_numpy()
