"""Find and repair invalid boundaries.

Nearly every boundary is a single ring with no self-intersections. Spark verifies this in one pass
for rings that are star-shaped around their centroid. Other rings are exploded into edges and
self-joined on grid cells, which distributes even one very large ring across many tasks. Only the
remaining suspect shapes have their rings split and rebuilt in Python.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    col,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    signum,
    size,
    some,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from doorstep.batches import stage_shapes
from doorstep.functions.columns import evaluate_once
from doorstep.functions.shapes import invalid_reason, to_polygons
from doorstep.operators.joins import prevent_broadcast, union_by_name
from doorstep.operators.shapes import repaired
from doorstep.session import get_parallelism
from doorstep.units import EPSILON_DEG

# Larger than any distance at which the exact validity check detects an intersection.
_MARGIN_DEG = 8 * EPSILON_DEG


def find_invalid_shapes(shapes: DataFrame) -> DataFrame:
    """Return the rows that violate OGC validity, with one violated rule as their ``reason``."""
    suspects = _repartition_by_shape(
        shapes.join(
            _run_validity_checks(shapes).filter("suspect"), "shape_id", "left_semi"
        )
    )
    reason = evaluate_once(invalid_reason("geometry").alias("reason"))
    return suspects.select("*", reason).dropna(subset="reason")


def repair_suspects(shapes: DataFrame) -> DataFrame:
    """Apply :func:`doorstep.operators.shapes.repaired` without rechecking shapes screened as valid."""
    screened = _repartition_by_shape(
        shapes.join(screen_validity(shapes), "shape_id", "left")
    )
    return repaired(screened, known_valid=col("suspect").eqNullSafe(False)).drop(
        "suspect"
    )


def screen_validity(shapes: DataFrame) -> DataFrame:
    """Return ``shape_id`` and a ``suspect`` flag per row with geometry. Unflagged shapes are valid."""
    return (
        _run_validity_checks(shapes)
        .groupBy("shape_id")
        .agg(some("suspect").alias("suspect"))
    )


def _run_validity_checks(shapes: DataFrame) -> DataFrame:
    """Return at least one row per shape. A shape is valid if none of its rows is ``suspect``."""
    first_ring = col("rings")[0]
    ring = col("ring")
    deduplicated_ring = F.filter(
        first_ring,
        lambda vertex, index: vertex != _vertex_at_offset(first_ring, index, 1),
    )
    single_ring = when(size("rings") == 1, deduplicated_ring).otherwise(array())
    needs_edge_check = (size(ring) >= 3) & ~_is_star_shaped(ring, col("centre"))
    rings = stage_shapes(
        shapes.select(
            "shape_id", evaluate_once(flatten(to_polygons("geometry")).alias("rings"))
        )
        .filter(size("rings") > 0)
        .select("shape_id", evaluate_once(single_ring.alias("ring")))
        .select("*", evaluate_once(_vertex_centroid(ring).alias("centre")))
        .withColumns({"suspect": size(ring) < 3, "ring": when(needs_edge_check, ring)})
        .drop("centre")
    )
    corners = _explode_corners(
        rings.select("shape_id", "ring").filter("ring IS NOT NULL")
    )
    suspect_ids = union_by_name(
        corners.filter(_is_possible_spike()).select("shape_id"),
        _find_candidate_intersections(corners),
    )
    return union_by_name(
        rings.drop("ring"), suspect_ids.withColumn("suspect", lit(True))
    )


def _repartition_by_shape(shapes: DataFrame) -> DataFrame:
    return shapes.repartition(get_parallelism(shapes.sparkSession), "shape_id")


def _vertex_at_offset(ring: Column, index: Column, offset: int) -> Column:
    return ring[(index + offset) % size(ring)]


def _length_upper_bound(a: Column, b: Column) -> Column:
    """Return the Manhattan distance, an upper bound on length that keeps the checks conservative."""
    return F.abs(b.x - a.x) + F.abs(b.y - a.y)


def _turn(a: Column, b: Column, c: Column) -> Column:
    return (b.x - a.x) * (c.y - a.y) - (b.y - a.y) * (c.x - a.x)


def _vertex_centroid(ring: Column) -> Column:
    """Return the mean of the ring's vertices."""
    totals = {
        axis: aggregate(ring[axis], lit(0.0), lambda acc, value: acc + value)
        for axis in "xy"
    }
    return struct(*(try_divide(totals[axis], size(ring)).alias(axis) for axis in "xy"))


def _is_star_shaped(ring: Column, centre: Column) -> Column:
    """Return whether the ring winds once around ``centre`` with all edges in the same orientation.

    Each orientation must hold beyond the tolerance. Every edge then occupies its own angular
    sector, wide enough that no other vertex can touch it.
    """

    def orientation(a: Column, b: Column) -> Column:
        cross_product = _turn(centre, a, b)
        tolerance = _MARGIN_DEG * (
            _length_upper_bound(centre, a) + _length_upper_bound(centre, b)
        )
        return when(F.abs(cross_product) > tolerance, signum(cross_product)).otherwise(
            0.0
        )

    next_vertices = transform(ring, lambda _, index: _vertex_at_offset(ring, index, 1))
    orientations = array_distinct(zip_with(ring, next_vertices, orientation))
    upward_crossings = F.filter(
        ring,
        lambda vertex, index: (vertex.y < centre.y)
        & (_vertex_at_offset(ring, index, 1).y >= centre.y),
    )
    return orientations.isin(array(lit(1.0)), array(lit(-1.0))) & (
        size(upward_crossings) == 1
    )


def _explode_corners(rings: DataFrame) -> DataFrame:
    """Return one row per edge ``a``-``b``, with the next vertex ``c`` and the ring's ``cell`` size."""
    ring, edge_index = col("ring"), col("number")
    lengths = transform(
        ring,
        lambda vertex, index: _length_upper_bound(
            vertex, _vertex_at_offset(ring, index, 1)
        ),
    )
    perimeter = aggregate(lengths, lit(0.0), lambda acc, length: acc + length)
    cell_size = greatest(4 * perimeter / size(ring), lit(1_000 * _MARGIN_DEG))
    return (
        rings.select(
            "*", evaluate_once(cell_size.alias("cell"), size(ring).alias("edges"))
        )
        .select("*", posexplode(ring).alias("number", "a"))
        .withColumns(
            {
                "b": _vertex_at_offset(ring, edge_index, 1),
                "c": _vertex_at_offset(ring, edge_index, 2),
            }
        )
        .drop("ring")
    )


def _is_possible_spike() -> Column:
    """Return whether an edge has near-zero length or the next edge may backtrack along it."""
    a, b, c = map(col, "abc")
    is_collinear = F.abs(_turn(a, b, c)) <= _MARGIN_DEG * greatest(
        _length_upper_bound(a, b), _length_upper_bound(b, c)
    )
    reverses_direction = (b.x - a.x) * (c.x - b.x) + (b.y - a.y) * (c.y - b.y) < 0
    return (_length_upper_bound(a, b) <= _MARGIN_DEG) | (
        is_collinear & reverses_direction
    )


def _find_candidate_intersections(corners: DataFrame) -> DataFrame:
    """Return the ``shape_id`` of each pair of non-adjacent edges that may intersect."""
    a, b, p, q = map(col, "abpq")
    # Subdivide long edges so that they are indexed only in the cells along their path.
    num_pieces = greatest(lit(1), ceil(_length_upper_bound(a, b) / col("cell")))
    edge_cells = corners.withColumn("pieces", num_pieces)
    edge_cells = edge_cells.withColumn("piece", explode(sequence(lit(1), "pieces")))
    for axis in "xy":
        fractions = ((col("piece") - offset) / col("pieces") for offset in (0, 1))
        endpoints = [a[axis] + (b[axis] - a[axis]) * fraction for fraction in fractions]
        low = least(*endpoints) - _MARGIN_DEG
        high = greatest(*endpoints) + _MARGIN_DEG
        cells = sequence(floor(low / col("cell")), floor(high / col("cell")))
        edge_cells = edge_cells.withColumn(f"cell_{axis}", explode(cells))
    # A hash as the first join key keeps the sort cheap. Hash collisions only add candidates.
    cell_hash = xxhash64("shape_id", "cell_x", "cell_y")
    join_keys = ["place", "shape_id"]
    edge_cells = edge_cells.select(
        cell_hash.alias("place"), "shape_id", "edges", "number", "a", "b"
    )

    def all_on_same_side(start: Column, end: Column, *points: Column) -> Column:
        cross_products = [_turn(start, end, point) for point in points]
        tolerance = _MARGIN_DEG * _length_upper_bound(start, end)
        return (least(*cross_products) > tolerance) | (
            greatest(*cross_products) < -tolerance
        )

    is_disjoint = all_on_same_side(a, b, p, q) | all_on_same_side(p, q, a, b)
    for axis in "xy":
        low = greatest(least(a[axis], b[axis]), least(p[axis], q[axis]))
        high = least(greatest(a[axis], b[axis]), greatest(p[axis], q[axis]))
        is_disjoint |= low > high + _MARGIN_DEG
    pairs = edge_cells.join(
        prevent_broadcast(edge_cells.toDF(*join_keys, "edges", "later", "p", "q")),
        [*join_keys, "edges"],
    )
    return (
        pairs.filter("later - number BETWEEN 2 AND edges - 2")
        .filter(~is_disjoint)
        .select("shape_id")
    )
