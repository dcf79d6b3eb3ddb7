"""Find narrow gaps between neighbouring municipalities and close them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    col,
    count,
    count_if,
    isnull,
    struct,
    when,
)

from doorstep.batches import stage_shapes
from doorstep.functions.shapes import distance
from doorstep.geometry import pairs, rings, validity, wkb
from doorstep.operators.graphs import propagate_in_order
from doorstep.operators.joins import attach, prevent_broadcast
from doorstep.operators.spatial_join import ShapePairs
from doorstep.schema import CODE_COLUMN, POINT_COLUMNS
from doorstep.session import stage
from doorstep.units import EPSILON_DEG, METRES_PER_DEGREE

# Shapes within the tolerance count as touching. Separations above the maximum are not gaps.
TOUCH_TOLERANCE_DEG = 0.000001
MAX_GAP_DEG = 0.002

# Snap distance as a multiple of the gap width.
SNAP_DISTANCE_FACTOR = 1.5

# Code pairs separated by sea, excluded even if the sea gaps table does not list them.
KNOWN_SEA_GAPS = (("090006", "090035"),)

_SHAPES_PER_TASK = 200


def is_disjoint(gap_deg: Column) -> Column:
    return gap_deg > TOUCH_TOLERANCE_DEG + EPSILON_DEG


def near_pairs(index: ShapePairs, max_gap_deg: float = MAX_GAP_DEG) -> DataFrame:
    """Return disjoint pairs of shapes with different codes that are within ``max_gap_deg``."""
    _, pair_distances = index.within_reach(max_gap_deg)
    return index.by_code(pair_distances.filter(is_disjoint(col("gap_deg"))))


def drop_excluded_pairs(gaps: DataFrame, sea_gaps: DataFrame) -> DataFrame:
    """Drop gaps whose ordered code pair is listed as separated by sea."""
    for code_a, code_b in KNOWN_SEA_GAPS:
        gaps = gaps.filter((col("istat_a") != code_a) | (col("istat_b") != code_b))
    return gaps.join(
        prevent_broadcast(sea_gaps.distinct()), ["istat_a", "istat_b"], "left_anti"
    )


def drop_covered_gaps(gaps: DataFrame, index: ShapePairs) -> DataFrame:
    """Drop gaps whose midpoint lies inside a third municipality."""
    midpoints = gaps.withColumns({axis: col(f"mid_{axis}") for axis in POINT_COLUMNS})
    codes_by_point = (
        index.enclosing_codes(midpoints)
        .groupBy(*POINT_COLUMNS)
        .agg(
            count("*").alias("codes"),
            array(F.min(CODE_COLUMN), F.max(CODE_COLUMN)).alias("extremes"),
        )
    )
    other_codes = array_except("extremes", array("istat_a", "istat_b"))
    is_covered = (col("codes") > 2) | (array_size(other_codes) > 0)
    joined = attach(midpoints, prevent_broadcast(codes_by_point), POINT_COLUMNS)
    return joined.filter(isnull("codes") | ~is_covered).select(*gaps.columns)


def open_gaps(shapes: DataFrame, sea_gaps: DataFrame) -> DataFrame:
    """Return nearby shape pairs that are not separated by sea or by a third municipality."""
    index = ShapePairs(shapes)
    land_gaps = stage_shapes(drop_excluded_pairs(near_pairs(index), sea_gaps))
    return drop_covered_gaps(land_gaps, index).select(
        "shape_a", "shape_b", "istat_a", "istat_b", "gap_deg"
    )


def build_gap_links(gaps: DataFrame) -> DataFrame:
    """Convert gaps to graph edges between :func:`shape_node` nodes, directed to the larger code."""
    return gaps.select(
        shape_node("istat_a", "shape_a").alias("source"),
        shape_node("istat_b", "shape_b").alias("target"),
        col("gap_deg").alias("weight"),
    )


def shape_node(code_col: str = CODE_COLUMN, shape_id_col: str = "shape_id") -> Column:
    return struct(col(code_col).alias(CODE_COLUMN), col(shape_id_col).alias("shape_id"))


def close_gaps(shapes: DataFrame, sea_gaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Close each open gap by snapping the shape with the larger code to its neighbour.

    The shapes must be valid. The result is equivalent to processing the gaps sequentially in code
    order. Returns the shapes, with ``gap_count`` and ``gaps_left``, and a report of each gap's
    width in metres before and after. Snapping is vertex to vertex, so a gap opposite the middle of
    an edge may remain open.
    """
    gaps = stage(open_gaps(shapes, sea_gaps))
    geometries = shapes.select(
        shape_node().alias("node"), col("geometry").alias("value")
    )
    snapped = propagate_in_order(
        build_gap_links(gaps), geometries, _snap_to_neighbour, _SHAPES_PER_TASK
    )
    snapped = prevent_broadcast(snapped.select("node.shape_id", "value"))

    report = stage_shapes(
        gaps.join(snapped.toDF("shape_a", "geometry_a"), "shape_a")
        .join(snapped.toDF("shape_b", "geometry_b"), "shape_b")
        .withColumn("after_deg", distance("geometry_a", "geometry_b"))
        .select(
            *gaps.drop("gap_deg").columns,
            (col("gap_deg") * METRES_PER_DEGREE).alias("before_m"),
            (col("after_deg") * METRES_PER_DEGREE).alias("after_m"),
            is_disjoint(col("after_deg")).alias("still_open"),
        )
    )
    gap_counts = report.groupBy(col("shape_b").alias("shape_id")).agg(
        count("*").alias("gap_count"), count_if("still_open").alias("gaps_left")
    )
    geometry = when(col("gap_count") > 0, col("value")).otherwise(col("geometry"))
    updated_shapes = (
        shapes.join(
            prevent_broadcast(gap_counts.join(snapped, "shape_id")), "shape_id", "left"
        )
        .fillna(0, ["gap_count", "gaps_left"])
        .withColumn("geometry", geometry)
        .drop("value")
    )
    return updated_shapes, report


def _snap_to_neighbour(
    moving: bytes | None, fixed: bytes | None, gap_deg: float
) -> bytes | None:
    if moving is None or fixed is None:
        return moving
    snapped = pairs.snap(
        rings.open_rings(moving),
        rings.open_rings(fixed),
        SNAP_DISTANCE_FACTOR * gap_deg,
    )
    try:
        return wkb.write_closed(validity.even_odd_polygons(snapped))
    except ArithmeticError:
        # Leave the shape unchanged; its gap will be reported as still open.
        return moving
