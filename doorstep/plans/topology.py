"""Boundary topology: adjacency, overlaps, gaps, holes and connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    isnotnull,
    least,
    lit,
    zeroifnull,
)

from doorstep.batches import stage_shapes
from doorstep.functions.columns import sums, expand_struct
from doorstep.functions.coordinates import planar_distance_metres
from doorstep.functions.shapes import measures, relation
from doorstep.functions.text import extract_province_code
from doorstep.operators import gaps
from doorstep.operators.coverage import dissolve, find_uncovered_holes
from doorstep.operators.graphs import connected_components, propagate_in_order
from doorstep.operators.joins import attach, union_by_name
from doorstep.operators.shapes import SEGMENT_COLUMNS, repaired, to_segments, with_bbox
from doorstep.operators.sharing import group_by_shared_parts
from doorstep.operators.spatial_join import ShapePairs
from doorstep.schema import CODE_COLUMN
from doorstep.session import stage
from doorstep.sinks.geoparquet import write_geoparquet
from doorstep.sinks.output import Output, write_table
from doorstep.sources.register import Register
from doorstep.units import METRES_PER_DEGREE

# Overlaps and holes up to this area, about a square metre, are treated as rounding error.
NEGLIGIBLE_AREA_DEG2 = 1e-10

_PAIR_COLUMNS = ("shape_a", "shape_b", "istat_a", "istat_b")


def relate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pair of intersecting municipalities as touching, overlapping or nested."""
    interiors_intersect = col("sharing_interior")
    is_nested = col("nested")
    return _find_intersecting_pairs(_load_repaired_shapes(spark, data_dir)).select(
        *_PAIR_COLUMNS,
        (~interiors_intersect).alias("touches"),
        (interiors_intersect & ~is_nested).alias("overlapping"),
        is_nested,
    )


def measure_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap area of each municipality pair and its fraction of each shape's area."""
    shapes = _load_repaired_shapes(spark, data_dir)
    areas = shapes.select("shape_id", measures("geometry")["area_deg2"])
    overlap = col("overlap_deg2")
    return (
        _find_intersecting_pairs(shapes)
        .filter(overlap > NEGLIGIBLE_AREA_DEG2)
        .join(areas.toDF("shape_a", "area_a"), "shape_a")
        .join(areas.toDF("shape_b", "area_b"), "shape_b")
        .select(
            *_PAIR_COLUMNS,
            overlap,
            least(overlap / col("area_a"), lit(1.0)).alias("share_a"),
            least(overlap / col("area_b"), lit(1.0)).alias("share_b"),
        )
    )


def find_near_pairs(
    spark: SparkSession, data_dir: str, *, max_gap_deg: float = gaps.MAX_GAP_DEG
) -> DataFrame:
    """Find nearby but disjoint municipality pairs, with the width and midpoint of each gap."""
    index = ShapePairs(Register(spark, data_dir).table("boundary_shapes"))
    pairs = gaps.near_pairs(index, max_gap_deg)
    gap_m = (col("gap_deg") * METRES_PER_DEGREE).alias("gap_m")
    return pairs.select(
        *_PAIR_COLUMNS, "gap_deg", gap_m, "mid_longitude", "mid_latitude"
    )


def find_open_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open gaps: near pairs that are not separated by a third municipality or the sea."""
    register = Register(spark, data_dir)
    return gaps.open_gaps(register.table("boundary_shapes"), register.table("sea_gaps"))


def classify_near_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each near pair's gap will or will not be closed, for review before snapping.

    ``verdict`` is 'sea' if the pair is listed in ``sea_gaps``, 'third_municipality' if another
    municipality lies between the two, and 'open' otherwise. ``listed_reversed`` flags pairs listed
    in ``sea_gaps`` in reverse order; such entries have no effect.
    """
    register = Register(spark, data_dir)
    index = ShapePairs(register.table("boundary_shapes"))
    sea_gaps = register.table("sea_gaps")
    near_pairs = stage(gaps.near_pairs(index))
    land_pairs = gaps.drop_excluded_pairs(near_pairs, sea_gaps)
    open_pairs = gaps.drop_covered_gaps(land_pairs, index)
    reversed_sea_gaps = (
        sea_gaps.toDF("istat_b", "istat_a").distinct().withColumn("listed", lit(True))
    )
    verdict = element_at(
        lit(["sea", "third_municipality", "open"]), count("*").cast("int")
    )
    return (
        union_by_name(near_pairs, land_pairs, open_pairs)
        .groupBy(*_PAIR_COLUMNS, (col("gap_deg") * METRES_PER_DEGREE).alias("gap_m"))
        .agg(verdict.alias("verdict"))
        .join(reversed_sea_gaps, ["istat_a", "istat_b"], "left")
        .select(
            *_PAIR_COLUMNS,
            "gap_m",
            "verdict",
            isnotnull("listed").alias("listed_reversed"),
        )
    )


def snap_gaps(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Repair the boundaries, close their open gaps by snapping and count the remaining gaps.

    Only the shape with the higher code in each pair is modified. The gap report lists each gap's
    width in metres before and after snapping.
    """
    sea_gaps = Register(spark, data_dir).table("sea_gaps")
    snapped_shapes, report = gaps.close_gaps(
        _load_repaired_shapes(spark, data_dir), sea_gaps
    )
    with Output(spark, output_dir, "snapped_boundaries").replacing() as folder:
        output = write_geoparquet(with_bbox(snapped_shapes), folder)
        write_table(report, f"{folder}/gaps")
    return output.read().select(
        "shape_id", CODE_COLUMN, "gap_count", "gaps_left", "geometry"
    )


def find_gap_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shapes linked by open gaps into dependency chains, since one snap affects the next.

    ``depth`` is the length of the longest sequence of snaps that ends at a shape.
    """
    open_gaps = stage(find_open_gaps(spark, data_dir))
    shapes = Register(spark, data_dir).table("boundary_shapes")
    depths = propagate_in_order(
        gaps.build_gap_links(open_gaps),
        shapes.select(gaps.shape_node().alias("node"), lit(0).alias("value")),
        lambda depth, source_depth, _: max(depth, source_depth + 1),
    ).select("node.shape_id", f"node.{CODE_COLUMN}", col("value").alias("depth"))
    components = connected_components(open_gaps.select("shape_a", "shape_b"))
    members = depths.join(components.toDF("shape_id", "component"), "shape_id")
    return _with_component_stats(members, "chain_id", "chain_size").select(
        "shape_id", CODE_COLUMN, "chain_id", "chain_size", "depth"
    )


def find_landmasses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group boundaries into connected components to find islands and shapes isolated by gaps."""
    index = ShapePairs(Register(spark, data_dir).table("boundary_shapes"))
    intersecting_pairs, nearby_pairs = index.within_reach(
        gaps.TOUCH_TOLERANCE_DEG, any_codes=True
    )
    adjacent_pairs = union_by_name(intersecting_pairs, nearby_pairs)
    nodes = index.members.groupBy("copy_of").agg(
        F.min("shape_id").alias("node"), count("*").alias("copies")
    )
    edges = stage(
        adjacent_pairs.join(nodes.toDF("copy_a", "a", "copies_a"), "copy_a")
        .join(nodes.toDF("copy_b", "b", "copies_b"), "copy_b")
        .select("a", "b", "copies_a", "copies_b")
    )
    neighbours = edges.select("a", "copies_b").union(edges.select("b", "copies_a"))
    node_components = (
        nodes.join(
            neighbours.groupBy("a").sum("copies_b").toDF("node", "others"),
            "node",
            "left",
        )
        .join(connected_components(edges.select("a", "b")), "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .withColumn("neighbour_count", zeroifnull("others") + col("copies") - 1)
    )
    members = attach(index.members, node_components, ["copy_of"])
    return _with_component_stats(members, "landmass_id", "shape_count").select(
        "shape_id", CODE_COLUMN, "landmass_id", "shape_count", "neighbour_count"
    )


def find_shared_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the adjacency table: code pairs that share segments, with their border length."""
    segment_length = planar_distance_metres(
        col("x2") - col("x1"), col("y2") - col("y1")
    )
    borders = stage(
        group_by_shared_parts(
            to_segments(
                Register(spark, data_dir).spread("boundary_shapes"), [CODE_COLUMN]
            ),
            SEGMENT_COLUMNS,
            count("*").alias("segment_count"),
            F.sum(segment_length).alias("border_m"),
        )
    )
    return (
        borders.withColumnRenamed(CODE_COLUMN, "istat_a")
        .join(borders.select("group", col(CODE_COLUMN).alias("istat_b")), "group")
        .filter("istat_a < istat_b")
        .groupBy("istat_a", "istat_b")
        .agg(*sums("segment_count", "border_m"))
    )


def find_coverage_holes(
    spark: SparkSession, data_dir: str, *, max_area_deg2: float = 1e-4
) -> DataFrame:
    """Find slivers and small enclosed areas that are not covered by any municipality."""
    holes = find_uncovered_holes(_load_repaired_shapes(spark, data_dir), max_area_deg2)
    return holes.filter(col("area_deg2") > NEGLIGIBLE_AREA_DEG2)


def dissolve_provinces(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Dissolve municipalities into one geometry per province and publish them as GeoParquet."""
    shapes = _load_repaired_shapes(spark, data_dir).withColumn(
        "province", extract_province_code(col(CODE_COLUMN))
    )
    shapes = shapes.dropna(subset=["province", "was_invalid"])
    counts = shapes.groupBy("province").agg(
        count_distinct(CODE_COLUMN).alias("municipality_count")
    )
    provinces = with_bbox(dissolve(shapes, "province").dropna()).withColumn(
        "area_deg2", measures("geometry")["area_deg2"]
    )
    with Output(spark, output_dir, "provinces").replacing() as folder:
        published = write_geoparquet(provinces.join(counts, "province"), folder).read()
    return published.select(
        "province", "municipality_count", "area_deg2", "bbox.*", "geometry"
    )


def _load_repaired_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_shapes(repaired(Register(spark, data_dir).spread("boundary_shapes")))


def _find_intersecting_pairs(shapes: DataFrame) -> DataFrame:
    index = ShapePairs(shapes)
    relations = index.candidates().select(
        "*", expand_struct(relation("geometry_a", "geometry_b"))
    )
    return index.by_code(relations.filter("meeting"))


def _with_component_stats(
    members: DataFrame, id_column: str, size_column: str
) -> DataFrame:
    """Add the minimum ``shape_id`` and the size of each row's ``component``."""
    members = stage(members)
    component_stats = members.groupBy("component").agg(
        F.min("shape_id").alias(id_column), count("*").alias(size_column)
    )
    return attach(members, component_stats, ["component"])
