"""Load, convert, repair, update and publish municipality boundaries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count_if,
    isnull,
    lit,
    posexplode,
    radians,
    struct,
    try_divide,
    when,
)

from doorstep.batches import stage_shapes
from doorstep.functions.columns import evaluate_once, expand_struct
from doorstep.functions.projection import utm_to_lonlat
from doorstep.functions.shapes import checked_envelope, measures, read_error
from doorstep.operators.gaps import close_gaps
from doorstep.operators.joins import attach, union_by_name
from doorstep.operators.shapes import (
    copy_id,
    from_vertices,
    apply_patches,
    repaired,
    reproject_shapes,
    to_vertices,
    get_latest_patches,
    with_bbox,
    deduplicate_shapes,
)
from doorstep.operators.simplification import simplify_shapes
from doorstep.operators.validation import Boundaries, is_flagged, with_shape_ids
from doorstep.operators.validity import find_invalid_shapes, repair_suspects
from doorstep.schema import CODE_COLUMN, POINT_COLUMNS
from doorstep.session import stage
from doorstep.sinks.geoparquet import write_geoparquet
from doorstep.sinks.output import Output, write_with_side_tables, write_table
from doorstep.sources.geoparquet import check_metadata, read_geoparquet
from doorstep.sources.register import Register
from doorstep.sources.shapefile import (
    decode_shapes,
    read_layer_records,
    stored_vertices,
)
from doorstep.units import METRES_PER_DEGREE

log = logging.getLogger(__name__)


def build_boundaries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Convert zipped shapefiles to reprojected, repaired GeoParquet boundaries with small gaps closed.

    All bundles are processed as one map, so gaps between bundles are closed too. Unreadable
    bundles, repaired shapes (including failed repairs) and gaps are written to side tables.
    Returns one row per record, read back from the output.
    """
    register = Register(spark, data_dir)
    records = stage_shapes(read_layer_records(register.table("boundary_archives")))
    layer = decode_shapes(records).select(
        struct("bundle_id", "record_no").alias("shape_id"),
        CODE_COLUMN,
        "nome_comune",
        "geometry",
    )
    shapes = stage_shapes(repaired(reproject_shapes(layer)))
    gap_filled, gaps = close_gaps(shapes, register.table("sea_gaps"))
    id_columns = ["shape_id.*", CODE_COLUMN, "nome_comune"]
    result = with_bbox(
        gap_filled.select(*id_columns, "was_invalid", "gap_count", "geometry")
    )
    with Output(spark, output_dir, "boundaries").replacing() as version_dir:
        written = write_with_side_tables(
            lambda: write_geoparquet(result, version_dir),
            version_dir,
            rejected=_get_unreadable_bundles(records),
            repaired=shapes.filter("was_invalid").select(*id_columns, "repair_problem"),
            gaps=gaps,
        )
    log.info("Published %d boundaries to %s", written.row_count, written.path)
    return written.read().drop("bbox")


def read_shapefile(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the municipality layer of every bundle, without repair or reprojection.

    Bundles without a readable layer are written to 'unreadable_bundles' along with their error.
    """
    records = stage_shapes(
        read_layer_records(Register(spark, data_dir).table("boundary_archives"))
    )
    report = Output(spark, output_dir, "unreadable_bundles")
    if unreadable_count := report.publish(_get_unreadable_bundles(records)).count():
        log.warning(
            "%d bundles give no boundaries; see %s", unreadable_count, report.root
        )
    return decode_shapes(records)


def reproject_to_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vertex stored in the bundles, in both UTM 32N metres and WGS84 degrees."""
    records = read_layer_records(Register(spark, data_dir).table("boundary_archives"))
    easting = col("vertex.x")
    northing = col("vertex.y")
    vertices = posexplode(stored_vertices("shape")).alias("vertex_no", "vertex")
    return records.select("bundle_id", "record_no", vertices).select(
        "bundle_id",
        "record_no",
        "vertex_no",
        easting.alias("easting"),
        northing.alias("northing"),
        *utm_to_lonlat(easting, northing),
    )


def convert_geometry(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Explode the boundaries into a vertex table and write them back as little-endian WKB.

    Rings are not repaired or reoriented, so the round trip is lossless. Unreadable geometries are
    quarantined.
    """
    shapes = Register(spark, data_dir).table("boundary_shapes")
    vertices = to_vertices(shapes, ["shape_id"])
    checked = shapes.select("*", evaluate_once(read_error("geometry").alias("problem")))
    Output(spark, output_dir, "converted_boundaries").publish(
        from_vertices(vertices, ["shape_id"]), rejected=checked.dropna(subset="problem")
    )
    return vertices


def publish_boundaries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the current boundaries as GeoParquet with bounding boxes, and read them back.

    Geometries are written byte for byte, even if invalid; only unparseable WKB is set to null.
    """
    shapes = Register(spark, data_dir).table("boundary_shapes")
    shapes_with_bbox = shapes.select("*", expand_struct(checked_envelope("geometry")))
    shapes_with_bbox = shapes_with_bbox.withColumn(
        "geometry", when(col("readable"), col("geometry"))
    )
    with Output(spark, output_dir, "published_boundaries").replacing() as version_dir:
        written = write_geoparquet(shapes_with_bbox.drop("readable"), version_dir)
        check_metadata(spark, written.path)
    return read_geoparquet(spark, written.path)


def find_invalid_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundaries that fail OGC validity checks, each with one rule that it violates."""
    shapes = Register(spark, data_dir).spread("boundary_shapes")
    return find_invalid_shapes(shapes).select(
        "shape_id", CODE_COLUMN, "nome_comune", "reason"
    )


def repair_polygons(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild invalid boundaries from the area they enclose, leaving valid ones byte-identical.

    Under the even-odd rule a bow-tie becomes two polygons, a nested shell becomes a hole, and a
    spike is removed. Invalid shapes are listed in a side table. A failed repair does not fail the
    job: the shape gets a null geometry and a ``repair_problem`` in the side table.
    """
    shapes = repair_suspects(Register(spark, data_dir).spread("boundary_shapes"))
    with Output(spark, output_dir, "repaired_boundaries").replacing() as version_dir:
        stored = write_geoparquet(with_bbox(shapes), version_dir).read()
        repair_report = stored.filter("was_invalid").drop(
            "was_invalid", "geometry", "bbox"
        )
        write_table(repair_report.hint("rebalance"), f"{version_dir}/repaired")
    return stored.select("*", expand_struct(measures("geometry"))).select(
        "shape_id", CODE_COLUMN, "was_invalid", "polygon_count", "area_deg2", "geometry"
    )


def replace_geometries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest boundary patch for each code in a single update of the stored table.

    Patches for unknown codes are not inserted; they are written to the ``unmatched`` side table.
    """
    register = Register(spark, data_dir)
    shapes = register.table("boundary_shapes")
    patches = register.table("boundary_patches")
    updated = apply_patches(shapes, get_latest_patches(patches))
    unmatched = (
        patches.drop("geometry").distinct().join(shapes, CODE_COLUMN, "left_anti")
    )
    return Output(spark, output_dir, "patched_boundaries").publish(
        updated.select("shape_id", CODE_COLUMN, "nome_comune", "patch_id", "geometry"),
        unmatched=unmatched,
    )


def measure_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each boundary's centroid, area and address density.

    Only addresses that have the boundary's code and lie within it are counted.
    """
    register = Register(spark, data_dir)
    shapes = stage(deduplicate_shapes(register.table("boundary_shapes")))
    points = register.located().select("row_id", CODE_COLUMN, *POINT_COLUMNS)
    address_counts = (
        Boundaries(shapes, "shape_id")
        .with_containment(with_shape_ids(points, shapes))
        .groupBy(col("shape_id").alias("copy_id"))
        .agg(count_if("covered").alias("address_count"))
    )
    area_km2 = (
        col("area_deg2") * (METRES_PER_DEGREE / 1000) ** 2 * cos(radians("latitude"))
    )
    return (
        repaired(register.spread("boundary_shapes").withColumn("copy_id", copy_id()))
        .select("shape_id", CODE_COLUMN, "copy_id", expand_struct(measures("geometry")))
        .filter("area_deg2 > 0")
        .transform(attach, address_counts, ["copy_id"])
        .select(
            "shape_id",
            CODE_COLUMN,
            *POINT_COLUMNS,
            area_km2.alias("area_km2"),
            "address_count",
        )
        .fillna(0, "address_count")
        .withColumn("per_km2", try_divide("address_count", "area_km2"))
    )


def simplify_boundaries(
    spark: SparkSession, data_dir: str, *, tolerance_deg: float = 0.0002
) -> DataFrame:
    """Simplify the boundaries for web maps without creating gaps along shared borders.

    Rings are split into arcs at border junctions, and each arc is simplified with Douglas-Peucker.
    """
    shapes = Register(spark, data_dir).spread("boundary_shapes")
    return simplify_shapes(
        shapes.select("shape_id", CODE_COLUMN, "geometry"), tolerance_deg
    )


def diff_boundary_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each code's boundary moves in the next edition.

    ``shift_m`` is the maximum distance from a vertex of either edition to the other's outline. A
    code needs review if this exceeds the address tolerance, or if it appears in only one edition.
    """
    register = Register(spark, data_dir)
    layer = decode_shapes(read_layer_records(register.table("boundary_archives")))
    old = register.spread("boundary_shapes")
    new = stage_shapes(reproject_shapes(layer.select(CODE_COLUMN, "geometry")))

    def measure_vertex_shifts(
        shapes: DataFrame, other_shapes: DataFrame, presence_label: str
    ) -> DataFrame:
        vertices = to_vertices(shapes.dropna(subset=CODE_COLUMN), [CODE_COLUMN])
        return (
            Boundaries(other_shapes)
            .with_edge_distance(vertices)
            .withColumn("presence", lit(presence_label))
        )

    max_shift = F.max("edge_m")
    return stage_shapes(
        union_by_name(
            measure_vertex_shifts(old, new, "old_only"),
            measure_vertex_shifts(new, old, "new_only"),
        )
        .groupBy(CODE_COLUMN, "presence")
        .agg(max_shift.alias("edge_m"))
        .groupBy(CODE_COLUMN)
        .agg(
            when(max_shift.isNull(), F.min("presence"))
            .otherwise("both")
            .alias("presence"),
            max_shift.alias("shift_m"),
        )
        .withColumn("needs_review", isnull("shift_m") | is_flagged(distance="shift_m"))
    )


def _get_unreadable_bundles(records: DataFrame) -> DataFrame:
    return records.dropna(subset="problem").select("bundle_id", "problem")
