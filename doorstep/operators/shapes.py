"""Transformations on boundary tables: explode, reproject, repair and patch geometries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from doorstep.functions.columns import expand_struct
from doorstep.functions.projection import ring_to_lonlat
from doorstep.functions.shapes import (
    envelope,
    from_polygons,
    has_geometry,
    repair,
    to_polygons,
)
from doorstep.operators.joins import attach
from doorstep.schema import CODE_COLUMN

SEGMENT_COLUMNS = ("x1", "y1", "x2", "y2")


def with_bbox(shapes: DataFrame) -> DataFrame:
    return shapes.withColumn("bbox", envelope("geometry"))


def copy_id() -> Column:
    """Return a deduplication key that is equal for rows with the same code and geometry."""
    return concat_ws("/", sha2("geometry", 256), CODE_COLUMN)


def deduplicate_shapes(shapes: DataFrame) -> DataFrame:
    """Deduplicate by :func:`copy_id`, adding it as ``shape_id`` and the row count as ``copies``."""
    deduplicated = shapes.groupBy(CODE_COLUMN, "geometry").agg(
        count("*").alias("copies")
    )
    return deduplicated.withColumn("shape_id", copy_id())


def to_vertices(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode shapes to one row per stored vertex with 0-based polygon, ring and vertex indexes."""
    return (
        shapes.select(
            *keys, posexplode(to_polygons("geometry")).alias("polygon_no", "polygon")
        )
        .select("*", posexplode("polygon").alias("ring_no", "ring"))
        .select("*", posexplode("ring").alias("vertex_no", "vertex"))
        .select(
            *keys,
            "polygon_no",
            "ring_no",
            "vertex_no",
            col("vertex.x").alias("longitude"),
            col("vertex.y").alias("latitude"),
        )
    )


def from_vertices(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebuild shapes from :func:`to_vertices` rows. Index gaps become empty rings or polygons."""

    def collect_by_index(index_col: str, part_col: str) -> Column:
        return map_from_entries(collect_list(struct(index_col, part_col))).alias(
            "parts"
        )

    parts_array = transform(
        sequence(lit(0), array_max(map_keys("parts"))),
        lambda index: coalesce(try_element_at("parts", index), array()),
    )
    vertex = struct("vertex_no", struct("longitude", "latitude").alias("point"))
    return (
        vertices.repartition(*keys)
        .groupBy(*keys, "polygon_no", "ring_no")
        .agg(sort_array(collect_list(vertex))["point"].alias("ring"))
        .groupBy(*keys, "polygon_no")
        .agg(collect_by_index("ring_no", "ring"))
        .withColumn("polygon", parts_array)
        .groupBy(*keys)
        .agg(collect_by_index("polygon_no", "polygon"))
        .select(*keys, from_polygons(parts_array).alias("geometry"))
    )


def to_segments(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode shapes to one row per ring edge, with (x1, y1) < (x2, y2) in lexicographic order.

    ``direction`` is 1 if the ring runs from (x1, y1) to (x2, y2), and -1 otherwise.
    """
    ring = col("ring")
    a, b = col("vertex"), col("following")
    is_ascending = (a.x < b.x) | ((a.x == b.x) & (a.y < b.y))
    return (
        shapes.select(*keys, explode(flatten(to_polygons("geometry"))).alias("ring"))
        .select("*", posexplode(ring).alias("number", "vertex"))
        .select(*keys, a, ring[(col("number") + 1) % size(ring)].alias("following"))
        .filter((a.x != b.x) | (a.y != b.y))
        .select(
            *keys,
            *(
                when(is_ascending, a[axis]).otherwise(b[axis]).alias(f"{axis}1")
                for axis in "xy"
            ),
            *(
                when(is_ascending, b[axis]).otherwise(a[axis]).alias(f"{axis}2")
                for axis in "xy"
            ),
            when(is_ascending, 1).otherwise(-1).alias("direction"),
        )
    )


def reproject_shapes(shapes: DataFrame) -> DataFrame:
    """Reproject every vertex from UTM 32N metres to longitude and latitude."""
    reprojected = transform(
        "geometry", lambda polygon: transform(polygon, ring_to_lonlat)
    )
    decoded = shapes.withColumn("geometry", to_polygons("geometry"))
    return decoded.withColumn("geometry", from_polygons(reprojected))


def repaired(shapes: DataFrame, known_valid: Column | bool = False) -> DataFrame:
    """Add ``was_invalid`` and make every geometry valid, or null if it encloses no area.

    Valid geometries stay byte-identical; invalid ones are rebuilt with the even-odd rule. If the
    repair fails, the geometry is set to null and ``repair_problem`` holds the reason.
    """
    known_valid = lit(known_valid)
    checked = shapes.select(
        "*", expand_struct(repair(when(~known_valid, col("geometry"))))
    )
    was_invalid = when(known_valid, False).otherwise(col("was_invalid"))
    geometry = when(~was_invalid, col("geometry")).otherwise(col("repaired"))
    return checked.withColumns({"was_invalid": was_invalid, "geometry": geometry}).drop(
        "repaired"
    )


def get_latest_patches(patches: DataFrame) -> DataFrame:
    """Return ``patch_id`` and ``redrawn`` from the latest patch with a geometry for each code."""
    patch = struct("patch_id", col("geometry").alias("redrawn"))
    return (
        patches.filter(has_geometry("geometry"))
        .groupBy(CODE_COLUMN)
        .agg(max_by(patch, struct("issued_at", "patch_id")).alias("patch"))
        .select(CODE_COLUMN, "patch.*")
    )


def apply_patches(shapes: DataFrame, latest_patches: DataFrame) -> DataFrame:
    """Replace the geometry of every shape whose code has a patch, and record the ``patch_id``."""
    joined = attach(
        shapes.drop("patch_id"),
        latest_patches.dropna(subset=CODE_COLUMN),
        [CODE_COLUMN],
    )
    return joined.withColumn("geometry", coalesce("redrawn", "geometry")).drop(
        "redrawn"
    )
