"""Spatial joins as equi-joins on grid cells.

Each bounding box is assigned to the finest grid level whose cells are at least as large as the box.
It therefore spans at most four cells regardless of its size, and no cell size needs tuning.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sha2,
    some,
    struct,
    when,
    xxhash64,
)

from doorstep.batches import stage_shapes
from doorstep.functions.columns import evaluate_once
from doorstep.functions.shapes import GAP_FIELDS, envelope
from doorstep.functions.stretches import path_gap, to_stretches
from doorstep.operators.joins import (
    attach,
    broadcast_if_small,
    prevent_broadcast,
    union_by_name,
)
from doorstep.operators.validation import Boundaries
from doorstep.schema import CODE_COLUMN, POINT_COLUMNS
from doorstep.session import stage, get_parallelism
from doorstep.units import EPSILON_DEG

_CELL_KEY = ["cell_size", "cell_x", "cell_y"]
_BOXES_PER_SLICE = 256


class ShapePairs:
    """Spatial index that finds candidate shape pairs, deduplicating identical geometries.

    ``members`` maps each shape to its group of duplicates, keyed by the geometry hash ``copy_of``.
    """

    def __init__(self, shapes: DataFrame):
        shapes_with_bbox = stage_shapes(
            shapes.select(
                "shape_id",
                CODE_COLUMN,
                "geometry",
                sha2("geometry", 256).alias("copy_of"),
                evaluate_once(envelope("geometry").alias("box")),
            ).filter("box IS NOT NULL")
        )
        self.members = shapes_with_bbox.select("copy_of", "shape_id", CODE_COLUMN)
        self._shapes = shapes_with_bbox
        self._groups = shapes_with_bbox.groupBy("copy_of", "box").agg(
            array(F.min(CODE_COLUMN), F.max(CODE_COLUMN)).alias("codes"),
            first("geometry").alias("geometry"),
        )

    def candidates(self) -> DataFrame:
        """Return one row per pair of groups whose bounding boxes intersect.

        The columns are ``copy_a``, ``geometry_a``, ``copy_b`` and ``geometry_b``. Self-pairs are
        included. A pair is kept only if its members have at least two distinct codes.
        """
        pairs = _join_intersecting_boxes(
            stage(_assign_grid_level(self._groups.drop("geometry"), 0.0))
        )
        pairs = pairs.filter(_codes_differ()).selectExpr(
            "a.copy_of copy_a", "b.copy_of copy_b"
        )
        for side in "ab":
            column_names = f"copy_{side}", f"geometry_{side}"
            geometries = self._groups.select("copy_of", "geometry").toDF(*column_names)
            pairs = pairs.join(geometries, f"copy_{side}")
        return pairs.repartition(
            get_parallelism(pairs.sparkSession), "copy_a", "copy_b"
        )

    def within_reach(
        self, max_distance: float, any_codes: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return the unique pairs of distinct groups within ``max_distance``, as two DataFrames.

        Both have ``copy_a`` and ``copy_b``. The first holds pairs that a single vertex proves to
        intersect: it is a ``landmark`` of both shapes, or it lies inside the other shape. This
        resolves most neighbours without shuffling any geometry. For the second, only the nearby
        boundary sections (stretches) are joined and measured; it adds ``gap_deg``, which may be 0,
        and the gap's midpoint. Unless ``any_codes`` is set, a pair needs two distinct codes.
        """
        stretches = posexplode(to_stretches("geometry")).alias("number", "stretch")
        stretches = self._groups.select("copy_of", "codes", stretches).select(
            "*", "stretch.*"
        )
        shape_boxes = self._groups.drop("geometry")
        grid_boxes = stage_shapes(
            _assign_grid_level(
                union_by_name(stretches.drop("stretch"), shape_boxes), max_distance / 2
            )
        )

        a, b = col("a"), col("b")
        container_key = when(a.number.isNull() & b.opens_ring, a.copy_of)
        container_key = container_key.when(b.number.isNull() & a.opens_ring, b.copy_of)
        stretch_indices = when(
            (a.number + b.number).isNotNull(), array(a.number, b.number)
        )
        nearby_pairs = (
            _join_intersecting_boxes(grid_boxes.drop("path"))
            .filter((a.copy_of != b.copy_of) & (lit(any_codes) | _codes_differ()))
            .filter(container_key.isNotNull() | stretch_indices.isNotNull())
            .select(
                a.copy_of.alias("copy_a"),
                b.copy_of.alias("copy_b"),
                stretch_indices.alias("numbers"),
                (a.landmark == b.landmark).alias("shared"),
                container_key.alias("copy_of"),
                *(
                    coalesce(a.landmark, b.landmark)[axis].alias(axis)
                    for axis in POINT_COLUMNS
                ),
            )
        )
        pairs = (
            self._boundaries.with_containment(nearby_pairs)
            .groupBy("copy_a", "copy_b")
            .agg(
                some(coalesce("shared", "inside")).alias("meeting"),
                collect_list("numbers").alias("numbers"),
            )
        )
        unresolved_pairs = pairs.filter("NOT meeting").withColumn(
            "numbers", explode("numbers")
        )
        return pairs.filter("meeting").select("copy_a", "copy_b"), _measure_gaps(
            unresolved_pairs, grid_boxes, max_distance
        )

    def by_code(self, group_results: DataFrame) -> DataFrame:
        """Expand symmetric group-pair results to shape pairs with ``istat_a < istat_b``."""
        result_columns = group_results.drop(
            "copy_a", "copy_b", "geometry_a", "geometry_b"
        ).columns
        permutations = array(array("copy_a", "copy_b"), array("copy_b", "copy_a"))
        pairs = group_results.select(
            *result_columns, explode(array_distinct(permutations)).alias("pair")
        )
        pairs = pairs.withColumns({"copy_a": col("pair")[0], "copy_b": col("pair")[1]})
        # Join codes before shapes to avoid a cross product of duplicates that share a code.
        codes = prevent_broadcast(
            self.members.select("copy_of", CODE_COLUMN).distinct()
        )
        members = prevent_broadcast(self.members)
        return (
            pairs.join(codes.toDF("copy_a", "istat_a"), "copy_a")
            .join(codes.toDF("copy_b", "istat_b"), "copy_b")
            .filter("istat_a < istat_b")
            .join(members.toDF("copy_a", "shape_a", "istat_a"), ["copy_a", "istat_a"])
            .join(members.toDF("copy_b", "shape_b", "istat_b"), ["copy_b", "istat_b"])
            .select("shape_a", "shape_b", "istat_a", "istat_b", *result_columns)
        )

    def enclosing_codes(self, points: DataFrame) -> DataFrame:
        """Return the codes of the shapes that strictly contain each distinct point."""
        boxes = _assign_grid_level(
            self._shapes.select("copy_of", CODE_COLUMN, "box").dropna(), 0.0
        )
        candidates = _join_containing_boxes(
            points, prevent_broadcast(boxes.distinct()), _distinct_cell_sizes(boxes)
        )
        matches = self._boundaries.with_containment(candidates).filter("inside")
        return matches.select(*POINT_COLUMNS, CODE_COLUMN).distinct()

    @cached_property
    def _boundaries(self) -> Boundaries:
        return Boundaries(self._shapes, "copy_of")


def find_covering_codes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the codes whose shapes cover each distinct point, with a strict ``inside`` flag."""
    boxes = shapes.select(
        CODE_COLUMN, evaluate_once(envelope("geometry").alias("box"))
    ).dropna()
    boxes = stage(_assign_grid_level(boxes.distinct(), 0.0))
    candidates = _join_containing_boxes(
        points, boxes, _distinct_cell_sizes(boxes)
    ).distinct()
    return (
        Boundaries(shapes)
        .with_containment(candidates)
        .filter("covered")
        .drop("covered")
    )


def _join_containing_boxes(
    points: DataFrame, boxes: DataFrame, cell_sizes: Column
) -> DataFrame:
    """Join each distinct point to the attributes of every grid-indexed box that contains it."""
    x = col("longitude")
    y = col("latitude")
    box = col("box")
    return (
        points.select(*POINT_COLUMNS)
        .distinct()
        .withColumn("cell_size", explode(cell_sizes))
        .withColumns({"cell_x": _cell(x), "cell_y": _cell(y)})
        .join(_explode_grid_cells(boxes), _CELL_KEY)
        .filter(x.between(box.xmin, box.xmax) & y.between(box.ymin, box.ymax))
        .drop("box", *_CELL_KEY)
    )


def _measure_gaps(
    pairs: DataFrame, stretches: DataFrame, max_distance: float
) -> DataFrame:
    """Return each pair's shortest line between the stretches indexed by ``numbers``.

    Ties are broken by taking the most south-westerly line.
    """
    for index, side in enumerate("ab"):
        column_names = f"copy_{side}", f"number_{side}", f"path_{side}"
        paths = prevent_broadcast(
            stretches.select("copy_of", "number", "path").toDF(*column_names)
        )
        pairs = pairs.withColumn(column_names[1], col("numbers")[index]).join(
            paths, list(column_names[:2])
        )
    gaps = (
        pairs.select(
            "*",
            evaluate_once(
                path_gap("path_a", "path_b", lit(max_distance)).alias("line")
            ),
        )
        .dropna(subset="line")
        .groupBy("copy_a", "copy_b")
        .agg(collect_list("line").alias("lines"))
    )
    for field in GAP_FIELDS:
        min_value = evaluate_once(array_min(col("lines")[field]).alias(field))
        tied_lines = F.filter(
            "lines", lambda line: line[field] <= col(field) + EPSILON_DEG
        )
        gaps = gaps.select("*", min_value).withColumn("lines", tied_lines)
    return gaps.drop("lines")


def _codes_differ() -> Column:
    codes = concat("a.codes", "b.codes")
    return array_min(codes) < array_max(codes)


def _join_intersecting_boxes(boxes: DataFrame) -> DataFrame:
    """Self-join grid-indexed boxes on intersection, returning structs ``a`` and ``b``.

    Pairs are ordered so that ``a.copy_of <= b.copy_of``, and each pair of boxes from different
    groups appears once. Skewed cells are salted to spread their join across tasks.
    """
    payload_columns = boxes.drop("cell_size", "box").columns
    packed_boxes = boxes.select(
        "cell_size", "box", struct(*payload_columns).alias("row")
    )
    build_side = _explode_grid_cells(packed_boxes)
    salt_counts = build_side.groupBy(*_CELL_KEY).agg(
        ceil(count("*") / _BOXES_PER_SLICE).alias("slices")
    )
    # Safe to collect: a double has only about two thousand exponents, which bounds the grid levels.
    max_salts_by_level = dict(
        salt_counts.groupBy("cell_size").agg(F.max("slices")).collect()
    )
    probe_side = _explode_grid_cells(
        packed_boxes.withColumnRenamed("cell_size", "own_size")
        .withColumn(
            "cell_size", explode(lit(sorted(max_salts_by_level)).cast("array<double>"))
        )
        .filter("cell_size >= own_size")
    ).withColumnsRenamed({"row": "prober", "box": "probe"})

    join_keys = _CELL_KEY
    if max(max_salts_by_level.values(), default=1) > 1:
        skewed_cells = broadcast_if_small(stage(salt_counts.filter("slices > 1")))
        join_keys = [*_CELL_KEY, "slice"]
        build_side, probe_side = (
            attach(side, skewed_cells, _CELL_KEY).fillna(1, "slices")
            for side in (build_side, probe_side)
        )
        build_side = build_side.withColumn("slice", pmod(xxhash64("row"), "slices") + 1)
        probe_side = probe_side.withColumn("slice", explode(sequence(lit(1), "slices")))
        probe_side = probe_side.repartition(
            get_parallelism(boxes.sparkSession), *join_keys
        )

    a, b, probe_row, build_row = map(col, ("probe", "box", "prober", "row"))
    west = greatest(a.xmin, b.xmin)
    south = greatest(a.ymin, b.ymin)
    is_ordered = probe_row.copy_of <= build_row.copy_of
    return (
        probe_side.join(prevent_broadcast(build_side), join_keys)
        .filter((col("own_size") < col("cell_size")) | is_ordered)
        .filter((west <= least(a.xmax, b.xmax)) & (south <= least(a.ymax, b.ymax)))
        # Two boxes can share four cells; deduplicate by keeping the one with the overlap's corner.
        .filter((_cell(west) == col("cell_x")) & (_cell(south) == col("cell_y")))
        .select(
            when(is_ordered, probe_row).otherwise(build_row).alias("a"),
            when(is_ordered, build_row).otherwise(probe_row).alias("b"),
        )
    )


def _assign_grid_level(boxes: DataFrame, margin: float) -> DataFrame:
    """Pad each ``box`` by ``margin`` and add the ``cell_size`` of its grid, a power of two."""
    box, margin = col("box"), margin + EPSILON_DEG
    padded_box = struct(
        *((box[bound] - margin).alias(bound) for bound in ("xmin", "ymin")),
        *((box[bound] + margin).alias(bound) for bound in ("xmax", "ymax")),
    )
    size = greatest(box.xmax - box.xmin, box.ymax - box.ymin, lit(margin))
    return boxes.withColumn("box", padded_box).withColumn(
        "cell_size", F.pow(2, ceil(log2(size)))
    )


def _distinct_cell_sizes(boxes: DataFrame) -> Column:
    """Return the distinct cell sizes as an array literal.

    A double has only about two thousand exponents, which bounds the array's length.
    """
    return lit(sorted(boxes.agg(collect_set("cell_size")).first()[0])).cast(
        "array<double>"
    )


def _cell(coordinate: Column) -> Column:
    return floor(coordinate / col("cell_size"))


def _explode_grid_cells(boxes: DataFrame) -> DataFrame:
    box = col("box")
    x_cells = sequence(_cell(box.xmin), _cell(box.xmax))
    y_cells = sequence(_cell(box.ymin), _cell(box.ymax))
    return boxes.withColumn("cell_x", explode(x_cells)).withColumn(
        "cell_y", explode(y_cells)
    )
