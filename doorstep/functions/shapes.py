"""Column functions for WKB polygons. Null, empty and unparseable geometries count as missing."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

from doorstep.arrays import counts_to_offsets
from doorstep.batches import to_list_array, to_complex_points, batch_udf
from doorstep.functions.shape_batch import ShapeBatch
from doorstep.geometry import pairs, rings, validity, wkb
from doorstep.schema import BBOX_TYPE, BOUNDS_COLUMNS

RING_TYPE = "array<struct<x:double,y:double>>"
GAP_FIELDS = ("gap_deg", "mid_longitude", "mid_latitude")
GAP_TYPE = "struct<gap_deg:double,mid_longitude:double,mid_latitude:double>"

# Large enough to amortise NumPy's per-call overhead, small enough to limit intermediate array sizes.
_SHAPES_PER_CHUNK = 32


@batch_udf("boolean")
def has_geometry(geometry: pa.Array) -> pa.Array:
    return pa.array(ShapeBatch(geometry).present)


@batch_udf("string")
def read_error(geometry: pa.Array) -> pa.Array:
    """Return the WKB polygon parse error, or null if the input is null or parses successfully."""
    return ShapeBatch(geometry).problems()


@batch_udf(BBOX_TYPE)
def envelope(geometry: pa.Array) -> pa.Array:
    return _compute_envelopes(ShapeBatch(geometry))


@batch_udf(f"struct<readable:boolean,bbox:{BBOX_TYPE}>")
def checked_envelope(geometry: pa.Array) -> pa.Array:
    """Return whether the WKB is parseable along with its envelope, decoding it only once."""
    shapes = ShapeBatch(geometry)
    columns = [shapes.problems().is_null(), _compute_envelopes(shapes)]
    return pa.StructArray.from_arrays(columns, ["readable", "bbox"])


@batch_udf(
    "struct<polygon_count:int,area_deg2:double,longitude:double,latitude:double>"
)
def measures(geometry: pa.Array) -> pa.Array:
    """Compute the polygon count, planar area and centroid of a valid geometry."""
    shapes = ShapeBatch(geometry)
    ring_areas, moments = shapes.ring_moments()
    signs = np.where(shapes.runs_backwards(ring_areas), -1, 1)
    area, moment_x, moment_y = (
        np.bincount(shapes.ring_shape, signs * values, shapes.count).astype(float)
        for values in (ring_areas, moments.real, moments.imag)
    )
    polygon_counts = np.bincount(
        shapes.polygon_shape[shapes.polygon_sizes > 0], minlength=shapes.count
    )
    centroid = (
        pa.array(moment / np.where(area, area, 1), mask=area == 0)
        for moment in (moment_x, moment_y)
    )
    field_names = ["polygon_count", "area_deg2", "longitude", "latitude"]
    return pa.StructArray.from_arrays(
        [polygon_counts.astype(np.int32), area, *centroid], field_names
    )


@batch_udf("binary")
def interior_on_left(geometry: pa.Array) -> pa.Array:
    """Orient shells counter-clockwise and holes clockwise."""
    shapes = ShapeBatch(geometry)
    return shapes.with_reversed(shapes.runs_backwards(shapes.ring_moments()[0]))


@batch_udf("string")
def invalid_reason(geometry: pa.Array) -> pa.Array:
    """Return one violated OGC validity rule, or null if the geometry is valid or missing."""
    return pa.array(
        [reason for _, reason in _parse_and_validate(geometry)], pa.string()
    )


@batch_udf("struct<was_invalid:boolean,repaired:binary,repair_problem:string>")
def repair(geometry: pa.Array) -> pa.Array:
    """Flag invalid geometries and, for those only, return the repaired WKB or the repair error."""
    rows = []
    for shape_rings, reason in _parse_and_validate(geometry):
        rows.append({"was_invalid": bool(reason) if shape_rings else None})
        try:
            rows[-1]["repaired"] = reason and wkb.write_closed(
                validity.even_odd_polygons(shape_rings)
            )
        except ArithmeticError as error:
            rows[-1]["repair_problem"] = str(error)
    fields = {
        "was_invalid": pa.bool_(),
        "repaired": pa.binary(),
        "repair_problem": pa.string(),
    }
    return pa.array(rows, pa.struct(fields))


@batch_udf("double")
def distance(a: pa.Array, b: pa.Array) -> pa.Array:
    """Compute the unbounded distance between geometries in degrees. Builds two trees per pair."""
    parsed_columns = (map(rings.open_rings, column.to_pylist()) for column in (a, b))
    return pa.array(
        [pairs.shortest_line(*pair, np.inf)[0] for pair in zip(*parsed_columns)],
        pa.float64(),
    )


@batch_udf(
    "struct<meeting:boolean,sharing_interior:boolean,nested:boolean,overlap_deg2:double>"
)
def relation(a: pa.Array, b: pa.Array) -> pa.Array:
    """Compute the spatial relationship between two valid geometries."""
    shapes_a, shapes_b = (
        (rings.open_rings(value.as_py()) for value in column) for column in (a, b)
    )
    relations = map(pairs.relate, batched(zip(shapes_a, shapes_b), _SHAPES_PER_CHUNK))
    columns = [np.concatenate(chunks) for chunks in zip(*relations)]
    return pa.StructArray.from_arrays(columns, pairs.SpatialRelations._fields)


@batch_udf(f"array<array<{RING_TYPE}>>")
def to_polygons(geometry: pa.Array) -> pa.Array:
    """Decode WKB into arrays nested by polygon, ring and vertex, keeping vertices as stored."""
    shapes = ShapeBatch(geometry)
    vertices = pa.StructArray.from_arrays(
        [shapes.points.real, shapes.points.imag], "xy"
    )
    polygons = to_list_array(
        shapes.polygon_sizes, to_list_array(shapes.ring_sizes, vertices)
    )
    return to_list_array(
        np.bincount(shapes.polygon_shape, minlength=shapes.count), polygons
    )


@batch_udf("binary")
def from_polygons(shapes: pa.Array) -> pa.Array:
    """Encode nested vertex arrays as little-endian WKB, or null if there are no polygons."""
    polygons = _regroup_by_lists(
        rings_from_arrow(shapes.flatten().flatten()), shapes.flatten()
    )
    return pa.array(map(wkb.write, _regroup_by_lists(polygons, shapes)), pa.binary())


def rings_to_arrow(ring_list: list[wkb.Ring]) -> pa.ListArray:
    points = rings.concat_vertices(ring_list)
    return to_list_array(
        map(len, ring_list),
        pa.StructArray.from_arrays([points.real, points.imag], "xy"),
    )


def rings_from_arrow(list_array: pa.ListArray) -> list[wkb.Ring]:
    return _regroup_by_lists(
        to_complex_points(*list_array.flatten().flatten()), list_array
    )


def compute_bounding_boxes(points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute the bounding box of each offset-delimited slice of points, or null if it is empty."""
    non_empty = np.diff(offsets) > 0
    bounds = [
        reducer.reduceat(coords, offsets[:-1][non_empty])
        for reducer in (np.minimum, np.maximum)
        for coords in (points.real, points.imag)
    ]
    row_indices = pa.array(np.cumsum(non_empty) - 1, mask=~non_empty)
    return pa.StructArray.from_arrays(bounds, BOUNDS_COLUMNS).take(row_indices)


def _compute_envelopes(shapes: ShapeBatch) -> pa.Array:
    point_counts = np.bincount(
        shapes.ring_shape[shapes.point_ring], minlength=shapes.count
    )
    return compute_bounding_boxes(shapes.points, counts_to_offsets(point_counts))


def _parse_and_validate(
    geometry: pa.Array,
) -> Iterator[tuple[list[wkb.Ring], str | None]]:
    """Yield each geometry's open rings and one validity error, or None if it has no errors."""
    for shapes in batched(
        map(rings.open_polygons, geometry.to_pylist()), _SHAPES_PER_CHUNK
    ):
        yield from zip(map(rings.flattened, shapes), _find_validity_errors(shapes))


def _find_validity_errors(shapes: Sequence[list[wkb.Polygon]]) -> list[str | None]:
    """Validate a batch. A shape whose noding does not converge is invalid but does not fail the rest."""
    try:
        simple_flags = validity.are_simple_rings(
            [rings.flattened(shape) for shape in shapes]
        )
        return [
            validity.find_validity_error(s) if s and not is_simple else None
            for s, is_simple in zip(shapes, simple_flags)
        ]
    except ArithmeticError as error:
        return (
            [str(error)]
            if len(shapes) == 1
            else [_find_validity_errors([s])[0] for s in shapes]
        )


def _regroup_by_lists(items: list | np.ndarray, list_array: pa.ListArray) -> list:
    end_offsets = np.cumsum(list_array.value_lengths().fill_null(0).to_numpy()).tolist()
    return [items[start:end] for start, end in zip([0, *end_offsets], end_offsets)]
