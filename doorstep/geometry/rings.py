"""Ring measurement and clipping. An open ring does not repeat its first vertex."""

from collections.abc import Iterator
from math import floor

import numpy as np

from doorstep.geometry import wkb
from doorstep.geometry.wkb import Polygon, Ring

Box = tuple[float, float, float, float]


def cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.real * b.imag - a.imag * b.real


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.real * b.real + a.imag * b.imag


def following(ring: Ring) -> Ring:
    """Return the next vertex for each vertex in the ring, wrapping around at the end."""
    return np.concatenate((ring[1:], ring[:1]))


def to_open_ring(ring: Ring) -> Ring:
    """Remove the closing vertex and consecutive duplicate vertices."""
    deduplicated = ring[ring != following(ring)]
    return deduplicated if len(deduplicated) else ring[:1]


def open_polygons(geometry: bytes | None) -> list[Polygon]:
    return [
        [to_open_ring(ring) for ring in polygon]
        for polygon in wkb.read(geometry)
        if polygon
    ]


def open_rings(geometry: bytes | None) -> list[Ring]:
    return [ring for ring in flattened(open_polygons(geometry)) if len(ring)]


def flattened(polygons: list[Polygon]) -> list[Ring]:
    return [ring for polygon in polygons for ring in polygon]


def concat_vertices(rings: list[Ring]) -> np.ndarray:
    return np.concatenate([np.empty(0, complex), *rings])


def edges(rings: list[Ring]) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end points of every edge of the open rings, in ring order."""
    return concat_vertices(rings), concat_vertices([following(ring) for ring in rings])


def bounds(points: np.ndarray, margin: float = 0.0) -> Box:
    x, y = points.real, points.imag
    return x.min() - margin, y.min() - margin, x.max() + margin, y.max() + margin


def intersects_box(start: np.ndarray, end: np.ndarray, box: Box) -> np.ndarray:
    """Return a mask of the segments whose bounding boxes intersect ``box``."""
    xmin, ymin, xmax, ymax = box
    return (
        (np.maximum(start.real, end.real) >= xmin)
        & (np.maximum(start.imag, end.imag) >= ymin)
        & (np.minimum(start.real, end.real) <= xmax)
        & (np.minimum(start.imag, end.imag) <= ymax)
    )


def signed_area(ring: Ring) -> float:
    """Return the area, positive if counter-clockwise. Uses the first vertex as origin for precision."""
    translated = ring - ring[:1]
    return float(cross(translated, following(translated)).sum()) / 2


def orient_polygons(polygons: list[Polygon]) -> list[Polygon]:
    """Orient shells counter-clockwise and holes clockwise, so the interior is on the left."""
    return [
        [
            ring if (signed_area(ring) > 0) == (i == 0) else ring[::-1]
            for i, ring in enumerate(polygon)
        ]
        for polygon in polygons
    ]


def area(polygons: list[Polygon]) -> float:
    """Return the total area of the polygons, which must be valid."""
    return float(sum(map(signed_area, flattened(orient_polygons(polygons)))))


def cut_into_cells(
    rings: list[Ring],
    size: float,
    margin: float = 0.0,
    corners: list[int] | None = None,
) -> Iterator[tuple[int, int, list[Ring]]]:
    """Clip open rings to each square grid cell they overlap, preserving winding numbers inside it.

    Rings keep their list index and are empty for cells they do not overlap. Bisecting the cell
    range keeps the cost near ``vertices * log(cells)``. ``corners`` holds the x and y indices of
    the first and last cell.
    """

    def subdivide(parts: list[Ring], min_cell: list[int], max_cell: list[int]):
        if not any(len(part) for part in parts):
            return
        if min_cell == max_cell:
            yield *min_cell, parts
            return
        axis = int(max_cell[1] - min_cell[1] > max_cell[0] - min_cell[0])
        lower_max = list(max_cell)
        upper_min = list(min_cell)
        upper_min[axis] = (min_cell[axis] + max_cell[axis] + 1) // 2
        lower_max[axis] = upper_min[axis] - 1
        grid_line = upper_min[axis] * size
        yield from subdivide(
            [_clip_to_half_plane(part, axis, grid_line + margin, -1) for part in parts],
            min_cell,
            lower_max,
        )
        yield from subdivide(
            [_clip_to_half_plane(part, axis, grid_line - margin, 1) for part in parts],
            upper_min,
            max_cell,
        )

    if rings:
        corners = corners or [
            floor(value / size) for value in bounds(concat_vertices(rings))
        ]
        yield from subdivide(rings, corners[:2], corners[2:])


def _clip_to_half_plane(ring: Ring, axis: int, grid_line: float, side: int) -> Ring:
    """Clip a ring to one side of a grid line with a single Sutherland-Hodgman pass."""
    get_coord = np.imag if axis else np.real
    signed_dist = (get_coord(ring) - grid_line) * side
    if not (signed_dist > 0).any():
        return ring[:0]
    crossing_idx = np.flatnonzero(signed_dist * following(signed_dist) < 0)
    # Sort the endpoints so that rings sharing an edge compute exactly the same intersection.
    start, end = np.sort([ring[crossing_idx], following(ring)[crossing_idx]], axis=0)
    intersections = start + (end - start) * (
        (grid_line - get_coord(start)) / get_coord(end - start)
    )
    get_coord(intersections)[:] = grid_line
    return to_open_ring(
        np.insert(ring, crossing_idx + 1, intersections)[
            np.insert(signed_dist >= 0, crossing_idx + 1, True)
        ]
    )
