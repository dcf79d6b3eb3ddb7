"""Brute-force reference planar geometry that shares no code or algorithms with the library."""

import struct
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

TOLERANCE_DEG = 1e-6 / 111_000


def parse_wkb_polygons(wkb: bytes | None) -> list[list[list[tuple]]]:
    """Parse WKB into polygons, rings and vertices; return [] if null, empty or truncated."""
    offset = 0

    def unpack(fmt: str) -> tuple:
        nonlocal offset
        offset += struct.calcsize(fmt)
        return struct.unpack_from(fmt, wkb, offset - struct.calcsize(fmt))

    def read_geometry() -> list:
        order = "><"[unpack("B")[0]]
        geometry_type, count = unpack(f"{order}II")
        if geometry_type == 6:
            return [read_geometry()[0] for _ in range(count)]
        return [
            [
                [unpack(f"{order}dd") for _ in range(*unpack(f"{order}I"))]
                for _ in range(count)
            ]
        ]

    try:
        return [polygon for polygon in read_geometry() if polygon] if wkb else []
    except struct.error:
        return []


def remove_repeated_vertices(ring: list[tuple]) -> list[tuple]:
    return [a for a, b in pairwise([*ring, ring[0]]) if a != b]


def parse_wkb_rings(wkb: bytes | None) -> list[list[tuple]]:
    return [
        remove_repeated_vertices(ring)
        for polygon in parse_wkb_polygons(wkb)
        for ring in polygon
    ]


def edges_of(shape: bytes | list | None) -> np.ndarray:
    """Return one (x1, y1, x2, y2) row per edge of a WKB geometry or a list of rings."""
    rings = shape if isinstance(shape, list) else parse_wkb_rings(shape)
    rows = [(*a, *b) for ring in rings for a, b in pairwise([*ring, *ring[:1]])]
    return np.array(rows, float).reshape(-1, 4)


def nearest_points_on_edges(
    point: tuple, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest point on each edge and its distance from ``point``."""
    start = edges[:, :2]
    direction = edges[:, 2:] - edges[:, :2]
    t = (((point - start) * direction).sum(axis=1) / (direction**2).sum(axis=1)).clip(
        0, 1
    )
    nearest = start + direction * t[:, None]
    return nearest, np.hypot(*(nearest - point).T)


def contains_point(edges: np.ndarray, point: tuple) -> bool:
    x, y = point
    x1, y1, x2, y2 = edges[(edges[:, 1] > y) != (edges[:, 3] > y)].T
    return bool((x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)).sum() % 2)


def is_strictly_inside(edges: np.ndarray, point: tuple) -> bool:
    return (
        contains_point(edges, point)
        and nearest_points_on_edges(point, edges)[1].min() >= TOLERANCE_DEG
    )


def offset_m(edges: np.ndarray, point: tuple) -> float:
    distance = (
        0.0
        if contains_point(edges, point)
        else float(nearest_points_on_edges(point, edges)[1].min())
    )
    return 0.0 if distance < TOLERANCE_DEG else distance * 111_000


def bounding_box(edges: np.ndarray) -> np.ndarray:
    return np.concatenate([edges[:, :2].min(axis=0), edges[:, :2].max(axis=0)])


def near_bbox_mask(edges: np.ndarray, other: np.ndarray, margin: float) -> np.ndarray:
    """Return a mask of edges whose bounding box is within ``margin`` of that of ``other``."""
    endpoints = edges.reshape(-1, 2, 2)
    vertices = other.reshape(-1, 2)
    low = vertices.min(axis=0) - margin
    high = vertices.max(axis=0) + margin
    return ((endpoints.max(axis=1) >= low) & (endpoints.min(axis=1) <= high)).all(
        axis=1
    )


def shortest_gap(
    a: np.ndarray, b: np.ndarray, margin: float = 0.0021
) -> tuple[float, tuple | None]:
    """Return the distance between two filled shapes and the midpoint of the shortest line.

    Ties are broken by the lowest midpoint x, then y.
    """
    near_a = a[near_bbox_mask(a, b, margin)]
    near_b = b[near_bbox_mask(b, a, margin)]
    candidates = []
    for near, other in ((near_a, b), (near_b, a)):
        for edge in near:
            nearest, distance = nearest_points_on_edges(edge[:2], other)
            if (
                contains_point(other, edge[:2])
                or _crosses(edge, other).any()
                or not distance.min()
            ):
                return 0.0, None
            is_closest = distance < distance.min() + TOLERANCE_DEG
            candidates += zip(
                distance[is_closest], map(tuple, (nearest[is_closest] + edge[:2]) / 2)
            )
    min_distance = min((distance for distance, _ in candidates), default=np.inf)
    tied = [
        midpoint
        for distance, midpoint in candidates
        if distance < min_distance + TOLERANCE_DEG
    ]
    return min_distance, min(
        tied, key=lambda midpoint: (round(midpoint[0], 11), midpoint[1]), default=None
    )


def _turn(x1, y1, x2, y2, x, y):
    return (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)


def _crosses(edge: np.ndarray, others: np.ndarray) -> np.ndarray:
    others = others.T
    return (_turn(*edge, *others[:2]) * _turn(*edge, *others[2:]) < 0) & (
        _turn(*others, *edge[:2]) * _turn(*others, *edge[2:]) < 0
    )


class Trapezoid(NamedTuple):
    """A cell between two x values; ``low`` and ``high`` give its y at the west and east side."""

    west: float
    east: float
    low: tuple
    high: tuple
    owners: frozenset

    @property
    def area(self) -> float:
        return (self.east - self.west) * (sum(self.high) - sum(self.low)) / 2


def decompose_into_trapezoids(shapes: dict[object, np.ndarray]) -> Iterator[Trapezoid]:
    """Split the plane into trapezoids along vertical lines through all vertices and crossings.

    Each cell's ``owners`` are the shapes that cover it under the even-odd rule.
    """
    labels = [label for label, edges in shapes.items() for _ in edges]
    edges = np.concatenate(list(shapes.values()))
    edges = np.where(
        (edges[:, 0] > edges[:, 2])[:, None], edges[:, [2, 3, 0, 1]], edges
    )
    vertex_xs = np.unique(edges[:, [0, 2]]).tolist()

    def interpolate_y(active: np.ndarray, x: float) -> np.ndarray:
        x1, y1, x2, y2 = edges[active].T
        return y1 + (y2 - y1) * (x - x1) / (x2 - x1)

    for start, end in pairwise([vertex_xs[0] - 1, *vertex_xs, vertex_xs[-1] + 1]):
        active = np.flatnonzero((edges[:, 0] <= start) & (edges[:, 2] >= end))
        dy_start, dy_end = (
            np.subtract.outer(*[interpolate_y(active, x)] * 2) for x in (start, end)
        )
        crosses = (dy_start > 1e-13) & (dy_end < -1e-13)
        crossing_xs = (
            start + (end - start) * dy_start[crosses] / (dy_start - dy_end)[crosses]
        )
        for west, east in pairwise(sorted({start, end, *crossing_xs.tolist()})):
            sides = zip(
                interpolate_y(active, west).tolist(),
                interpolate_y(active, east).tolist(),
            )
            low, owners = (-1e3, -1e3), frozenset()
            for high, edge_index in sorted(
                zip(sides, active), key=lambda side: sum(side[0])
            ):
                if sum(high) - sum(low) > 1e-12:
                    yield Trapezoid(west, east, low, high, owners)
                low, owners = high, owners ^ {labels[edge_index]}
            yield Trapezoid(west, east, low, (1e3, 1e3), owners)


def areas_by_covering_shapes(
    shapes: dict[object, np.ndarray],
) -> dict[frozenset, float]:
    """Map each combination of shapes to the area covered by exactly those shapes."""
    areas = defaultdict(float)
    for cell in (
        decompose_into_trapezoids(shapes) if any(map(len, shapes.values())) else ()
    ):
        if cell.owners:
            areas[cell.owners] += cell.area
    return areas


def area_of(shape: bytes | list | None) -> float:
    return sum(areas_by_covering_shapes({0: edges_of(shape)}).values())


def symmetric_difference_area(a: bytes | list | None, b: bytes | list | None) -> float:
    areas = areas_by_covering_shapes({0: edges_of(a), 1: edges_of(b)})
    return sum(area for owners, area in areas.items() if len(owners) == 1)


def groups(nodes, links) -> list[set]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in links:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def connected_cell_groups(cells: list[Trapezoid]) -> list[set[Trapezoid]]:
    cells_by_west = defaultdict(list)
    for cell in cells:
        cells_by_west[cell.west].append(cell)
    adjacent_pairs = (
        (a, b)
        for a in cells
        for b in cells_by_west[a.east]
        if min(a.high[1], b.high[0]) - max(a.low[1], b.low[0]) > 1e-12
    )
    return groups(cells, adjacent_pairs)


def is_valid(wkb: bytes) -> bool:
    """Check OGC validity: edge contacts in exact arithmetic, nesting and connectivity by area."""
    polygons = [
        [remove_repeated_vertices(ring) for ring in polygon]
        for polygon in parse_wkb_polygons(wkb)
    ]
    rings = {
        (p, r): ring
        for p, polygon in enumerate(polygons)
        for r, ring in enumerate(polygon)
    }
    if any(len(ring) < 3 or len(set(ring)) < len(ring) for ring in rings.values()):
        return False
    edges = edges_of(list(rings.values()))
    ring_labels = [label for label, ring in rings.items() for _ in ring]
    for i, edge in enumerate(edges):
        for j in np.flatnonzero(near_bbox_mask(edges[:i], edge, 0.0)):
            if not _is_valid_edge_contact(
                edge, edges[j], same_ring=ring_labels[i] == ring_labels[j]
            ):
                return False
    if len(rings) == 1:
        return True

    interiors = defaultdict(list)
    for cell in decompose_into_trapezoids(
        {label: edges_of([ring]) for label, ring in rings.items()}
    ):
        enclosing_rings = {
            p: sorted(r for q, r in cell.owners if q == p) for p, _ in cell.owners
        }
        covering_polygons = [
            p for p, ring_ids in enclosing_rings.items() if ring_ids == [0]
        ]
        if len(covering_polygons) > 1 or any(
            ring_ids[0] or len(ring_ids) > 2 for ring_ids in enclosing_rings.values()
        ):
            return False
        for p in covering_polygons:
            interiors[p].append(cell)
    components = [
        component
        for cells in interiors.values()
        for component in connected_cell_groups(cells)
    ]
    return sum(
        sum(cell.area for cell in component) > 1e-15 for component in components
    ) <= len(polygons)


def _is_valid_edge_contact(a: np.ndarray, b: np.ndarray, same_ring: bool) -> bool:
    a, b = tuple(map(Fraction, a)), tuple(map(Fraction, b))
    if _crosses(np.array(a), np.array(b)):
        return False
    contact_points = {
        endpoint
        for edge, other in ((a, b), (b, a))
        for endpoint in (other[:2], other[2:])
        if _turn(*edge, *endpoint) == 0
        and min(edge[:2], edge[2:]) <= endpoint <= max(edge[:2], edge[2:])
    }
    shared_endpoints = {a[:2], a[2:]} & {b[:2], b[2:]}
    return len(contact_points) <= 1 and (
        not same_ring or contact_points == shared_endpoints
    )
