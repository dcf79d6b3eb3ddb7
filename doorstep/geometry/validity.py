"""OGC validity checks for a geometry, and repair using the even-odd rule."""

from collections.abc import Sequence

import numpy as np

from doorstep.geometry import rings
from doorstep.geometry.overlay import overlay, split_at_intersections
from doorstep.geometry.segments import find_run_starts
from doorstep.geometry.wkb import Polygon, Ring


def even_odd_polygons(open_rings: list[Ring]) -> list[Polygon]:
    """Build valid polygons covering exactly the area the rings enclose an odd number of times."""
    start, end = rings.edges(open_rings)
    arrangement = overlay(start, end, np.ones((len(start), 1), np.int64))
    return arrangement.polygons(lambda winding: winding[:, 0] % 2 == 1)


def are_simple_rings(shapes: Sequence[list[Ring]]) -> np.ndarray:
    """Return a mask of the shapes that consist of a single ring with no self-intersections.

    This is the common case, so all shapes are checked in one vectorized pass.
    """
    single_rings = [
        shape[0] if len(shape) == 1 else np.empty(0, complex) for shape in shapes
    ]
    sizes = np.array([len(ring) for ring in single_rings], np.int64)
    ring_ids = np.repeat(np.arange(len(single_rings)), sizes)
    nodes, _, source_edges = split_at_intersections(
        *rings.edges(single_rings), ring_ids
    )
    ring_ids = ring_ids[source_edges]
    distinct_node_ring_ids = ring_ids[
        find_run_starts(ring_ids, nodes[np.lexsort((nodes, ring_ids))])
    ]
    counts = np.array(
        [
            np.bincount(ids, minlength=len(single_rings))
            for ids in (ring_ids, distinct_node_ring_ids)
        ]
    )
    return (counts == sizes).all(axis=0) & (sizes >= 3)


def find_validity_error(polygons: list[Polygon]) -> str | None:
    """Return the first validity error found in the open rings, or None if the shape is valid."""
    all_rings = rings.flattened(polygons)
    if any(len(ring) < 3 for ring in all_rings):
        return "a ring has fewer than three distinct vertices"

    start, end = rings.edges(all_rings)
    noded_start, noded_end, source_edges = split_at_intersections(
        start, end, np.zeros(len(start), np.int64)
    )
    ring_ends = np.searchsorted(
        source_edges, np.cumsum([len(ring) for ring in all_rings])
    )
    noded_rings = np.split(noded_start, ring_ends[:-1])
    if any(len(np.unique(ring)) < max(3, len(ring)) for ring in noded_rings):
        return "a ring crosses, touches or retraces itself"
    if len(all_rings) == 1:
        return None
    if not np.isin(noded_start, start).all():
        return "two rings cross"
    if len(_undirected_edge_set(noded_start, noded_end)) < len(noded_start):
        return "two rings share a line"
    ring_iter = iter(noded_rings)
    return _find_nesting_error(
        [[next(ring_iter) for _ in polygon] for polygon in polygons]
    )


def _find_nesting_error(polygons: list[Polygon]) -> str | None:
    """Return an error if the simple rings are nested incorrectly, or None otherwise.

    An area has only one valid representation, so the rings are valid if an even-odd rebuild
    reproduces them.
    """
    for polygon in polygons:
        if len(polygon) > 1 and _canonical_form(
            rebuilt := even_odd_polygons(polygon)
        ) != _canonical_form([polygon]):
            if np.isclose(
                rings.area(rebuilt), rings.area([polygon]), rtol=1e-9, atol=0
            ):
                return "holes cut the interior into pieces"
            return "a hole reaches outside its shell or into another hole"
    if len(polygons) > 1 and _canonical_form(
        even_odd_polygons(rings.flattened(polygons))
    ) != _canonical_form(polygons):
        return "two polygons share interior"
    return None


def _undirected_edge_set(start: np.ndarray, end: np.ndarray) -> frozenset:
    return frozenset(
        zip(np.minimum(start, end).tolist(), np.maximum(start, end).tolist())
    )


def _canonical_form(polygons: list[Polygon]) -> set:
    """Return ``(shell, holes)`` pairs that ignore ring order, orientation and starting vertex."""
    edge_sets = [
        [_undirected_edge_set(ring, rings.following(ring)) for ring in polygon]
        for polygon in polygons
    ]
    return {(shell, frozenset(holes)) for shell, *holes in edge_sets}
