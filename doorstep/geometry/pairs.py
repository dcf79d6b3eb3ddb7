"""Pairwise geometry operations: distance, spatial relationships and snapping."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from doorstep.geometry import rings
from doorstep.geometry.overlay import find_crossings, overlay
from doorstep.geometry.segments import SegmentTree, closest_points, find_run_starts
from doorstep.geometry.wkb import Ring
from doorstep.units import EPSILON_DEG


class SpatialRelations(NamedTuple):
    """Spatial predicates and overlap area, with one array element per geometry pair."""

    meeting: np.ndarray
    sharing_interior: np.ndarray
    nested: np.ndarray
    overlap_deg2: np.ndarray


def shortest_line(
    a: list[Ring], b: list[Ring], reach: float
) -> tuple[float, complex | None]:
    """Return the length and midpoint of the shortest line between two geometries, interiors included.

    The length is zero if they intersect and infinity if they are more than ``reach`` apart.
    The midpoint is None in both cases.
    """
    if not a or not b:
        return np.inf, None
    edges_a, edges_b = rings.edges(a), rings.edges(b)
    near_a = _filter_edges_by_box(
        edges_a, rings.bounds(edges_b[0], reach + EPSILON_DEG)
    )
    near_b = _filter_edges_by_box(
        edges_b, rings.bounds(edges_a[0], reach + EPSILON_DEG)
    )
    if not set(near_a[0].tolist()).isdisjoint(near_b[0].tolist()):
        return 0.0, None
    if _contains_any_ring(edges_a, b) or _contains_any_ring(edges_b, a):
        return 0.0, None
    if not len(near_a[0]) or not len(near_b[0]):
        return np.inf, None

    tree_a = SegmentTree(*near_a)
    tree_b = SegmentTree(*near_b)
    start, end = np.concatenate((near_a, near_b), axis=1)
    for edge_b, edge_a in tree_a.meeting(*near_b):
        if len(find_crossings(start, end, edge_a, edge_b + len(near_a[0]))[0]):
            return 0.0, None

    lines = []
    for points, tree in ((near_a[0], tree_b), (near_b[0], tree_a)):
        vertex_idx, edge_idx, lengths = tree.nearest(points, reach=reach)
        projections = closest_points(
            points[vertex_idx], tree.start[edge_idx], tree.end[edge_idx]
        )
        lines.append((lengths, (points[vertex_idx] + projections) / 2))
    lengths, midpoints = map(np.concatenate, zip(*lines))
    if not len(lengths):
        return np.inf, None
    midpoints = midpoints[lengths <= lengths.min() + EPSILON_DEG]
    midpoints = midpoints[midpoints.real <= midpoints.real.min() + EPSILON_DEG]
    return float(lengths.min()), complex(midpoints[midpoints.imag.argmin()])


def relate(pairs: Iterable[tuple[list[Ring], list[Ring]]]) -> SpatialRelations:
    """Relate a batch of valid geometry pairs, overlaying each only where its bounding boxes overlap."""
    edge_sets, windows, within_window = [], [], []
    for pair in pairs:
        boundaries = [rings.edges(shape) for shape in pair]
        boxes = np.array([rings.bounds(start) for start, _ in boundaries])
        window_min = boxes[:, :2].max(axis=0) - 4 * EPSILON_DEG
        window_max = boxes[:, 2:].min(axis=0) + 4 * EPSILON_DEG
        windows.append((*window_min, *window_max))
        within_window.append(
            ((boxes[:, :2] >= window_min) & (boxes[:, 2:] <= window_max)).all(axis=1)
        )
        # Keep edges east of the window, because rays cast from inside it must count them.
        edge_sets += [
            _filter_edges_by_box(boundary, (*window_min, np.inf, window_max[1]))
            for boundary in boundaries
        ]

    shape_idx = np.repeat(
        np.arange(len(edge_sets)), [len(start) for start, _ in edge_sets]
    )
    start, end = map(np.concatenate, zip(*edge_sets))
    noded = overlay(
        start, end, np.eye(2, dtype=np.int64)[shape_idx % 2], shape_idx // 2
    )
    edge_windows = np.array(windows)[noded.owner].T
    midpoints = (noded.start + noded.end) / 2
    edge_in_window = rings.intersects_box(midpoints, midpoints, edge_windows)
    left_inside = noded.left % 2 == 1
    right_inside = noded.right % 2 == 1

    def sum_per_pair(values: np.ndarray) -> np.ndarray:
        return np.bincount(noded.owner, values * edge_in_window, len(windows)).astype(
            float
        )

    def has_area(in_a: bool, in_b: bool) -> np.ndarray:
        return (
            sum_per_pair(
                (left_inside == (in_a, in_b)).all(axis=1)
                | (right_inside == (in_a, in_b)).all(axis=1)
            )
            > 0
        )

    origin = edge_windows[0] + 1j * edge_windows[1]
    direction = left_inside.all(axis=1).astype(int) - right_inside.all(axis=1)
    overlap_area = sum_per_pair(
        direction * rings.cross(noded.start - origin, noded.end - origin) / 2
    )
    interiors_intersect = has_area(True, True)
    has_difference = np.column_stack((has_area(True, False), has_area(False, True)))
    is_nested = interiors_intersect & (np.array(within_window) & ~has_difference).any(
        axis=1
    )

    pair_idx = np.tile(noded.owner, 2)
    nodes = np.concatenate((noded.start, noded.end))
    order = np.lexsort((nodes, pair_idx))
    run_starts = find_run_starts(pair_idx[order], nodes[order])
    on_both_boundaries = np.logical_or.reduceat(
        np.tile(left_inside != right_inside, (2, 1))[order], run_starts
    ).all(axis=1)
    intersects = interiors_intersect | np.isin(
        np.arange(len(windows)), pair_idx[order][run_starts][on_both_boundaries]
    )
    return SpatialRelations(intersects, interiors_intersect, is_nested, overlap_area)


def snap(source: list[Ring], target: list[Ring], reach: float) -> list[Ring]:
    """Snap ``source`` vertices to ``target`` vertices closer than ``reach``.

    Remaining target vertices are inserted into the nearest edge closer than ``reach``.
    The returned rings may be invalid.
    """
    anchors = rings.concat_vertices(target)
    anchors = anchors[np.sort(np.unique(anchors, return_index=True)[1])]
    tolerance = reach - 2 * EPSILON_DEG

    points = rings.concat_vertices(source)
    vertex_idx, anchor_idx, _ = SegmentTree(anchors, anchors).nearest(
        points, reach=tolerance
    )
    best_idx = _argmin_per_query(vertex_idx, anchors[anchor_idx])
    points[vertex_idx[best_idx]] = anchors[anchor_idx[best_idx]]
    snapped_rings = [
        rings.to_open_ring(ring)
        for ring in np.split(points, _ring_end_offsets(source)[:-1])
    ]

    unmatched_anchors = np.delete(anchors, anchor_idx[best_idx])
    start, end = rings.edges(snapped_rings)
    unmatched_idx, edge_idx, _ = SegmentTree(start, end).nearest(
        unmatched_anchors, reach=tolerance
    )
    candidates = unmatched_anchors[unmatched_idx]
    edge_vectors = (end - start)[edge_idx]
    # Two edges are equidistant at their shared vertex; break the tie by the smallest added length.
    added_length = (
        np.abs(candidates - start[edge_idx])
        + np.abs(candidates - end[edge_idx])
        - np.abs(edge_vectors)
    )
    best_idx = _argmin_per_query(unmatched_idx, added_length)
    order = best_idx[
        np.lexsort(
            (
                rings.dot(candidates - start[edge_idx], edge_vectors)[best_idx],
                edge_idx[best_idx],
            )
        )
    ]
    end_offsets = _ring_end_offsets(snapped_rings)
    merged_vertices = np.insert(start, edge_idx[order] + 1, candidates[order])
    return np.split(
        merged_vertices,
        (end_offsets + np.searchsorted(edge_idx[order], end_offsets))[:-1],
    )


def _filter_edges_by_box(
    edges: tuple[np.ndarray, np.ndarray], box: rings.Box
) -> tuple[np.ndarray, np.ndarray]:
    mask = rings.intersects_box(*edges, box)
    return edges[0][mask], edges[1][mask]


def _contains_any_ring(
    edges: tuple[np.ndarray, np.ndarray], other_rings: list[Ring]
) -> bool:
    """Test containment using one vertex per ring, which suffices unless the boundaries intersect."""
    test_points = np.array([ring[0] for ring in other_rings])
    test_points = test_points[
        rings.intersects_box(test_points, test_points, rings.bounds(edges[0]))
    ]
    return len(test_points) > 0 and bool(
        SegmentTree(*edges).locate(test_points)[0].any()
    )


def _argmin_per_query(query_idx: np.ndarray, sort_key: np.ndarray) -> np.ndarray:
    order = np.lexsort((sort_key, query_idx))
    return order[find_run_starts(query_idx[order])]


def _ring_end_offsets(shape: list[Ring]) -> np.ndarray:
    return np.cumsum([len(ring) for ring in shape], dtype=np.int64)
