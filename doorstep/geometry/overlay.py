"""Planar overlay: node edges, compute winding numbers on both sides, and polygonise the result."""

from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from doorstep.geometry import rings
from doorstep.geometry.rings import cross, dot
from doorstep.geometry.segments import SegmentTree, distances, find_run_starts, z_order
from doorstep.geometry.wkb import Polygon, Ring
from doorstep.units import EPSILON_DEG

# Rounding split points can create new intersections. Noding usually converges in 2-3 passes.
_MAX_PASSES = 50

# With vertices at least this far apart, every split shortens an edge, so noding terminates.
_SNAP_TOLERANCE_DEG = 2 * EPSILON_DEG


class NodedEdges(NamedTuple):
    """Edges that intersect only at endpoints, with each layer's winding number on both sides."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def polygons(
        self, is_interior: Callable[[np.ndarray], np.ndarray]
    ) -> list[Polygon]:
        """Build valid polygons for the region whose winding numbers satisfy ``is_interior``."""
        left_inside = is_interior(self.left)
        right_inside = is_interior(self.right)
        start, end = np.where(
            left_inside, [self.start, self.end], [self.end, self.start]
        )
        traced_rings = _trace_rings(
            start[left_inside != right_inside], end[left_inside != right_inside]
        )
        areas = [rings.signed_area(ring) for ring in traced_rings]
        shells = [ring for ring, area in zip(traced_rings, areas) if area > 0]
        return assign_holes_to_shells(
            shells, [ring for ring, area in zip(traced_rings, areas) if area < 0]
        )


def overlay(
    start, end, weights: np.ndarray, owner: np.ndarray | None = None
) -> NodedEdges:
    """Overlay closed sets of directed edges, separately for each ``owner`` (group ID).

    ``weights`` has one column per layer, holding the edge's multiplicity in that layer.
    """
    owner = np.zeros(len(start), np.int64) if owner is None else owner
    owner, start, end, weights = _merge_duplicate_edges(owner, start, end, weights)
    noded_start, noded_end, source_idx = split_at_intersections(start, end, owner)
    if not (np.array_equal(noded_start, start) and np.array_equal(noded_end, end)):
        owner, start, end, weights = _merge_duplicate_edges(
            owner[source_idx], noded_start, noded_end, weights[source_idx]
        )

    midpoints = (start + end) / 2
    winding = np.zeros_like(weights)
    for edge_idx, hit_idx, sign in SegmentTree(start, end, np.bincount(owner)).rays(
        midpoints, owner
    ):
        np.add.at(
            winding,
            edge_idx,
            weights[hit_idx] * (sign * (edge_idx != hit_idx))[:, None],
        )
    # The ray gives the winding number east of an edge that spans its y, and otherwise north of it.
    ray_on_right = ((start.imag <= midpoints.imag) & (midpoints.imag < end.imag))[
        :, None
    ]
    right_winding = np.where(ray_on_right, winding, winding - weights)
    return NodedEdges(owner, start, end, right_winding + weights, right_winding)


def split_at_intersections(
    start, end, owner
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split edges where they cross or touch. Return ordered sub-edges with source edge indices."""
    source_idx = np.arange(len(start))
    changed = np.ones(len(start), bool)
    for _ in range(_MAX_PASSES):
        if not changed.any():
            return start, end, source_idx
        snapped_start = start.copy()
        snapped_end = end.copy()
        splits = []
        for a, b in _candidate_pairs(start, end, owner[source_idx], changed):
            edge_idx = np.concatenate((a, a, b, b))
            vertices = np.concatenate((start[b], end[b], start[a], end[a]))
            _snap_endpoints(snapped_start, start, edge_idx, vertices)
            _snap_endpoints(snapped_end, end, edge_idx, vertices)

            touching = distances(vertices, start[edge_idx], end[edge_idx]) < EPSILON_DEG
            not_touching = ~touching.reshape(4, -1).any(axis=0)
            a, b, crossings = find_crossings(
                start, end, a[not_touching], b[not_touching]
            )
            touching &= (vertices != start[edge_idx]) & (vertices != end[edge_idx])
            splits += [
                (edge_idx[touching], vertices[touching]),
                (a, crossings),
                (b, crossings),
            ]

        moved = (snapped_start != start) | (snapped_end != end)
        if moved.any():
            has_length = snapped_start != snapped_end
            start = snapped_start[has_length]
            end = snapped_end[has_length]
            source_idx = source_idx[has_length]
            changed = (changed | moved)[has_length]
            continue

        split_edge_idx, split_points = map(np.concatenate, zip(*splits))
        if not len(split_edge_idx):
            return start, end, source_idx
        start, end, parent_idx = _split_edges(start, end, split_edge_idx, split_points)
        source_idx = source_idx[parent_idx]
        changed = np.isin(parent_idx, split_edge_idx)
    raise ArithmeticError(f"edges near {start[changed][:1]} keep creating new contacts")


def find_crossings(start, end, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the edge pairs in (a, b) that properly cross, and their intersection points."""
    vector_a = end[a] - start[a]
    vector_b = end[b] - start[b]
    start_side = cross(vector_b, start[a] - start[b])
    end_side = cross(vector_b, end[a] - start[b])
    straddles = (
        cross(vector_a, start[b] - start[a]) * cross(vector_a, end[b] - start[a]) < 0
    )
    crosses = straddles & (start_side * end_side < 0)
    return (
        a[crosses],
        b[crosses],
        start[a[crosses]]
        + vector_a[crosses] * (start_side[crosses] / (start_side - end_side)[crosses]),
    )


def assign_holes_to_shells(shells: list[Ring], holes: list[Ring]) -> list[Polygon]:
    """Assign each hole to its smallest enclosing shell. Unmatched holes become separate polygons."""
    if not shells or not holes:
        return [[ring] for ring in shells + holes]
    polygons = [[shell] for shell in shells]
    tree = SegmentTree(*rings.edges(shells), [len(shell) for shell in shells])
    area_order = np.argsort(
        [abs(rings.signed_area(shell)) for shell in shells], kind="stable"
    )
    shell_boxes = np.array([rings.bounds(shells[i], EPSILON_DEG) for i in area_order])

    def find_enclosing_shell(hole: Ring) -> int | None:
        hole_box = rings.bounds(hole)
        test_points = np.concatenate((hole, (hole + rings.following(hole)) / 2))
        candidates = area_order[
            (
                (shell_boxes[:, :2] <= hole_box[:2])
                & (shell_boxes[:, 2:] >= hole_box[2:])
            ).all(axis=1)
        ]
        return next(
            (
                i
                for i in candidates
                if np.logical_or(*tree.locate(test_points, i)).all()
            ),
            None,
        )

    for hole in holes:
        shell_idx = find_enclosing_shell(hole) if len(hole) else None
        if shell_idx is None:
            polygons.append([hole])
        else:
            polygons[shell_idx].append(hole)
    return polygons


def _merge_duplicate_edges(owner, start, end, weights):
    """Normalise edge direction, sum duplicates' weights, and drop zero-weight or zero-length edges."""
    is_reversed = end < start
    start, end = np.where(is_reversed, [end, start], [start, end])
    weights = np.where(is_reversed[:, None], -weights, weights)
    order = np.lexsort((end, z_order(start), owner))
    run_starts = find_run_starts(owner[order], start[order], end[order])
    total_weights = np.add.reduceat(weights[order], run_starts, axis=0)
    first_idx = order[run_starts]
    keep_mask = total_weights.any(axis=1) & (start[first_idx] != end[first_idx])
    return (
        owner[first_idx[keep_mask]],
        start[first_idx[keep_mask]],
        end[first_idx[keep_mask]],
        total_weights[keep_mask],
    )


def _candidate_pairs(
    start, end, owner, changed
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of unique edge pairs with intersecting bounding boxes and at least one changed edge."""
    changed_idx = np.flatnonzero(changed)
    # Consecutive sub-edges of a ring with many crossings have poor spatial locality.
    order = (
        np.lexsort((z_order(start), owner))
        if len(start) > 20_000
        else np.arange(len(start))
    )
    tree = SegmentTree(start[order], end[order], np.bincount(owner))
    chunks = tree.meeting(
        start[changed_idx],
        end[changed_idx],
        owner[changed_idx],
        margin=2 * _SNAP_TOLERANCE_DEG,
    )
    is_short = np.abs(end - start) < _SNAP_TOLERANCE_DEG
    for query_idx, match_idx in chunks:
        a, b = changed_idx[query_idx], order[match_idx]
        keep_mask = (a < b) | ~changed[b] | ((a == b) & is_short[a])
        yield a[keep_mask], b[keep_mask]


def _snap_endpoints(
    snapped: np.ndarray,
    endpoints: np.ndarray,
    edge_idx: np.ndarray,
    vertices: np.ndarray,
) -> None:
    """Snap endpoints to the lexicographically smallest vertex within tolerance, updating ``snapped``."""
    should_snap = (vertices < endpoints[edge_idx]) & (
        np.abs(vertices - endpoints[edge_idx]) < _SNAP_TOLERANCE_DEG
    )
    np.minimum.at(snapped, edge_idx[should_snap], vertices[should_snap])


def _split_edges(
    start, end, edge_idx, split_points
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    all_edge_idx = np.arange(len(start))
    positions = dot(split_points - start[edge_idx], (end - start)[edge_idx])
    parent_idx = np.concatenate((all_edge_idx, edge_idx, all_edge_idx))
    vertices = np.concatenate((start, split_points, end))
    sentinels = np.full(len(start), np.inf)
    order = np.lexsort(
        (vertices, np.concatenate((-sentinels, positions, sentinels)), parent_idx)
    )
    parent_idx = parent_idx[order]
    vertices = vertices[order]
    start_idx = np.flatnonzero(
        (parent_idx[1:] == parent_idx[:-1]) & (vertices[1:] != vertices[:-1])
    )
    return vertices[start_idx], vertices[start_idx + 1], parent_idx[start_idx]


def _trace_rings(start: np.ndarray, end: np.ndarray) -> list[Ring]:
    """Link edges that have the interior on their left into simple (non-self-touching) rings."""
    order = np.lexsort((np.angle(end - start), start))
    start, end = start[order], end[order]
    angles = np.angle(end - start)
    successors = np.searchsorted(start, end)
    outgoing_stop = np.searchsorted(start, end, side="right")
    for edge in np.flatnonzero(outgoing_stop - successors > 1):
        # Take the sharpest left turn to separate regions that touch only at this vertex.
        outgoing_angles = angles[successors[edge] : outgoing_stop[edge]]
        turn_idx = (
            np.searchsorted(outgoing_angles, np.angle(start[edge] - end[edge])) - 1
        )
        successors[edge] += turn_idx % len(outgoing_angles)

    # Flat arrays limit memory use on long boundaries. -1 marks a visited edge or an off-path node.
    node_ids = np.searchsorted(start, start)
    path_positions = np.full(len(start), -1)
    start_node, path_position, next_edge = map(
        memoryview, (node_ids, path_positions, successors)
    )
    traced_rings = []
    for edge in range(len(start)):
        path = array("q")
        while next_edge[edge] >= 0:
            path_position[start_node[edge]] = len(path)
            path.append(edge)
            next_edge[edge], edge = -1, next_edge[edge]
            if path_position[start_node[edge]] >= 0:
                cycle = np.array(path[path_position[start_node[edge]] :])
                del path[-len(cycle) :]
                path_positions[node_ids[cycle]] = -1
                traced_rings.append(start[cycle])
        for path_edge in path:
            path_position[start_node[path_edge]] = -1
    return traced_rings
