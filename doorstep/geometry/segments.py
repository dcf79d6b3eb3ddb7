"""Spatial index for vectorised queries against the line segments of many geometries."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from doorstep.geometry.rings import cross, dot
from doorstep.units import EPSILON_DEG

_FANOUT = 8
_FRONTIER_LIMIT = 8_192


def closest_points(
    points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """For each point, return the closest point on the segment at the same index."""
    direction = end - start
    length_sq = dot(direction, direction)
    fraction = np.clip(dot(points - start, direction), 0, length_sq) / np.where(
        length_sq > 0, length_sq, 1
    )
    return start + fraction * direction


def distances(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return np.abs(points - closest_points(points, start, end))


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_run_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def z_order(points: np.ndarray) -> np.ndarray:
    """Compute locality-preserving Z-order sort keys by interleaving the bits of the x and y ranks."""
    key = np.zeros(len(points), np.int64)
    for axis, values in enumerate((points.real, points.imag)):
        rank = np.unique(values, return_inverse=True)[1]
        for bit in range(int(rank.max(initial=0)).bit_length()):
            key |= (rank & (1 << bit)) << (bit + axis)
    return key


class _TreeLevel(NamedTuple):
    """Each node's first child index, plus the bounds and one vertex of each child, NaN-padded."""

    first: np.ndarray
    xmin: np.ndarray
    ymin: np.ndarray
    xmax: np.ndarray
    ymax: np.ndarray
    x: np.ndarray
    y: np.ndarray


class SegmentTree:
    """Bounding volume hierarchy over runs of consecutive segments, with one tree per owner (group).

    Segments must be sorted by owner, and consecutive segments should be spatially close, as they
    are along a ring. Each query specifies which owner to search, defaulting to the first.
    """

    def __init__(
        self, start: np.ndarray, end: np.ndarray, counts: np.ndarray | None = None
    ):
        self.start, self.end = start, end
        self._levels: list[_TreeLevel] = []
        counts = np.asarray([len(start)] if counts is None else counts, np.int64)
        x = (start.real, end.real)
        y = (start.imag, end.imag)
        columns = [
            np.minimum(*x),
            np.minimum(*y),
            np.maximum(*x),
            np.maximum(*y),
            x[0],
            y[0],
        ]
        while not self._levels or counts.max(initial=0) > 1:
            node_counts = np.maximum(1, -(-counts // _FANOUT))
            owner = np.repeat(np.arange(len(counts)), node_counts)
            end_offsets = np.cumsum(counts)[owner]
            rank = np.arange(len(owner)) - (np.cumsum(node_counts) - node_counts)[owner]
            first_child = end_offsets - counts[owner] + rank * _FANOUT
            child_idx = first_child[:, None] + np.arange(_FANOUT)
            child_idx[child_idx >= end_offsets[:, None]] = -1
            level = _TreeLevel(
                first_child,
                *(np.append(column, np.nan)[child_idx] for column in columns),
            )
            self._levels.insert(0, level)
            columns = [
                *(np.fmin.reduce(mins, axis=1) for mins in (level.xmin, level.ymin)),
                *(np.fmax.reduce(maxs, axis=1) for maxs in (level.xmax, level.ymax)),
                level.x[:, 0],
                level.y[:, 0],
            ]
            counts = node_counts

    def meeting(
        self, start, end, owner=0, margin=EPSILON_DEG
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of (query, segment) index pairs whose bounding boxes intersect."""
        west = np.minimum(start.real, end.real)[:, None] - margin
        south = np.minimum(start.imag, end.imag)[:, None] - margin
        east = np.maximum(start.real, end.real)[:, None] + margin
        north = np.maximum(start.imag, end.imag)[:, None] + margin

        def overlaps(
            level: _TreeLevel, query_idx: np.ndarray, node_idx: np.ndarray
        ) -> np.ndarray:
            return (
                (level.xmin.take(node_idx, 0) <= east.take(query_idx, 0))
                & (level.ymin.take(node_idx, 0) <= north.take(query_idx, 0))
                & (level.xmax.take(node_idx, 0) >= west.take(query_idx, 0))
                & (level.ymax.take(node_idx, 0) >= south.take(query_idx, 0))
            )

        return self._descend(
            np.arange(len(start)), np.broadcast_to(owner, len(start)), overlaps
        )

    def rays(
        self, points, owner=0
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Cast a ray east from each point and yield chunks of (query, segment, sign) candidates.

        The sign is 1 if the segment crosses the ray northwards, -1 if southwards, and otherwise 0.
        """
        for query_idx, segment_idx in self.meeting(points, points + np.inf, owner):
            origin = points[query_idx]
            start = self.start[segment_idx]
            end = self.end[segment_idx]
            direction = (end.imag > origin.imag).astype(np.int8) - (
                start.imag > origin.imag
            )
            yield query_idx, segment_idx, direction * (
                direction * cross(end - start, origin - start) > 0
            )

    def locate(self, points, owner=0, shape_ids=None) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the points strictly inside (by the even-odd rule) and those on an edge.

        If an owner has several shapes, ``shape_ids`` labels the segments and any shape can match.
        """
        inside, on_edge = np.zeros((2, len(points)), bool)
        for query_idx, segment_idx, sign in self.rays(points, owner):
            run_starts = (
                find_run_starts(query_idx)
                if shape_ids is None
                else find_run_starts(query_idx, shape_ids[segment_idx])
            )
            dists = distances(
                points[query_idx], self.start[segment_idx], self.end[segment_idx]
            )
            touching = np.logical_or.reduceat(dists < EPSILON_DEG, run_starts)
            enclosed = np.logical_xor.reduceat(sign != 0, run_starts)
            on_edge[query_idx[run_starts][touching]] = True
            inside[query_idx[run_starts][enclosed & ~touching]] = True
        return inside, on_edge

    def distance(self, points, owner=0, x_scale=1.0) -> np.ndarray:
        """Return the distance to the nearest segment, scaling x offsets by each point's ``x_scale``."""
        min_dists = np.full(len(points), np.inf)
        for query_idx, _, dists in self._candidates(points, owner, np.inf, x_scale):
            np.minimum.at(min_dists, query_idx, dists)
        return min_dists

    def nearest(
        self, points, owner=0, reach=np.inf
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, segment, distance) for the nearest segments within ``reach``, including ties."""
        matches = []
        min_dists = np.full(len(points), float(reach))
        for query_idx, segment_idx, dists in self._candidates(
            points, owner, reach, 1.0
        ):
            np.minimum.at(min_dists, query_idx, dists)
            is_nearest = dists <= min_dists[query_idx] + EPSILON_DEG
            matches.append(
                (query_idx[is_nearest], segment_idx[is_nearest], dists[is_nearest])
            )
        return tuple(map(np.concatenate, zip(*matches)))

    def _candidates(self, points, owner, reach, x_scale):
        """Yield candidates by branch and bound, pruning boxes beyond the closest vertex seen so far."""
        scale = np.broadcast_to(x_scale, len(points))
        upper_bound = np.full(len(points), float(reach))

        @np.errstate(over="ignore")
        def may_be_nearest(
            level: _TreeLevel, query_idx: np.ndarray, node_idx: np.ndarray
        ) -> np.ndarray:
            xmin, ymin, xmax, ymax, x, y = (
                values.take(node_idx, 0) for values in level[1:]
            )
            px = points.real[query_idx, None]
            py = points.imag[query_idx, None]
            factor = scale[query_idx, None]
            vertex_dist_sq = np.fmin.reduce(
                ((x - px) * factor) ** 2 + (y - py) ** 2, axis=1
            )
            np.fmin.at(upper_bound, query_idx, np.sqrt(vertex_dist_sq))
            dx = (np.clip(px, xmin, xmax) - px) * factor
            dy = np.clip(py, ymin, ymax) - py
            return np.sqrt(dx**2 + dy**2) <= upper_bound[query_idx, None] + EPSILON_DEG

        roots = np.broadcast_to(owner, len(points))
        for query_idx, segment_idx in self._descend(
            np.arange(len(points)), roots, may_be_nearest
        ):
            start = self.start[segment_idx] - points[query_idx]
            end = self.end[segment_idx] - points[query_idx]
            start.real *= scale[query_idx]
            end.real *= scale[query_idx]
            yield query_idx, segment_idx, distances(np.zeros(1), start, end)

    def _descend(
        self,
        query_idx: np.ndarray,
        node_idx: np.ndarray,
        predicate: Callable,
        depth: int = 0,
    ):
        """Traverse the tree for all queries at once, bisecting the batch if the frontier is too large."""
        if depth == len(self._levels):
            yield query_idx, node_idx
        elif len(query_idx) > _FRONTIER_LIMIT and query_idx[0] != query_idx[-1]:
            split_idx = np.searchsorted(
                query_idx, (query_idx[0] + query_idx[-1] + 1) // 2
            )
            yield from self._descend(
                query_idx[:split_idx], node_idx[:split_idx], predicate, depth
            )
            yield from self._descend(
                query_idx[split_idx:], node_idx[split_idx:], predicate, depth
            )
        else:
            level = self._levels[depth]
            row, child_offset = np.divmod(
                np.flatnonzero(predicate(level, query_idx, node_idx)), _FANOUT
            )
            yield from self._descend(
                query_idx[row],
                level.first[node_idx[row]] + child_offset,
                predicate,
                depth + 1,
            )
