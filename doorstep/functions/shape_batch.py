"""Vectorised decoding of a column of WKB polygons into flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from doorstep.arrays import to_binary_array, expand_counts, flatten_bytes
from doorstep.geometry import wkb
from doorstep.geometry.rings import cross

_HEADER_BYTES = 9
_COUNT_BYTES = 4
_VERTEX_BYTES = 16
_ERROR_TRUNCATED = "not WKB, or cut short"
_ERROR_UNSUPPORTED_TYPE = "the geometry is not a two-dimensional polygon"
_ERROR_NOT_FINITE = "a coordinate is not finite"
_ERROR_TRAILING_BYTES = "bytes after the end of the geometry"
_PARSE_ERRORS = (
    None,
    _ERROR_TRUNCATED,
    _ERROR_UNSUPPORTED_TYPE,
    _ERROR_NOT_FINITE,
    _ERROR_TRAILING_BYTES,
)


class Edges(NamedTuple):
    """Directed edges in ring order, with each edge's ring index and shape index."""

    start: np.ndarray
    end: np.ndarray
    ring: np.ndarray
    shape: np.ndarray


class ShapeBatch:
    """A batch of decoded shapes, with all vertices stored in ``points`` as complex numbers.

    ``point_ring``, ``ring_polygon`` and ``polygon_shape`` map each part to the index of its parent.
    Null, empty and malformed geometries have no parts.
    """

    def __init__(self, geometry: pa.Array):
        self.count = len(geometry)
        self._reader = _WkbBatchReader(geometry)
        polygons, rings = self._reader.find_parts()
        self._load(polygons, rings)
        shape_indices = self.ring_shape[self.point_ring]
        self._reader.require(shape_indices, np.isfinite(self.points), _ERROR_NOT_FINITE)
        has_points = np.bincount(shape_indices, minlength=self.count) > 0
        self.present = has_points & (self._reader.problems == 0)
        if not self.present[self.polygon_shape].all():
            self._load(
                polygons[:, self.present[polygons[0]]], rings[:, self.present[rings[0]]]
            )

    def problems(self) -> pa.Array:
        """Return the parse error message for each row, or null if there is none."""
        return pa.array(_PARSE_ERRORS).take(self._reader.problems)

    def edges(self) -> Edges:
        """Return all non-zero-length edges, plus one zero-length edge for each degenerate ring."""
        next_positions = (self._places + 1) % self.ring_sizes[self.point_ring]
        next_points = self.points[self._firsts + next_positions]
        edge_mask = self.points != next_points
        edge_mask |= (self._places == 0) & (self._per_ring(edge_mask) == 0)[
            self.point_ring
        ]
        ring_indices = self.point_ring[edge_mask]
        return Edges(
            self.points[edge_mask],
            next_points[edge_mask],
            ring_indices,
            self.ring_shape[ring_indices],
        )

    def ring_moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each ring's signed area and first moment (signed area times centroid)."""
        start, end, ring_indices, _ = self.edges()
        origins = np.zeros(len(self.ring_sizes), complex)
        origins[ring_indices] = start
        start = start - origins[ring_indices]
        end = end - origins[ring_indices]
        triangle_areas = cross(start, end) / 2
        moments = np.zeros_like(origins)
        np.add.at(moments, ring_indices, triangle_areas * (start + end) / 3)
        areas = np.bincount(ring_indices, triangle_areas, len(origins))
        return areas, moments + areas * origins

    def runs_backwards(self, areas: np.ndarray) -> np.ndarray:
        """Flag rings with reversed winding order: clockwise shells and counter-clockwise holes."""
        return (areas > 0) != (np.diff(self.ring_polygon, prepend=-1) > 0)

    def with_reversed(self, ring_mask: np.ndarray) -> pa.Array:
        """Return the WKB geometries with the vertex order of the selected rings reversed."""
        reversed_indices = (
            self._firsts + self.ring_sizes[self.point_ring] - 1 - self._places
        )
        point_mask = ring_mask[self.point_ring]
        data = self._reader.data.copy()
        vertices = _unaligned_view(data, f"V{_VERTEX_BYTES}")
        vertices[self._offsets[point_mask]] = vertices[
            self._offsets[reversed_indices[point_mask]]
        ]
        row_indices = pa.array(np.arange(self.count), mask=~self.present)
        return to_binary_array(data, self._reader.bounds).take(row_indices)

    def _per_ring(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.point_ring, values, len(self.ring_sizes))

    def _load(self, polygons: np.ndarray, rings: np.ndarray) -> None:
        self.polygon_shape, _, self.polygon_sizes = polygons
        self.ring_shape, ring_offsets, self.ring_sizes, little_endian = rings
        self.ring_polygon, _ = expand_counts(self.polygon_sizes)
        self.point_ring, self._places = expand_counts(self.ring_sizes)
        self._firsts = np.arange(len(self._places)) - self._places
        self._offsets = ring_offsets[self.point_ring] + _VERTEX_BYTES * self._places
        points = _unaligned_view(self._reader.data, "<c16")[self._offsets]
        self.points = np.where(
            little_endian[self.point_ring], points, points.byteswap()
        )


class _WkbBatchReader:
    """Parses the WKB headers of all rows in lockstep, one polygon or ring at a time."""

    def __init__(self, geometry: pa.Array):
        data, self.bounds = flatten_bytes(geometry)
        self.data = np.append(data, np.zeros(_VERTEX_BYTES, np.uint8))
        self.problems = np.zeros(len(geometry), np.int8)
        self._given, self._at = (
            np.flatnonzero(geometry.is_valid()),
            self.bounds[:-1].copy(),
        )
        self._little_endian = np.ones(len(geometry), bool)

    def find_parts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row, offset and size of every polygon and ring, and each ring's byte order."""
        remaining_polygons, remaining_rings = np.zeros((2, len(self._at)), np.int64)
        rows, geometry_types, counts = self._header(self._given)
        remaining_polygons[rows] = np.where(
            geometry_types == wkb.MULTIPOLYGON, counts, 1
        )
        self._at[rows[geometry_types != wkb.MULTIPOLYGON]] -= _HEADER_BYTES

        polygons = [np.empty((3, 0), np.int64)]
        rings = [np.empty((4, 0), np.int64)]
        while len(
            rows := self._sound(
                rows[remaining_polygons[rows] + remaining_rings[rows] > 0]
            )
        ):
            polygon_rows, geometry_types, counts = self._header(
                rows[remaining_rings[rows] == 0]
            )
            self.require(
                polygon_rows, geometry_types == wkb.POLYGON, _ERROR_UNSUPPORTED_TYPE
            )
            polygons.append(np.stack([polygon_rows, self._at[polygon_rows], counts]))
            remaining_polygons[polygon_rows] -= 1
            remaining_rings[polygon_rows] = counts

            ring_rows = self._sound(rows[remaining_rings[rows] > 0])
            ring_sizes = self._number(ring_rows, 0)
            ring_offsets = self._at[ring_rows] + _COUNT_BYTES
            rings.append(
                np.stack(
                    [
                        ring_rows,
                        ring_offsets,
                        ring_sizes,
                        self._little_endian[ring_rows],
                    ]
                )
            )
            self._advance(ring_rows, _COUNT_BYTES + _VERTEX_BYTES * ring_sizes)
            remaining_rings[ring_rows] -= 1
        self.require(
            self._given,
            (self._at == self.bounds[1:])[self._given],
            _ERROR_TRAILING_BYTES,
        )
        return self._in_stored_order(polygons), self._in_stored_order(rings)

    def require(self, rows: np.ndarray, condition: np.ndarray, error: str) -> None:
        self.problems[rows[~condition & (self.problems[rows] == 0)]] = (
            _PARSE_ERRORS.index(error)
        )

    def _sound(self, rows: np.ndarray) -> np.ndarray:
        return rows[self.problems[rows] == 0]

    def _header(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        byte_order = self.data[self._at[rows]]
        self.require(rows, byte_order <= 1, _ERROR_TRUNCATED)
        self._little_endian[rows] = byte_order
        geometry_types = self._number(rows, 1)
        counts = self._number(rows, 1 + _COUNT_BYTES)
        self._advance(rows, _HEADER_BYTES)
        return rows, geometry_types, counts

    def _number(self, rows: np.ndarray, offset: int) -> np.ndarray:
        values = _unaligned_view(self.data, "<u4")[self._at[rows] + offset]
        return np.where(self._little_endian[rows], values, values.byteswap()).astype(
            np.int64
        )

    def _advance(self, rows: np.ndarray, num_bytes: np.ndarray | int) -> None:
        self._at[rows] += num_bytes
        self.require(rows, self._at[rows] <= self.bounds[rows + 1], _ERROR_TRUNCATED)

    def _in_stored_order(self, part_chunks: list[np.ndarray]) -> np.ndarray:
        parts = np.hstack(part_chunks)
        parts = parts[:, self.problems[parts[0]] == 0]
        return parts[:, np.argsort(parts[1])]


def _unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element ``i`` is the value starting at byte offset ``i``."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )
