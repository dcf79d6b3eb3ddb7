"""Encode and decode two-dimensional WKB polygons.

A vertex is the complex number ``x + iy``, so a ring is one array that NumPy sorts by x, then y.
A polygon is a list of rings, shell first.
"""

import struct

import numpy as np

Ring = np.ndarray
Polygon = list[Ring]

# WKB geometry types, and the struct prefix for each byte-order flag.
POINT, POLYGON, MULTIPOLYGON = 1, 3, 6
_BYTE_ORDERS = {0: ">", 1: "<"}


def decode(data: bytes) -> list[Polygon]:
    """Decode polygons exactly as stored.

    Raises ValueError unless the data is polygon or multipolygon WKB with finite coordinates.
    """
    try:
        _, geometry_type, count = header(data)
        offset, count = (9, count) if geometry_type == MULTIPOLYGON else (0, 1)
        polygons = []
        for _ in range(count):
            polygon, offset = _decode_polygon(data, offset)
            polygons.append(polygon)
    except (LookupError, struct.error) as error:
        raise ValueError("not WKB, or cut short") from error
    if offset != len(data):
        raise ValueError("bytes after the end of the geometry")
    return polygons


def read(data: bytes | None) -> list[Polygon]:
    """Decode polygons, returning an empty list for null, empty or malformed geometry."""
    try:
        polygons = decode(data) if data else []
    except ValueError:
        return []
    return (
        polygons if any(len(ring) for polygon in polygons for ring in polygon) else []
    )


def write(polygons: list[Polygon]) -> bytes | None:
    """Encode the rings unchanged as little-endian WKB, or return None if there are no polygons."""
    if not polygons:
        return None
    parts = (
        [struct.pack("<BII", 1, MULTIPOLYGON, len(polygons))]
        if len(polygons) > 1
        else []
    )
    for polygon in polygons:
        parts.append(struct.pack("<BII", 1, POLYGON, len(polygon)))
        for ring in polygon:
            parts += [struct.pack("<I", len(ring)), np.asarray(ring, "<c16").tobytes()]
    return b"".join(parts)


def write_closed(polygons: list[Polygon]) -> bytes | None:
    """Close each open ring by repeating its first vertex, then encode as WKB."""
    return write(
        [[np.append(ring, ring[0]) for ring in polygon] for polygon in polygons]
    )


def header(data: bytes, offset: int = 0) -> tuple[str, int, int]:
    """Parse a WKB header into its byte order, geometry type and number of parts."""
    byte_order = _BYTE_ORDERS[data[offset]]
    return byte_order, *struct.unpack_from(f"{byte_order}II", data, offset + 1)


def _decode_polygon(data: bytes, offset: int) -> tuple[Polygon, int]:
    byte_order, geometry_type, ring_count = header(data, offset)
    if geometry_type != POLYGON:
        raise ValueError(
            f"geometry type {geometry_type} is not a two-dimensional polygon"
        )
    offset += 9
    rings = []
    for _ in range(ring_count):
        (vertex_count,) = struct.unpack_from(f"{byte_order}I", data, offset)
        ring = np.frombuffer(data, f"{byte_order}c16", vertex_count, offset + 4).astype(
            complex
        )
        if not np.isfinite(ring).all():
            raise ValueError("a coordinate is not finite")
        rings.append(ring)
        offset += 4 + 16 * vertex_count
    return rings, offset
