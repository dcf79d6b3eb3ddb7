"""Clip boundary polygons and encode them as vector tiles."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, inline, lit, sequence

from doorstep.batches import batch_udf
from doorstep.functions.mercator import TILE_EXTENT, TILE_COLUMNS
from doorstep.geometry import rings, validity, wkb
from doorstep.operators.vector_tiles import (
    CLOSE_PATH,
    LINE_TO,
    MOVE_TO,
    POLYGON,
    encode_command,
    encode_vector_tiles,
)
from doorstep.session import stage, get_parallelism

# Shapes extend this many pixels beyond a tile, so strokes along the clipped edge are not visible.
BUFFER_PIXELS = 64
_BLOCK_TILES = 16


def build_polygon_tiles(
    shapes: DataFrame,
    layer: str,
    attributes: Sequence[str],
    min_zoom: int,
    max_zoom: int,
) -> DataFrame:
    """Build vector tiles ordered by ``tile_id``. Shapes smaller than a pixel are dropped."""
    features = stage(build_polygon_features(shapes, attributes, min_zoom, max_zoom))
    feature_counts = features.groupBy(*TILE_COLUMNS).agg(
        count("*").alias("feature_count")
    )
    return encode_vector_tiles(features, feature_counts, layer, POLYGON, attributes)


def build_polygon_features(
    shapes: DataFrame, attributes: Sequence[str], min_zoom: int, max_zoom: int
) -> DataFrame:
    """Return the geometry ``commands`` for each shape in each tile.

    At each zoom level, a shape is first clipped to blocks of tiles, which are then repartitioned
    across all tasks.
    """
    num_partitions = get_parallelism(shapes.sparkSession)
    zooms = explode(sequence(lit(min_zoom), lit(max_zoom))).alias("z")
    blocks = (
        shapes.select("shape_id", *attributes, "geometry", zooms)
        .repartition(num_partitions, "shape_id", "z")
        .select(
            "shape_id", *attributes, "z", inline(_clip_to_blocks_batch("geometry", "z"))
        )
        .repartition(num_partitions, "shape_id", "z", "corners")
    )
    return blocks.select(
        *attributes, "z", inline(_clip_to_tiles_batch("outline", "corners"))
    )


@batch_udf("array<struct<corners:array<int>,outline:binary>>")
def _clip_to_blocks_batch(geometry: pa.Array, zooms: pa.Array) -> pa.Array:
    """Project each shape to pixels and return its tile range and clipped outline per block."""
    blocks = map(list, map(_clip_to_blocks, geometry.to_pylist(), zooms.to_pylist()))
    fields = {"corners": pa.list_(pa.int32()), "outline": pa.binary()}
    return pa.array(blocks, pa.list_(pa.struct(fields)))


@batch_udf("array<struct<x:int,y:int,commands:array<int>>>")
def _clip_to_tiles_batch(outlines: pa.Array, corners: pa.Array) -> pa.Array:
    fields = {"x": pa.int32(), "y": pa.int32(), "commands": pa.list_(pa.int32())}
    features = map(_clip_to_tiles, outlines.to_pylist(), corners.to_pylist())
    return pa.array(features, pa.list_(pa.struct(fields)))


def _clip_to_blocks(geometry: bytes | None, zoom: int) -> Iterator[tuple]:
    """Snap a shape to integer pixels and clip it to blocks of tiles.

    Snapping simplifies both sides of a shared border identically, so it introduces no gaps.
    """
    projected = [
        rings.to_open_ring(_project_to_pixels(ring, zoom))
        for ring in rings.open_rings(geometry)
    ]
    if projected:
        tile_bounds = (
            np.reshape(rings.bounds(rings.concat_vertices(projected)), (2, 2)).astype(
                int
            )
            // TILE_EXTENT
        )
        for x, y, parts in rings.cut_into_cells(
            projected, _BLOCK_TILES * TILE_EXTENT, BUFFER_PIXELS
        ):
            first_tile = np.array([x, y]) * _BLOCK_TILES
            yield tile_bounds.clip(
                first_tile, first_tile + _BLOCK_TILES - 1
            ).ravel().tolist(), wkb.write([parts])


def _clip_to_tiles(outline: bytes, corners: list[int]) -> list[tuple]:
    cells = rings.cut_into_cells(
        rings.flattened(wkb.read(outline)), TILE_EXTENT, BUFFER_PIXELS, corners
    )
    clipped = {
        (x, y): [np.round(part - complex(x, y) * TILE_EXTENT) for part in parts]
        for x, y, parts in cells
    }
    outlines = (
        _snap_and_orient_rings(
            rings.orient_polygons([parts])
            if is_simple
            else validity.even_odd_polygons(parts)
        )
        for parts, is_simple in zip(
            clipped.values(), validity.are_simple_rings(list(clipped.values()))
        )
    )
    return [
        (*tile, _encode_commands(outline))
        for tile, outline in zip(clipped, outlines)
        if outline
    ]


def _project_to_pixels(ring: wkb.Ring, zoom: int) -> wkb.Ring:
    world_size = TILE_EXTENT << zoom
    normalized_x = (ring.real + 180) / 360
    normalized_y = (
        1 - np.arcsinh(np.tan(np.radians(ring.imag.clip(-90, 90)))) / np.pi
    ) / 2
    x, y = np.round(np.array([normalized_x, normalized_y]) * world_size).clip(
        0, world_size - 1
    )
    return x + 1j * y


def _snap_and_orient_rings(polygons: list[wkb.Polygon]) -> list[wkb.Ring]:
    """Snap to integer pixels and return each positive-area shell, then its negative-area holes."""
    outline = []
    for polygon in polygons:
        shell, *holes = (rings.to_open_ring(np.round(ring)) for ring in polygon)
        if rings.signed_area(shell) > 0:
            outline += [shell, *(hole for hole in holes if rings.signed_area(hole) < 0)]
    return outline


def _encode_commands(outline: list[wkb.Ring]) -> list[int]:
    commands, cursor = [], 0j
    for ring in outline:
        deltas = np.diff(ring, prepend=cursor).view(float).astype(np.int64)
        zigzag = (deltas << 1 ^ deltas >> 63).tolist()
        commands += [
            encode_command(MOVE_TO),
            *zigzag[:2],
            encode_command(LINE_TO, len(ring) - 1),
            *zigzag[2:],
        ]
        commands.append(encode_command(CLOSE_PATH))
        cursor = ring[-1]
    return commands
