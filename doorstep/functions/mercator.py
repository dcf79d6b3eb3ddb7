"""Web Mercator tile and pixel expressions for rows with mappable coordinates."""

from math import pi

from pyspark.sql import Column
from pyspark.sql.functions import asinh, call_function, col, expr, lit, radians, tan

from doorstep.functions.columns import grid_cell
from doorstep.functions.hilbert import hilbert_index

TILE_COLUMNS = ("z", "x", "y")
DETAIL_ZOOM = 14
PIXEL_BITS = 12
TILE_EXTENT = 2**PIXEL_BITS

# The highest zoom level whose pixel coordinates fit in 32-bit integers.
MAX_ZOOM = 18


def tile_coordinates(zoom: int) -> tuple[Column, Column]:
    """Return the ``x`` and ``y`` tile coordinates of a row's point, with a north-west origin."""
    normalized_x = (col("longitude") + 180) / 360
    normalized_y = (1 - asinh(tan(radians("latitude"))) / pi) / 2
    return grid_cell(normalized_x, zoom).alias("x"), grid_cell(
        normalized_y, zoom
    ).alias("y")


def pixel_coordinates(zoom: int) -> tuple[Column, Column]:
    """Return the global ``x`` and ``y`` pixel coordinates of a row's point at the given zoom."""
    if not 0 <= zoom <= MAX_ZOOM:
        raise ValueError(f"zoom must be from 0 to {MAX_ZOOM}, not {zoom}")
    return tile_coordinates(zoom + PIXEL_BITS)


def zoom_out(coordinate: Column | str, levels: Column | int) -> Column:
    """Scale a tile or pixel coordinate down by the given number of zoom levels."""
    return call_function("shiftright", coordinate, lit(levels))


def tile_id() -> Column:
    """Return the PMTiles id of tile (z, x, y): its Hilbert index plus the lower-zoom tile count."""
    levels = MAX_ZOOM - col("z")
    x, y = (call_function("shiftleft", axis, levels) for axis in ("x", "y"))
    zoom_offset = expr("(shiftleft(1L, 2 * z) - 1) div 3")
    return (zoom_offset + zoom_out(hilbert_index(x, y, MAX_ZOOM), 2 * levels)).alias(
        "tile_id"
    )
