"""Build a map tile pyramid from address points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from doorstep.functions.columns import evaluate_once, sums
from doorstep.functions.coordinates import has_valid_coordinates
from doorstep.functions.mercator import (
    DETAIL_ZOOM,
    TILE_EXTENT,
    PIXEL_BITS,
    TILE_COLUMNS,
    pixel_coordinates,
    tile_coordinates,
    zoom_out,
)
from doorstep.operators import vector_tiles
from doorstep.operators.joins import union_by_name
from doorstep.operators.ordering import top_n_per_group
from doorstep.schema import POINT_COLUMNS
from doorstep.session import stage
from doorstep.sinks.pmtiles import LayerSpec

# Name and feature attribute schema of the address layer.
ADDRESS_LAYER = LayerSpec(
    "addresses",
    {
        "ODONIMO": "String",
        "CIVICO": "String",
        "ESPONENTE": "String",
        "CODICE_ISTAT": "String",
        "NOME_COMUNE": "String",
        "oob_distance_m": "Number",
        "out_of_bounds": "Boolean",
    },
)
ADDRESS_ATTRIBUTES = tuple(ADDRESS_LAYER.fields)
OVERVIEW_POINTS_PER_TILE = 500


def aggregate_tile_pyramid(
    leaf_tiles: DataFrame,
    zoom: int,
    sum_columns: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Roll up ``sum_columns`` from the (x, y) tiles at ``zoom`` to every level from 0 to ``zoom``."""
    zoom_delta = zoom - col("z")
    return (
        leaf_tiles.withColumn("z", explode(sequence(lit(0), lit(zoom))))
        .withColumns({axis: zoom_out(axis, zoom_delta) for axis in "xy"})
        .groupBy(*within, *TILE_COLUMNS)
        .agg(*sums(*sum_columns))
    )


def with_pixel_coordinates(points: DataFrame, zoom: int) -> DataFrame:
    """Keep rows with valid coordinates and add global ``pixel_x`` and ``pixel_y`` at ``zoom``."""
    x, y = pixel_coordinates(zoom)
    pixel_columns = evaluate_once(x.alias("pixel_x"), y.alias("pixel_y"))
    return points.filter(has_valid_coordinates()).select("*", pixel_columns)


def select_visible_points(
    pixels: DataFrame,
    zoom: int,
    order_by: Sequence[str],
    per_tile: int = OVERVIEW_POINTS_PER_TILE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per point and tile in which the point is visible.

    All points are visible at ``zoom``; lower zoom levels keep each tile's first ``per_tile`` points
    by ``order_by``. A point visible in a tile is also visible in its child, so each band of zoom
    levels ranks only the points kept by the previous band, and the full input is ranked just once.
    """

    def explode_zoom_levels(df: DataFrame, min_zoom: int, max_zoom: int) -> DataFrame:
        shift_bits = zoom - col("z") + PIXEL_BITS
        return df.withColumn(
            "z", explode(sequence(lit(min_zoom), lit(max_zoom)))
        ).withColumns({axis: zoom_out(f"pixel_{axis}", shift_bits) for axis in "xy"})

    bands = [explode_zoom_levels(pixels, zoom, zoom)]
    candidates, max_zoom, band_size = pixels, zoom - 1, 1
    while max_zoom >= 0:
        min_zoom = max(0, max_zoom - band_size + 1)
        band = top_n_per_group(
            explode_zoom_levels(candidates, min_zoom, max_zoom),
            [*within, *TILE_COLUMNS],
            order_by,
            per_tile,
        )
        bands.append(stage(band.drop("place")) if min_zoom else band.drop("place"))
        candidates, max_zoom, band_size = (
            bands[-1].filter(col("z") == min_zoom),
            min_zoom - 1,
            band_size * 4,
        )
    return union_by_name(*bands)


def address_tiles(
    addresses: DataFrame,
    zoom: int = DETAIL_ZOOM,
    within: Sequence[str] = (),
    per_tile: int = OVERVIEW_POINTS_PER_TILE,
    slice_features: int = vector_tiles.FEATURES_PER_SLICE,
) -> DataFrame:
    """Encode published addresses as one vector tile pyramid per ``within`` group.

    Each pyramid is sorted by ``tile_id``.
    """
    feature_columns = [*POINT_COLUMNS, *(name.lower() for name in ADDRESS_ATTRIBUTES)]
    valid_points = addresses.select(*within, *feature_columns).filter(
        has_valid_coordinates()
    )
    leaf_tiles = valid_points.groupBy(*within, *tile_coordinates(zoom)).agg(
        count("*").alias("point_count")
    )
    point_counts = stage(
        aggregate_tile_pyramid(leaf_tiles, zoom, ["point_count"], within)
    )
    feature_limit = when(col("z") < zoom, per_tile)
    tile_stats = point_counts.withColumn(
        "feature_count", least("point_count", feature_limit)
    )

    pixels = (
        with_pixel_coordinates(valid_points, zoom)
        .withColumn("priority", xxhash64(*feature_columns))
        .drop(*POINT_COLUMNS)
    )
    x, y = (zoom_out(f"pixel_{axis}", zoom - col("z")) % TILE_EXTENT for axis in "xy")
    commands = array(
        lit(vector_tiles.encode_command(vector_tiles.MOVE_TO)), 2 * x, 2 * y
    )
    features = select_visible_points(pixels, zoom, ["priority"], per_tile, within)
    return vector_tiles.encode_vector_tiles(
        features.withColumn("commands", commands),
        tile_stats,
        ADDRESS_LAYER.name,
        vector_tiles.POINT,
        ADDRESS_ATTRIBUTES,
        slice_features,
        within,
    )
