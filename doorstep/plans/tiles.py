"""Build address and boundary map tiles, and per-tile aggregates."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, xxhash64

from doorstep.functions.columns import sums
from doorstep.functions.coordinates import has_valid_coordinates
from doorstep.functions.mercator import (
    DETAIL_ZOOM,
    TILE_EXTENT,
    PIXEL_BITS,
    TILE_COLUMNS,
    tile_coordinates,
    zoom_out,
)
from doorstep.operators import tiling
from doorstep.operators.cleaning import deduplicate_lookup, join_lookup_names
from doorstep.operators.joins import attach
from doorstep.operators.ordering import sort_globally
from doorstep.operators.polygon_tiles import build_polygon_tiles
from doorstep.operators.tiling import OVERVIEW_POINTS_PER_TILE
from doorstep.operators.validation import is_flagged, with_flags
from doorstep.plans.addresses import publish_addresses
from doorstep.schema import CODE_COLUMN, POINT_COLUMNS
from doorstep.session import resolve_output_folder, stage
from doorstep.sinks.output import Output
from doorstep.sinks.pmtiles import SPLIT_ZOOM, write_maps
from doorstep.sources.geoparquet import read_geoparquet
from doorstep.sources.register import Register

log = logging.getLogger(__name__)


def build_tile_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    zoom: int = DETAIL_ZOOM,
) -> DataFrame:
    """Write mappable addresses sorted by detail tile, with pixel coordinates and map attributes."""
    register = Register(spark, data_dir)
    addresses = with_flags(register.measured("odonimo", "civico", "esponente"))
    rows = tiling.with_pixel_coordinates(
        join_lookup_names(addresses, deduplicate_lookup(register.lookup())), zoom
    ).select(
        "row_id",
        *(zoom_out(f"pixel_{axis}", PIXEL_BITS).alias(axis) for axis in "xy"),
        *((col(f"pixel_{axis}") % TILE_EXTENT).alias(f"pixel_{axis}") for axis in "xy"),
        *(name.lower() for name in tiling.ADDRESS_ATTRIBUTES),
    )
    sorted_rows = sort_globally(stage(rows), "x", "y", "row_id")
    return Output(spark, output_dir, "tile_table").publish(sorted_rows)


def build_address_tiles(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    published: str | None = None,
    zoom: int = DETAIL_ZOOM,
    per_tile: int = OVERVIEW_POINTS_PER_TILE,
) -> DataFrame:
    """Encode the published addresses as vector tiles and write them sorted by ``tile_id``.

    The maximum zoom contains every address; overview tiles contain a deterministic sample of up to
    ``per_tile``. ``published`` is the path to existing address GeoParquet. If it is omitted, the
    register is published first.
    """
    folder = resolve_output_folder(spark, output_dir)
    addresses = _load_published_addresses(spark, data_dir, folder, published)
    tiles = tiling.address_tiles(addresses, zoom, per_tile=per_tile)
    return Output(spark, folder, "address_tiles").publish(tiles)


def build_tile_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    published: str | None = None,
    zoom: int = DETAIL_ZOOM,
    per_tile: int = OVERVIEW_POINTS_PER_TILE,
    split_zoom: int = SPLIT_ZOOM,
) -> DataFrame:
    """Write the address tiles to PMTiles archives, which web maps read with range requests.

    There is one archive for the zoom levels below ``split_zoom`` and one per tile at that level,
    all listed in ``map.json``. Returns every tile with its counts, archive and byte range.
    """
    folder = resolve_output_folder(spark, output_dir)
    addresses = _load_published_addresses(spark, data_dir, folder, published)
    tiles = tiling.address_tiles(addresses, zoom, per_tile=per_tile)
    with Output(spark, folder, "tile_archive").replacing() as version_dir:
        return write_maps(
            tiles, version_dir, tiling.ADDRESS_LAYER, split_zoom=split_zoom
        )


def build_boundary_tiles(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_zoom: int = 5,
    max_zoom: int = 12,
) -> DataFrame:
    """Encode the boundaries as vector tiles with address and error counts per municipality code.

    The layer is named 'municipalities' and serves as a base layer under the addresses.
    """
    register = Register(spark, data_dir)
    counts = (
        register.measured()
        .dropna(subset=CODE_COLUMN)
        .groupBy(CODE_COLUMN)
        .agg(
            count("*").alias("address_count"),
            count_if(is_flagged()).alias("flagged_count"),
        )
    )
    shapes = attach(register.table("boundary_shapes"), counts, [CODE_COLUMN]).fillna(0)
    attributes = [CODE_COLUMN, "nome_comune", "address_count", "flagged_count"]
    tiles = build_polygon_tiles(
        shapes, "municipalities", attributes, min_zoom, max_zoom
    )
    return Output(spark, output_dir, "boundary_tiles").publish(tiles)


def tile_density_pyramid(
    spark: SparkSession, data_dir: str, *, zoom: int = DETAIL_ZOOM
) -> DataFrame:
    """Compute address counts, error counts and the address centroid per tile at every zoom."""
    address_count = col("address_count")
    leaf_tiles = (
        Register(spark, data_dir)
        .measured()
        .filter(has_valid_coordinates())
        .groupBy(*tile_coordinates(zoom))
        .agg(
            count("*").alias("address_count"),
            count_if(is_flagged()).alias("flagged_count"),
            count_if(isnull("offset_m")).alias("unchecked_count"),
            *sums(*POINT_COLUMNS),
        )
    )
    totals = tiling.aggregate_tile_pyramid(
        leaf_tiles, zoom, leaf_tiles.drop("x", "y").columns
    )
    return totals.withColumns(
        {axis: col(axis) / address_count for axis in POINT_COLUMNS}
    )


def thin_tile_points(
    spark: SparkSession,
    data_dir: str,
    *,
    zoom: int = DETAIL_ZOOM,
    per_tile: int = OVERVIEW_POINTS_PER_TILE,
) -> DataFrame:
    """Assign each address a minimum zoom so that no overview tile exceeds ``per_tile`` points.

    Addresses are ranked by a hash of their ID, so the sample is unbiased and deterministic.
    """
    points = Register(spark, data_dir).located().select("row_id", *POINT_COLUMNS)
    pixels = (
        tiling.with_pixel_coordinates(points, zoom)
        .drop(*POINT_COLUMNS)
        .withColumn("lot", xxhash64("row_id"))
    )
    visible_points = tiling.select_visible_points(
        pixels, zoom, ["lot", "row_id"], per_tile
    )
    return visible_points.groupBy("row_id").agg(F.min("z").alias("min_zoom"))


def split_dense_tiles(
    spark: SparkSession, data_dir: str, *, max_zoom: int = 18, per_tile: int = 500
) -> DataFrame:
    """Partition the map as a quadtree, splitting tiles with more than ``per_tile`` addresses.

    Counts never increase with zoom, so a tile is reached if and only if its parent exceeds the limit.
    """
    valid_points = Register(spark, data_dir).located().filter(has_valid_coordinates())
    leaf_tiles = valid_points.groupBy(*tile_coordinates(max_zoom)).agg(
        count("*").alias("address_count")
    )
    parent_window = Window.partitionBy("z", zoom_out("x", 1), zoom_out("y", 1))
    return (
        tiling.aggregate_tile_pyramid(leaf_tiles, max_zoom, ["address_count"])
        .withColumn("parent_count", F.sum("address_count").over(parent_window))
        .filter((col("z") == 0) | (col("parent_count") > per_tile))
        .filter((col("z") == max_zoom) | (col("address_count") <= per_tile))
        .select(*TILE_COLUMNS, "address_count")
    )


def _load_published_addresses(
    spark: SparkSession, data_dir: str, folder: str, published: str | None
) -> DataFrame:
    """Read or publish the addresses to tile, and log how many have invalid coordinates."""
    if published:
        addresses = read_geoparquet(spark, published)
    else:
        addresses = publish_addresses(spark, data_dir, output_dir=folder)
    invalid_count = addresses.filter(~has_valid_coordinates()).count()
    log.info(
        "%d published addresses lie off the globe and are in no tile", invalid_count
    )
    return addresses
