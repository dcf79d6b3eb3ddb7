"""Read GeoParquet produced by any writer."""

import json
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorstep import files
from doorstep.batches import batch_udf
from doorstep.functions.columns import expand_struct
from doorstep.functions.coordinates import point_coordinates
from doorstep.geometry.rings import Box
from doorstep.schema import POINT_COLUMNS


def read_geoparquet(
    spark: SparkSession, path: str, bbox: Box | None = None
) -> DataFrame:
    """Read a file or folder, renaming its primary geometry column to ``geometry``.

    If the metadata declares a bounding-box column, ``bbox`` filters to the rows that intersect it.
    The predicate is pushed down to the scan, which prunes row groups using their statistics.
    """
    df = spark.read.parquet(path)
    geometry_col, column_metadata = read_geometry_metadata(df.inputFiles()[0])
    if bbox and (covering := column_metadata.get("covering", {}).get("bbox")):
        bounds = {
            bound: col(parent)[child] for bound, (parent, child) in covering.items()
        }
        west, south, east, north = bbox
        df = df.filter((bounds["xmax"] >= west) & (bounds["xmin"] <= east))
        df = df.filter((bounds["ymax"] >= south) & (bounds["ymin"] <= north))
    return df.withColumnRenamed(geometry_col, "geometry")


def read_points(spark: SparkSession, path: str, bbox: Box) -> DataFrame:
    """Read the points within ``bbox`` (inclusive), decoding coordinates from their geometry."""
    west, south, east, north = bbox
    return (
        read_geoparquet(spark, path, bbox)
        .drop(*POINT_COLUMNS)
        .select("*", expand_struct(point_coordinates("geometry")))
        .filter(
            col("longitude").between(west, east) & col("latitude").between(south, north)
        )
    )


def read_geometry_metadata(path: str) -> tuple[str, dict]:
    """Return the name and metadata of a file's primary geometry column, which must be WKB."""
    with files.open_file(unquote(path)) as stream:
        footer = pq.read_metadata(stream).metadata or {}
    if b"geo" not in footer:
        raise ValueError(f"{path} is not GeoParquet: it has no geo metadata")
    geo = json.loads(footer[b"geo"])
    column_metadata = geo["columns"][geo["primary_column"]]
    if column_metadata["encoding"] != "WKB":
        raise ValueError(
            f"{path} stores geometry as {column_metadata['encoding']}, not as WKB"
        )
    return geo["primary_column"], column_metadata


def check_metadata(spark: SparkSession, folder: str) -> None:
    """Fail unless every file in a folder declares WKB geometry and a bounding-box column."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    if invalid_file := files_df.select("path").filter(~_declares_bbox("path")).first():
        raise ValueError(f"{invalid_file.path} declares no bounding-box column")


@batch_udf("boolean")
def _declares_bbox(paths: pa.Array) -> pa.Array:
    column_metadata = [read_geometry_metadata(path)[1] for path in paths.to_pylist()]
    return pa.array(
        ["bbox" in metadata.get("covering", {}) for metadata in column_metadata],
        pa.bool_(),
    )
