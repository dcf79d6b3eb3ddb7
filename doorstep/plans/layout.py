"""Cluster addresses spatially with a Hilbert curve for partitioning and data skipping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from doorstep.functions.columns import constant_array, point_bounds
from doorstep.functions.coordinates import has_valid_coordinates
from doorstep.functions.hilbert import KEY_COUNT, hilbert_key
from doorstep.operators.cleaning import located
from doorstep.operators.curve import (
    compute_range_boundaries,
    partition_by_hilbert_index,
    sort_by_hilbert_index,
    with_range_no,
)
from doorstep.operators.joins import prevent_broadcast
from doorstep.operators.ordering import with_row_index, with_stored_row_index
from doorstep.schema import CODE_COLUMN, ADDRESS_FIELDS, POINT_COLUMNS
from doorstep.session import stage
from doorstep.sinks.geoparquet import write_geoparquet
from doorstep.sinks.output import Output, write_table
from doorstep.sources.geoparquet import read_points
from doorstep.sources.register import Register

_WINDOW_ROW_GROUP_ROWS = 20_000


def hilbert_sort(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write addresses with coordinates in Hilbert order and return their keys and sort indexes."""
    sorted_df = sort_by_hilbert_index(Register(spark, data_dir).located(), ["row_id"])
    with Output(spark, output_dir, "sorted_addresses").replacing() as version_dir:
        written_df = write_table(sorted_df, f"{version_dir}/data", maxRecordsPerFile=0)
    indexed_df = with_stored_row_index(written_df, "sort_index")
    return indexed_df.select("row_id", hilbert_key().alias("hilbert_key"), "sort_index")


def attach_by_position(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Index addresses with coordinates in ingestion order and join stored sort keys by index."""
    points_df = Register(spark, data_dir).located().select("row_id", *POINT_COLUMNS)
    indexed_df = with_row_index(points_df, ["row_id"], "row_index")
    keys_df = indexed_df.select("row_index", hilbert_key().alias("hilbert_key"))
    published_keys_df = Output(spark, output_dir, "sort_keys").publish(keys_df)
    return indexed_df.join(prevent_broadcast(published_keys_df), "row_index").select(
        "row_id", "row_index", "hilbert_key"
    )


def extract_window(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    west: float = 12.55,
    south: float = 41.68,
    east: float = 12.60,
    north: float = 41.72,
) -> DataFrame:
    """Publish the address points, then query a bounding box using row group pruning."""
    columns = ["row_id", CODE_COLUMN, "odonimo", "civico", "esponente"]
    register = Register(spark, data_dir)
    points_df = register.located().select(*columns, *POINT_COLUMNS)
    raw_df = register.table("address_rows")
    with Output(spark, output_dir, "address_points").replacing() as version_dir:
        dataset = write_geoparquet(
            partition_by_hilbert_index(points_df, located(raw_df), raw_df.count()),
            version_dir,
            [*columns, "geometry", "bbox"],
            row_group_rows=_WINDOW_ROW_GROUP_ROWS,
        )
    return read_points(spark, dataset.path, (west, south, east, north)).select(
        *columns, *POINT_COLUMNS
    )


def export_regional_extracts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one GeoParquet extract per region, then build a catalog from the written files."""
    register = Register(spark, data_dir)
    valid_df = register.located().filter(has_valid_coordinates())
    sorted_df = sort_by_hilbert_index(valid_df, ["row_id"], within=["region_code"])
    columns = [
        "row_id",
        "region_code",
        *ADDRESS_FIELDS,
        *POINT_COLUMNS,
        "geometry",
        "bbox",
    ]
    with Output(spark, output_dir, "regional_extracts").replacing() as version_dir:
        region_stats_df = (
            write_geoparquet(
                sorted_df, version_dir, columns, partition_by="region_code"
            )
            .read()
            .fillna("", "region_code")
            .groupBy("region_code")
            .agg(
                count("*").alias("address_count"),
                count_distinct(CODE_COLUMN).alias("municipality_count"),
                *point_bounds(),
            )
        )
        region_names_df = register.table("region_codes").select(
            "region_code", "region_name"
        )
        return write_table(
            region_names_df.join(region_stats_df, "region_code", "right"),
            f"{version_dir}/catalog",
        )


def approx_hilbert_ranges(
    spark: SparkSession, data_dir: str, *, ranges: int = 16
) -> DataFrame:
    """Split the Hilbert key space into ranges with similar address counts, for evenly sized files.

    Split points come from a quantile sketch; each range's count and bounding box are exact.
    """
    points_df = Register(spark, data_dir).located()
    keyed_df = stage(points_df.select(*POINT_COLUMNS, hilbert_key().alias("key")))
    split_points = compute_range_boundaries(keyed_df, "key", ranges)
    range_bounds = constant_array([0, *split_points, KEY_COUNT])
    range_no = col("range_no")
    range_stats_df = (
        with_range_no(
            keyed_df, ["key"], [(split_point,) for split_point in split_points]
        )
        .groupBy(range_no)
        .agg(count("*").alias("address_count"), *point_bounds())
    )
    return (
        spark.range(ranges)
        .select(col("id").cast("int").alias("range_no"))
        .select(
            range_no,
            range_bounds[range_no].alias("key_from"),
            range_bounds[range_no + 1].alias("key_to"),
        )
        .join(range_stats_df, "range_no", "left")
        .fillna(0, "address_count")
    )
