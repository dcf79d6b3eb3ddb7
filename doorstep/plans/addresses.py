"""Parse, validate and publish addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from doorstep.functions.columns import sums
from doorstep.operators.cleaning import (
    coordinate_status,
    drop_missing_coordinates,
    is_unreadable,
    located,
    with_coordinates,
    with_point_geometry,
)
from doorstep.operators.curve import partition_by_hilbert_index
from doorstep.operators.joins import union_by_name
from doorstep.operators.publishing import (
    STORED_COLUMNS,
    read_current_addresses,
    project_addresses,
    publish_datasets,
    log_published_counts,
)
from doorstep.operators.releases import resolve_source_sets
from doorstep.operators.shapes import deduplicate_shapes
from doorstep.operators.validation import flag_per_shape
from doorstep.plans.lookup import load_or_create_lookup
from doorstep.schema import CODE_COLUMN, FLAG_COLUMNS, POINT_COLUMNS, RAW_POINT_COLUMNS
from doorstep.session import stage
from doorstep.sinks.datasets import VersionedDatasetStore
from doorstep.sinks.geoparquet import write_geoparquet
from doorstep.sinks.output import Output, write_with_side_tables
from doorstep.sources.lookup import read_json_lookup
from doorstep.sources.register import Register
from doorstep.units import TOLERANCE_M


def parse_coordinates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse decimal-comma coordinates into points and report the parse status of every row.

    Unparseable rows are quarantined with their raw text, or fail the job if ``strict`` is set.
    """
    raw = Register(spark, data_dir).spread("address_rows")
    unparseable = _find_unparseable_coordinates(raw, strict).hint("rebalance")
    Output(spark, output_dir, "unreadable_coordinates").publish(unparseable)
    parsed = with_coordinates(raw, strict).withColumn("status", coordinate_status())
    return with_point_geometry(parsed.select("row_id", "status", *POINT_COLUMNS))


def validate_against_boundaries(
    spark: SparkSession, data_dir: str, *, tolerance_m: float = TOLERANCE_M
) -> DataFrame:
    """Flag addresses that lie more than ``tolerance_m`` outside their own municipality.

    Returns one row per located address and boundary row with the same code. The distance is null
    for an address inside the boundary. Both the distance and the flag are null if there is no
    geometry to check against.
    """
    register = Register(spark, data_dir)
    points = register.located().select("row_id", CODE_COLUMN, *POINT_COLUMNS)
    flagged = flag_per_shape(points, register.table("boundary_shapes"), tolerance_m)
    return flagged.select("row_id", "shape_id", CODE_COLUMN, *FLAG_COLUMNS)


def publish_addresses(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    lookup_file: str | None = None,
) -> DataFrame:
    """Publish the raw register as validated, Hilbert-ordered GeoParquet with municipality names.

    A missing lookup fails the job; missing boundaries only leave the flags null. Rows with
    unparseable coordinates are quarantined. Returns the published rows, read back from the output.
    """
    register = Register(spark, data_dir)
    lookup = read_json_lookup(spark, lookup_file) if lookup_file else register.lookup()
    shapes = register.optional("boundary_shapes")
    addresses = project_addresses(register.located(), lookup, shapes, ["row_id"])
    raw = register.table("address_rows")
    ordered = partition_by_hilbert_index(addresses, located(raw), raw.count())
    with Output(spark, output_dir, "addresses").replacing() as version_dir:
        written = write_with_side_tables(
            lambda: write_geoparquet(ordered, version_dir, STORED_COLUMNS),
            version_dir,
            rejected=_find_unparseable_coordinates(raw),
        )
    log_published_counts(written, written.path)
    return written.read()


def build_addresses(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    lookup_file: str | None = None,
) -> DataFrame:
    """Publish every dataset from its zipped regional files, falling back to the national file.

    Datasets whose source is incomplete or contains a corrupt archive are reported and keep their
    previous output. Returns the rows published in this run.
    """
    register = Register(spark, data_dir)
    lookup = load_or_create_lookup(register, output_dir, lookup_file)
    sources = resolve_source_sets(register.table("address_archives"), register.regions)
    output = VersionedDatasetStore(spark, output_dir, "dataset_addresses")
    report = publish_datasets(
        register.spread("address_archives"),
        stage(sources.select("dataset_id", "archive_ids")),
        lookup,
        register.optional("boundary_shapes"),
        output,
    )
    return read_current_addresses(output, report.filter("failure IS NULL"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reconciliation row counting what each publishing stage reads, drops, fans out and flags."""
    register = Register(spark, data_dir)
    statuses = ("missing", "unreadable", "located")
    stage_counts = union_by_name(
        register.lookup().agg(count("*").alias("lookup_count")),
        register.table("boundary_shapes").agg(count("*").alias("boundary_count")),
        register.addresses().agg(
            count("*").alias("raw_count"),
            *(
                count_if(coordinate_status() == status).alias(f"{status}_count")
                for status in statuses
            ),
        ),
        _count_flagged_addresses(register),
    )
    return stage_counts.agg(*sums(*stage_counts.columns))


def out_of_bounds_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published, unchecked and flagged addresses of each regional file."""
    counts = _count_flagged_addresses(Register(spark, data_dir), "region_code")
    return counts.withColumn(
        "flagged_share", col("flagged_count") / col("published_count")
    )


def _find_unparseable_coordinates(df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the id and raw text of rows whose coordinates are present but not numeric."""
    parsed = with_coordinates(
        drop_missing_coordinates(df).select("row_id", *RAW_POINT_COLUMNS), strict
    )
    return parsed.filter(is_unreadable()).drop(*POINT_COLUMNS)


def _count_flagged_addresses(register: Register, *group_keys: str) -> DataFrame:
    """Count the published, unchecked and flagged rows that publishing would produce.

    Duplicate shapes and lookup entries are applied as multipliers to avoid join fan-out.
    """
    shapes = stage(deduplicate_shapes(register.table("boundary_shapes")))
    points = register.located().select(
        "row_id", CODE_COLUMN, *POINT_COLUMNS, *group_keys
    )
    shape_counts = (
        flag_per_shape(points, shapes)
        .groupBy(*group_keys, CODE_COLUMN, "shape_id", "out_of_bounds")
        .count()
        .join(shapes.select("shape_id", "copies"), "shape_id", "left")
        .join(
            register.lookup().groupBy(CODE_COLUMN).agg(count("*").alias("entries")),
            CODE_COLUMN,
            "left",
        )
        .fillna(1, ["copies", "entries"])
    )
    row_count = col("count") * col("copies") * col("entries")
    out_of_bounds = col("out_of_bounds")
    count_columns = {
        "published_count": row_count,
        "unchecked_count": when(out_of_bounds.isNull(), row_count),
        "flagged_count": when(out_of_bounds, row_count),
    }
    return (
        shape_counts.withColumns(count_columns)
        .groupBy(*group_keys)
        .agg(*sums(*count_columns))
    )
