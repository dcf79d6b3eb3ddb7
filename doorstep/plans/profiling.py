"""Profile the register: code coverage, completeness, duplicates and placeholder coordinates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    some,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from doorstep.functions.columns import sums
from doorstep.functions.coordinates import has_coordinates
from doorstep.functions.shapes import has_geometry
from doorstep.functions.text import street_key, strip
from doorstep.operators.corrections import select_surviving_rows
from doorstep.operators.joins import prevent_broadcast, union_by_name
from doorstep.schema import CODE_COLUMN, ENTRANCE_KEY, ADDRESS_FIELDS, POINT_COLUMNS
from doorstep.session import stage, size_tasks_by_rows
from doorstep.sinks.output import Output
from doorstep.sources.register import Register

# Theta sketches keep the 2**14 smallest hashes: exact below that count, about 0.8% error above.
_SKETCH_BITS = 14


def audit_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each municipality code in the address, lookup and boundary tables.

    A missing code causes null names or skipped validation, and a duplicate code causes join
    fan-out in the published table.
    """
    register = Register(spark, data_dir)
    normalized_name = lower(strip("nome_comune")).alias("name")
    occurrences_df = union_by_name(
        register.table("address_rows")
        .groupBy(CODE_COLUMN)
        .agg(count("*").alias("address_count")),
        register.lookup().select(
            CODE_COLUMN, normalized_name, lit(1).alias("lookup_count")
        ),
        register.table("boundary_shapes").select(
            CODE_COLUMN,
            normalized_name,
            lit(1).alias("boundary_count"),
            has_geometry("geometry").cast("int").alias("shape_count"),
        ),
    )
    count_aggs = sums("address_count", "lookup_count", "boundary_count", "shape_count")
    name_in_lookup, name_in_boundaries = (
        isnotnull("name") & (col(count_column) > 0)
        for count_column in ("lookup_count", "boundary_count")
    )
    return (
        occurrences_df.dropna(subset=CODE_COLUMN)
        .groupBy(CODE_COLUMN, "name")
        .agg(*count_aggs)
        .groupBy(CODE_COLUMN)
        .agg(
            *count_aggs,
            ((F.sum("lookup_count") > 1) | (F.sum("boundary_count") > 1)).alias(
                "multiplies"
            ),
            when(
                some(name_in_lookup) & some(name_in_boundaries),
                some(name_in_lookup & name_in_boundaries),
            ).alias("names_agree"),
        )
    )


def profile_address_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each address field per region, with exact distinct counts."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    register = Register(spark, data_dir)
    value = col("value")
    with size_tasks_by_rows(register.table("address_rows")):
        return stage(
            register.spread("address_rows")
            .unpivot("region_code", list(ADDRESS_FIELDS), "field_name", "value")
            .groupBy("region_code", "field_name", value)
            .count()
            .groupBy("region_code", "field_name")
            .agg(
                F.sum("count").alias("row_count"),
                count_rows_where(value.isNull()).alias("null_count"),
                count_rows_where(strip(value) == "").alias("blank_count"),
                count(value).alias("distinct_count"),
                F.max(length(value)).alias("max_length"),
            )
        )


def find_stacked_points(
    spark: SparkSession, data_dir: str, *, min_entrances: int = 5
) -> DataFrame:
    """Detect placeholder coordinates: points shared by many entrances in one municipality."""
    register = Register(spark, data_dir)
    with size_tasks_by_rows(register.table("address_rows")):
        return stage(
            register.located()
            .groupBy(CODE_COLUMN, *POINT_COLUMNS)
            .agg(
                count_distinct(ENTRANCE_KEY).alias("entrance_count"),
                count("*").alias("address_count"),
                count_distinct("progressivo_nazionale").alias("street_count"),
            )
            .filter(col("entrance_count") >= min_entrances)
        )


def deduplicate_entrances(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one row per entrance and report whether its duplicates conflict.

    Rows with coordinates take priority, then the most recently ingested row. Rows without an
    entrance key are never treated as duplicates.
    """
    register = Register(spark, data_dir)
    # xxhash64 skips nulls, so include a null indicator for each field.
    content_hash = xxhash64(*ADDRESS_FIELDS, *map(isnull, ADDRESS_FIELDS))
    survivors_df = select_surviving_rows(
        register.addresses().withColumn("content", content_hash),
        count("*").alias("copy_count"),
        (F.min("content") != F.max("content")).alias("conflicting"),
    )
    deduplicated_df = register.spread("address_rows").join(
        prevent_broadcast(survivors_df), "row_id"
    )
    published_df = Output(spark, output_dir, "entrances").publish(deduplicated_df)
    return published_df.select(
        "row_id", ENTRANCE_KEY, CODE_COLUMN, "copy_count", "conflicting"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct entrances, street names and points per region and nationwide.

    Theta sketches depend only on the set of values, so duplicates and partitioning do not affect
    the estimates.
    """
    # Adding 0.0 normalizes -0.0 to 0.0 before hashing.
    point_hash = when(
        has_coordinates(), xxhash64(*(col(axis) + 0.0 for axis in POINT_COLUMNS))
    )
    sketch_inputs = {
        "entrance_estimate": when(isnotnull(ENTRANCE_KEY), xxhash64(ENTRANCE_KEY)),
        "name_estimate": street_key("odonimo"),
        "point_estimate": point_hash,
    }
    sketch_aggs = (
        theta_sketch_agg(name, _SKETCH_BITS).alias(name) for name in sketch_inputs
    )
    addresses_df = Register(spark, data_dir).addresses().withColumns(sketch_inputs)
    regional_df = stage(
        addresses_df.groupBy("region_code").agg(
            count("*").alias("address_count"), *sketch_aggs
        )
    )
    union_aggs = (
        theta_union_agg(name, _SKETCH_BITS).alias(name) for name in sketch_inputs
    )
    national_df = regional_df.agg(*sums("address_count"), *union_aggs)
    estimates = {name: theta_sketch_estimate(name) for name in sketch_inputs}
    return union_by_name(regional_df, national_df).withColumns(estimates)
