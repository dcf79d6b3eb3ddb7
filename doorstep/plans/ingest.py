"""Extract, merge and audit the downloaded address archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_join,
    col,
    count_if,
    lit,
)

from doorstep.functions.columns import sums
from doorstep.functions.coordinates import has_coordinates
from doorstep.operators.cleaning import with_coordinates
from doorstep.operators.joins import attach, broadcast_if_small
from doorstep.operators.releases import get_latest_archives
from doorstep.schema import CODE_COLUMN, ENTRANCE_KEY, ADDRESS_FIELDS, NATIONAL_REGION
from doorstep.session import stage
from doorstep.sinks.output import Output, write_table
from doorstep.sources.archives import (
    RECORD_VERDICTS,
    extract_archives,
    read_address_records,
)
from doorstep.sources.register import Register


def read_zipped_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract the CSV file from each downloaded archive into a landing directory.

    Returns each archive's ``status`` ('ok', 'no_csv' or 'bad_zip') and its file's name, size and
    SHA-256. Invalid archives are also listed in a separate ``rejected`` table.
    """
    archives_df = Register(spark, data_dir).spread("address_archives")
    archives_df = archives_df.select(
        "archive_id", "dataset_id", "region_code", "content"
    )
    with Output(spark, output_dir, "landed_files").replacing() as version_dir:
        manifest_df = write_table(
            extract_archives(archives_df, f"{version_dir}/files"), f"{version_dir}/data"
        )
        write_table(
            manifest_df.filter("status != 'ok'").hint("rebalance"),
            f"{version_dir}/rejected",
        )
    return manifest_df


def merge_address_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge all zipped CSV files into one raw address table, matching columns by header name.

    Values are kept as strings. Malformed records and invalid archives are written to a quarantine
    table with the rejection reason.
    """
    archives_df = (
        Register(spark, data_dir)
        .spread("address_archives")
        .select("archive_id", "content")
    )
    records_df = stage(read_address_records(archives_df).drop("delimiter", "header"))
    valid_df = records_df.filter("verdict = 'good'").select(
        "archive_id", "record_no", *ADDRESS_FIELDS
    )
    rejected_df = records_df.filter("verdict != 'good'").select(
        "archive_id", "record_no", col("verdict").alias("reason"), "record"
    )
    return Output(spark, output_dir, "raw_addresses").publish(
        valid_df, rejected=rejected_df
    )


def audit_address_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each address file's delimiter, schema drift and record counts by parse status."""
    archives_df = (
        Register(spark, data_dir)
        .spread("address_archives")
        .select("archive_id", "content")
    )
    header = col("header")
    expected_fields = lit(list(ADDRESS_FIELDS))
    extra_fields = F.filter(header, lambda name: ~array_contains(expected_fields, name))
    status_counts = {
        f"{status}_count": count_if(col("verdict") == status)
        for status in RECORD_VERDICTS
    }
    return (
        read_address_records(archives_df)
        .dropna(subset="delimiter")
        .groupBy("archive_id", "delimiter", header)
        .agg(*(count.alias(name) for name, count in status_counts.items()))
        .select(
            "archive_id",
            "delimiter",
            array_join(array_except(expected_fields, header), ",").alias(
                "missing_fields"
            ),
            array_join(extra_fields, ",").alias("extra_fields"),
            (
                array_intersect(header, expected_fields)
                != array_intersect(expected_fields, header)
            ).alias("reordered"),
            *status_counts,
        )
    )


def compare_national_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each dataset's national file with its regional files, per municipality.

    Counts records, records with coordinates and entrances present in only one source, which shows
    how much data would be lost by falling back to the national file.
    """
    register = Register(spark, data_dir)
    latest_df = get_latest_archives(register.table("address_archives")).filter(
        col("region_code").isin(*register.regions, NATIONAL_REGION)
    )
    is_national = col("national")
    archives_df = (
        register.spread("address_archives")
        .join(
            broadcast_if_small(stage(latest_df.select("archive_id"))),
            "archive_id",
            "semi",
        )
        .withColumn("national", col("region_code") == NATIONAL_REGION)
        .select("archive_id", "dataset_id", is_national, "content")
    )
    is_valid = col("verdict") == "good"
    count_conditions = {
        "regional_count": is_valid & ~is_national,
        "national_count": is_valid & is_national,
        "regional_located": is_valid & ~is_national & has_coordinates(),
        "national_located": is_valid & is_national & has_coordinates(),
        "readable_national": is_national & col("delimiter").isNotNull(),
    }
    in_regional = col("regional_count") > 0
    in_national = col("national_count") > 0
    has_entrance_key = col(ENTRANCE_KEY).isNotNull()
    counts_df = stage(
        with_coordinates(read_address_records(archives_df))
        .groupBy("dataset_id", CODE_COLUMN, ENTRANCE_KEY)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .groupBy("dataset_id", CODE_COLUMN)
        .agg(
            *sums(*count_conditions),
            count_if(has_entrance_key & in_regional & ~in_national).alias(
                "only_regional"
            ),
            count_if(has_entrance_key & in_national & ~in_regional).alias(
                "only_national"
            ),
        )
    )
    comparable_datasets_df = (
        counts_df.filter("readable_national > 0").select("dataset_id").distinct()
    )
    nonzero_counts_df = counts_df.filter(in_regional | in_national).drop(
        "readable_national"
    )
    return attach(
        nonzero_counts_df, comparable_datasets_df, ["dataset_id"], "left_semi"
    )
