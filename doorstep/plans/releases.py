"""Read release dates and determine which datasets to rebuild, without extracting archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, isnull, when

from doorstep.functions.stamps import extract_release_stamp, parse_stamp_date
from doorstep.operators.releases import compare_with_markers, resolve_source_sets
from doorstep.sources.register import Register


def extract_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archive's release date from the file name in its trailing bytes.

    ``status`` is 'no_content', 'undated', 'bad_date' (the digits are not a valid date) or 'dated'.
    """
    status = (
        when(isnull("content"), "no_content")
        .when(isnull("stamp"), "undated")
        .when(isnull("release_date"), "bad_date")
        .otherwise("dated")
    )
    return (
        Register(spark, data_dir)
        .table("address_archives")
        .withColumn("stamp", extract_release_stamp("content"))
        .withColumn("release_date", parse_stamp_date(col("stamp")))
        .select("archive_id", "stamp", "release_date", status.alias("status"))
    )


def select_new_releases(
    spark: SparkSession, data_dir: str, *, force: bool | None = None
) -> DataFrame:
    """Return whether each dataset is due for a rebuild, with the reason.

    A rebuild is due if forced, if either date is unknown, or if the release is newer than the
    marker. A release whose stamp is not a valid date is never due.
    """
    register = Register(spark, data_dir)
    releases = resolve_source_sets(register.table("address_archives"), register.regions)
    return compare_with_markers(
        releases, register.table("release_markers"), force
    ).select("dataset_id", "release_date", "marker_date", "reason", "due")


def choose_source_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each dataset's source: the complete regional set or the national fallback."""
    register = Register(spark, data_dir)
    comma_separated_columns = (
        array_join(col(name).cast("array<string>"), ",").alias(name)
        for name in ("missing_regions", "archive_ids")
    )
    source_sets = resolve_source_sets(
        register.table("address_archives"), register.regions
    )
    return source_sets.select("dataset_id", "source_set", *comma_separated_columns)
