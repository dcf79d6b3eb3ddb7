"""Streaming jobs for archive downloads and freshness checks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    size,
    some,
    struct,
    to_json,
    when,
)

from doorstep.functions.columns import evaluate_once
from doorstep.functions.coordinates import has_coordinates
from doorstep.functions.stamps import extract_release_stamp, parse_stamp_date
from doorstep.operators.publishing import RECORD_KEY, parse_archive_records
from doorstep.schema import (
    CODE_COLUMN,
    ENTRANCE_KEY,
    ADDRESS_FIELDS,
    NATIONAL_REGION,
    POINT_COLUMNS,
)
from doorstep.session import resolve_output_folder
from doorstep.sinks.output import Output, write_table
from doorstep.sources.register import Register
from doorstep.streaming.runner import process_available_batches, upsert_totals

_RELEASES_SCHEMA = (
    "dataset_id bigint, release_date date, probe_id bigint, probed_at timestamp_ntz, "
    "previous_date date"
)


def stream_ingest_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally ingest downloaded archives, appending records with coordinates to a table.

    Corrupt archives, malformed records and unparseable coordinates are written to separate
    ``outcome`` partitions of that table in the same commit. Returns all ``located`` rows written
    so far.
    """
    table_dir = f"{resolve_output_folder(spark, output_dir)}/ingested_addresses"
    archives_df = Register(spark, data_dir).stream("address_archives", files_per_batch)
    dated_archives_df = archives_df.withColumn(
        "stamp", extract_release_stamp("content")
    ).select(
        "archive_id",
        "dataset_id",
        parse_stamp_date(col("stamp")).alias("release_date"),
        "content",
    )
    columns = [
        *RECORD_KEY,
        "dataset_id",
        "release_date",
        CODE_COLUMN,
        ENTRANCE_KEY,
        *POINT_COLUMNS,
    ]
    is_rejected = isnotnull("problem")
    raw_record = coalesce("record", to_json(struct(*ADDRESS_FIELDS)).cast("binary"))
    records_df = (
        parse_archive_records(dated_archives_df)
        .filter(is_rejected | has_coordinates())
        .select(
            *columns,
            when(is_rejected, raw_record).alias("record"),
            coalesce("problem", lit("located")).alias("outcome"),
        )
    )
    (
        records_df.writeStream.partitionBy("outcome")
        .option("checkpointLocation", f"{table_dir}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{table_dir}/data", format="parquet", compression="zstd")
        .awaitTermination()
    )
    ingested_df = spark.read.schema(records_df.schema).parquet(f"{table_dir}/data")
    return ingested_df.filter("outcome = 'located'").select(*columns)


def stream_release_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track download progress per dataset and report when all its regions had arrived.

    The state holds the earliest arrival time per dataset and region, so late and duplicate rows
    need no special handling.
    """
    reader = Register(spark, data_dir)
    has_content = isnotnull("content")
    region = col("region_code")
    first_arrivals = (
        F.min(when(has_content & (region == code), col("fetched_at")))
        for code in reader.regions
    )
    region_count = size("arrivals").cast("bigint")
    progress_df = (
        reader.stream("address_archives", files_per_batch)
        .groupBy("dataset_id")
        .agg(
            array_compact(array(*first_arrivals).cast("array<timestamp_ntz>")).alias(
                "arrivals"
            ),
            some(has_content & (region == NATIONAL_REGION)).alias("national_arrived"),
            count_if(~has_content).alias("failed_count"),
        )
        .select(
            "dataset_id",
            region_count.alias("region_count"),
            when(region_count == len(reader.regions), array_max("arrivals")).alias(
                "complete_at"
            ),
            "national_arrived",
            "failed_count",
        )
    )
    return upsert_totals(
        progress_df, Output(spark, output_dir, "release_progress"), ["dataset_id"]
    )


def stream_new_releases(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the probes that detected a newer release than all earlier probes of their dataset.

    A late-arriving probe can supersede a stored one, but a superseded probe never qualifies again.
    The output table is therefore the only state needed, and each micro-batch is merged into it.
    """
    output = Output(spark, output_dir, "new_releases")
    probes_df = (
        Register(spark, data_dir)
        .stream("release_probes", files_per_batch)
        .select("*", evaluate_once(extract_release_stamp("tail_bytes").alias("stamp")))
        .withColumn("release_date", parse_stamp_date(col("stamp")))
        .select("dataset_id", "release_date", "probe_id", "probed_at")
        .dropna()
    )
    probe_window = Window.partitionBy("dataset_id").orderBy("probe")
    previous_max_date = F.max("release_date").over(
        probe_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def merge_batch(batch_df: DataFrame, batch_dir: str) -> None:
        releases_df = (
            batch_df.unionByName(output.read(_RELEASES_SCHEMA).drop("previous_date"))
            .groupBy("dataset_id", "release_date")
            .agg(F.min(struct("probed_at", "probe_id")).alias("probe"))
            .select("*", "probe.*", previous_max_date.alias("previous_date"))
            .filter("previous_date IS NULL OR release_date > previous_date")
        )
        write_table(releases_df.drop("probe"), f"{batch_dir}/data")

    process_available_batches(probes_df, output, merge_batch)
    return output.read(_RELEASES_SCHEMA)
