"""Determine from the download log which archives to use and which datasets to rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    date_format,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    size,
    struct,
    transform,
    when,
)

from doorstep.functions.stamps import (
    STAMP_FORMAT,
    extract_release_stamp,
    parse_stamp_date,
)
from doorstep.functions.text import strip
from doorstep.schema import NATIONAL_REGION


def get_latest_archives(
    archives: DataFrame, stamp_regions: Sequence[str] = ()
) -> DataFrame:
    """Return ``archive_id`` and ``stamp`` of the latest successful download per dataset and region.

    Both are null if no attempt returned content. Stamps are extracted only from archives in
    ``stamp_regions``, and the archive content is never shuffled.
    """
    recency = when(col("content").isNotNull(), struct("fetched_at", "archive_id"))
    stamp = when(
        col("region_code").isin(*stamp_regions), extract_release_stamp("content")
    )
    return (
        archives.withColumns({"recency": recency, "stamp": stamp})
        .groupBy("dataset_id", "region_code")
        .agg(*(max_by(name, "recency").alias(name) for name in ("archive_id", "stamp")))
    )


def resolve_source_sets(archives: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Return ``source_set``, ``missing_regions``, ``archive_ids`` and ``stamp`` for each dataset.

    A release is built from all regional archives or from the national archive alone, never from a
    mix. The first region's stamp is used for the whole release.
    """
    region = col("region_code")
    archive_by_region = col("arrived")
    required_regions = lit(list(regions)).cast("array<string>")
    is_usable = region.isin(*regions, NATIONAL_REGION) & col("archive_id").isNotNull()
    entries = collect_list(when(is_usable, struct(region, "archive_id")))
    is_complete = size("missing_regions") == 0
    national_id = archive_by_region[NATIONAL_REGION]
    source_set = when(is_complete, "regional").when(national_id.isNotNull(), "national")
    archive_ids = when(
        is_complete, transform(required_regions, lambda code: archive_by_region[code])
    )
    return (
        get_latest_archives(archives, regions[:1])
        .groupBy("dataset_id")
        .agg(map_from_entries(entries).alias("arrived"), F.max("stamp").alias("stamp"))
        .withColumn(
            "missing_regions",
            array_except(required_regions, map_keys(archive_by_region)),
        )
        .select(
            "dataset_id",
            source_set.otherwise("none").alias("source_set"),
            "missing_regions",
            archive_ids.otherwise(array_compact(array(national_id))).alias(
                "archive_ids"
            ),
            "stamp",
        )
    )


def compare_with_markers(
    releases: DataFrame, markers: DataFrame, force: bool | None = None
) -> DataFrame:
    """Full-join releases with markers to determine which datasets need a rebuild.

    Adds ``release_date``, ``marker_date``, ``reason`` and ``due``. If ``force`` is True or False,
    it overrides every dataset's ``force_run`` option.
    """
    release_date = col("release_date")
    marker_date = col("marker_date")
    reason = (
        when(col("stamp").isNotNull() & release_date.isNull(), "bad_date")
        .when(col("force_run") if force is None else lit(force), "forced")
        .when(release_date.isNull(), "undated")
        .when(marker_date.isNull(), "no_marker")
        .when(release_date > marker_date, "newer")
        .otherwise("up_to_date")
    )
    return (
        releases.join(markers, "dataset_id", "full")
        .fillna(False, ["force_run", "skip_tiles"])
        .withColumn("release_date", parse_stamp_date(col("stamp")))
        .withColumn("marker_date", parse_stamp_date(strip("marker")))
        .withColumn("reason", reason)
        .withColumn("due", ~col("reason").isin("bad_date", "up_to_date"))
    )


def update_release_markers(markers: DataFrame, built_datasets: DataFrame) -> DataFrame:
    """Upsert markers for ``built_datasets``, skipping those with a null release date."""
    updates = built_datasets.dropna(subset="release_date").select(
        "dataset_id", date_format("release_date", STAMP_FORMAT).alias("recorded")
    )
    return (
        markers.join(updates, "dataset_id", "full")
        .withColumn("marker", coalesce("recorded", "marker"))
        .fillna(False, ["force_run", "skip_tiles"])
        .select(*markers.columns)
    )
