"""Enrich, validate, sort and write addresses."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    isnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from doorstep.functions.columns import sums
from doorstep.functions.coordinates import has_coordinates
from doorstep.operators.cleaning import (
    is_unreadable,
    with_coordinates,
    join_lookup_names,
)
from doorstep.operators.curve import partition_by_hilbert_index
from doorstep.operators.joins import broadcast_if_small
from doorstep.operators.validation import flag_per_shape
from doorstep.schema import BBOX_TYPE, FLAG_COLUMNS, POINT_COLUMNS, PUBLISHED_FIELDS
from doorstep.session import stage, stage_table
from doorstep.sinks.datasets import VersionedDatasetStore
from doorstep.sinks.geoparquet import (
    WriteResult,
    write_empty_geoparquet,
    write_geoparquet,
)
from doorstep.sinks.output import write_with_side_tables, write_table
from doorstep.sources.archives import BROKEN_STATUSES, read_address_records

log = logging.getLogger(__name__)

STORED_COLUMNS = (*PUBLISHED_FIELDS, "geometry", *FLAG_COLUMNS, "bbox")
RECORD_KEY = ("archive_id", "record_no")

# Above this many directories, planning a scan of explicit paths is slower than using their parent.
_NAMED_FOLDERS = 2_500

_NON_STRING_TYPES = {
    "dataset_id": "bigint",
    **dict.fromkeys((*POINT_COLUMNS, "oob_distance_m"), "double"),
    "geometry": "binary",
    "out_of_bounds": "boolean",
    "bbox": BBOX_TYPE,
}
DATASET_ADDRESSES_SCHEMA = ", ".join(
    f"{name} {_NON_STRING_TYPES.get(name, 'string')}"
    for name in ("dataset_id", *STORED_COLUMNS)
)


def project_addresses(
    points: DataFrame,
    lookup: DataFrame,
    shapes: DataFrame | None,
    extra_cols: Sequence[str],
) -> DataFrame:
    """Add lookup names and validation flags to points, and project them to the published schema.

    ``extra_cols`` come first. A duplicate code in the lookup or shapes duplicates its addresses.
    """
    enriched = join_lookup_names(points, lookup).select(*extra_cols, *PUBLISHED_FIELDS)
    if shapes is None:
        log.warning(
            "There are no boundaries, so addresses are published without validation"
        )
        null_flags = lit(None).cast("double"), lit(None).cast("boolean")
        return enriched.withColumns(dict(zip(FLAG_COLUMNS, null_flags)))
    return flag_per_shape(enriched, shapes).select(*enriched.columns, *FLAG_COLUMNS)


def parse_archive_records(archives: DataFrame) -> DataFrame:
    """Parse archives into records with coordinates, setting ``problem`` on rejected records."""
    records = with_coordinates(read_address_records(archives).dropna(subset="verdict"))
    reject_reason = when(col("verdict") != "good", col("verdict"))
    reject_reason = reject_reason.when(is_unreadable(), "unreadable_coordinates")
    return records.withColumn("problem", reject_reason).drop(
        "verdict", "delimiter", "header"
    )


def publish_datasets(
    archives: DataFrame,
    sources: DataFrame,
    lookup: DataFrame,
    shapes: DataFrame | None,
    store: VersionedDatasetStore,
) -> DataFrame:
    """Build all datasets in ``sources`` in one pass and replace the output of those that succeed.

    ``sources`` has ``dataset_id`` and ``archive_ids``. Failures are isolated per dataset.
    Returns one row per dataset with either ``failure`` or ``address_count`` and ``flagged_count``.
    """
    archive_ids = broadcast_if_small(
        sources.select(explode("archive_ids").alias("archive_id"))
    )
    selected = archives.join(archive_ids, "archive_id", "left_semi")
    records = stage_table(
        parse_archive_records(selected.select("archive_id", "dataset_id", "content"))
    )

    errors = records.filter(col("problem").isin(*BROKEN_STATUSES)).groupBy("dataset_id")
    failure = when(array_size("archive_ids") > 0, col("problem")).otherwise("no_source")
    statuses = sources.join(
        errors.agg(F.min("problem").alias("problem")), "dataset_id", "left"
    )
    statuses = stage(statuses.select("dataset_id", failure.alias("failure")))
    valid_datasets = statuses.filter("failure IS NULL").select("dataset_id")
    points = records.filter(isnull("problem") & has_coordinates())
    valid_points = points.join(
        broadcast_if_small(valid_datasets), "dataset_id", "left_semi"
    )
    addresses = project_addresses(
        valid_points, lookup, shapes, ["dataset_id", *RECORD_KEY]
    )
    ordered = partition_by_hilbert_index(
        addresses, points, records.count(), RECORD_KEY, ["dataset_id"]
    )

    columns = ["dataset_id", *STORED_COLUMNS]
    with store.building() as build_dir:
        write_result = write_with_side_tables(
            lambda: write_geoparquet(
                ordered, build_dir, columns, partition_by="dataset_id"
            ),
            build_dir,
            rejected=records.dropna(subset="problem").drop(*POINT_COLUMNS),
        )
        report = write_table(
            _with_manifest_counts(statuses, write_result.manifest),
            f"{build_dir}/datasets",
        )
    stored_schema = StructType([write_result.schema[name] for name in STORED_COLUMNS])
    store.install(
        build_dir, valid_datasets, partial(write_empty_geoparquet, stored_schema)
    )
    if failure_count := report.filter("failure IS NOT NULL").count():
        log.warning(
            "%d datasets have no usable source; see %s/datasets",
            failure_count,
            build_dir,
        )
    log_published_counts(write_result, store.current)
    return report


def read_current_addresses(
    store: VersionedDatasetStore, datasets: DataFrame
) -> DataFrame:
    """Read the published rows of the given datasets, which must already be built.

    For a small number of datasets, only their own partition directories are listed.
    """
    requested = datasets.select("dataset_id")
    columns = ["dataset_id", *STORED_COLUMNS]
    dataset_ids = [row.dataset_id for row in requested.take(_NAMED_FOLDERS + 1)]
    if len(dataset_ids) <= _NAMED_FOLDERS:
        return store.read(DATASET_ADDRESSES_SCHEMA, sorted(set(dataset_ids))).select(
            *columns
        )
    addresses = store.read(DATASET_ADDRESSES_SCHEMA)
    return addresses.join(broadcast_if_small(requested), "dataset_id", "left_semi")


def log_published_counts(write_result: WriteResult, path: str) -> None:
    log.info(
        "Published %d located addresses, %d of them out of bounds, to %s",
        write_result.row_count,
        write_result.flagged_count,
        path,
    )


def _with_manifest_counts(statuses: DataFrame, manifest: DataFrame) -> DataFrame:
    count_cols = "address_count", "flagged_count"
    file_counts = manifest.withColumnRenamed("row_count", "address_count")
    counts = {name: when(isnull("failure"), zeroifnull(name)) for name in count_cols}
    totals = file_counts.groupBy("dataset_id").agg(*sums(*count_cols))
    return statuses.join(totals, "dataset_id", "left").withColumns(counts)
