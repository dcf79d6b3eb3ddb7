"""Correct municipality codes and coordinates, and publish a register suitable for geocoding."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct, when

from doorstep.functions.coordinates import has_coordinates
from doorstep.functions.text import parse_house_number
from doorstep.operators.corrections import (
    HOUSE_KEY,
    estimate_house_locations,
    recovered_codes,
    select_surviving_rows,
    correct_coordinate_errors,
)
from doorstep.operators.curve import partition_by_hilbert_index
from doorstep.operators.joins import attach, prevent_broadcast, union_by_name
from doorstep.operators.validation import is_flagged
from doorstep.schema import CODE_COLUMN, ENTRANCE_KEY, ADDRESS_FIELDS, POINT_COLUMNS
from doorstep.session import changed_settings, stage_table, size_tasks_by_rows
from doorstep.sinks.geoparquet import write_geoparquet
from doorstep.sinks.output import Output, write_with_side_tables
from doorstep.sources.register import Register

log = logging.getLogger(__name__)

# Rows are joined in buckets of 2**10 consecutive ids. The config stops Spark reshuffling them by id.
_ROW_BUCKET_BITS = 10
_SUBSET_COPARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def recover_municipality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the municipality of addresses whose code is missing, malformed or wrong.

    For a code found in neither the lookup nor the boundaries, ``basis`` is the first rule that
    yields exactly one known code: 'padded' (zero-padding), 'cadastral' (cadastral code match) or
    'location' (point-in-polygon match), and otherwise 'none'. A flagged address is 'miscoded' if
    its cadastral code maps to a municipality in which it would pass boundary validation.
    """
    register = Register(spark, data_dir)
    return _recover_codes(register, register.addresses())


def build_corrected_register(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per entrance, with its recovered code and the best available point.

    ``point_source`` records the origin of the point. In order of preference: the validated original
    ('confirmed'), a corrected coordinate error ('swapped', 'sign', 'projected'), an estimate from
    confirmed neighbours ('same_number', 'between'), then the 'unconfirmed' original. Entrances with
    'none' are quarantined. The output keeps all source fields and stores the corrected code as
    ``corrected_istat``.
    """
    register = Register(spark, data_dir)
    raw = register.table("address_rows").select("row_id", *ADDRESS_FIELDS)
    output = Output(spark, output_dir, "corrected_register")
    with size_tasks_by_rows(raw):
        corrected = stage_table(
            _select_best_points(register, _recode_entrances(register))
        )
        located = corrected.filter(has_coordinates())
        unlocated = corrected.filter(~has_coordinates())
        source_counts = corrected.groupBy("point_source").count()
        counts_by_source = dict(sorted(source_counts.collect()))
        entrances = _join_by_row_bucket(raw, located)
        ordered = partition_by_hilbert_index(
            entrances, located, sum(counts_by_source.values())
        )
        # Only rows that had no coordinates in the source can still be unlocated after correction.
        raw_unlocated = (
            register.addresses().filter(~has_coordinates()).select(*raw.columns)
        )
        rejected = _join_by_row_bucket(raw_unlocated, unlocated)
        with changed_settings(
            spark, _SUBSET_COPARTITION_CONF
        ), output.replacing() as version_dir:
            write = partial(write_geoparquet, ordered, version_dir)
            written = write_with_side_tables(
                write, version_dir, rejected=rejected, sources=source_counts
            )
    log.info(
        "Published entrances to %s, by source of their point: %s",
        written.path,
        counts_by_source,
    )
    corrected_code = col("corrected_istat").alias(CODE_COLUMN)
    stored = union_by_name(written.read(), output.read(rejected.schema, "rejected"))
    return stored.select(
        "row_id",
        ENTRANCE_KEY,
        corrected_code,
        "point_source",
        *POINT_COLUMNS,
        "out_of_bounds",
    )


def _join_by_row_bucket(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``row_id``, co-partitioning both sides by buckets of consecutive ids.

    Run the action under ``_SUBSET_COPARTITION_CONF``. Rows that were ingested together stay in the
    same partition, so their shared values still compress well in this shuffle and the next.
    """
    bucket = shiftright("row_id", _ROW_BUCKET_BITS)
    left, right = (
        df.withColumn("run", bucket).repartition("run") for df in (left, right)
    )
    return left.join(prevent_broadcast(right), ["row_id", "run"]).drop("run")


def _recover_codes(register: Register, addresses: DataFrame) -> DataFrame:
    shapes = register.table("boundary_shapes")
    return recovered_codes(addresses, register.lookup(), shapes, register.boundaries)


def _recode_entrances(register: Register) -> DataFrame:
    """Return one row per entrance, with its recovered code and its offset from that code's boundary.

    Entrances confirmed under their original code keep it, and skip both the join with the
    recovered codes and revalidation.
    """
    addresses = register.addresses()
    numbered = addresses.withColumn("number", parse_house_number())
    entrances = numbered.select("row_id", "codice_comune", *HOUSE_KEY, *POINT_COLUMNS)
    with changed_settings(register.spark, _SUBSET_COPARTITION_CONF):
        entrances = _join_by_row_bucket(entrances, select_surviving_rows(addresses))
        entrances = stage_table(register.boundaries.with_offset(entrances))
    is_confirmed = is_flagged().eqNullSafe(False)
    unconfirmed = entrances.filter(~is_confirmed)
    recovered = _recover_codes(register, unconfirmed).select(
        "row_id", "recovered_istat"
    )
    recoded = unconfirmed.join(prevent_broadcast(recovered), "row_id", "left")
    recoded = recoded.withColumn(CODE_COLUMN, coalesce("recovered_istat", CODE_COLUMN))
    recoded = stage_table(
        register.boundaries.with_offset(
            recoded.select("row_id", *HOUSE_KEY, *POINT_COLUMNS)
        )
    )
    return union_by_name(
        entrances.filter(is_confirmed).select(*recoded.columns), recoded
    )


def _select_best_points(register: Register, entrances: DataFrame) -> DataFrame:
    """Select the best available point for each entrance.

    Only unconfirmed entrances are joined with the fixes and estimates and then revalidated.
    """

    def build_candidate(source: Column, prefix: str = "") -> Column:
        coordinates = (col(f"{prefix}{axis}").alias(axis) for axis in POINT_COLUMNS)
        return when(
            source.isNotNull(), struct(source.alias("point_source"), *coordinates)
        )

    is_confirmed = is_flagged().eqNullSafe(False)
    fixes = correct_coordinate_errors(
        entrances.filter(is_flagged()), register.boundaries
    )
    estimates = estimate_house_locations(entrances, ~is_confirmed)
    estimates = estimates.select(
        *HOUSE_KEY, struct("basis", *POINT_COLUMNS).alias("estimate")
    )
    best_point = coalesce(
        build_candidate(col("fix.cause"), "fix."),
        build_candidate(col("estimate.basis"), "estimate."),
        build_candidate(when(has_coordinates(), "unconfirmed").otherwise("none")),
    )
    unconfirmed = entrances.filter(~is_confirmed).join(
        prevent_broadcast(fixes), "row_id", "left"
    )
    corrected = attach(unconfirmed, prevent_broadcast(estimates), HOUSE_KEY).withColumn(
        "best", best_point
    )
    return union_by_name(
        entrances.filter(is_confirmed).withColumn("point_source", lit("confirmed")),
        register.boundaries.with_offset(
            corrected.select("row_id", CODE_COLUMN, "best.*")
        ),
    ).select(
        "row_id",
        col(CODE_COLUMN).alias("corrected_istat"),
        "point_source",
        *POINT_COLUMNS,
        is_flagged().alias("out_of_bounds"),
    )
