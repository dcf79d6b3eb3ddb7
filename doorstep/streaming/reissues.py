"""Streaming jobs for reissued address lines.

Lines and their duplicates can arrive many weeks late and must still be counted correctly, so these
jobs use no watermark to evict state. The library's own session therefore uses the off-heap RocksDB
state store.
"""

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    left,
    length,
    lit,
    unix_date,
    when,
)
from pyspark.sql.streaming.state import GroupState

from doorstep.functions.columns import sums
from doorstep.functions.coordinates import has_coordinates, has_valid_coordinates
from doorstep.functions.mercator import DETAIL_ZOOM, tile_coordinates
from doorstep.operators.cleaning import (
    drop_missing_coordinates,
    deduplicate_lookup,
    with_coordinates,
    join_lookup_names,
)
from doorstep.operators.joins import union_by_name
from doorstep.operators.validation import with_flags
from doorstep.schema import CODE_COLUMN, ENTRANCE_KEY, POINT_COLUMNS, RAW_POINT_COLUMNS
from doorstep.session import ship_package, stage
from doorstep.sinks.output import Output, write_table
from doorstep.sources.register import Register
from doorstep.streaming.runner import process_available_batches, upsert_totals

LATE_AFTER_DAYS = 7

_VALIDATED_SCHEMA = (
    "line_id bigint, release_date date, codice_istat string, nome_comune string, "
    "longitude double, latitude double, oob_distance_m double, out_of_bounds boolean"
)
_NO_TILE = -1
_ENTRANCE_STATE_SCHEMA = "serials array<string>, lines array<array<bigint>>"
_TILE_DELTAS_SCHEMA = "x int, y int, day int, entrance_count bigint"
_TILE_COUNTS_SCHEMA = "x int, y int, release_date date, entrance_count bigint"


def stream_validate_addresses(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate reissued lines, join municipality names, validate them and append to a table.

    Lines with unparseable coordinates are quarantined under ``rejected``. Returns all validated
    rows written so far.
    """
    reader = Register(spark, data_dir)
    output = Output(spark, output_dir, "validated_lines")
    lookup_df = stage(deduplicate_lookup(reader.lookup()))
    boundaries = reader.boundaries
    lines_df = (
        drop_missing_coordinates(reader.stream("address_reissues", files_per_batch))
        .select("line_id", "release_date", CODE_COLUMN, *RAW_POINT_COLUMNS)
        .dropDuplicates(["line_id"])
    )

    def validate_batch(batch_df: DataFrame, batch_dir: str) -> None:
        points_df = batch_df.where(has_coordinates()).select(
            "line_id", "release_date", CODE_COLUMN, *POINT_COLUMNS
        )
        write_table(
            with_flags(boundaries.with_offset(join_lookup_names(points_df, lookup_df))),
            f"{batch_dir}/data",
        )
        rejected_df = batch_df.where(~has_coordinates()).drop(*POINT_COLUMNS)
        write_table(rejected_df.hint("rebalance"), f"{batch_dir}/rejected")

    process_available_batches(
        with_coordinates(lines_df), output, validate_batch, append=True
    )
    return output.read(_VALIDATED_SCHEMA)


def stream_tile_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain entrance counts per detail tile as entrances are added, move or lose coordinates.

    The state store holds each entrance's latest line. A newer line decrements the previous tile's
    count and increments its own tile's, so a batch never rereads earlier lines. Counts are stored
    per tile and release, so a tile's latest release can revert to an older one when entrances leave.
    """
    output = Output(spark, output_dir, "tile_counts")
    x, y = (
        when(has_valid_coordinates(), coord).otherwise(_NO_TILE)
        for coord in tile_coordinates(DETAIL_ZOOM)
    )
    line_columns = (
        unix_date("release_date").alias("day"),
        "line_id",
        x.alias("x"),
        y.alias("y"),
    )
    # Entrance keys that differ only in their last two characters share a state entry and a Python call.
    key_prefix = left(ENTRANCE_KEY, length(ENTRANCE_KEY) - 2).alias("neighbours")
    ship_package(spark)
    deltas_df = (
        with_coordinates(
            Register(spark, data_dir).stream("address_reissues", files_per_batch)
        )
        .dropna(subset=ENTRANCE_KEY)
        .select(key_prefix, ENTRANCE_KEY, *line_columns)
        .groupBy("neighbours")
        .applyInPandasWithState(
            _compute_tile_deltas,
            _TILE_DELTAS_SCHEMA,
            _ENTRANCE_STATE_SCHEMA,
            "update",
            "NoTimeout",
        )
    )

    def apply_deltas(batch_df: DataFrame, batch_dir: str) -> None:
        dated_deltas_df = batch_df.withColumn(
            "release_date", date_from_unix_date("day")
        )
        grouped = union_by_name(
            output.read(_TILE_COUNTS_SCHEMA), dated_deltas_df
        ).groupBy("x", "y", "release_date")
        totals_df = grouped.agg(*sums("entrance_count"))
        write_table(totals_df.where("entrance_count > 0"), f"{batch_dir}/data")

    process_available_batches(deltas_df, output, apply_deltas)
    return (
        output.read(_TILE_COUNTS_SCHEMA)
        .groupBy("x", "y")
        .agg(*sums("entrance_count"), F.max("release_date").alias("latest_release"))
    )


def stream_landing_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count delivered, distinct, located and late lines per region and landing date."""
    landing_date = col("landed_at").cast("date")
    keys = ["region_code", "window_start"]
    lines_df = Register(spark, data_dir).stream("address_reissues", files_per_batch)
    lines_df = lines_df.withColumn("window_start", landing_date.cast("timestamp_ntz"))
    line_metrics_df = with_coordinates(lines_df).select(
        "line_id",
        *keys,
        lit(1).alias("line_count"),
        has_coordinates().cast("int").alias("located_count"),
        (datediff(landing_date, "release_date") >= LATE_AFTER_DAYS)
        .cast("int")
        .alias("late_count"),
    )
    increments_df = union_by_name(
        lines_df.select(*keys, lit(1).alias("delivered_count")),
        line_metrics_df.dropDuplicates(["line_id"]).drop("line_id"),
    )
    totals_df = increments_df.groupBy(*keys).agg(
        *sums(*increments_df.drop(*keys).columns)
    )
    return upsert_totals(totals_df, Output(spark, output_dir, "landing_counts"), keys)


def _compute_tile_deltas(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store each entrance's latest (day, line_id, x, y) and yield count deltas per tile and day."""
    previous_lines = dict(zip(*state.get)) if state.exists else {}
    latest_lines = dict(previous_lines)
    for batch in batches:
        lines = batch[["day", "line_id", "x", "y"]].to_numpy().tolist()
        for entrance_key, line in zip(batch[ENTRANCE_KEY], lines):
            latest_lines[entrance_key] = max(line, latest_lines.get(entrance_key, line))
    state.update((list(latest_lines), list(latest_lines.values())))

    deltas = Counter((x, y, day) for day, _, x, y in latest_lines.values())
    deltas.subtract((x, y, day) for day, _, x, y in previous_lines.values())
    if delta_rows := [
        (*key, delta) for key, delta in deltas.items() if delta and key[0] != _NO_TILE
    ]:
        yield pd.DataFrame(delta_rows, columns=["x", "y", "day", "entrance_count"])
