"""Change detection and incremental table updates for new releases and boundary patches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    upper,
    when,
    zeroifnull,
)

from doorstep.functions.coordinates import (
    has_valid_coordinates,
    planar_distance_metres,
    parse_decimal,
)
from doorstep.functions.mercator import DETAIL_ZOOM, tile_coordinates
from doorstep.functions.text import strip
from doorstep.operators.cleaning import located, with_coordinates
from doorstep.operators.joins import (
    attach,
    broadcast_if_small,
    prevent_broadcast,
    union_by_name,
)
from doorstep.operators.reissues import (
    to_entrance_table,
    latest_release,
    merge_entrances,
    get_latest_per_key,
    observations,
)
from doorstep.operators.shapes import get_latest_patches
from doorstep.operators.tiling import aggregate_tile_pyramid
from doorstep.operators.validation import (
    Boundaries,
    is_flagged,
    quality_count_aggregates,
)
from doorstep.schema import (
    CODE_COLUMN,
    ENTRANCE_KEY,
    ADDRESS_FIELDS,
    POINT_COLUMNS,
    RAW_POINT_COLUMNS,
)
from doorstep.session import stage, stage_table, size_tasks_by_rows
from doorstep.sinks.output import KeyedOutput, Output
from doorstep.sources.register import Register

# Entrance attributes that are displayed on maps and tracked in the address history.
_LABEL_COLUMNS = (CODE_COLUMN, "odonimo", "civico", "esponente")

# Columns that identify an entrance within a street.
_HOUSE_NUMBER_COLUMNS = (
    "civico",
    "esponente",
    "specificita",
    "metrico",
    "progressivo_snc",
)


def diff_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entrances added, removed or changed between each code's first and latest release."""
    old, new = col("old"), col("new")
    changed_names = (
        when(~old[name].eqNullSafe(new[name]), name) for name in ADDRESS_FIELDS
    )
    changed_fields = concat_ws(",", *changed_names)
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        _join_first_and_latest_releases(Register(spark, data_dir))
        .filter(changed_fields != "")
        .select(
            CODE_COLUMN,
            ENTRANCE_KEY,
            change_type.alias("change_type"),
            when(change_type == "changed", changed_fields).alias("changed_fields"),
            _displacement_m(old, new).alias("moved_m"),
        )
    )


def link_rekeyed_entrances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map entrance serials removed in a reissue to the new serials at the same address.

    Addresses match on street and house number, ignoring case and surrounding whitespace. A removed
    entrance is 'linked' if its address has exactly one removed and one added entrance, 'gone' if
    none was added, and 'ambiguous' otherwise. Candidates are counted per address rather than
    joined pairwise.
    """
    old = col("old")
    new = col("new")
    record = coalesce("old", "new")
    number_parts = (
        upper(strip(coalesce(record[name], lit("")))) for name in _HOUSE_NUMBER_COLUMNS
    )
    street_id = record["progressivo_nazionale"]
    address_key = when(
        street_id.isNotNull(), array(CODE_COLUMN, street_id, *number_parts)
    )
    unmatched = _join_first_and_latest_releases(Register(spark, data_dir)).filter(
        old.isNull() | new.isNull()
    )
    unmatched = stage_table(unmatched.withColumn("address", address_key))
    candidate = when(
        new.isNotNull(),
        struct(ENTRANCE_KEY, *(f"new.{name}" for name in RAW_POINT_COLUMNS)),
    )
    changes_by_address = (
        unmatched.dropna(subset="address")
        .groupBy("address")
        .agg(
            count(old).alias("removed"),
            count(new).alias("added"),
            F.max(candidate).alias("heir"),
        )
    )
    candidate_count = zeroifnull("added")
    is_linked = (candidate_count == 1) & (col("removed") == 1)
    replacement = when(is_linked, col("heir"))
    return attach(
        unmatched.filter(new.isNull()),
        prevent_broadcast(changes_by_address),
        ["address"],
    ).select(
        CODE_COLUMN,
        col(ENTRANCE_KEY).alias("old_serial"),
        when(candidate_count == 0, "gone")
        .when(is_linked, "linked")
        .otherwise("ambiguous")
        .alias("status"),
        candidate_count.alias("candidate_count"),
        replacement[ENTRANCE_KEY].alias("new_serial"),
        _displacement_m(old, replacement).alias("moved_m"),
    )


def upsert_addresses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert reissued rows into the stored register, keeping the latest record per entrance serial.

    The table is initialised from the first release if it does not exist. Nothing is deleted, and
    rows without a serial are quarantined. ``merge_action`` is 'inserted', 'updated' or 'kept'.
    """
    register = Register(spark, data_dir)
    output = Output(spark, output_dir, "register")
    initial_rows = register.spread("address_rows")
    reissue_rows = register.table("address_reissues")
    initial_entrances = to_entrance_table(initial_rows)
    if not output.exists():
        # Write small files so that the merge can read them in small tasks.
        with size_tasks_by_rows(initial_rows):
            output.publish(initial_entrances)
    stored = output.read(initial_entrances.schema)
    updates = to_entrance_table(reissue_rows)
    with size_tasks_by_rows(union_by_name(stored, updates)):
        merged = output.publish(
            merge_entrances(stored, updates),
            rejected=union_by_name(initial_rows, reissue_rows).filter(
                isnull(ENTRANCE_KEY)
            ),
        )
    release_date = col("recency.release_date")
    action = when(release_date.isNull(), "kept").when(
        col("in_first_release"), "updated"
    )
    return merged.select(
        *ADDRESS_FIELDS,
        release_date,
        action.otherwise("inserted").alias("merge_action"),
    )


def replace_reissued_municipalities(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the validated addresses, overwriting only reissued municipalities.

    A code is overwritten if its latest release is newer than the stored one or has late-arriving
    rows. Only those releases are validated and written. Returns the full stored table.
    """
    register = Register(spark, data_dir)
    catalog_schema = f"{CODE_COLUMN} string, release_date date, line_count bigint"
    output = KeyedOutput(spark, output_dir, "validated_addresses", catalog_schema)

    def validate_rows(df: DataFrame, origin: str, id_column: str) -> DataFrame:
        points = df.select(
            lit(origin).alias("origin"),
            col(id_column).alias("origin_id"),
            "release_date",
            CODE_COLUMN,
            ENTRANCE_KEY,
            *POINT_COLUMNS,
        )
        points_with_offset = register.boundaries.with_offset(points)
        return points_with_offset.select(
            *points.columns, is_flagged().alias("out_of_bounds")
        )

    null_date = lit(None).cast("date")
    first_release = validate_rows(
        register.located().withColumn("release_date", null_date), "first", "row_id"
    )
    if not output.exists():
        initial_rows = register.table("address_rows").withColumn(
            "release_date", null_date
        )
        output.replace_keys(_count_lines_per_release(initial_rows), first_release)

    reissues = latest_release(register.table("address_reissues"))
    reissues = stage(
        reissues.select(
            "line_id", "release_date", CODE_COLUMN, ENTRANCE_KEY, *RAW_POINT_COLUMNS
        ).distinct()
    )
    release_version = struct("release_date", "line_count")
    pending_releases = stage(
        _count_lines_per_release(reissues)
        .join(
            output.catalog().select(CODE_COLUMN, release_version.alias("stored")),
            CODE_COLUMN,
            "left",
        )
        .filter(isnull("stored") | (release_version > col("stored")))
        .drop("stored")
    )
    if not pending_releases.isEmpty():
        pending_rows = located(
            attach(
                reissues,
                pending_releases.select(CODE_COLUMN),
                [CODE_COLUMN],
                "left_semi",
            )
        )
        output.replace_keys(
            pending_releases, validate_rows(pending_rows, "reissue", "line_id")
        )
    return output.rows(first_release.schema)


def build_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each entrance's street name, house number and position.

    Rows are first deduplicated to one per entrance and release, which bounds the size of the
    window partitions.
    """
    register = Register(spark, data_dir)
    records = (
        union_by_name(
            *map(
                observations, map(register.spread, ("address_rows", "address_reissues"))
            )
        )
        .dropna(subset=ENTRANCE_KEY)
        .select(ENTRANCE_KEY, "recency", *_LABEL_COLUMNS, *RAW_POINT_COLUMNS)
        .withColumn("valid_from", col("recency.release_date"))
    )
    history_window = Window.partitionBy(ENTRANCE_KEY).orderBy("valid_from")
    tracked_fields = struct(*_LABEL_COLUMNS, *POINT_COLUMNS)
    return (
        with_coordinates(get_latest_per_key(records, [ENTRANCE_KEY, "valid_from"]))
        .withColumn(
            "changed",
            ~tracked_fields.eqNullSafe(lag(tracked_fields).over(history_window)),
        )
        .filter("changed")
        .select(
            ENTRANCE_KEY,
            row_number().over(history_window).alias("version_no"),
            *_LABEL_COLUMNS,
            *POINT_COLUMNS,
            "valid_from",
            lead("valid_from").over(history_window).alias("valid_to"),
        )
    )


def find_changed_tiles(
    spark: SparkSession, data_dir: str, *, zoom: int = DETAIL_ZOOM
) -> DataFrame:
    """Find the tiles to rebuild after a reissue, ignoring features that were reissued unchanged."""
    register = Register(spark, data_dir)
    reissues = latest_release(register.table("address_reissues"))
    reissues = reissues.select(
        "line_id", *_LABEL_COLUMNS, *RAW_POINT_COLUMNS
    ).distinct()
    deltas = union_by_name(
        register.rows_sent_again().select(
            *_LABEL_COLUMNS, *RAW_POINT_COLUMNS, lit(-1).alias("balance")
        ),
        reissues.select(*_LABEL_COLUMNS, *RAW_POINT_COLUMNS, lit(1).alias("balance")),
    )
    balance = col("balance")
    leaf_tiles = (
        located(deltas)
        .filter(has_valid_coordinates())
        .groupBy(*_LABEL_COLUMNS, *POINT_COLUMNS)
        .agg(F.sum(balance).alias("balance"))
        .filter(balance != 0)
        .groupBy(*tile_coordinates(zoom))
        .agg(
            F.sum(greatest(-balance, lit(0))).alias("removed_count"),
            F.sum(greatest(balance, lit(0))).alias("added_count"),
        )
    )
    return aggregate_tile_pyramid(leaf_tiles, zoom, ["removed_count", "added_count"])


def revalidate_after_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses whose out-of-bounds flag changes when the boundary patches are applied.

    Only the addresses and shapes of patched codes are processed.
    """
    register = Register(spark, data_dir)
    shapes = register.table("boundary_shapes")
    latest_patches = get_latest_patches(register.table("boundary_patches")).join(
        shapes, CODE_COLUMN, "left_semi"
    )
    patched_shapes = stage(
        latest_patches.select(CODE_COLUMN, col("redrawn").alias("geometry"))
    )
    patched_codes = broadcast_if_small(patched_shapes.select(CODE_COLUMN))
    points = located(
        register.table("address_rows").join(patched_codes, CODE_COLUMN, "left_semi")
    )
    points = points.select("row_id", CODE_COLUMN, *POINT_COLUMNS)
    for flag_column, boundaries in (
        ("flag_before", shapes.join(patched_codes, CODE_COLUMN)),
        ("flag_after", patched_shapes),
    ):
        points = (
            Boundaries(boundaries)
            .with_offset(points)
            .select(*points.columns, is_flagged().alias(flag_column))
        )
    return points.filter("flag_before IS DISTINCT FROM flag_after").drop(*POINT_COLUMNS)


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each municipality's located and flagged address counts change between releases."""
    register = Register(spark, data_dir)
    reissues = register.table("address_reissues").dropna(subset=CODE_COLUMN)
    all_releases = union_by_name(
        reissues.select(
            "line_id", "release_date", CODE_COLUMN, *RAW_POINT_COLUMNS
        ).distinct(),
        register.rows_sent_again().select(
            col("row_id").alias("line_id"), CODE_COLUMN, *RAW_POINT_COLUMNS
        ),
    )
    release_window = Window.partitionBy(CODE_COLUMN).orderBy("release_date")
    change_columns = {
        f"{metric}_change": col(f"{metric}_count")
        - lag(f"{metric}_count", 1, 0).over(release_window)
        for metric in ("located", "flagged")
    }
    return (
        register.boundaries.with_offset(
            with_coordinates(all_releases).drop(*RAW_POINT_COLUMNS)
        )
        .groupBy(CODE_COLUMN, "release_date")
        .agg(*quality_count_aggregates())
        .withColumns(
            {
                "previous_date": lag("release_date").over(release_window),
                **change_columns,
            }
        )
        .dropna(subset="release_date")
    )


def _count_lines_per_release(df: DataFrame) -> DataFrame:
    return df.groupBy(CODE_COLUMN, "release_date").agg(count("*").alias("line_count"))


def _join_first_and_latest_releases(register: Register) -> DataFrame:
    """Per code and entrance, return the first release as ``old`` and the code's latest as ``new``."""
    releases = register.rows_sent_again(), latest_release(
        register.table("address_reissues")
    )
    records = union_by_name(*map(observations, releases)).dropna(subset=ENTRANCE_KEY)
    is_reissue = isnotnull("recency.release_date")
    version = struct("recency", *ADDRESS_FIELDS)
    return records.groupBy(CODE_COLUMN, ENTRANCE_KEY).agg(
        F.max(when(~is_reissue, version)).alias("old"),
        F.max(when(is_reissue, version)).alias("new"),
    )


def _displacement_m(old: Column, new: Column) -> Column:
    return planar_distance_metres(
        *(
            parse_decimal(new[name]) - parse_decimal(old[name])
            for name in RAW_POINT_COLUMNS
        )
    )
