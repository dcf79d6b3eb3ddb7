"""Address corrections: deduplication, code recovery, coordinate fixes and location imputation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    some,
    struct,
    when,
)

from doorstep.functions.coordinates import has_coordinates
from doorstep.functions.projection import utm_to_lonlat
from doorstep.functions.text import pad_code, strip
from doorstep.operators.joins import (
    attach,
    join_summary,
    broadcast_if_small,
    prevent_broadcast,
)
from doorstep.operators.ordering import with_nearest_non_null
from doorstep.operators.spatial_join import find_covering_codes
from doorstep.operators.validation import Boundaries, is_flagged
from doorstep.schema import CODE_COLUMN, ENTRANCE_KEY, POINT_COLUMNS, STREET_KEY
from doorstep.session import stage

HOUSE_KEY = (*STREET_KEY, "number")

# Coordinates in these ranges may be UTM metres that were never converted.
PLAUSIBLE_EASTINGS = (1_000, 2_000_000)
PLAUSIBLE_NORTHINGS = (1_000, 9_000_000)


def select_surviving_rows(addresses: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the ``row_id`` to keep for each entrance, plus any aggregates over its duplicates."""
    last_located_id = F.max(when(has_coordinates(), col("row_id")))
    return (
        addresses.groupBy(
            ENTRANCE_KEY, when(isnull(ENTRANCE_KEY), col("row_id")).alias("alone")
        )
        .agg(coalesce(last_located_id, F.max("row_id")).alias("row_id"), *aggregates)
        .drop(ENTRANCE_KEY, "alone")
    )


def recovered_codes(
    addresses: DataFrame, lookup: DataFrame, shapes: DataFrame, boundaries: Boundaries
) -> DataFrame:
    """Return ``row_id``, code, ``basis`` and ``recovered_istat`` for unknown or incorrect codes."""
    known_codes = (
        lookup.select(CODE_COLUMN).union(shapes.select(CODE_COLUMN)).dropna().distinct()
    )
    known_codes = broadcast_if_small(stage(known_codes))

    def join_known_codes(df: DataFrame, name: str, code: Column) -> DataFrame:
        return df.join(known_codes.toDF(name), code == col(name), "left")

    def unambiguous_code(name: str) -> Column:
        return when(F.min(CODE_COLUMN) == F.max(CODE_COLUMN), F.min(CODE_COLUMN)).alias(
            name
        )

    with_offsets = boundaries.with_offset(
        addresses.select("row_id", CODE_COLUMN, "codice_comune", *POINT_COLUMNS)
    )
    suspect = join_known_codes(with_offsets, "known", col(CODE_COLUMN)).filter(
        isnull("known") | is_flagged()
    )
    suspect = join_known_codes(suspect, "padded", pad_code(strip(CODE_COLUMN))).drop(
        "inside", "offset_m"
    )
    cadastral = lookup.groupBy(col("codice_catastale").alias("codice_comune"))
    cadastral = cadastral.agg(unambiguous_code("cadastral")).dropna()
    suspect = stage(join_summary(suspect, cadastral, ["codice_comune"]))

    unknown = suspect.filter("known IS NULL")
    rules = ("padded", "cadastral", "location")
    codes_by_point = find_covering_codes(
        unknown.filter(has_coordinates()), shapes
    ).groupBy(*POINT_COLUMNS)
    basis = coalesce(*(when(isnotnull(rule), rule) for rule in rules), lit("none"))
    recovered = attach(
        unknown,
        prevent_broadcast(codes_by_point.agg(unambiguous_code("location"))),
        POINT_COLUMNS,
    ).select(
        "row_id",
        CODE_COLUMN,
        basis.alias("basis"),
        coalesce(*rules).alias("recovered_istat"),
    )
    recoded = suspect.dropna(subset=["known", "cadastral"]).withColumn(
        CODE_COLUMN, col("cadastral")
    )
    miscoded = boundaries.with_offset(recoded).filter(~is_flagged())
    return recovered.union(
        miscoded.select("row_id", "known", lit("miscoded"), CODE_COLUMN)
    )


def is_null_island() -> Column:
    return (col("longitude") == 0) & (col("latitude") == 0)


def correct_coordinate_errors(flagged: DataFrame, boundaries: Boundaries) -> DataFrame:
    """Return ``row_id`` and ``fix`` (the cause and corrected point) for each correctable row."""
    x, y = col("longitude"), col("latitude")
    is_plausible_utm = x.between(*PLAUSIBLE_EASTINGS) & y.between(*PLAUSIBLE_NORTHINGS)
    corrections = {
        "swapped": (y, x),
        "sign": (F.abs(x), F.abs(y)),
        "projected": [
            when(is_plausible_utm, degrees) for degrees in utm_to_lonlat(x, y)
        ],
    }

    def build_candidate(rank: int, cause: str) -> Column:
        point = (
            value.alias(axis) for value, axis in zip(corrections[cause], POINT_COLUMNS)
        )
        return struct(lit(rank).alias("rank"), lit(cause).alias("cause"), *point)

    candidate_fixes = array(
        *(build_candidate(rank, cause) for rank, cause in enumerate(corrections))
    )
    candidates = flagged.filter(~is_null_island()).select(
        "row_id", CODE_COLUMN, inline(candidate_fixes)
    )
    return (
        boundaries.with_offset(candidates)
        .filter(~is_flagged())
        .groupBy("row_id")
        .agg(F.min(struct("rank", "cause", *POINT_COLUMNS)).alias("fix"))
    )


def estimate_house_locations(addresses: DataFrame, wanted: Column) -> DataFrame:
    """Estimate a point, with its ``basis``, for each street and ``number`` with a ``wanted`` row.

    Only rows that passed boundary validation are used as anchors. Without suitable anchors, the
    basis and both coordinates are null.
    """
    number, anchor, below, above = map(col, ("number", "anchor", "below", "above"))
    centroid = (
        avg(when(~is_flagged(), col(axis))).alias(axis) for axis in POINT_COLUMNS
    )
    houses = (
        addresses.dropna(subset=HOUSE_KEY)
        .groupBy(*HOUSE_KEY)
        .agg(
            when(some(~is_flagged()), struct(number, *centroid)).alias("anchor"),
            some(wanted).alias("wanted"),
        )
        .withColumn("side", number % 2)
    )
    fraction = (number - below.number) / (above.number - below.number)
    basis = when(anchor.isNotNull(), "same_number").when(
        fraction.isNotNull(), "between"
    )
    point = (
        coalesce(
            anchor[axis], below[axis] + fraction * (above[axis] - below[axis])
        ).alias(axis)
        for axis in POINT_COLUMNS
    )
    return (
        with_nearest_non_null(houses, [*STREET_KEY, "side"], "number", "anchor")
        .filter("wanted")
        .select(*HOUSE_KEY, basis.alias("basis"), *point)
    )
