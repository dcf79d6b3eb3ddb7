"""Forward geocoding, reverse geocoding and coordinate interpolation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    sequence,
    upper,
    when,
)

from doorstep.functions.columns import evaluate_once
from doorstep.functions.coordinates import has_coordinates, has_valid_coordinates
from doorstep.functions.text import parse_house_number, street_key, strip
from doorstep.operators.cleaning import located
from doorstep.operators.corrections import HOUSE_KEY, estimate_house_locations
from doorstep.operators.joins import attach, prevent_broadcast
from doorstep.operators.proximity import nearest_points
from doorstep.operators.validation import is_flagged
from doorstep.schema import CODE_COLUMN, POINT_COLUMNS, STREET_KEY
from doorstep.session import stage, size_tasks_by_rows
from doorstep.sources.register import Register

# Ordered from least to most specific.
MATCH_LEVELS = ("none", "street", "number", "entrance")

_MATCH_KEY = (CODE_COLUMN, "street_name", "level", "number", "suffix")


def interpolate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing coordinates from validated addresses on the same street.

    ``basis`` is 'same_number', 'between' (the nearest house numbers on the same side) or 'none'.
    """
    register = Register(spark, data_dir)
    with size_tasks_by_rows(register.table("address_rows")):
        offsets_df = register.measured("progressivo_nazionale", "civico")
        parsed_df = offsets_df.select(
            "*", evaluate_once(parse_house_number().alias("number"))
        )
        estimates_df = estimate_house_locations(parsed_df, wanted=~has_coordinates())
        unlocated_df = register.addresses().filter(~has_coordinates())
        unlocated_df = unlocated_df.select(
            "row_id", *STREET_KEY, parse_house_number().alias("number")
        )
        interpolated_df = attach(
            unlocated_df, prevent_broadcast(estimates_df), HOUSE_KEY
        )
        return stage(
            interpolated_df.select("row_id", "basis", *POINT_COLUMNS).fillna("none")
        )


def geocode_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reissued record to a validated address by code, street name, number and suffix.

    The most specific match is selected, with ties broken by lowest ``row_id``. The register is
    first deduplicated on the join key, so streets with many addresses do not cause join fan-out.
    """
    register = Register(spark, data_dir)
    text_columns = ["odonimo", "civico", "esponente"]
    reissues_df = register.spread("address_reissues").select(
        "line_id", CODE_COLUMN, *text_columns
    )
    addresses_df = located(register.rows_sent_again())
    offsets_df = register.boundaries.with_offset(
        addresses_df.select("row_id", CODE_COLUMN, *POINT_COLUMNS, *text_columns)
    )
    candidates_df = (
        _explode_match_keys(offsets_df.filter(~is_flagged()))
        .dropna(subset="street_name")
        .groupBy(*_MATCH_KEY)
        .agg(
            F.min("row_id").alias("row_id"),
            *(min_by(x, "row_id").alias(x) for x in POINT_COLUMNS),
        )
    )
    matched_level = when(isnotnull("row_id"), col("level")).otherwise(0)
    return (
        attach(
            _explode_match_keys(reissues_df),
            prevent_broadcast(candidates_df),
            _MATCH_KEY,
        )
        .groupBy("line_id")
        .agg(
            lit(list(MATCH_LEVELS))[F.max(matched_level)].alias("match_level"),
            *(
                max_by(name, matched_level).alias(name)
                for name in ("row_id", *POINT_COLUMNS)
            ),
        )
    )


def reverse_geocode(
    spark: SparkSession, data_dir: str, *, reach_m: float = 250.0
) -> DataFrame:
    """Find the nearest registered address for each reissued point, regardless of municipality."""
    register = Register(spark, data_dir)
    reissues_df = located(register.table("address_reissues")).filter(
        has_valid_coordinates()
    )
    query_points_df = stage(reissues_df.select("line_id", *POINT_COLUMNS).distinct())
    nearest_df = nearest_points(
        query_points_df, register.located().filter(has_valid_coordinates()), reach_m
    )
    details_df = register.table("address_rows").select(
        "row_id", CODE_COLUMN, "odonimo", "civico"
    )
    enriched_df = attach(
        query_points_df,
        prevent_broadcast(nearest_df.join(prevent_broadcast(details_df), "row_id")),
        POINT_COLUMNS,
    )
    return enriched_df.select("line_id", *details_df.columns, "distance_m")


def _explode_match_keys(df: DataFrame) -> DataFrame:
    """Explode each row into one row per applicable match level, with unused key columns as null."""
    parsed_df = df.select(
        "*",
        evaluate_once(
            street_key("odonimo").alias("street_name"),
            parse_house_number().alias("number"),
            coalesce(upper(strip("esponente")), lit("")).alias("suffix"),
        ),
    )

    def null_below_level(min_level: str, column_name: str) -> Column:
        return when(col("level") >= MATCH_LEVELS.index(min_level), col(column_name))

    max_level = when(isnull("number"), 1).otherwise(len(MATCH_LEVELS) - 1)
    return parsed_df.withColumn(
        "level", explode(sequence(lit(1), max_level))
    ).withColumns(
        {
            "number": null_below_level("number", "number"),
            "suffix": null_below_level("entrance", "suffix"),
        }
    )
