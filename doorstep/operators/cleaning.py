"""Clean raw input by parsing address coordinates and looking up municipality names by code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, raise_error, when

from doorstep.functions.columns import evaluate_once
from doorstep.functions.coordinates import (
    has_coordinates,
    point_geometry,
    parse_decimal,
)
from doorstep.functions.text import pad_code, strip
from doorstep.operators.joins import attach, broadcast_if_small
from doorstep.schema import CODE_COLUMN, POINT_COLUMNS, RAW_POINT_COLUMNS


def with_coordinates(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``longitude`` and ``latitude``, both null unless both raw coordinates can be parsed.

    With ``strict``, coordinates that are present but unparseable fail the job instead.
    """
    parsed = df.select(
        "*",
        parse_decimal(col("coord_x_comune")).alias("_x"),
        parse_decimal(col("coord_y_comune")).alias("_y"),
    )
    is_parsed = col("_x").isNotNull() & col("_y").isNotNull()
    longitude = when(is_parsed, col("_x"))
    latitude = when(is_parsed, col("_y"))
    if strict:
        error_message = format_string(
            "Unreadable coordinates: '%s', '%s'", *RAW_POINT_COLUMNS
        )
        longitude = longitude.when(_has_raw_coordinates(), raise_error(error_message))
    point = evaluate_once(longitude.alias("longitude"), latitude.alias("latitude"))
    return parsed.select(*df.columns, point)


def coordinate_status() -> Column:
    """Classify rows from :func:`with_coordinates` as 'located', 'missing' or 'unreadable'."""
    return (
        when(has_coordinates(), "located")
        .when(_has_raw_coordinates(), "unreadable")
        .otherwise("missing")
    )


def is_unreadable() -> Column:
    return _has_raw_coordinates() & ~has_coordinates()


def drop_missing_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows that have both raw coordinates. The filter is pushed down to the Parquet scan."""
    return df.filter(_has_raw_coordinates())


def located(df: DataFrame) -> DataFrame:
    """Add parsed coordinates and drop rows where they are missing or unparseable."""
    return with_coordinates(drop_missing_coordinates(df)).filter(has_coordinates())


def with_point_geometry(df: DataFrame) -> DataFrame:
    return df.withColumn("geometry", point_geometry(*POINT_COLUMNS))


def normalize_lookup(
    lookup: DataFrame,
    code_col: str = "codice_numerico",
    name_col: str = "denominazione",
) -> DataFrame:
    """Add the padded code and trimmed name, dropping rows that lack either. Duplicates are kept."""
    return lookup.filter((strip(code_col) != "") & (strip(name_col) != "")).withColumns(
        {CODE_COLUMN: pad_code(strip(code_col)), "nome_comune": strip(name_col)}
    )


def deduplicate_lookup(lookup: DataFrame) -> DataFrame:
    """Keep one name per code, for joins where duplicate codes must not multiply rows."""
    return lookup.groupBy(CODE_COLUMN).agg(F.min("nome_comune").alias("nome_comune"))


def join_lookup_names(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join names by code, returning one row per match, or a null name if there is none."""
    names = lookup.select(CODE_COLUMN, "nome_comune").dropna(subset=CODE_COLUMN)
    return attach(df, broadcast_if_small(names), [CODE_COLUMN])


def _has_raw_coordinates() -> Column:
    return col("coord_x_comune").isNotNull() & col("coord_y_comune").isNotNull()
