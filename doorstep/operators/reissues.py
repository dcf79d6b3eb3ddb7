"""Merge later register releases, which contain full snapshots of the municipalities they cover."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, some, struct

from doorstep.operators.joins import attach, union_by_name
from doorstep.schema import CODE_COLUMN, ENTRANCE_KEY, ADDRESS_FIELDS


def latest_release(lines: DataFrame) -> DataFrame:
    """Return the lines of the latest release for each non-null code, ignoring arrival order."""
    lines_with_code = lines.dropna(subset=CODE_COLUMN)
    latest_dates = lines_with_code.groupBy(CODE_COLUMN).agg(
        F.max("release_date").alias("release_date")
    )
    return attach(
        lines_with_code, latest_dates, [CODE_COLUMN, "release_date"], "left_semi"
    )


def observations(rows: DataFrame) -> DataFrame:
    """Normalize first-release rows or reissued lines to one schema with a ``recency`` sort key.

    ``recency`` orders by release date, then by ID. The first release has a null date.
    """
    if "line_id" not in rows.columns:
        rows = rows.withColumns({"line_id": col("row_id"), "release_date": lit(None)})
    recency = struct(col("release_date").cast("date").alias("release_date"), "line_id")
    return rows.select(*ADDRESS_FIELDS, recency.alias("recency"))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest observation's fields and ``recency`` per key, plus ``extra_aggs``."""
    value_cols = [
        name for name in ADDRESS_FIELDS if name in df.columns and name not in keys
    ]
    latest = F.max(struct("recency", *value_cols)).alias("latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *extra_aggs)
        .select("*", "latest.*")
        .drop("latest")
    )


def to_entrance_table(rows: DataFrame) -> DataFrame:
    """Convert rows to the stored register schema, dropping those without an entrance serial."""
    entrances = observations(rows).dropna(subset=ENTRANCE_KEY)
    return entrances.withColumn("in_first_release", isnull("recency.release_date"))


def merge_entrances(*tables: DataFrame) -> DataFrame:
    """Merge the tables, keeping the latest record for each entrance serial.

    The result retains each record's ``recency``, so merging is idempotent and order-independent.
    """
    in_first_release = some("in_first_release").alias("in_first_release")
    return get_latest_per_key(union_by_name(*tables), [ENTRANCE_KEY], in_first_release)
