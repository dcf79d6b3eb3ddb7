"""General-purpose helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
)


def evaluate_once(*columns: Column) -> Column:
    """Select expensive aliased expressions so that downstream filters do not re-evaluate them.

    Predicate pushdown moves a filter on a plain alias below the projection, duplicating the
    expression. A generator blocks this while still allowing pushdown of filters on other columns.
    """
    return expand_struct(F.struct(*columns))


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it only once."""
    return inline(array(struct))


def constant_array(values: Iterable[float], element_type: str = "bigint") -> Column:
    """Build a constant numeric array, sent to the JVM in one call instead of one per element."""
    return from_json(lit(str(list(values))), f"array<{element_type}>")


def grid_cell(fraction: Column, bits: int) -> Column:
    """Map a normalised axis position to a cell index, clamped to a grid of ``2**bits`` cells."""
    cell = floor(
        greatest(lit(0.0), least(fraction * float(2**bits), lit(2.0**bits - 1)))
    )
    return cell.cast("int")


def point_bounds(
    x: Column | str = "longitude", y: Column | str = "latitude"
) -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of points."""
    return [
        F.min(x).alias("xmin"),
        F.min(y).alias("ymin"),
        F.max(x).alias("xmax"),
        F.max(y).alias("ymax"),
    ]


def sums(*column_names: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name and defaulting to 0 for no rows."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in column_names]
