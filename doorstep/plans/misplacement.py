"""Find the actual municipality of flagged addresses and diagnose their coordinate errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from doorstep.functions.coordinates import has_coordinates
from doorstep.operators.corrections import is_null_island, correct_coordinate_errors
from doorstep.operators.graphs import shortest_path_lengths
from doorstep.operators.joins import attach, prevent_broadcast
from doorstep.operators.shapes import to_vertices
from doorstep.operators.sharing import group_by_shared_parts
from doorstep.operators.spatial_join import find_covering_codes
from doorstep.operators.validation import is_flagged
from doorstep.schema import CODE_COLUMN, POINT_COLUMNS
from doorstep.session import stage
from doorstep.sources.register import Register


def locate_flagged_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the municipality that covers each address that is flagged or could not be validated.

    Points on borders or in overlaps match multiple codes. The smallest code is returned, along
    with the number of matches.
    """
    register = Register(spark, data_dir)
    suspect_df = register.measured().filter(
        has_coordinates() & (is_flagged() | isnull("offset_m"))
    )
    joined_df = _with_covering_codes(suspect_df, register)
    return joined_df.select("row_id", CODE_COLUMN, "found_istat", "found_count").fillna(
        0, "found_count"
    )


def diagnose_coordinate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the coordinate error of each flagged address and correct it where possible.

    A cause applies if its correction brings the point within tolerance. Causes are tried in the
    order 'swapped', 'sign', 'projected'; points at (0, 0) are 'zero' and the rest 'misplaced'.
    """
    register = Register(spark, data_dir)
    flagged_df = stage(
        register.measured()
        .filter(is_flagged())
        .select("row_id", CODE_COLUMN, *POINT_COLUMNS)
    )
    corrections_df = correct_coordinate_errors(flagged_df, register.boundaries)
    return flagged_df.join(corrections_df, "row_id", "left").select(
        "row_id",
        coalesce(when(is_null_island(), "zero"), "fix.cause", lit("misplaced")).alias(
            "cause"
        ),
        *(col(f"fix.{axis}").alias(f"fixed_{axis}") for axis in POINT_COLUMNS),
    )


def trace_misplacement_flows(
    spark: SparkSession, data_dir: str, *, max_hops: int = 5
) -> DataFrame:
    """Count flagged addresses per declared and actual municipality, with the hops between the two.

    One hop means the municipalities share a boundary vertex. Null means they are more than
    ``max_hops`` apart, indicating a long-distance error.
    """
    register = Register(spark, data_dir)
    flows_df = stage(
        _with_covering_codes(register.measured().filter(is_flagged()), register)
        .dropna(subset="found_istat")
        .groupBy(CODE_COLUMN, "found_istat")
        .agg(count("*").alias("address_count"))
    )
    vertices_df = to_vertices(register.spread("boundary_shapes"), [CODE_COLUMN])
    junctions_df = group_by_shared_parts(vertices_df, POINT_COLUMNS).toDF(
        "node", "junction"
    )
    hops_df = shortest_path_lengths(
        flows_df.select(CODE_COLUMN, "found_istat"), junctions_df, max_hops
    )
    return flows_df.join(
        hops_df.toDF(CODE_COLUMN, "found_istat", "hops"),
        [CODE_COLUMN, "found_istat"],
        "left",
    )


def _with_covering_codes(points_df: DataFrame, register: Register) -> DataFrame:
    points_df = stage(points_df.select("row_id", CODE_COLUMN, *POINT_COLUMNS))
    matches_df = (
        find_covering_codes(points_df, register.table("boundary_shapes"))
        .groupBy(*POINT_COLUMNS)
        .agg(F.min(CODE_COLUMN).alias("found_istat"), count("*").alias("found_count"))
    )
    return attach(points_df, prevent_broadcast(matches_df), POINT_COLUMNS)
