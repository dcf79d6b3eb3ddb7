"""Street-level analysis: names, bounding boxes, spatial outliers and missing house numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

from doorstep.functions.columns import evaluate_once, point_bounds, sums
from doorstep.functions.coordinates import has_valid_coordinates, planar_distance_metres
from doorstep.functions.text import parse_house_number, street_key
from doorstep.operators.joins import prevent_broadcast
from doorstep.operators.ordering import GroupMedians, with_nearest_non_null
from doorstep.operators.validation import is_flagged
from doorstep.schema import CODE_COLUMN, POINT_COLUMNS, STREET_KEY
from doorstep.session import stage
from doorstep.sources.register import Register


def street_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every street with its most frequent name, address count, centroid and bounding box.

    The centroid and bounding box use only addresses confirmed to lie in their municipality.
    """
    register = Register(spark, data_dir)
    top_name = F.min(struct(-col("count"), "street_name"))["street_name"]
    names = (
        _count_street_names(register, *STREET_KEY)
        .groupBy(*STREET_KEY)
        .agg(top_name.alias("street_name"))
    )
    x, y = (when(~is_flagged(), col(axis)) for axis in POINT_COLUMNS)
    street_stats = (
        register.measured("progressivo_nazionale")
        .dropna(subset=STREET_KEY)
        .groupBy(*STREET_KEY)
        .agg(
            count("*").alias("address_count"),
            count(x).alias("confirmed_count"),
            avg(x).alias("longitude"),
            avg(y).alias("latitude"),
            *point_bounds(x, y),
        )
    )
    return prevent_broadcast(names).join(street_stats, list(STREET_KEY), "right")


def find_street_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_addresses: int = 5,
    min_distance_m: float = 500.0,
    median_multiplier: float = 5.0,
) -> DataFrame:
    """Find addresses far from the median point of their street.

    In large municipalities these errors can fall inside the boundary and pass the boundary check.
    """
    valid_points = Register(spark, data_dir).located().filter(has_valid_coordinates())
    points = stage(
        valid_points.dropna(subset=STREET_KEY).select(
            "row_id", *STREET_KEY, *POINT_COLUMNS
        )
    )
    medians = GroupMedians(points, STREET_KEY)
    distance = planar_distance_metres(
        col("longitude") - col("centre_x"), col("latitude") - col("centre_y")
    )
    with_centres = medians.add(points, centre_x="longitude", centre_y="latitude")
    threshold = greatest(lit(min_distance_m), col("median_m") * median_multiplier)
    return (
        medians.add(
            with_centres.withColumn("distance_m", distance), median_m="distance_m"
        )
        .filter(
            (col("group_size") >= min_addresses) & is_flagged(threshold, "distance_m")
        )
        .select("row_id", *STREET_KEY, "distance_m", "median_m")
    )


def find_missing_house_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the house number sequence on each side (odd or even) of each street."""
    number = col("number")
    previous_number = col("below")
    house_numbers = (
        Register(spark, data_dir)
        .spread("address_rows")
        .dropna(subset=STREET_KEY)
        .select(*STREET_KEY, evaluate_once(parse_house_number().alias("number")))
        .filter(number > 0)
        .distinct()
        .withColumn("side", when(number % 2 == 1, "odd").otherwise("even"))
    )
    return (
        with_nearest_non_null(house_numbers, [*STREET_KEY, "side"], "number", "number")
        .filter(number - previous_number > 2)
        .select(
            *STREET_KEY,
            "side",
            (previous_number + 2).alias("first_missing"),
            (number - 2).alias("last_missing"),
            expr("(number - below) div 2 - 1").alias("missing_count"),
        )
    )


def find_similar_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of street names in the same municipality with a Levenshtein distance of 1.

    Two distinct names are one edit apart if and only if they match after deleting the same position
    from both, or deleting one character from one gives the other. Joining on hashes of these
    deletion variants avoids an all-pairs comparison, however many names the municipality has.
    """
    name = col("street_name")
    position = col("place")
    counts = _count_street_names(Register(spark, data_dir), CODE_COLUMN)
    names = stage(counts.withColumn("hash", xxhash64(CODE_COLUMN, name)))
    deletion_hash = xxhash64(CODE_COLUMN, overlay(name, lit(""), position, 1))
    deletions = names.withColumn(
        "place", explode(sequence(lit(1), length(name)))
    ).select("hash", position, deletion_hash.alias("shortened"))
    other_deletions = prevent_broadcast(deletions.withColumnRenamed("hash", "other"))
    substitutions = deletions.join(other_deletions, ["place", "shortened"]).filter(
        "hash < other"
    )
    candidates = substitutions.select("hash", "other").union(
        deletions.select("hash", "shortened")
    )

    name_struct = struct(CODE_COLUMN, name, "count")
    a = least("one", "two")
    b = greatest("one", "two")
    return (
        candidates.join(
            names.select(col("hash").alias("other"), name_struct.alias("two")), "other"
        )
        .join(names.select("hash", name_struct.alias("one")), "hash")
        .filter(
            (a[CODE_COLUMN] == b[CODE_COLUMN])
            & (levenshtein(a.street_name, b.street_name, 1) == 1)
        )
        .select(
            a[CODE_COLUMN].alias(CODE_COLUMN),
            a.street_name.alias("name_a"),
            b.street_name.alias("name_b"),
            a["count"].alias("count_a"),
            b["count"].alias("count_b"),
        )
        .distinct()
    )


def frequent_street_names(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find the street names with the most addresses nationwide.

    Partial aggregation before the shuffle makes exact counts about as cheap as a sketch.
    """
    counts = stage(_count_street_names(Register(spark, data_dir)))
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(col("count") / total >= min_share).toDF(
        "street_name", "address_estimate"
    )


def _count_street_names(register: Register, *keys: str) -> DataFrame:
    """Count rows by non-null keys and street name, pre-aggregating before normalising the names."""
    return (
        register.table("address_rows")
        .groupBy(*keys, "odonimo")
        .count()
        .select(
            *keys, "count", evaluate_once(street_key("odonimo").alias("street_name"))
        )
        .dropna()
        .groupBy(*keys, "street_name")
        .agg(*sums("count"))
    )
