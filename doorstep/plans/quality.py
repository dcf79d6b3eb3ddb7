"""Data quality reports on coordinate coverage and distance from municipal boundaries.

An address's offset is its distance to the nearest boundary geometry with the same municipality
code, or 0 if one covers it. Unlike in the published table, duplicate codes never cause join
fan-out in these reports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from doorstep.functions.columns import sums
from doorstep.functions.coordinates import has_valid_coordinates
from doorstep.functions.text import extract_province_code
from doorstep.operators.cleaning import deduplicate_lookup
from doorstep.operators.joins import attach, union_by_name
from doorstep.operators.ordering import top_n_per_group
from doorstep.operators.validation import is_flagged, quality_count_aggregates
from doorstep.schema import CODE_COLUMN
from doorstep.session import stage
from doorstep.sources.register import Register

TOLERANCE_SWEEP_M = (0, 10, 25, 50, 110, 250, 500, 1000, 5000)
OFFSET_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def municipality_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coordinate coverage and out-of-boundary metrics for each municipality."""
    register = Register(spark, data_dir)
    return (
        register.measured()
        .groupBy(CODE_COLUMN)
        .agg(
            *quality_count_aggregates(),
            count("offset_m").alias("checked_count"),
            F.max(when(is_flagged(), col("offset_m"))).alias("max_flagged_m"),
        )
        .join(deduplicate_lookup(register.lookup()), CODE_COLUMN, "left")
        .select(
            CODE_COLUMN,
            "nome_comune",
            "address_count",
            "located_count",
            "checked_count",
            "flagged_count",
            try_divide("located_count", "address_count").alias("located_share"),
            try_divide("flagged_count", "checked_count").alias("flagged_share"),
            "max_flagged_m",
        )
    )


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coordinate coverage and flagged addresses by province, region and nation."""
    offsets_df = Register(spark, data_dir).measured("region_code")
    municipality_df = stage(
        offsets_df.groupBy("region_code", CODE_COLUMN).agg(*quality_count_aggregates())
    )
    municipality_df = municipality_df.withColumn(
        "province", extract_province_code(col(CODE_COLUMN))
    )

    def aggregate_level(level: str, *group_keys: str) -> DataFrame:
        counts_df = municipality_df.groupBy(*group_keys).agg(
            *sums("address_count", "located_count", "flagged_count"),
            count_distinct(CODE_COLUMN).alias("municipality_count"),
        )
        return counts_df.select(lit(level).alias("area_level"), "*")

    return union_by_name(
        aggregate_level("province", "region_code", "province"),
        aggregate_level("region", "region_code"),
        aggregate_level("nation"),
    )


def worst_addresses(
    spark: SparkSession, data_dir: str, *, per_code: int = 10
) -> DataFrame:
    """Return the ``per_code`` flagged addresses farthest outside each municipality's boundary.

    Out-of-range coordinates and (0, 0) are placeholders rather than survey errors, and are excluded.
    """
    flagged_df = (
        Register(spark, data_dir).measured("odonimo", "civico").filter(is_flagged())
    )
    valid_df = flagged_df.filter(has_valid_coordinates()).filter(
        "longitude != 0 OR latitude != 0"
    )
    farthest_df = top_n_per_group(
        valid_df, [CODE_COLUMN], [F.round("offset_m", 6).desc(), "row_id"], per_code
    )
    return farthest_df.select(
        CODE_COLUMN, "place", "row_id", "odonimo", "civico", "offset_m"
    )


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged addresses per survey method at each tolerance threshold."""
    threshold_counts = (
        struct(
            lit(tolerance_m).alias("tolerance_m"),
            count_if(is_flagged(tolerance_m)).alias("flagged"),
        )
        for tolerance_m in TOLERANCE_SWEEP_M
    )
    return (
        Register(spark, data_dir)
        .measured("metodo")
        .filter("offset_m IS NOT NULL")
        .groupBy("metodo", CODE_COLUMN)
        .agg(count("*").alias("checked"), array(*threshold_counts).alias("steps"))
        .select("metodo", "checked", inline("steps"))
        .groupBy("metodo", "tolerance_m")
        .agg(
            F.sum("checked").alias("checked_count"),
            F.sum("flagged").alias("flagged_count"),
            count_if(col("flagged") > 0).alias("municipality_count"),
        )
    )


def recheck_ground_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recheck flagged addresses using ground distance to identify false positives.

    These occur because planar distances in degrees overstate east-west distances.
    """
    register = Register(spark, data_dir)
    flagged_df = register.measured().filter(has_valid_coordinates() & is_flagged())
    return register.boundaries.with_ground_distance(stage(flagged_df)).select(
        "row_id",
        CODE_COLUMN,
        "offset_m",
        least("ground_m", "offset_m").alias("ground_m"),
        is_flagged(distance="ground_m").alias("still_flagged"),
    )


def approx_offset_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate offset quantiles for out-of-boundary addresses, per region and overall."""
    probabilities = lit(list(OFFSET_QUANTILES))
    return (
        Register(spark, data_dir)
        .measured("region_code")
        .filter("offset_m > 0")
        .rollup("region_code")
        .agg(
            count("*").alias("outside_count"),
            percentile_approx("offset_m", probabilities, 1_000).alias("offsets"),
        )
        .select("*", posexplode("offsets").alias("place", "offset_m"))
        .withColumn("fraction", probabilities[col("place")])
        .select("region_code", "fraction", "outside_count", "offset_m")
    )


def sample_for_review(
    spark: SparkSession, data_dir: str, *, per_stratum: int = 10, seed: int = 0
) -> DataFrame:
    """Mark a deterministic sample of flagged addresses, stratified by region and survey method.

    ``weight`` is the sampling weight for extrapolating from the sample to all flagged addresses.
    """
    stratum_keys = ["region_code", "metodo"]
    offsets_df = Register(spark, data_dir).measured(*stratum_keys)
    flagged_df = stage(offsets_df.filter(is_flagged()).select("row_id", *stratum_keys))
    sample_key = struct(xxhash64("row_id", lit(seed)).alias("hash"), "row_id")
    sample_df = top_n_per_group(flagged_df, stratum_keys, [sample_key], per_stratum)
    cutoffs_df = sample_df.groupBy(*stratum_keys).agg(
        F.max(sample_key).alias("last_lot")
    )
    stratum_sizes_df = flagged_df.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_count")
    )
    stratum_size = col("stratum_count")
    return attach(
        flagged_df, attach(stratum_sizes_df, cutoffs_df, stratum_keys), stratum_keys
    ).select(
        *flagged_df.columns,
        stratum_size,
        (sample_key <= col("last_lot")).alias("sampled"),
        (stratum_size / least(stratum_size, lit(per_stratum))).alias("weight"),
    )
