"""Find municipalities that share vertices or segments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, struct, xxhash64

from doorstep.operators.joins import join_summary
from doorstep.schema import CODE_COLUMN
from doorstep.session import stage


def group_by_shared_parts(
    parts: DataFrame, part_keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return one row per ``group`` and code, where a group is two or more codes that share parts.

    ``aggs`` aggregate the parts shared by exactly those codes, so a border of any length is reduced
    to one group before codes are paired. The group ID is the XOR of the code hashes, which allows
    partial aggregation before the shuffle and avoids collecting the codes into a list.
    """
    code_parts = stage(
        parts.select(CODE_COLUMN, *part_keys).dropna(subset=CODE_COLUMN).distinct()
    )
    groups = (
        code_parts.groupBy(*part_keys)
        .agg(bit_xor(xxhash64(CODE_COLUMN)).alias("group"), count("*").alias("codes"))
        .filter("codes > 1")
        .groupBy("group")
        .agg(F.min(struct(*part_keys)).alias("example"), *aggs)
        .select("*", "example.*")
        .drop("example")
    )
    return join_summary(code_parts, groups, part_keys, "inner").drop(*part_keys)
