"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords\n",
    "Ünïcödé ΣΊΣΥΦΟΣ straße 数据 🙂 e\u0301",
    "no\u00a0break \u2003 em\u2003 \u0085 nul\x00byte \x1f unit",
    "x" * 3_000,
]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions, so code cannot rely on all rows being colocated."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those used by the operator under test."""
    return df.withColumns({name: lit("theirs") for name in names})


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("aeioulmnrsté", k=rng.randint(2, 11))) for _ in range(count)
    ]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(random_words(rng, word_count))


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Replace ``count`` randomly chosen words with new random words."""
    words = text.split()
    for index in rng.sample(range(len(words)), count):
        (words[index],) = random_words(rng, 1)
    return " ".join(words)


def plain_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
