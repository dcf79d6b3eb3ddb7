"""Read corpus input tables, materialize intermediate results, and clean up temporary storage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from doorstep import files
from doorstep.session import fresh_folder

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new directory, by default in shared scratch space, and read it back.

    This truncates the lineage in a way that survives executor loss, and lets downstream steps read
    only the columns they need.
    """
    spark = df.sparkSession
    path = path or fresh_folder(spark, "table")
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    staging_dir = fresh_folder(spark, "work")
    table_ids = count()
    filesystem, path = files.resolve_filesystem(staging_dir)
    filesystem.create_dir(path)
    try:
        yield lambda df: materialize(df, f"{staging_dir}/{next(table_ids)}")
    finally:
        filesystem.delete_dir(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete an action's shuffle files when it ends, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
