"""Versioned outputs with atomic commits.

Every run writes a new version folder, then updates a small pointer file to reference it. Readers
resolve the pointer, so they see either the previous output or the new one, never a partial write.
Published versions are never modified or deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split_part
from pyspark.sql.types import StructType

from doorstep import files
from doorstep.operators.joins import attach, broadcast_if_small
from doorstep.session import run_concurrently, resolve_output_folder

POINTER_FILE = "CURRENT.json"

T = TypeVar("T")


def new_version_id() -> str:
    """Return a unique version ID that sorts chronologically."""
    return f"v{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def write_table(frame: DataFrame, path: str, **options) -> DataFrame:
    """Write ZSTD-compressed Parquet to a new folder and return a DataFrame that reads it back."""
    frame.write.options(**options).parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_with_side_tables(
    write_main: Callable[[], T], folder: str, **side_tables: DataFrame
) -> T:
    """Run ``write_main`` while concurrently writing side tables, e.g. rejects, to ``folder``."""
    if not side_tables:
        return write_main()
    side_writes = (
        partial(write_table, df.hint("rebalance"), f"{folder}/{name}")
        for name, df in side_tables.items()
    )
    return run_concurrently(SparkSession.active(), write_main, *side_writes)[0]


class Output:
    """A versioned output at ``<output_dir>/<name>``, or in scratch space if no folder is given."""

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self.spark = spark
        self.root = f"{resolve_output_folder(spark, output_dir)}/{name}"

    def exists(self) -> bool:
        return bool(self.folders())

    def folders(self) -> list[str]:
        """Return the active version folders; there is more than one only after an append."""
        return [f"{self.root}/{version}" for version in self._pointer()["versions"]]

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return self._pointer()["batch"]

    def read(self, schema: StructType | str, table: str = "data") -> DataFrame:
        """Read a table across all active versions; return an empty DataFrame if there are none."""
        if folders := self.folders():
            return self.spark.read.schema(schema).parquet(
                *(f"{folder}/{table}" for folder in folders)
            )
        return self._empty(schema)

    def publish(self, df: DataFrame, **beside: DataFrame) -> DataFrame:
        """Overwrite the output with ``df`` and any named side tables; return ``df`` as written."""
        with self.replacing() as folder:
            return write_with_side_tables(
                lambda: write_table(df, f"{folder}/data"), folder, **beside
            )

    def replacing(self, batch_id: int = -1) -> AbstractContextManager[str]:
        """Return a context manager for a new folder that replaces the output on success."""
        return self._new_version([], batch_id)

    def appending(self, batch_id: int = -1) -> AbstractContextManager[str]:
        """Return a context manager for a new folder that is appended to the output on success."""
        return self._new_version(self._pointer()["versions"], batch_id)

    @contextmanager
    def _new_version(
        self, retained_versions: list[str], batch_id: int
    ) -> Iterator[str]:
        version = new_version_id()
        with files.draft_folder(f"{self.root}/{version}") as folder:
            yield folder
        with files.creating(f"{self.root}/{POINTER_FILE}") as stream:
            stream.write(
                json.dumps(
                    {"versions": [*retained_versions, version], "batch": batch_id}
                ).encode()
            )

    def _pointer(self) -> dict:
        if not files.exists(f"{self.root}/{POINTER_FILE}"):
            return {"versions": [], "batch": -1}
        with files.open_file(f"{self.root}/{POINTER_FILE}") as stream:
            return json.loads(stream.read())

    def _empty(self, schema: StructType | str) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)


class KeyedOutput(Output):
    """A versioned output where each run overwrites only selected keys, such as municipalities.

    Each version holds the rows for the keys it replaced, and a ``catalog`` that maps every key to
    its current version. Files for other keys are neither read nor rewritten.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, name: str, catalog: str
    ):
        """``catalog`` is a DDL schema: the key column, then any per-key metadata columns."""
        super().__init__(spark, output_dir, name)
        self._catalog_schema = f"{catalog}, version string"
        self._key = catalog.split()[0]

    def catalog(self) -> DataFrame:
        return self.read(self._catalog_schema, "catalog")

    def next_catalog(self, folder: str, keys_df: DataFrame) -> DataFrame:
        """Return the catalog with these keys upserted to the new version, even keys with no rows."""
        catalog_df = self.catalog()
        unchanged_df = attach(
            catalog_df, keys_df.select(self._key), [self._key], "left_anti"
        )
        updated_df = keys_df.withColumn("version", lit(folder.rpartition("/")[2]))
        return unchanged_df.union(updated_df.select(*catalog_df.columns))

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> DataFrame:
        """Atomically replace the rows for the given keys with ``df``; return ``df`` as written."""
        with self.replacing() as folder:
            write_main = partial(write_table, df, f"{folder}/data")
            return write_with_side_tables(
                write_main, folder, catalog=self.next_catalog(folder, keys_df)
            )

    def rows(self, schema: StructType | str) -> DataFrame:
        """Return the current rows for all keys."""
        catalog_df = self.catalog().select(self._key, "version")
        versions = [
            row.version for row in catalog_df.select("version").distinct().collect()
        ]
        if not versions:
            return self._empty(schema)
        folders = (f"{self.root}/{version}/data" for version in versions)
        version_col = split_part("_metadata.file_path", lit("/"), lit(-3))
        stored_df = (
            self.spark.read.schema(schema)
            .parquet(*folders)
            .withColumn("version", version_col)
        )
        current_df = attach(
            stored_df, broadcast_if_small(catalog_df), catalog_df.columns, "left_semi"
        )
        return current_df.drop("version")
