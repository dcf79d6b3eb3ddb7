"""Store each dataset at a stable path that any tool can read without a pointer file or catalog."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, substring_index

from doorstep import files
from doorstep.batches import batch_udf, for_each_batch
from doorstep.session import changed_settings, resolve_output_folder, get_parallelism
from doorstep.sinks.output import new_version_id

# By default Spark runs one listing task per folder, up to 10,000, and retains metadata for each.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class VersionedDatasetStore:
    """``<name>/current/dataset_id=N`` holds exactly the files of dataset N's latest build.

    A run writes all its datasets to ``<name>/builds/<version>/data``. Once that is complete, each
    takes the place of its predecessor, which is kept in the build's ``replaced`` folder. The swap
    is two renames of a folder, so the path may briefly be absent, but never holds a mix. Storage
    must be able to rename folders, and an output has one writer at a time.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self._spark = spark
        self._root = f"{resolve_output_folder(spark, output_dir)}/{name}"
        self.current = f"{self._root}/current"

    def building(self) -> AbstractContextManager[str]:
        """Return a context manager for a new build folder, which is deleted on failure."""
        return files.draft_folder(f"{self._root}/builds/{new_version_id()}")

    def install(
        self, build_dir: str, datasets_df: DataFrame, write_empty: Callable[[str], None]
    ) -> None:
        """Promote the given datasets of a finished build; ``write_empty`` creates missing ones."""
        current_dir = self.current

        def promote_batch(batch: pa.RecordBatch) -> None:
            for dataset_id in batch["dataset_id"].to_pylist():
                base_dirs = f"{build_dir}/data", current_dir, f"{build_dir}/replaced"
                _promote_build(
                    *(f"{base_dir}/dataset_id={dataset_id}" for base_dir in base_dirs),
                    write_empty,
                )

        ids_df = datasets_df.select("dataset_id")
        for_each_batch(
            ids_df.repartition(get_parallelism(self._spark), "dataset_id"),
            promote_batch,
        )

    def read(self, schema: str, dataset_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given datasets (default: all) as one DataFrame, empty if there are none."""
        paths = (
            [self.current]
            if dataset_ids is None
            else [f"{self.current}/dataset_id={i}" for i in dataset_ids]
        )
        if not paths or not files.exists(self.current):
            return self._spark.createDataFrame([], schema).limit(0)
        with changed_settings(
            self._spark, {_LISTING_PARALLELISM_SETTING: get_parallelism(self._spark)}
        ):
            return (
                self._spark.read.schema(schema)
                .option("basePath", self.current)
                .parquet(*paths)
            )

    def row_count(self) -> int:
        """Return the total row count of all datasets' current Parquet files."""
        return self._folders().agg(F.sum(_count_stored_rows("folder"))).first()[0] or 0

    def texts(self, name: str) -> DataFrame:
        """Return each ``dataset_id`` and ``folder`` with the named file's ``text``, or null."""
        return self._folders().withColumn(
            "text", _read_text_batch(concat("folder", lit(f"/{name}")))
        )

    def _folders(self) -> DataFrame:
        """Distribute dataset folders across tasks, so no single process has to list every file."""
        folder_name = explode(_list_folders_batch(lit(self.current))).alias("name")
        return (
            self._spark.range(1, numPartitions=1)
            .select(folder_name)
            .filter(col("name").startswith("dataset_id="))
            .repartition(get_parallelism(self._spark), "name")
            .select(
                substring_index("name", "=", -1).cast("bigint").alias("dataset_id"),
                concat(lit(f"{self.current}/"), "name").alias("folder"),
            )
        )


@batch_udf("array<string>")
def _list_folders_batch(folders: pa.Array) -> pa.Array:
    return pa.array(map(files.names_in, folders.to_pylist()), pa.list_(pa.string()))


@batch_udf("bigint")
def _count_stored_rows(folders: pa.Array) -> pa.Array:
    def read_row_count(path: str) -> int:
        with files.open_file(path) as stream:
            return pq.read_metadata(stream).num_rows

    paths_per_folder = map(files.part_files, folders.to_pylist())
    return pa.array(
        [sum(map(read_row_count, paths)) for paths in paths_per_folder], pa.int64()
    )


@batch_udf("string")
def _read_text_batch(paths: pa.Array) -> pa.Array:
    def read_text(path: str) -> str:
        with files.open_file(path) as stream:
            return stream.read().decode()

    texts = [
        read_text(path) if files.exists(path) else None for path in paths.to_pylist()
    ]
    return pa.array(texts, pa.string())


def _promote_build(
    staged_dir: str,
    current_dir: str,
    backup_dir: str,
    write_empty: Callable[[str], None],
) -> None:
    """Move a staged dataset to ``current_dir``, backing up the previous build.

    Safe to retry from any step: once ``backup_dir`` exists, ``current_dir`` is not the old build.
    """
    if not files.exists(backup_dir):
        if not files.exists(staged_dir):
            write_empty(staged_dir)
        if files.exists(current_dir):
            files.rename(current_dir, backup_dir)
        else:
            files.make_folder(backup_dir)
    if files.exists(staged_dir):
        files.rename(staged_dir, current_dir)
