"""Run pipeline steps sequentially, each reading the materialized output of the previous step."""

import json
import logging
from collections.abc import Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from doorstep import files
from doorstep.llm.tables import Stage, materialize, workspace
from doorstep.session import spread
from doorstep.sinks.output import Output

log = logging.getLogger(__name__)

MANIFEST_FILE = "receipt.json"


class Step(NamedTuple):
    """A named document transformation and the paths of the input tables it depends on."""

    name: str
    apply: Stage
    inputs: Sequence[str] = ()


def run_in_scratch(docs: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Return the last step's output, deleting each intermediate once the next is materialized."""
    with ExitStack() as cleanup_stack:
        for step in steps[:-1]:
            with cleanup_stack.pop_all():
                stage = cleanup_stack.enter_context(workspace(docs.sparkSession))
                docs = stage(step.apply(spread(docs)))
        return materialize(steps[-1].apply(spread(docs)))


def run_with_checkpoints(
    docs: DataFrame, steps: Sequence[Step], output_dir: str, force: bool = False
) -> DataFrame:
    """Checkpoint each step's output under the step's name, and return the last output.

    A manifest stored with each output records its row count, schema and lineage. Unless ``force``
    is set, a step is skipped if its input files and the previous step's output are unchanged, so an
    interrupted run resumes from the step that did not finish.
    """
    spark, upstream_path = docs.sparkSession, None
    for step in steps:
        output = Output(spark, output_dir, step.name)
        lineage = {
            "after": upstream_path,
            "inputs": _hash_file_listing(spark, step.inputs),
        }
        if (
            should_run := force
            or not output.exists()
            or _read_manifest(output)["origin"] != lineage
        ):
            with output.replacing() as folder:
                _write_manifest(
                    folder,
                    lineage,
                    materialize(step.apply(spread(docs)), f"{folder}/data"),
                )
        manifest, (upstream_path,) = _read_manifest(output), output.folders()
        docs = output.read(StructType.fromJson(manifest["schema"]))
        log.info(
            "%s: %d rows %s",
            step.name,
            manifest["rows"],
            "written" if should_run else "unchanged",
        )
    return docs


def _hash_file_listing(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the path, size and modification time of every file under ``paths``, without opening any."""
    if not paths:
        return None
    listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return listing.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[
        0
    ]


def _write_manifest(folder: str, lineage: dict, df: DataFrame) -> None:
    manifest = {"rows": df.count(), "origin": lineage, "schema": df.schema.jsonValue()}
    with files.creating(f"{folder}/{MANIFEST_FILE}") as stream:
        stream.write(json.dumps(manifest).encode())


def _read_manifest(output: Output) -> dict:
    with files.open_file(f"{output.folders()[0]}/{MANIFEST_FILE}") as stream:
        return json.loads(stream.read())
