import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from doorstep import files
from doorstep.llm.stages import (
    MANIFEST_FILE,
    Step,
    run_in_scratch,
    run_with_checkpoints,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, table

ROWS = [(1, "one"), (2, None), (3, ""), (4, "four")]


def make_drop_step(doc_id: int, calls: list, *input_paths: Path) -> Step:
    def apply(df):
        calls.append(doc_id)
        return df.filter(col("doc_id") != doc_id)

    return Step(f"without_{doc_id}", apply, list(map(str, input_paths)))


def make_failing_step(name: str) -> Step:
    return Step(
        name, lambda df: df.withColumn("text", raise_error("Stopped").cast("string"))
    )


def test_run_in_scratch_retains_only_latest_intermediate_result(spark):
    input_paths, exists_per_step = [], []

    def record_input_files(df):
        input_paths.extend(df.inputFiles()[:1])
        exists_per_step.append([files.exists(path) for path in input_paths])
        return df

    result_df = run_in_scratch(
        table(spark, ROWS), [Step("same", record_input_files)] * 4
    )
    assert exists_per_step == [[], [True], [False, True], [False, False, True]]
    assert (
        not any(map(files.exists, input_paths)) and sorted(result_df.collect()) == ROWS
    )


def test_reruns_only_failed_or_stale_steps(spark, tmp_path):
    source_path = tmp_path / "docs"
    side_input = tmp_path / "side"
    output_dir = tmp_path / "out"
    calls = []
    table(spark, ROWS).write.parquet(str(source_path))
    side_input.write_text("first")
    steps = [
        make_drop_step(1, calls, source_path),
        make_drop_step(2, calls, side_input),
        make_drop_step(3, calls),
    ]

    def run(steps: list[Step], **options) -> tuple[list, list]:
        calls.clear()
        docs_df = spark.read.schema(DOCUMENTS_SCHEMA).parquet(str(source_path))
        return (
            sorted(
                run_with_checkpoints(
                    docs_df, steps, str(output_dir), **options
                ).collect()
            ),
            calls,
        )

    with pytest.raises(Exception, match="Stopped"):
        run([steps[0], make_failing_step(steps[1].name), steps[2]])
    assert list((output_dir / steps[1].name).iterdir()) == []
    assert run(steps) == (ROWS[3:], [2, 3])
    manifests = sorted(output_dir.glob(f"*/*/{MANIFEST_FILE}"))
    assert [json.loads(manifest.read_text())["rows"] for manifest in manifests] == [
        3,
        2,
        1,
    ]

    existing_paths = set(output_dir.rglob("*"))
    assert run(steps) == (ROWS[3:], []) and set(output_dir.rglob("*")) == existing_paths
    side_input.write_text("the second")
    assert run(steps) == (ROWS[3:], [2, 3])
    assert run(steps, force=True) == (ROWS[3:], [1, 2, 3])
    table(spark, [(5, "five")]).write.parquet(str(source_path), mode="append")
    assert run(steps) == ([*ROWS[3:], (5, "five")], [1, 2, 3])


def test_checkpointing_empty_input_preserves_schema(spark, tmp_path):
    docs_df = table(spark, [])
    result_df = run_with_checkpoints(
        docs_df, [make_drop_step(1, []), make_drop_step(2, [])], str(tmp_path)
    )
    assert result_df.collect() == [] and result_df.dtypes == docs_df.dtypes
