import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from doorstep import files
from doorstep.plain_sql import load_statements
from doorstep.sinks.output import Output
from doorstep.streaming import downloads, reissues
from tests.support import decode
from tests.support.build import append_table_file, line, write_tables
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
)

STATIC_TABLES = ("region_codes", "municipality_rows", "boundary_shapes")


def ingested_rows(data_dir: str) -> list[dict]:
    release_rows = run_sql(data_dir, load_statements()["extract_release_date"])
    release_dates = {row["archive_id"]: row["release_date"] for row in release_rows}
    return [
        {
            "archive_id": archive["archive_id"],
            "record_no": record["record_no"],
            "dataset_id": archive["dataset_id"],
            "release_date": release_dates[archive["archive_id"]],
            "codice_istat": record["codice_istat"],
            "progressivo_accesso": record["progressivo_accesso"],
            "longitude": point[0],
            "latitude": point[1],
        }
        for archive in read_table_rows(data_dir, "address_archives")
        for record in decode.read_valid_records(archive["content"])
        if (point := decode.parse_point(record))
    ]


def test_archives_are_ingested_exactly_once_across_runs(spark, data_dir, tmp_path):
    archives = read_table_rows(data_dir, "address_archives")
    landing_dir = write_tables(tmp_path / "in")
    for batch in (archives[1::2], archives[::2], []):
        append_table_file(landing_dir, "address_archives", batch)
        output_df = downloads.stream_ingest_archives(
            spark, landing_dir, output_dir=tmp_path
        )
    assert_same_rows(collect_rows(output_df), ingested_rows(data_dir))
    partitions = {
        path.name for path in tmp_path.glob("ingested_addresses/data/outcome=*")
    }
    assert {"outcome=located", "outcome=bad_zip", "outcome=short"} <= partitions


class CrashingFileCreator:
    """Test double for ``files.creating`` that raises just before or after committing ``CURRENT.json``."""

    def __init__(self, after_publishing: bool):
        self._creating = files.creating
        self._after_publishing = after_publishing

    def __call__(self, path: str):
        self._draft = self._creating(path)
        return self if path.endswith("CURRENT.json") else self._draft

    def __enter__(self):
        if not self._after_publishing:
            raise InterruptedError
        return self._draft.__enter__()

    def __exit__(self, *exc_info):
        self._draft.__exit__(*exc_info)
        raise InterruptedError


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (downloads.stream_release_completeness, "address_archives"),
        (downloads.stream_new_releases, "release_probes"),
        (reissues.stream_validate_addresses, "address_reissues"),
        (reissues.stream_tile_counts, "address_reissues"),
        (reissues.stream_landing_counts, "address_reissues"),
    ],
)
def test_output_is_independent_of_order_batching_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, job, table
):
    rows = read_table_rows(awkward_dir, table)
    random.Random(3).shuffle(rows)
    static_tables = {name: read_table_rows(awkward_dir, name) for name in STATIC_TABLES}
    landing_dir = write_tables(tmp_path / "in", **static_tables)
    append_table_file(landing_dir, table, rows[::4])
    job(spark, landing_dir, output_dir=tmp_path)
    for batch_index in (1, 2, 3):
        append_table_file(landing_dir, table, rows[batch_index::4])
    for after_publishing in (False, True):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "creating", CrashingFileCreator(after_publishing))
            job(spark, landing_dir, output_dir=tmp_path, files_per_batch=1)
    output_df = job(spark, landing_dir, output_dir=tmp_path, files_per_batch=1)
    assert_same_rows(
        collect_rows(output_df), run_sql(awkward_dir, load_statements()[job.__name__])
    )


def test_tile_counts_depend_only_on_previous_snapshot(spark, tmp_path):
    landing_dir = write_tables(tmp_path / "in")
    for month in (1, 2, 3):
        updates = [line(month, month, "a", 10 + month, 45, progressivo_accesso="7")]
        append_table_file(landing_dir, "address_reissues", updates)
        output_df = reissues.stream_tile_counts(spark, landing_dir, output_dir=tmp_path)
        tile = decode.point_to_tile((10 + month, 45), 14)
        assert output_df.collect() == [(*tile, 1, date(2025, month, 1))]
        assert len(output_df.inputFiles()) == 1
        assert len(Output(spark, tmp_path, "tile_counts").folders()) == 1
