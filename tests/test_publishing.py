import json
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from doorstep.functions.hilbert import hilbert_key
from doorstep.plain_sql import load_statements
from doorstep.plans import addresses, layout
from doorstep.schema import BOUNDS_COLUMNS
from doorstep.sinks.geoparquet import write_geoparquet
from doorstep.sinks.output import Output
from doorstep.sources.geoparquet import check_metadata, read_geoparquet, read_points
from tests.support.build import address, append_table_file, write_tables
from tests.support.compare import (
    assert_same_rows,
    latest_version_dir,
    collect_rows,
    run_sql,
    read_table_rows,
)
from tests.support.expected import addresses_of, valid_records_by_dataset


@pytest.fixture
def several_files(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def read_hilbert_keys(spark, folder: Path) -> list[int]:
    """Return the Hilbert key of each row, ordered by file name and row position."""
    files = sorted(folder.glob("part-*"))
    points = pa.concat_tables(
        pq.ParquetFile(f).read(["longitude", "latitude"]) for f in files
    )
    return [
        key for (key,) in spark.createDataFrame(points).select(hilbert_key()).collect()
    ]


def assert_valid_file_metadata(file: Path) -> None:
    parquet = pq.ParquetFile(file)
    geo = json.loads(parquet.metadata.metadata[b"geo"])["columns"]["geometry"]
    bboxes = parquet.read(["bbox"])["bbox"].to_pylist()
    aggregations = zip((min, min, max, max), BOUNDS_COLUMNS)
    assert geo["bbox"] == [
        agg(bbox[column] for bbox in bboxes) for agg, column in aggregations
    ]
    assert geo["geometry_types"] == ["Point"]
    assert parquet.metadata.row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (addresses.publish_addresses, "addresses"),
        (layout.hilbert_sort, "sorted_addresses"),
    ],
)
def test_output_files_are_sorted_by_hilbert_key(
    spark, sample_dir, tmp_path, several_files, job, name
):
    job(spark, sample_dir, output_dir=tmp_path)
    folder = latest_version_dir(tmp_path, name) / "data"
    keys = read_hilbert_keys(spark, folder)
    files = list(folder.glob("part-*"))
    assert keys == sorted(keys) and len(files) > 1
    assert not any("key" in column for column in pq.read_schema(files[0]).names)


def test_unparseable_coordinates_are_quarantined_or_raise_in_strict_mode(
    spark, awkward_dir, tmp_path
):
    unparseable_ids = [
        row_id
        for row_id, row in addresses_of(awkward_dir).items()
        if not row["point"]
        and None not in (row["coord_x_comune"], row["coord_y_comune"])
    ]
    addresses.publish_addresses(spark, awkward_dir, output_dir=tmp_path)
    addresses.parse_coordinates(spark, awkward_dir, output_dir=tmp_path)
    for output, table in (
        ("addresses", "rejected"),
        ("unreadable_coordinates", "data"),
    ):
        rejected = pq.read_table(latest_version_dir(tmp_path, output) / table)
        assert sorted(rejected["row_id"].to_pylist()) == unparseable_ids
    with pytest.raises(PySparkException, match="Unreadable coordinates"):
        addresses.parse_coordinates(spark, awkward_dir, strict=True)


def test_lookup_is_required_and_boundaries_are_optional(spark, tmp_path, caplog):
    append_table_file(tmp_path, "address_rows", [address(1, "001001", 10, 45)])
    with pytest.raises(FileNotFoundError):
        addresses.publish_addresses(spark, tmp_path)
    append_table_file(tmp_path, "municipality_rows", [(1, "1", "1001", "Uno")])
    (row,) = addresses.publish_addresses(spark, tmp_path).collect()
    assert (row.nome_comune, row.oob_distance_m, row.out_of_bounds) == (
        "Uno",
        None,
        None,
    )
    assert "without validation" in caplog.text


def test_build_addresses_matches_publish_addresses_sql(
    spark, data_dir, tmp_path, several_files
):
    actual = collect_rows(
        addresses.build_addresses(spark, data_dir, output_dir=tmp_path)
    )
    records = [
        (dataset_id, r)
        for dataset_id, valid in valid_records_by_dataset(data_dir).items()
        for r in valid
    ]
    # The reference SQL has no dataset_id, so encode it in the pass-through quota column.
    address_rows = [
        record | {"row_id": i, "quota": json.dumps([dataset_id, record["quota"]])}
        for i, (dataset_id, record) in enumerate(records)
    ]
    dimension_names = "municipality_rows", "boundary_shapes"
    dimensions = {name: read_table_rows(data_dir, name) for name in dimension_names}
    landing_dir = write_tables(tmp_path / "in", address_rows=address_rows, **dimensions)
    expected = []
    for row in run_sql(landing_dir, load_statements()["publish_addresses"]):
        dataset_id, row["quota"] = json.loads(row["quota"])
        expected.append({"dataset_id": dataset_id, **row})
    assert_same_rows(actual, expected)
    for folder in (tmp_path / "dataset_addresses/current").iterdir():
        assert read_hilbert_keys(spark, folder) == sorted(
            read_hilbert_keys(spark, folder)
        )


def test_regional_extracts_match_catalogue_and_drop_stale_partitions(
    spark, awkward_dir, tmp_path
):
    catalogue = layout.export_regional_extracts(
        spark, awkward_dir, output_dir=tmp_path
    ).collect()
    row_counts = Counter()
    for file in latest_version_dir(tmp_path, "regional_extracts").glob("data/*/*"):
        assert_valid_file_metadata(file)
        row_counts[file.parent] += pq.read_metadata(file).num_rows
    assert sorted(row_counts.values()) == sorted(row.address_count for row in catalogue)

    single_region_dir = write_tables(
        tmp_path / "in", address_rows=[address(1, "001001", 10, 45)]
    )
    layout.export_regional_extracts(spark, single_region_dir, output_dir=tmp_path)
    partition_dirs = latest_version_dir(tmp_path, "regional_extracts").glob("data/*")
    assert [folder.name for folder in partition_dirs] == ["region_code=NORD"]


def test_geometry_column_is_resolved_from_metadata(spark, tmp_path):
    points = [struct.pack(">BIdd", 0, 1, 1, 2), None, struct.pack("<BIdd", 1, 1, 9, 9)]
    table = pa.table({"place": points})
    file = str(tmp_path / "other.parquet")
    pq.write_table(table, tmp_path / "plain.parquet")
    geo = {"primary_column": "place", "columns": {"place": {"encoding": "WKB"}}}
    pq.write_table(table.replace_schema_metadata({"geo": json.dumps(geo)}), file)
    assert read_points(spark, file, (0, 0, 5, 5)).collect() == [(points[0], 1, 2)]
    with pytest.raises(ValueError, match="no bounding-box column"):
        check_metadata(spark, file)
    with pytest.raises(ValueError, match="not GeoParquet"):
        read_geoparquet(spark, str(tmp_path / "plain.parquet"))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    output = Output(spark, tmp_path, "numbers")
    assert output.read("id bigint").isEmpty()
    output.publish(spark.range(3))
    with pytest.raises(PySparkException):
        output.publish(
            spark.range(9).selectExpr("id div (id - 8) AS id"), beside=spark.range(1)
        )
    assert output.read("id bigint").count() == 3


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise InterruptedError
            yield batch

    points_df = spark.range(0, 100_000, 1, 2).selectExpr(
        "id / 1e4 longitude", "1d latitude"
    )
    flaky_df = points_df.mapInArrow(fail_on_first_attempt, points_df.schema)
    write_result = write_geoparquet(flaky_df, tmp_path, row_group_rows=1)
    output_df = write_result.read()
    assert (
        write_result.row_count
        == output_df.count()
        == output_df.distinct().count()
        == 100_000
    )


def test_uncommitted_version_is_removed_on_failure(spark, tmp_path):
    with pytest.raises(InterruptedError), Output(
        spark, tmp_path, "numbers"
    ).replacing() as folder:
        spark.range(3).write.parquet(f"{folder}/data")
        raise InterruptedError
    assert list((tmp_path / "numbers").iterdir()) == []
