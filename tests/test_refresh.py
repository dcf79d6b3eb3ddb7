from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from doorstep import files
from doorstep.plain_sql import load_statements
from doorstep.plans import addresses, changes, refresh
from doorstep.sinks import datasets
from tests.support import decode
from tests.support.build import (
    address,
    make_address_zip,
    fields,
    append_table_file,
    line,
    write_tables,
)
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    latest_version_dir,
    collect_rows,
    run_sql,
    read_table_rows,
)
from tests.support.expected import valid_records_by_dataset

TILE_KEY_COLUMNS = ("dataset_id", "z", "x", "y")


@pytest.fixture(scope="session")
def expected_outcomes(spark, data_dir) -> list[dict]:
    rows_by_dataset = defaultdict(list)
    for row in addresses.build_addresses(spark, data_dir).collect():
        rows_by_dataset[row.dataset_id].append(row)
    markers = {
        row["dataset_id"]: row for row in read_table_rows(data_dir, "release_markers")
    }
    valid_records = valid_records_by_dataset(data_dir)
    outcomes = []
    for plan in run_sql(data_dir, load_statements()["select_new_releases"]):
        dataset_id, release_date = plan["dataset_id"], plan["release_date"]
        marker_row = markers.get(dataset_id, {})
        is_built = plan["due"] and dataset_id in valid_records
        points = filter(
            decode.is_mappable,
            [(r.longitude, r.latitude) for r in rows_by_dataset[dataset_id]],
        )
        tiles = {
            (z, decode.point_to_tile(point, z)) for point in points for z in range(15)
        }
        flags = [row.out_of_bounds for row in rows_by_dataset[dataset_id]]
        fallback_outcome = "skipped" if plan["reason"] == "up_to_date" else "failed"
        outcomes.append(
            {
                "dataset_id": dataset_id,
                "release_date": release_date,
                "outcome": "built" if is_built else fallback_outcome,
                "address_count": len(rows_by_dataset[dataset_id]) if is_built else None,
                "flagged_count": flags.count(True) if is_built else None,
                "tile_count": (
                    len(tiles)
                    if is_built and not marker_row.get("skip_tiles")
                    else None
                ),
                "marker_after": (
                    f"{release_date:%Y%m%d}"
                    if is_built and release_date
                    else marker_row.get("marker")
                ),
            }
        )
    return outcomes


def make_archive_row(archive_id: int, dataset_id: int, content: bytes) -> tuple:
    return archive_id, dataset_id, "NORD", datetime(2025, 1, archive_id), 200, content


def make_release_zip(date_stamp: str, row_count: int) -> bytes:
    return make_address_zip(date_stamp, *[fields("001001", 10, 45)] * row_count)


def read_row_counts(folder) -> dict:
    """Return the row count per dataset, reading each partition directory as an external reader would."""
    partition_dirs = folder.glob("dataset_addresses/current/*")
    return {
        int(path.name.split("=")[1]): len(pq.read_table(path)["geometry"])
        for path in partition_dirs
    }


def tile_counts(folder) -> Counter:
    counts = Counter()
    for file in folder.glob("dataset_maps/current/*/*.pmtiles"):
        counts[int(file.parent.name.split("=")[1])] += len(
            decode.read_tile_index(file.read_bytes())
        )
    return counts


def snapshot_mtimes(folder) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_refresh_outcomes(spark, data_dir, expected_outcomes):
    assert {row["outcome"] for row in expected_outcomes} == {
        "built",
        "skipped",
        "failed",
    }
    assert_same_rows(
        collect_rows(refresh.refresh_addresses(spark, data_dir)), expected_outcomes
    )


def test_resumed_refresh_matches_uninterrupted_run(spark, data_dir, expected_outcomes):
    actual = {
        row[:2]: row[2:] for row in refresh.resume_refresh(spark, data_dir).collect()
    }
    assert len(actual) == 2 * len(expected_outcomes)
    for row in expected_outcomes:
        expected_state = row["marker_after"], row["address_count"] or 0
        assert actual[2, row["dataset_id"]] == (row["outcome"], *expected_state)
        assert actual[3, row["dataset_id"]][1:] == expected_state
        if row["outcome"] != "failed":
            assert actual[3, row["dataset_id"]][0] == (
                "skipped" if row["release_date"] else "built"
            )


def test_refresh_overwrites_only_built_datasets_and_commits_markers_last(
    spark, tmp_path, monkeypatch
):
    initial_archives = [
        make_archive_row(i, i, make_release_zip("20250101", i)) for i in (1, 2, 3, 4)
    ]
    regions = [("NORD", 1, "Nord")]
    data_dir = write_tables(
        tmp_path / "in", address_archives=initial_archives, region_codes=regions
    )
    refresh.refresh_addresses(spark, data_dir, output_dir=tmp_path)
    markers_dir = latest_version_dir(tmp_path, "markers")
    mtimes_before = [
        snapshot_mtimes(path) for path in sorted(tmp_path.glob("*/current/*=[23]"))
    ]

    updates = [
        (1, make_release_zip("20250201", 7)),
        (3, b"INDIR_A_20250201.csv"),
        (4, make_release_zip("20250201", 0)),
    ]
    append_table_file(
        data_dir,
        "address_archives",
        [make_archive_row(5 + i, *row) for i, row in enumerate(updates)],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "address_tiles", lambda *_, **__: 1 / 0)
        refresh.refresh_addresses(spark, data_dir, output_dir=tmp_path)
    assert latest_version_dir(tmp_path, "markers") == markers_dir

    outcomes = refresh.refresh_addresses(spark, data_dir, output_dir=tmp_path).collect()
    assert [(row.outcome, row.marker_after) for row in sorted(outcomes)] == [
        ("built", "20250201"),
        ("skipped", "20250101"),
        ("failed", "20250101"),
        ("built", "20250201"),
    ]
    assert read_row_counts(tmp_path) == {1: 7, 2: 2, 3: 3, 4: 0}
    assert tile_counts(tmp_path) == {1: 15, 2: 15, 3: 15}
    assert [
        snapshot_mtimes(path) for path in sorted(tmp_path.glob("*/current/*=[23]"))
    ] == mtimes_before


def test_refresh_exits_early_when_up_to_date(spark, tmp_path):
    tables = {
        "address_archives": [make_archive_row(1, 1, make_release_zip("20250101", 2))],
        "region_codes": [("NORD", 1, "Nord")],
        "release_markers": [],
    }
    output_dir = tmp_path / "out"
    refresh.refresh_addresses(
        spark, write_tables(tmp_path / "all", **tables), output_dir=output_dir
    )
    mtimes_before = snapshot_mtimes(output_dir)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    for name, rows in tables.items():
        append_table_file(tmp_path / "without lookup", name, rows)
    jobs_before = scheduler.numTotalJobs()
    (row,) = refresh.refresh_addresses(
        spark, tmp_path / "without lookup", output_dir=output_dir
    ).collect()
    assert row[2:] == ("skipped", None, None, None, "20250101")
    assert (
        snapshot_mtimes(output_dir) == mtimes_before
        and scheduler.numTotalJobs() - jobs_before <= 15
    )


@pytest.mark.parametrize("renames_before_the_stop", [0, 1, 2])
def test_promote_build_can_be_retried_after_any_step(
    tmp_path, monkeypatch, renames_before_the_stop
):
    for folder, name in (("new", "second"), ("current", "first")):
        (tmp_path / folder / name).mkdir(parents=True)
    paths = [(tmp_path / folder).as_uri() for folder in ("new", "current", "replaced")]
    remaining_renames = [files.rename] * renames_before_the_stop
    with monkeypatch.context() as patch, suppress(IndexError):
        patch.setattr(files, "rename", lambda *args: remaining_renames.pop()(*args))
        datasets._promote_build(*paths, files.make_folder)
    datasets._promote_build(*paths, files.make_folder)
    assert set(tmp_path.glob("*/*")) == {
        tmp_path / "current/second",
        tmp_path / "replaced/first",
    }


def test_web_map_tiles_match_published_rows(
    spark, data_dir, expected_outcomes, tmp_path
):
    actual = collect_by_key(
        refresh.publish_web_maps(spark, data_dir, output_dir=tmp_path),
        *TILE_KEY_COLUMNS,
    )
    tiled_dataset_ids = {
        row["dataset_id"] for row in expected_outcomes if row["tile_count"]
    }
    flags_by_tile = defaultdict(list)
    for row in pq.read_table(tmp_path / "dataset_addresses/current").to_pylist():
        point = row["longitude"], row["latitude"]
        if row["dataset_id"] in tiled_dataset_ids and decode.is_mappable(point):
            for z in range(15):
                flags_by_tile[
                    row["dataset_id"], z, *decode.point_to_tile(point, z)
                ].append(row["out_of_bounds"])
    assert actual and set(actual) == set(flags_by_tile)
    for key, tile in actual.items():
        count = len(flags_by_tile[key])
        assert (tile["detail_count"], tile["flagged_count"]) == (
            count,
            flags_by_tile[key].count(True),
        )
        assert tile["feature_count"] == len(
            decode.decode_tile_features(tile["mvt"], "addresses", 1)
        )
        assert tile["feature_count"] == (count if tile["z"] == 14 else min(count, 500))


def test_second_workflow_run_rebuilds_only_undated_datasets(
    spark, awkward_dir, tmp_path
):
    counts = refresh.refresh_all_outputs(
        spark, awkward_dir, output_dir=tmp_path
    ).collect()
    total_tiles = (
        refresh.refresh_addresses(spark, awkward_dir)
        .groupBy()
        .sum("tile_count")
        .first()[0]
    )
    assert sorted(counts) == [
        (1, "addresses", 16, 16),
        (1, "boundaries", 6, 6),
        (1, "lookup", 5, 5),
        (1, "tiles", total_tiles, total_tiles),
        (2, "addresses", 1, 16),
        (2, "boundaries", 0, 6),
        (2, "lookup", 5, 5),
        (2, "tiles", 15, total_tiles),
    ]
    options = {"force": True, "regenerate_boundaries": True, "skip_tiles": True}
    forced_run_df = refresh.run_workflow(
        spark, awkward_dir, output_dir=tmp_path, **options
    )
    assert sorted(forced_run_df.collect()) == [
        ("addresses", 17, 17),
        ("boundaries", 6, 6),
        ("lookup", 5, 5),
        ("tiles", 0, total_tiles),
    ]


@pytest.mark.parametrize(
    "job", [changes.upsert_addresses, changes.replace_reissued_municipalities]
)
def test_out_of_order_updates_match_full_rebuild(spark, awkward_dir, tmp_path, job):
    reissue_rows = read_table_rows(awkward_dir, "address_reissues")
    static_tables = {
        name: read_table_rows(awkward_dir, name)
        for name in ("address_rows", "boundary_shapes")
    }
    data_dir = write_tables(tmp_path / "in", **static_tables)
    for batch in (reissue_rows[200:], reissue_rows[:250], []):
        append_table_file(data_dir, "address_reissues", batch)
        actual = collect_rows(job(spark, data_dir, output_dir=tmp_path))
    assert_same_rows(actual, run_sql(awkward_dir, load_statements()[job.__name__]))


def test_only_reissued_municipalities_are_written(spark, tmp_path):
    address_rows = [
        address(i, code, 10, 45) for i, code in enumerate(["a", "a", "b", "c", None])
    ]
    reissue_rows = [line(10, 3, "a", 11, 45), line(11, 3, "b")]
    data_dir = write_tables(
        tmp_path / "in", address_rows=address_rows, address_reissues=reissue_rows
    )
    changes.replace_reissued_municipalities(spark, data_dir, output_dir=tmp_path)
    version_dir = latest_version_dir(tmp_path, "validated_addresses")
    assert spark.read.parquet(str(version_dir / "data")).count() == 1

    append_table_file(data_dir, "address_reissues", [line(12, 2, "a", 12, 45)])
    output_df = changes.replace_reissued_municipalities(
        spark, data_dir, output_dir=tmp_path
    )
    assert sorted(row.origin_id for row in output_df.collect()) == [3, 4, 10]
    assert latest_version_dir(tmp_path, "validated_addresses") == version_dir
