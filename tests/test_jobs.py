"""Tests for behaviour common to all jobs and for the command-line interface."""

from types import SimpleNamespace

import pytest

from doorstep import cli, session
from tests.support.build import (
    make_address_zip,
    box,
    fields,
    make_shapefile,
    write_tables,
    make_zip,
)

# Expected row counts for jobs that return rows even on empty input.
FIXED_ROW_COUNTS = {
    "approx_distinct_counts": 1,
    "approx_hilbert_ranges": 16,
    "quality_rollup": 1,
    "refresh_all_outputs": 8,
    "run_workflow": 4,
    "stage_row_counts": 1,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", sorted(set(cli.discover_jobs()) - {"land_downloads"}))
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    assert len(
        cli.discover_jobs()[name](spark, empty_dir).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)


def test_keyword_arguments_map_to_cli_options():
    command = "run_workflow in --output-dir out --force --no-skip-tiles"
    options = cli.build_parser().parse_args(command.split())
    assert (options.force, options.skip_tiles) == (True, False)
    assert options.regenerate_boundaries is False
    assert (
        cli.build_parser()
        .parse_args("reverse_geocode in --reach-m 9.5".split())
        .reach_m
        == 9.5
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["build_lookup", "in"])


def test_cli_ingests_downloads_and_publishes_addresses(spark, tmp_path):
    shell = box(789_000, 4_639_000, 791_000, 4_641_000)[::-1]
    downloads = {
        "addresses/1/NORD.zip": make_address_zip(
            "20250301", fields("001001", 12.49, 41.86)
        ),
        "addresses/1/SUD.zip": make_address_zip(
            "20250301", fields("001001", 12.6, 41.86)
        ),
        "municipalities/list.csv": b"Denominazione in italiano;Codice Comune formato numerico\n"
        b"Uno;1001",
        "boundaries/all.zip": make_zip(
            make_shapefile("Com", [("001001", "Uno", [shell])])
        ),
    }
    for name, content in downloads.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    tables_dir = f"{tmp_path}/tables"
    counts_dir = f"{tmp_path}/counts"
    cli.main(
        [
            "land_downloads",
            tables_dir,
            f"--downloads-dir={tmp_path}",
            "--regions=NORD,SUD",
        ]
    )
    cli.main(
        [
            "run_workflow",
            tables_dir,
            f"--output-dir={tmp_path}/out",
            f"--result={counts_dir}",
        ]
    )

    published_df = spark.read.parquet(f"{tmp_path}/out/dataset_addresses/current")
    rows = published_df.select("dataset_id", "nome_comune", "out_of_bounds").collect()
    assert sorted(rows) == [(1, "Uno", False), (1, "Uno", True)]
    assert (
        tmp_path / "out/dataset_maps/current/dataset_id=1/overview.pmtiles"
    ).exists()
    assert ("addresses", 2, 2) in spark.read.parquet(counts_dir).collect()


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session._get_local_folder(SimpleNamespace(master="yarn"))
