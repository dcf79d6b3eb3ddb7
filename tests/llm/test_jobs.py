"""Tests for the LLM jobs, run against the sample tables."""

import pyarrow.parquet as pq
import pytest

from doorstep import cli
from doorstep.llm import jobs
from doorstep.llm.plain_sql import load_sql_statements
from doorstep.llm.tables import TABLE_SCHEMAS
from tests.support.compare import assert_same_rows, collect_rows, run_sql


def column(data_dir: str, table_name: str, column_name: str) -> list:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")[column_name].to_pylist()


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (jobs.fingerprint_documents, "documents", "doc_id"),
        (jobs.format_chats, "conversations", "conv_id"),
        (jobs.archive_pages, "pages", "page_id"),
        (jobs.shard_documents, "documents", "doc_id"),
    ],
)
def test_job_returns_one_row_per_id(spark, sample_dir, job, table, key):
    actual_ids = job(spark, sample_dir).toArrow()[key].to_pylist()
    assert sorted(actual_ids) == sorted(set(column(sample_dir, table, key)))


@pytest.mark.parametrize("job", load_sql_statements())
def test_job_matches_reference_sql(spark, sample_dir, job):
    expected = run_sql(sample_dir, load_sql_statements()[job], TABLE_SCHEMAS)
    assert expected
    assert_same_rows(collect_rows(getattr(jobs, job)(spark, sample_dir)), expected)


def test_detects_all_verbatim_benchmark_leaks(spark, sample_dir):
    docs, items = (
        dict(zip(column(sample_dir, table, key), column(sample_dir, table, "text")))
        for table, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    verbatim = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    detected = {
        row[:2] for row in jobs.find_benchmark_leaks(spark, sample_dir).collect()
    }
    assert verbatim and verbatim <= detected and len(detected) < 1.2 * len(verbatim)


def test_job_discovery_excludes_imported_helpers():
    discovered_jobs = cli.discover_jobs(jobs)
    assert "pack_documents" in discovered_jobs and "read_table" not in discovered_jobs


def test_cli_writes_token_counts(spark, sample_dir, tmp_path):
    argv = [
        "count_document_tokens",
        sample_dir,
        "--limit=100",
        f"--result={tmp_path}/counts",
    ]
    cli.main(argv, [jobs])
    rows = pq.read_table(tmp_path / "counts").to_pylist()
    assert len(rows) == len(column(sample_dir, "documents", "doc_id"))
    assert all(row["over_limit"] == (row["n_tokens"] > 100) for row in rows)
