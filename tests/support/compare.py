"""Compare results regardless of row order, and run DuckDB SQL over Parquet tables."""

import json
from collections.abc import Iterable
from math import isclose
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from doorstep.schema import TABLE_SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    rows = collect_rows(df)
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(map(row.get, key_cols)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def latest_version_dir(output_dir: Path, output_name: str) -> Path:
    """Return the directory of an output's latest version."""
    pointer = json.loads(Path(output_dir, output_name, "CURRENT.json").read_text())
    return Path(output_dir, output_name, pointer["versions"][-1])


def run_sql(
    data_dir: str, query: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> list[dict]:
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
        cursor = connection.execute(query)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    for got, want in zip(sorted(actual, key=_order), sorted(expected, key=_order)):
        assert list(got) == list(want)
        assert all(_approx_equal(got[name], want[name], tolerance) for name in got), (
            got,
            want,
        )
    assert len(actual) == len(expected)


def _order(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        round(value, 8) for value in row.values() if isinstance(value, float)
    ]


def _approx_equal(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return isclose(a, b, rel_tol=1e-11, abs_tol=tolerance)
    return a == b
