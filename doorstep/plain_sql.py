"""Reference implementations of the jobs in plain DuckDB SQL, over the same input tables.

The statements favour clarity over speed: they compare every point with every edge, for example.
They are used to cross-check the Spark jobs on small datasets.
"""

from importlib import resources

_COMMON_TABLES_NAME = "common_tables"


def load_statements() -> dict[str, str]:
    """Return a complete SQL statement for each job with a ``sql/<job>.sql`` file in its package."""
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("doorstep.plans", "doorstep.streaming")
        for file in (resources.files(package) / "sql").iterdir()
    }
    common_tables = queries.pop(_COMMON_TABLES_NAME)
    return {
        job: f"{common_tables}SELECT * FROM (\n{query})"
        for job, query in sorted(queries.items())
    }
