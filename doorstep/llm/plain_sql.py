"""DuckDB SQL reference implementations of some corpus jobs, for cross-checking on small data."""

from importlib import resources


def load_sql_statements() -> dict[str, str]:
    """Load each ``sql/<job>.sql`` statement, keyed by job name. The statements assume unique IDs."""
    sql_files = (resources.files(__package__) / "sql").iterdir()
    statements = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
    return dict(sorted(statements.items()))
