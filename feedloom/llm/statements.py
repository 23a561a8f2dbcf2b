"""Simple reference implementations of some of the corpus queries in DuckDB SQL."""

from importlib import resources

QUERIES_WITH_SQL = (
    "near_duplicates",
    "exact_duplicates",
    "url_verdicts",
    "benchmark_overlap",
    "nearest_vectors",
)


def build_sql_statement(query_name: str) -> str:
    """Load the SQL for the named query. The statement expects the corpus tables to be registered as views."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
