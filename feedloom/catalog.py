"""Registry of named queries and the DuckDB reference SQL that defines the expected results for most of them."""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame

PACKAGES = (
    "feedloom.plans.ingest",
    "feedloom.plans.star",
    "feedloom.plans.analytics",
    "feedloom.plans.crawl",
    "feedloom.plans.discussions",
    "feedloom.plans.quality",
    "feedloom.plans.reports",
    "feedloom.plans.models",
    "feedloom.streaming",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all `queries` modules by name. Each takes a session and a dataset directory."""
    modules = [import_module(f"{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statement(name: str) -> str:
    """Load `<name>.sql`, recursively replacing each `${other}` placeholder with the statement of that name.

    Statements assume input tables registered as views, a UTC session time zone, and the queries' default arguments.
    """
    template = Template(_read_sql_files()[name])
    return template.safe_substitute(
        {ref: load_sql_statement(ref) for ref in template.get_identifiers()}
    )


def load_sql_statements() -> dict[str, str]:
    """Load the reference SQL for every named query that has a SQL file."""
    return {
        name: load_sql_statement(name)
        for name in get_named_queries()
        if name in _read_sql_files()
    }


@cache
def _read_sql_files() -> dict[str, str]:
    sql_dirs = [
        resources.files(package) / "sql" for package in ("feedloom.plans", *PACKAGES)
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
