"""Discovery of named queries: public functions with the signature ``(spark, data_dir)``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("ingest", "maintenance", "streaming", "plans", "models", "retail")


def discover_queries() -> dict[str, Query]:
    """Return all queries in the library, keyed by name and ordered by package and module."""
    queries = {}
    for package in (import_module(f"tidemark.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(import_module(module_info.name))
            queries.update(
                {n: m for n, m in members.items() if _is_query_of(module_info.name, m)}
            )
    return queries


def _is_query_of(module_name: str, member: object) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    is_public = not member.__name__.startswith("_")
    return is_public and inspect.getfullargspec(member).args == ["spark", "data_dir"]
