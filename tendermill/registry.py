"""Registry of queries by name, built from the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "operators",
    "sources",
    "monitoring",
    "reports",
    "matching",
    "learning",
    "streaming",
)


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a package's queries by name, in definition order."""
    module = import_module(f"tendermill.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in get_package_queries(package).items()
}
