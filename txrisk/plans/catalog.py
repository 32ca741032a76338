"""Catalog of all predefined queries, keyed by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmodule, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "features",
    "profiles",
    "modelling",
    "evaluation",
    "serving",
    "streams",
)


def discover_queries(area: str) -> dict[str, Query]:
    module = import_module(f"txrisk.plans.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and getmodule(member) is module
        and not name.startswith("_")
    }


QUERIES = {
    name: query for area in AREAS for name, query in discover_queries(area).items()
}
