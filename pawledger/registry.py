"""Query registry, built from the public functions in each package's `queries` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "cleaning",
    "marts",
    "plans",
    "quality",
    "feed",
    "regions",
    "animals",
    "shelters",
    "places",
    "remarks",
    "models",
    "streaming",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries keyed by name, in definition order."""
    module = importlib.import_module(f"pawledger.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a session and a data directory and returns a DataFrame."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }


def parameters(query: Query) -> dict[str, Any]:
    """Return a query's optional parameters and their defaults."""
    return {
        name: param.default
        for name, param in list(inspect.signature(query).parameters.items())[2:]
    }


def parse_parameters(query: Query, raw_params: Mapping[str, str]) -> dict[str, Any]:
    """Parse string values into the query's parameter types, raising `ValueError` for invalid names or values."""
    if unknown := raw_params.keys() - parameters(query).keys():
        raise ValueError(
            f"{query.__name__} has no parameter {', '.join(sorted(unknown))}"
        )
    types = get_type_hints(query)
    return {
        name: _parse_timestamp(value) if types[name] is datetime else types[name](value)
        for name, value in raw_params.items()
    }


def _parse_timestamp(value: str) -> datetime:
    parsed = datetime.fromisoformat(value)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
