"""The named jobs that run on a data folder: the public functions of each ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "bronze",
    "silver",
    "quality",
    "gold",
    "privacy",
    "plans",
    "streaming",
    "models",
)


def get_queries(*areas: str) -> dict[str, Callable[..., DataFrame]]:
    """The jobs of some areas, or of all. Each takes a session and a data folder."""
    found = {}
    for area in areas or AREAS:
        module = import_module(f"{__package__}.{area}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = function
    return found
