"""Registry of all queries by name, used by the CLI."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from floorcast.queries import (
    exploration,
    features,
    ingestion,
    prediction,
    preparation,
    register,
    streams,
    training,
)

_MODULES = (
    ingestion,
    register,
    features,
    preparation,
    training,
    prediction,
    exploration,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
