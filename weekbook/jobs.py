"""Registry of all jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from weekbook import plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs() -> Iterator[tuple[str, Job]]:
    """Yield ``(name, function)`` for each public job module function that takes a SparkSession."""
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            for name, function in members:
                takes_session = function.__annotations__.get("spark") is SparkSession
                is_public = (
                    name.startswith("stream_")
                    if package is streaming
                    else name[0] != "_"
                )
                if (
                    function.__module__ == module_info.name
                    and takes_session
                    and is_public
                ):
                    yield name, function


JOBS: dict[str, Job] = dict(sorted(_discover_jobs()))
