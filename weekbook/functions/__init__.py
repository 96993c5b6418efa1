"""Column expressions. All use built-in Spark functions, so they run in the JVM."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def reusable(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the expressions returned by ``build``, per active SparkContext.

    Building a large expression takes hundreds of JVM calls, which a streaming query would
    otherwise repeat for every micro-batch. Arguments must be hashable, and callers must not mutate
    the result.
    """
    cached_build = lru_cache(maxsize=256)(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: object) -> Built:
        return cached_build(SparkContext._active_spark_context, *args)

    return wrapper
