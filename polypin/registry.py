"""Decorator that registers functions as jobs runnable from the command line."""

from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_REGISTRY: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a ``(spark, database, **options)`` function by name and return it unchanged."""
    JOB_REGISTRY[function.__name__] = function
    return function
