"""Run jobs ahead of the tests that look at them.

On small inputs a job spends most of its time planning, on one core, so several run side by side.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from wardflow import queries


def discover_jobs() -> list[Callable]:
    """Every function under ``wardflow.queries`` that takes a session and an extract's folder."""
    areas = [
        area.name
        for area in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        if area.ispkg
    ]
    members = [
        member
        for area in areas
        for member in vars(importlib.import_module(area)).values()
    ]
    functions = filter(inspect.isfunction, members)
    return [
        job
        for job in functions
        if list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]
    ]


@contextmanager
def started(
    spark: SparkSession, jobs: Iterable[Callable], folder: str
) -> Iterator[dict[Callable, Future[pa.Table]]]:
    """The future result of each job. Streaming jobs take turns, as PySpark sets up their callbacks unguarded."""

    def run(job: Callable) -> pa.Table:
        return job(spark, folder).toArrow()

    with ThreadPoolExecutor(5) as batch, ThreadPoolExecutor(1) as streaming:
        results = {
            job: (streaming if "stream" in job.__name__ else batch).submit(run, job)
            for job in jobs
        }
        try:
            yield results
        finally:
            for result in results.values():
                result.cancel()
