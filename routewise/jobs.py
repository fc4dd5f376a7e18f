"""The catalogue of runnable jobs, by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routewise.plans import archive, audit, calendar, consolidate, distribution, intercity, metadata, recovery, routes, segments, traffic
from routewise.streaming import distinct_store

Job = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Job]:
    """Every job that reads a folder of archive tables, by the name it is run under."""
    modules = [audit, consolidate, metadata, calendar, intercity, segments, routes, traffic, recovery, distribution, archive, distinct_store]
    jobs: dict[str, Job] = {}
    for module in modules:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr.removesuffix("_job")] = getattr(module, attr)
    return dict(sorted(jobs.items()))


def describe(name: str) -> str:
    """First line of a job's description, from the job or the operator it runs."""
    from importlib import import_module

    job = catalogue()[name]
    doc = job.__doc__
    if not doc:
        base = getattr(import_module(job.__module__), name, None)
        doc = base.__doc__ if base is not None else ""
    lines = (doc or "").strip().splitlines()
    return lines[0] if lines else ""
