"""Registry of built-in jobs. Every public function of a job module in ``rollcall.plans`` is a job."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollcall.plans import (
    audits,
    corrections,
    counters,
    customers,
    history,
    identity,
    ingest,
    layers,
    models,
    monitoring,
    reports,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingest,
    customers,
    counters,
    layers,
    audits,
    corrections,
    history,
    reports,
    monitoring,
    identity,
    models,
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
