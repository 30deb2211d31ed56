"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillcast.plans import (
    audits,
    estimates,
    evaluation,
    exploration,
    future,
    holdout,
    ingest,
    model_studies,
    preparation,
    refresh,
    seasonality,
    serving,
    training,
)
from tillcast.streaming import champion, joins, scoring, series
from tillcast.streaming import ingest as stream_ingest

Job = Callable[..., DataFrame]

MODULES = (
    training,
    refresh,
    ingest,
    preparation,
    holdout,
    future,
    serving,
    evaluation,
    model_studies,
    seasonality,
    exploration,
    audits,
    estimates,
    stream_ingest,
    joins,
    series,
    scoring,
    champion,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions with signature `(spark, input_dir, ...) -> DataFrame`."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}
