"""Registry of all batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.plans import (
    betting,
    collection,
    evaluation,
    exchange,
    exploration,
    extraction,
    features,
    imputation,
    layouts,
    modelling,
    quality,
    refresh,
)
from touchline.streaming import jobs as streams

_MODULES = (
    collection,
    extraction,
    quality,
    refresh,
    layouts,
    exploration,
    betting,
    imputation,
    features,
    exchange,
    modelling,
    evaluation,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
