"""Registry of warehouse jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crowdgauge.plans import (
    filter_building,
    filter_probing,
    overlaps,
    planning,
    records,
    reports,
    segment_sources,
    stores,
    streams,
    trends,
    uniques,
)

_MODULES = (
    reports,
    uniques,
    trends,
    overlaps,
    planning,
    stores,
    records,
    segment_sources,
    filter_building,
    filter_probing,
    streams,
)


def _is_job(function: Callable) -> bool:
    """Return whether the function is public and its required parameters are exactly `spark` and `data_dir`."""
    required_params = [
        p.name
        for p in inspect.signature(function).parameters.values()
        if p.default is p.empty
    ]
    return required_params == [
        "spark",
        "data_dir",
    ] and not function.__name__.startswith("_")


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and _is_job(function)
}
