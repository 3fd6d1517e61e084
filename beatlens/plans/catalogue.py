"""Registry of batch jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from beatlens.plans import (
    anomalies,
    disparity,
    editions,
    hotspots,
    lookups,
    maps,
    objects,
    outcomes,
    places,
    refresh,
    releases,
    reports,
    searches,
    volumes,
)
from beatlens.plans.study import StudySource

MODULES = (
    releases,
    searches,
    lookups,
    refresh,
    reports,
    editions,
    volumes,
    objects,
    anomalies,
    disparity,
    outcomes,
    places,
    maps,
    hotspots,
)

# Register every function defined in these modules that has a ``data: StudySource`` parameter.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and function.__annotations__.get("data") == StudySource
}
