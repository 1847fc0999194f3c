"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.plans import (
    analysis,
    examples,
    live,
    metrics,
    models,
    reports,
    scores,
    segmentation,
    transactions,
)

MODULES = (
    transactions,
    scores,
    segmentation,
    examples,
    models,
    metrics,
    reports,
    live,
    analysis,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
