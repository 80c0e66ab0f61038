"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from txrisk.plans import (
    evaluation,
    feature_tables,
    ingestion,
    investigations,
    leakage,
    live,
    overview,
    profiles,
    score_files,
    scoring,
    signals,
    training,
)

JOB_MODULES = (
    scoring,
    ingestion,
    overview,
    profiles,
    feature_tables,
    signals,
    leakage,
    training,
    evaluation,
    score_files,
    investigations,
    live,
)

# Every public function defined in one of these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
