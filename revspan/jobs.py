"""Revenue job discovery. A job is a public function whose first parameters are ``spark, data_dir``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "customers",
    "hierarchy",
    "incremental",
    "migration",
    "plans",
    "prediction",
    "quality",
    "reports",
    "sources",
    "streaming",
    "subscriptions",
)
# Shared readers match the job signature but are only helpers, so they are excluded.
_READER_PREFIXES = ("read_", "billing_model", "billing_ledger")


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    jobs = {}
    for package in (import_module(f"{__package__}.{name}") for name in JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if has_job_signature and not name.startswith(("_", *_READER_PREFIXES)):
                    jobs[name] = function
    return dict(sorted(jobs.items()))
