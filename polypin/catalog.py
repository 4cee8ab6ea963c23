"""Catalog of all batch and streaming jobs, keyed by name."""

import importlib
import pkgutil

from polypin import plans, streaming
from polypin.registry import JOB_REGISTRY, Job


def _load_jobs() -> dict[str, Job]:
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__):
            importlib.import_module(f"{package.__name__}.{module.name}")
    return dict(sorted(JOB_REGISTRY.items()))


JOBS = _load_jobs()
