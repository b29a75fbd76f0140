"""Registry of all plans, keyed by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from screenledger.plans import (
    audits,
    availability,
    cases,
    coverage,
    help_desk,
    inventory,
    ledger,
    maintenance,
    models,
    quality,
    sketches,
    streams,
    trends,
)


def discover_plans(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


PLANS = discover_plans(
    ledger,
    coverage,
    audits,
    maintenance,
    quality,
    cases,
    trends,
    availability,
    inventory,
    help_desk,
    streams,
    sketches,
    models,
)
