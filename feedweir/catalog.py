"""Registry of named queries, which take a session and a table directory and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from feedweir.models import queries as models
from feedweir.monitoring import queries as monitoring
from feedweir.plans import queries as jobs
from feedweir.reports import queries as reports

Query = Callable[..., DataFrame]


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_query_registry() -> dict[str, Query]:
    return collect_queries(jobs, reports, monitoring, models)
