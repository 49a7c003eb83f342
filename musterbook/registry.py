"""Registry of reports, jobs and streams by name. Each takes a session and a data folder first."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from musterbook import streaming
from musterbook.avatars import queries as avatars
from musterbook.directory import queries as directory
from musterbook.models import queries as models
from musterbook.org import queries as org
from musterbook.plans import erasure, feed, stats, sync, upkeep
from musterbook.tracker import queries as tracker
from musterbook.workforce import queries as workforce

Runnable = Callable[..., DataFrame]


def _index_by_name(*functions: Runnable) -> dict[str, Runnable]:
    return {function.__name__: function for function in functions}


def _collect_public_functions(*modules: ModuleType) -> dict[str, Runnable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__.startswith(module.__name__)
        and not name.startswith("_")
    }


REPORTS = _collect_public_functions(directory, avatars, workforce, org, tracker, models)

STREAMS = _collect_public_functions(streaming)
