"""Query registry: public batch and streaming functions that take ``(spark, folder)``, by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from slidetally.plans import (
    audits,
    cycle,
    estimates,
    incremental,
    launcher,
    manifest,
    planning,
    predictions,
    progress,
    stages,
)
from slidetally.streaming import backlog, intake, renderer

_MODULES = (
    stages,
    launcher,
    cycle,
    manifest,
    planning,
    incremental,
    progress,
    audits,
    estimates,
    predictions,
    backlog,
    intake,
    renderer,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
}
