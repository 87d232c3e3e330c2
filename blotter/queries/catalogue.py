"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from blotter.queries import (
    evaluation,
    experiments,
    features,
    forecasting,
    learning,
    live,
    loading,
    quality,
    series,
    summaries,
)

TOPICS = (
    loading,
    quality,
    summaries,
    series,
    features,
    forecasting,
    learning,
    evaluation,
    experiments,
    live,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for topic in TOPICS
    for name, function in vars(topic).items()
    if inspect.isfunction(function)
    and function.__module__ == topic.__name__
    and not name.startswith("_")
}


def writes_output(name: str) -> bool:
    """Return whether the named query accepts an `out_dir` parameter."""
    return "out_dir" in inspect.signature(QUERIES[name]).parameters
