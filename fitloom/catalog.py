"""Query registry. A query is a public function whose only required parameters are ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from fitloom.jobs import classify, cluster, regress
from fitloom.plans import (
    exploration,
    fuel,
    intake,
    monitoring,
    preparation,
    segments,
    sentiment,
    text_features,
)
from fitloom.streaming import ingest, learning, monitors, retraining, scoring

Query = Callable[..., DataFrame]


def _discover_queries(*modules: ModuleType) -> list[Query]:
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "data_dir"]
    ]


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


QUERIES_BY_TOPIC = {
    "Whole jobs": _discover_queries(classify, cluster, regress),
    "Taking deliveries in": _discover_queries(intake),
    "Exploring the inputs": _discover_queries(exploration),
    "Preparing model inputs": _discover_queries(preparation),
    "Text features": _discover_queries(text_features),
    "The sentiment classifier": _discover_queries(sentiment),
    "Car segments": _discover_queries(segments),
    "The fuel model": _discover_queries(fuel),
    "Classifiers in service": _discover_queries(monitoring),
    "Streams": _discover_queries(ingest, scoring, monitors, learning, retraining),
}

QUERIES = {
    query.__name__: query for queries in QUERIES_BY_TOPIC.values() for query in queries
}


def get_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def find_first_parameter(query: Query, names: Sequence[str]) -> str | None:
    """Return the first of ``names`` that the query accepts as a parameter, or None."""
    return next(
        (name for name in names if name in inspect.signature(query).parameters), None
    )
