"""Look up built-in queries by name and parse their parameters from strings."""

import inspect
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from fenceline.functions.times import DAY, HOUR, MINUTE, SECOND, utc_now
from fenceline.plans import (
    anomalies,
    dashboard,
    detection,
    ingest,
    learning,
    ranges,
    readings,
    streams,
)

Query = Callable[..., DataFrame]

_MODULES = (
    ingest,
    ranges,
    detection,
    anomalies,
    dashboard,
    readings,
    learning,
    streams,
)
_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY, "w": 7 * DAY}


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp (timezone-naive, like the stored data) or a relative UTC time: `now`, `now-5m`."""
    if relative_match := re.fullmatch(r"now(?:([+-]\d+)([smhdw]))?", text):
        return (
            utc_now() + int(relative_match[1] or 0) * _UNITS[relative_match[2] or "s"]
        )
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"Stored times have no zone, so {text!r} cannot be compared with them."
        )
    return timestamp


def parse_seconds(text: str) -> timedelta:
    """Parse a non-negative duration given in seconds."""
    if float(text) < 0:
        raise ValueError(f"A duration cannot be negative, as {text} is.")
    return timedelta(seconds=float(text))


def parse_parameters(query: Query, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse `name=value` strings into kwargs using the query's type hints. Repeat a name to build a list."""
    param_types = {
        name: p.annotation
        for name, p in inspect.signature(query).parameters.items()
        if p.default is not p.empty
    }
    kwargs: dict[str, Any] = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in param_types:
            raise ValueError(
                f"{query.__name__} has no parameter {name!r}; it takes {list(param_types)}."
            )
        param_type = (
            get_args(param_types[name])[0]
            if isinstance(param_types[name], UnionType)
            else param_types[name]
        )
        if get_origin(param_type) is Sequence:
            kwargs.setdefault(name, []).append(_parse(get_args(param_type)[0], text))
        else:
            kwargs[name] = _parse(param_type, text)
    return kwargs


def _parse(param_type: type, text: str) -> Any:
    return {datetime: parse_moment, timedelta: parse_seconds}.get(
        param_type, param_type
    )(text)
