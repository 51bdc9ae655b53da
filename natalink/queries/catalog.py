"""Registry of all queries by name, used by the CLI."""

from __future__ import annotations

import inspect

from natalink.queries import (
    audits,
    linkage,
    loading,
    metrics,
    models,
    preparation,
    reports,
    sampling,
    streams,
)

_MODULES = (
    loading,
    audits,
    linkage,
    preparation,
    sampling,
    models,
    metrics,
    reports,
    streams,
)

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
