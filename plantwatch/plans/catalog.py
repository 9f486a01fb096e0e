"""Registry of predefined queries by name, built from the public functions of sibling modules."""

import inspect

from plantwatch.plans import (
    bank,
    counters,
    dashboard,
    estimates,
    health,
    ingest,
    modems,
    monitoring,
    reliability,
    tables,
    topology,
    watch,
)

_MODULES = (
    monitoring,
    counters,
    ingest,
    watch,
    topology,
    tables,
    dashboard,
    health,
    modems,
    reliability,
    estimates,
    bank,
)

QUERIES = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and not name.startswith("_")
}
