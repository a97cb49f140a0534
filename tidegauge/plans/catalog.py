"""Catalog of built-in queries, keyed by name for the CLI."""

import inspect

from tidegauge.plans import (
    attestations,
    briefings,
    flows,
    graph,
    models,
    proofs,
    registry,
    reports,
    wallets,
)

QUERIES = {
    name: function
    for module in (
        flows,
        reports,
        briefings,
        attestations,
        registry,
        proofs,
        wallets,
        graph,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
