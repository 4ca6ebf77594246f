"""All named queries of the library, for the command line and for discovery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoreflow.plans import feeds, jobs, orders, sensors, words

_MODULES = (sensors, orders, words, feeds, jobs)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Query name -> function of ``(spark, base_dir)``, for every public query function."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "base_dir") and fn.__code__.co_argcount == 2):
                found[name] = fn
    return dict(sorted(found.items()))
