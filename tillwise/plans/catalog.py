"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.plans import (
    audiences,
    campaigns,
    churn,
    findings,
    households,
    loads,
    prices,
    profiles,
    quality,
    sales,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        sales,
        households,
        audiences,
        campaigns,
        prices,
        quality,
        findings,
        churn,
        profiles,
        loads,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
