"""Registry of all queries over a directory of shop tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartloom.estimates import queries as estimates
from cartloom.learning import queries as learning
from cartloom.plans import queries as plans
from cartloom.recommend import queries as recommend
from cartloom.reports import queries as reports

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (recommend, reports, plans, estimates, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
