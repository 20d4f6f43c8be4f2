"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from callcast.plans import (
    analysis,
    dashboard,
    feed,
    forecasts,
    ingest,
    layers,
    live,
    maps,
    quality,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        feed,
        ingest,
        layers,
        quality,
        dashboard,
        forecasts,
        analysis,
        maps,
        live,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
