"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse import streaming
from tillhouse.plans import (
    baskets,
    estimates,
    legacy,
    loading,
    maintenance,
    models,
    pricing,
    quality,
    sales,
    stock,
)

_JOB_MODULES = (
    loading,
    quality,
    maintenance,
    sales,
    baskets,
    stock,
    pricing,
    estimates,
    models,
    streaming,
    legacy,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}
