"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.analytics import jobs as analytics
from tillroll.delivery import jobs as delivery
from tillroll.learning import jobs as learning
from tillroll.master_data import jobs as master_data
from tillroll.models import jobs as models
from tillroll.plans import jobs as plans
from tillroll.quality import jobs as quality
from tillroll.sources import jobs as sources
from tillroll.streaming import jobs as streaming

JOB_MODULES = (
    plans,
    sources,
    models,
    quality,
    master_data,
    analytics,
    delivery,
    streaming,
    learning,
)

# A job is a public function in a `jobs` module whose first parameters are `spark` and `source`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
