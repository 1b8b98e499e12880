"""Registry of jobs that run on stored input tables and streaming jobs that consume the feeds."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll import models, plans, streaming
from tillroll.streaming.job import StreamJob
from tillroll.streaming.transactions.tracking import (
    LatestStates,
    PendingTimeouts,
    ResendFilter,
)
from tillroll.streaming.users.patterns import CardToGpayFallback, VelocityAlerts
from tillroll.streaming.users.sessions import UserSessions
from tillroll.streaming.users.totals import UserTotals
from tillroll.streaming.windows.aggregates import (
    CountsWithGrace,
    DeclineAlerts,
    HourlyPayers,
    SlidingTotals,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (plans, streaming, models)

# Each job consumes the card and GPay streams of unified payments and keeps its ``table`` up to date.
STREAM_JOBS: dict[str, type[StreamJob]] = {
    "card-to-gpay": CardToGpayFallback,
    "counts-with-grace": CountsWithGrace,
    "decline-alerts": DeclineAlerts,
    "hourly-payers": HourlyPayers,
    "latest-states": LatestStates,
    "pending-timeouts": PendingTimeouts,
    "resend-filter": ResendFilter,
    "sliding-totals": SlidingTotals,
    "user-sessions": UserSessions,
    "user-totals": UserTotals,
    "velocity-alerts": VelocityAlerts,
}


def jobs() -> dict[str, Job]:
    """Discover all public ``(spark, data_dir) -> DataFrame`` functions in the job packages."""
    jobs_by_name = {}
    for package in JOB_PACKAGES:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_job(name, function):
                    jobs_by_name[name] = function
    return jobs_by_name


def _is_job(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not name.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
