"""Job registry. A job is a public function from ``(spark, location)`` to a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from fieldops.streaming.customers import CustomerFaultCounter
from fieldops.streaming.orders import OverdueOrders, SlaCompliance
from fieldops.streaming.outages import FaultAlerts, OutageSessions
from fieldops.streaming.visits import TicketResponses, VisitLanding

Job = Callable[..., DataFrame]

# Maps each streaming job name to the class used to run it continuously.
STREAMS = {
    "stream_land_visits": VisitLanding,
    "stream_ticket_first_visit": TicketResponses,
    "stream_sla_compliance": SlaCompliance,
    "stream_overdue_orders": OverdueOrders,
    "stream_exchange_fault_alerts": FaultAlerts,
    "stream_outage_sessions": OutageSessions,
    "stream_customer_fault_counter": CustomerFaultCounter,
}

_PACKAGES = (
    "fieldops.plans",
    "fieldops.streaming",
    "fieldops.models",
    "fieldops.synthesis",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    modules = (
        importlib.import_module(f"{package}.{module_info.name}")
        for package in _PACKAGES
        for module_info in pkgutil.iter_modules(
            importlib.import_module(package).__path__
        )
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if _is_job(function) and function.__module__ == module.__name__
    }


def _is_job(candidate: object) -> bool:
    return (
        inspect.isfunction(candidate)
        and not candidate.__name__.startswith("_")
        and list(inspect.signature(candidate).parameters)[:2] == ["spark", "location"]
    )


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for the job with default parameters, if one exists."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
