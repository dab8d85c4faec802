"""Report jobs: ``job(spark, path) -> DataFrame`` over the tables under ``path``."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockyard.operators import enrich, planning, reports, timeline
from stockyard.plans.defaults import AS_OF, AS_OF_NTZ
from stockyard.sources.tables import Tables


def inventory_status(spark: SparkSession, path: str) -> DataFrame:
    """Where each unit is now: its model and latest request past approval."""
    return enrich.inventory_status(Tables(spark, path))


def project_units_on_site(spark: SparkSession, path: str) -> DataFrame:
    """Per project: units, models and requests out on open requests."""
    return enrich.project_units_on_site(Tables(spark, path))


def unit_assignments(spark: SparkSession, path: str) -> DataFrame:
    """Line-to-unit pairs for known units."""
    return enrich.unit_assignments(Tables(spark, path))


def unit_history(spark: SparkSession, path: str) -> DataFrame:
    """Requests that held each unit code, with requester and model fields."""
    return enrich.unit_history(Tables(spark, path))


def bookings_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Bookings with model, requester and approver records."""
    return enrich.bookings_enriched(Tables(spark, path))


def maintenance_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Work orders with model, technician and unit records."""
    return enrich.maintenance_enriched(Tables(spark, path))


def returns_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Return inspections with booking, model and borrower fields."""
    return enrich.returns_enriched(Tables(spark, path))


def units_with_booking_count(spark: SparkSession, path: str) -> DataFrame:
    """Units with their model's count of completed or active bookings."""
    return enrich.units_with_booking_count(Tables(spark, path))


def request_documents(spark: SparkSession, path: str) -> DataFrame:
    """Nested request documents (request, requester, lines, units)."""
    return enrich.request_documents(Tables(spark, path))


def requisitions_with_items(spark: SparkSession, path: str) -> DataFrame:
    """Supply requests with requester and lines in creation order."""
    return enrich.requisitions_with_items(Tables(spark, path))


def dashboard_stats(spark: SparkSession, path: str) -> DataFrame:
    """One-row dashboard counters."""
    return reports.dashboard_stats(Tables(spark, path))


def unit_status_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Per model, units per status bucket."""
    return reports.unit_status_buckets(Tables(spark, path))


def request_kpis(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    """Equipment request counters at ``as_of``."""
    return reports.request_kpis(Tables(spark, path), as_of)


def overdue_requests(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    """Equipment requests in use past their end date at ``as_of``."""
    return reports.overdue_requests(Tables(spark, path), as_of)


def monthly_request_stats(spark: SparkSession, path: str, as_of=AS_OF_NTZ) -> DataFrame:
    """Equipment requests per month over the twelve months before ``as_of``."""
    return reports.monthly_request_stats(Tables(spark, path), as_of)


def request_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Dated equipment requests with the names of their models."""
    return reports.request_calendar(Tables(spark, path))


def approval_latency_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Per month: approvals and hours from creation to approval."""
    return reports.approval_latency_monthly(Tables(spark, path))


def approx_distinct_borrowers_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Per month: requests and approximate distinct requesters."""
    return reports.approx_distinct_borrowers_monthly(Tables(spark, path))


def loan_duration_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Per start month: approximate median and p90 of planned loan days."""
    return reports.loan_duration_quantiles(Tables(spark, path))


def most_used_equipment(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested models."""
    return reports.most_used_equipment(Tables(spark, path), k)


def low_stock_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Active stock items below their minimum."""
    return reports.low_stock_alerts(Tables(spark, path))


def maintenance_due(spark: SparkSession, path: str, as_of=AS_OF, horizon_days: int = 0) -> DataFrame:
    """Models due for maintenance by ``as_of`` + ``horizon_days``."""
    return reports.maintenance_due(Tables(spark, path), as_of, horizon_days)


def next_stock_code(spark: SparkSession, path: str) -> DataFrame:
    """The next free stock code."""
    return reports.next_stock_code(Tables(spark, path))


def next_document_numbers(spark: SparkSession, path: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """The next backload and manifest numbers, without taking them."""
    return reports.next_document_numbers(Tables(spark, path), as_of)


def row_access_report(spark: SparkSession, path: str) -> DataFrame:
    """Bookings and work orders each user may read and change."""
    return reports.row_access_report(Tables(spark, path))


def request_status_timeline(spark: SparkSession, path: str) -> DataFrame:
    """Each request's status periods, rebuilt from the command log."""
    return timeline.request_status_timeline(Tables(spark, path))


def search_equipment(spark: SparkSession, path: str, search: str | None = None,
                     category: str | None = None, status: str | None = None) -> DataFrame:
    """Equipment search; with no terms given, every model."""
    return reports.search_equipment(Tables(spark, path), search, category, status)


def search_stock(spark: SparkSession, path: str, search: str | None = None,
                 category: str | None = None) -> DataFrame:
    """Stock search; with no terms given, every item."""
    return reports.search_stock(Tables(spark, path), search, category)


def paginate_equipment(spark: SparkSession, path: str, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of the equipment list, newest first."""
    return reports.paginate_equipment(Tables(spark, path), page, limit)


def stock_history(spark: SparkSession, path: str, k: int = 50) -> DataFrame:
    """The latest ``k`` restocks per stock item."""
    return reports.stock_history(Tables(spark, path), k)


def list_users(spark: SparkSession, path: str) -> DataFrame:
    """Users without credentials, with current role names."""
    return reports.list_users(Tables(spark, path))


def lookup_login_users(spark: SparkSession, path: str) -> DataFrame:
    """Login emails resolved to user accounts."""
    return reports.lookup_login_users(Tables(spark, path))


def visible_request_counts(spark: SparkSession, path: str) -> DataFrame:
    """Requests each user may see."""
    return reports.visible_request_counts(Tables(spark, path))


def equipment_counter_drift(spark: SparkSession, path: str) -> DataFrame:
    """Models whose cached counters disagree with their units."""
    return reports.equipment_counter_drift(Tables(spark, path))


def duplicate_unit_codes(spark: SparkSession, path: str) -> DataFrame:
    """Unit codes carried by more than one unit."""
    return reports.duplicate_unit_codes(Tables(spark, path))


def unit_double_assignment(spark: SparkSession, path: str) -> DataFrame:
    """Units on more than one open request."""
    return reports.unit_double_assignment(Tables(spark, path))


def recount_equipment(spark: SparkSession, path: str) -> DataFrame:
    """Each model's counters recomputed from its units; also writes the corrected equipment table."""
    from stockyard.operators.result import JobResult
    from stockyard.plans.jobs import apply
    t = Tables(spark, path)
    return apply(spark, JobResult(reports.recount_equipment(t), tables={"equipment": reports.recounted_equipment(t)}))


def export_request_documents_json(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Request documents as camel-cased JSON text, also written as JSON lines (by default to a fresh shared folder)."""
    from stockyard.session import scratch_path
    from stockyard.sources.documents import read_json_lines, to_camel_json, write_json_lines
    folder = out_dir or scratch_path(spark, "request-documents")
    write_json_lines(to_camel_json(enrich.request_documents(Tables(spark, path)), "id", "request_id"), folder)
    return read_json_lines(spark, folder, "request_id")


def load_domain_tables(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Read the domain tables with their schemas, write them typed, report rows per table."""
    from stockyard.operators.tablejobs import load_domain_tables as load
    from stockyard.session import scratch_path
    return load(spark, path, out_dir or scratch_path(spark, "typed-tables"))


def overbooked_days(spark: SparkSession, path: str) -> DataFrame:
    """Days on which a model's holding bookings exceed its units."""
    return reports.overbooked_days(Tables(spark, path))


def unit_utilisation_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Per model and month: unit-days out on requests against unit-days owned."""
    return reports.unit_utilisation_monthly(Tables(spark, path))


def unit_booking_history(spark: SparkSession, path: str) -> DataFrame:
    """The bookings each unit went out on, with how its return was judged."""
    return enrich.unit_booking_history(Tables(spark, path))


def allocate_units(spark: SparkSession, path: str) -> DataFrame:
    """Free units each line of an approved request would get, and how many are missing."""
    return planning.allocate_units(Tables(spark, path))


def stock_demand_forecast(spark: SparkSession, path: str, as_of: dt.date = dt.date(2025, 11, 1)) -> DataFrame:
    """Stock demand expected in the month from ``as_of``, what to order, and a year of past forecasts."""
    return planning.stock_demand_forecast(Tables(spark, path), as_of)
