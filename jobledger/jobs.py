"""Runnable jobs: each takes a session and the folder holding the exports as Parquet.

Every function here reads the exports of ``tables_dir`` and returns the lazy result of
one analysis; nothing is collected to the driver. Parameters carry the values the
reports are run with and can be overridden by callers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import quality, rollups
from jobledger.operators import incremental, upsert
from jobledger.plans import (
    analytic, branches, customers, dashboard, dimensions, dispatch, facts, insights, margin, names, parts, planning, risk, service, visits,
)
from jobledger.sources.tables import table_path
from jobledger.streaming import labor_hours, margin_alerts, trip_feed
from jobledger.session import run_folder, written
from jobledger.sources import files
from jobledger.sources.tables import read_table, read_tables


def gross_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, costs and gross margin of every work order, best margin first."""
    return margin.gross_margin(read_tables(spark, tables_dir))


def profitability_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-order margin with dimensions and its six cost and sale components."""
    return margin.profitability_view(read_tables(spark, tables_dir))


def margin_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin percentage of sale per order, 0 when there is no sale."""
    return margin.margin_pct(read_tables(spark, tables_dir))


def formatted_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display texts of each order's sale and margin percent."""
    return margin.formatted_amounts(read_tables(spark, tables_dir))


def page_rows(spark: SparkSession, tables_dir: str, page: int = 3, limit: int = 100) -> DataFrame:
    """One page of the margin ranking, numbered from 1."""
    return margin.page_rows(read_tables(spark, tables_dir), page, limit)


# --- Per-order roll-ups of the child exports ---


def labor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labor cost and sale per order key."""
    return rollups.labor_totals(read_table(spark, tables_dir, "labor"))


def material_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material cost and sale per order key, units times unit price."""
    return rollups.material_totals(read_table(spark, tables_dir, "materials"))


def trip_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel cost and sale per order key."""
    return rollups.trip_totals(read_table(spark, tables_dir, "trips"))


def material_line_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line cost and sale of every material line."""
    return rollups.material_line_amounts(read_table(spark, tables_dir, "materials"))


def worked_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of each distinct labor entry from its start and end text."""
    return rollups.worked_hours(read_table(spark, tables_dir, "labor"))


def hours_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours worked per order, skipping unparsable entries."""
    return rollups.hours_per_order(read_table(spark, tables_dir, "labor"))


def parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labor entries whose start or end text cannot be parsed."""
    return rollups.parse_rejects(read_table(spark, tables_dir, "labor"))


def conform_labor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labor with start and end coerced to timestamps."""
    return rollups.conform_labor(read_table(spark, tables_dir, "labor"))


def unidentified_part_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any material line of an order uses part code 0."""
    return rollups.unidentified_part_flag(read_table(spark, tables_dir, "materials"))


# --- Service answers ---


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, closed and pending order counts."""
    return service.status_counts(read_tables(spark, tables_dir))


def grand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and sale over every child line, by kind and overall."""
    return service.grand_totals(read_tables(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-wide order counts and line totals."""
    return service.kpi_summary(read_tables(spark, tables_dir))


def closure_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-order totals as closure validation counts them."""
    cols = ["cod_incidencia", "coste_total", "venta_total", "coste_desp", "venta_desp"]
    return service.closure_totals(read_tables(spark, tables_dir)).select(*cols)


def closure_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each order with lines may be closed, with summary and alerts."""
    return service.closure_validation(read_tables(spark, tables_dir))


def closure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert codes and verdict with the unidentified-part rule switched off."""
    return service.closure_alerts_only(read_tables(spark, tables_dir), material_rule=False)


def active_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work orders with at least one child line."""
    return service.active_orders(read_tables(spark, tables_dir))


def order_lookup(spark: SparkSession, tables_dir: str, cod: int = 100000) -> DataFrame:
    """All lines of one order as a ledger."""
    return service.order_lookup(read_tables(spark, tables_dir), cod)


def filter_ignore_case(
    spark: SparkSession, tables_dir: str, estado: str = "ANULADO", provincia: str = "cádiz"
) -> DataFrame:
    """Orders matching a status and a province, ignoring letter case only."""
    found = service.filter_ignore_case(read_tables(spark, tables_dir), estado, provincia)
    return found.select("cod_incidencia", "estado", "provincia_sede")


def list_orders(
    spark: SparkSession,
    tables_dir: str,
    estado: str = "finalizado",
    provincia: str = "MÁLAGA",
    page: int = 2,
    limit: int = 25,
) -> DataFrame:
    """Filtered, paged list of orders with pagination metadata."""
    return service.list_orders(read_tables(spark, tables_dir), estado, provincia, page, limit)


def page_metadata(
    spark: SparkSession, tables_dir: str, estado: str = "asignado", provincia: str = "", page: int = 1, limit: int = 10
) -> DataFrame:
    """Match count and page count of a filtered order list."""
    return service.page_metadata(read_tables(spark, tables_dir), estado, provincia, page, limit)


def order_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested detail of every order with its lines as arrays."""
    return service.order_detail(read_tables(spark, tables_dir))


# --- Analytic table and its snapshots ---


def analytic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every work order row enriched with class, hours and material and travel sums."""
    return analytic.analytic_table(read_tables(spark, tables_dir))


def hours_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the analytic table, with hours and without."""
    return analytic.hours_coverage(
        read_table(spark, tables_dir, "work_orders"), read_table(spark, tables_dir, "labor")
    )


def status_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed or pending class of every work order row."""
    return analytic.status_classes(read_table(spark, tables_dir, "work_orders"))


def planned_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned duration text converted to decimal hours."""
    return analytic.planned_hours_of(read_table(spark, tables_dir, "work_orders"))


def json_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the analytic snapshot as JSON Lines in a new run folder and profiles it back."""
    path, _ = analytic.run_snapshot(read_tables(spark, tables_dir), run_folder(spark, "analytic_snapshot"))
    return files.json_line_profile(spark, path, "cod_incidencia")


def csv_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the analytic table as CSV in a new run folder and reads key columns back."""
    path = run_folder(spark, "analytic_csv")
    files.write_csv(analytic.analytic_table(read_tables(spark, tables_dir)), path)
    back = files.read_csv_back(spark, path)
    return back.select(
        back["cod_incidencia"].cast("bigint").alias("cod_incidencia"),
        "cliente",
        "cp_sede",
        "duracion_planificada",
        "realizado",
    )


# --- Dashboard ---


def _view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_view(read_tables(spark, tables_dir))


def filtered_selection(
    spark: SparkSession, tables_dir: str, province: str = "Sevilla", statuses: tuple[str, ...] = ("Asignado", "Albaranado")
) -> DataFrame:
    """Orders of one province and a list of statuses, matched exactly."""
    chosen = dashboard.filter_facets(_view(spark, tables_dir), province, list(statuses))
    return chosen.select("cod_incidencia", "estado", "provincia_sede", "cliente", "margen")


def selection_metrics(
    spark: SparkSession, tables_dir: str, province: str = "Málaga", statuses: tuple[str, ...] = ()
) -> DataFrame:
    """Count, revenue, margin and margin percent of a dashboard selection."""
    return dashboard.selection_metrics(dashboard.filter_facets(_view(spark, tables_dir), province, list(statuses)))


def customer_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total margin per customer name."""
    return dashboard.customer_margin(_view(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The customer names with the highest total margin."""
    return dashboard.top_customers(_view(spark, tables_dir), k)


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of orders per status."""
    return dashboard.status_distribution(_view(spark, tables_dir))


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct provinces and statuses for the dashboard filters."""
    return dashboard.facet_values(read_tables(spark, tables_dir))


def margin_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose margin is zero or negative."""
    return dashboard.margin_anomalies(_view(spark, tables_dir))


def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin anomalies with their count and the worst marked."""
    return dashboard.anomaly_summary(_view(spark, tables_dir))


def customer_province_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, cost and margin by customer name and province."""
    return dashboard.customer_province_margin(_view(spark, tables_dir))


def monthly_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, sales, cost and margin per calendar month."""
    return dashboard.monthly_margin(_view(spark, tables_dir))


def closure_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with sale below cost, grouped by department."""
    return dashboard.closure_blocks(_view(spark, tables_dir))


def dashboard_snapshot(
    spark: SparkSession, tables_dir: str, province: str = "Málaga", statuses: tuple[str, ...] = ("Todos",)
) -> DataFrame:
    """The dashboard's data for one filter, as one long table of sections."""
    return dashboard.dashboard_snapshot(read_tables(spark, tables_dir), province, list(statuses))


# --- Leak and operations reports ---


def unbilled_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with a cost but no sale, by zone and technician."""
    return insights.unbilled_trips(read_table(spark, tables_dir, "trips"))


def recoverable_revenue(spark: SparkSession, tables_dir: str, fee: float = 20.0) -> DataFrame:
    """Monthly travel revenue recoverable at a flat fee."""
    return insights.recoverable_revenue(read_tables(spark, tables_dir), fee)


def part_demand(spark: SparkSession, tables_dir: str, min_orders: int = 2) -> DataFrame:
    """Recurring part consumption per province, job type and part."""
    return insights.part_demand(read_tables(spark, tables_dir), min_orders)


def branch_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provinces compared on margin, trips per order and labor sale per hour."""
    return insights.branch_benchmark(read_tables(spark, tables_dir))


def preventive_candidates(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Customers with the most corrective jobs."""
    return insights.preventive_candidates(read_tables(spark, tables_dir), k)


def travel_justification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with labor but no billed travel."""
    return insights.travel_justification(read_tables(spark, tables_dir))


def trip_price_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip with its zone's minimum sale price applied."""
    return insights.trip_price_floor(read_tables(spark, tables_dir, with_floors=True))


def technician_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours, cost, sale and sale per hour of every technician."""
    return insights.technician_hours(read_table(spark, tables_dir, "labor"))


def pending_closure_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders that would fail closure, with department and alerts."""
    return insights.pending_closure_review(read_tables(spark, tables_dir))


def unvalued_materials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material lines without catalogue code or without price."""
    return insights.unvalued_materials(read_table(spark, tables_dir, "materials"))


# --- Data quality ---


def primary_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or null key values in the keyed exports."""
    return quality.primary_key_audit(read_tables(spark, tables_dir))


def foreign_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child lines pointing to no work order."""
    return quality.foreign_key_audit(read_tables(spark, tables_dir))


def not_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values in mandatory columns."""
    return quality.not_null_audit(read_tables(spark, tables_dir))


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable technical id for every material line."""
    return quality.surrogate_keys(read_table(spark, tables_dir, "materials"))


def field_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty or malformed values per typed column and reason."""
    return quality.field_warnings(read_tables(spark, tables_dir))


def domain_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of status, type and province values, flagging unknown ones."""
    return quality.domain_profile(read_table(spark, tables_dir, "work_orders"))


def closure_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders lacking fields needed before closing."""
    return quality.closure_completeness(read_table(spark, tables_dir, "work_orders"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary of key, orphan, null-key, copy and date checks."""
    return quality.quality_report(read_tables(spark, tables_dir))


def zone_travel_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel cost, sale, margin and unbilled share per trip zone."""
    return insights.zone_travel_margin(read_table(spark, tables_dir, "trips"))


def order_cycle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from report to close per job type and province."""
    return insights.order_cycle_time(read_tables(spark, tables_dir))


def customer_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sale and margin per customer name, with the change from the month before."""
    return insights.customer_monthly_trend(read_tables(spark, tables_dir))


def material_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost, sale and markup per part and brand."""
    return insights.material_markup(read_table(spark, tables_dir, "materials"))


def technician_weekly_hours(spark: SparkSession, tables_dir: str, standard_hours: float = 40.0) -> DataFrame:
    """Worked hours per technician and week against a standard week."""
    return insights.technician_weekly_hours(read_table(spark, tables_dir, "labor"), standard_hours)


def repeat_visits(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Orders at the same site and job type within some days of the previous one."""
    return insights.repeat_visits(read_tables(spark, tables_dir), days)


def labor_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labor entries that overlap an earlier entry of the same technician."""
    return insights.labor_overlaps(read_table(spark, tables_dir, "labor"))


def rework_margin(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Count, sale, cost and margin of repeat visits per job type and province."""
    return insights.rework_margin(read_tables(spark, tables_dir), days)


def site_profitability(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Orders, margin and repeat-visit share per customer site."""
    return insights.site_profitability(read_tables(spark, tables_dir), days)


# --- Dimensions ---


def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer code with its current name and tax id."""
    return dimensions.customer_dimension(read_table(spark, tables_dir, "work_orders"))


def site_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per site code with its current address, province and owner."""
    return dimensions.site_dimension(read_table(spark, tables_dir, "work_orders"))


def normalize_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the dimension and fact tables of all exports and returns every row with its table."""
    return dimensions.normalize_dimensions(read_tables(spark, tables_dir), run_folder(spark, "normalized"))


def order_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the slim fact table of work orders and returns it."""
    return written(facts.order_fact(read_table(spark, tables_dir, "work_orders")), "order_fact")


def line_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the slim fact table of labor, material and trip lines and returns it."""
    return written(facts.line_fact(read_tables(spark, tables_dir)), "line_fact")


def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer codes that stand for the same customer, under one master code."""
    return customers.customer_master(read_table(spark, tables_dir, "work_orders"))


# --- Planning ---


def assign_technicians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A technician who knows the province for every unassigned order."""
    return planning.assign_technicians(read_table(spark, tables_dir, "work_orders"))


def part_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each part that each province will use next month."""
    return planning.part_forecast(read_tables(spark, tables_dir))


def route_grouping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each province groups its technicians' trips into days."""
    return planning.route_grouping(read_tables(spark, tables_dir))


def zone_floor_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel revenue per zone if unbilled trips were billed at the zone's floor."""
    return planning.zone_floor_impact(
        read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "zone_floors")
    )


def margin_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted risk of a loss for every order."""
    return risk.margin_risk(read_tables(spark, tables_dir))


# --- Parts, visits and branches ---


def material_price_asof(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Material lines with the last known cost of unpriced parts.

    Order margins restated with these costs are written to ``order_margins`` in ``folder`` (by
    default a new one).
    """
    tables = read_tables(spark, tables_dir)
    lines = written(parts.price_lines(tables), "priced_lines")
    folder = folder or run_folder(spark, "restated")
    parts.restated_margins(tables, lines).write.parquet(f"{folder}/order_margins")
    return lines


def trip_visit_match(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every trip with the labor entry it served.

    Entries that no billed trip served are written to ``unbilled_visits`` in ``folder`` (by
    default a new one).
    """
    entries = visits.labor_visits(read_table(spark, tables_dir, "labor"))
    matches = written(visits.match_trips(read_table(spark, tables_dir, "trips"), entries), "served_visits")
    folder = folder or run_folder(spark, "visits")
    visits.visits_without_billed_trip(entries, matches).write.parquet(f"{folder}/unbilled_visits")
    return matches


def van_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts per province that spare over half of the jobs a second trip."""
    return parts.van_stock(read_tables(spark, tables_dir))


def parts_used_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of parts that recur together on orders of one job type."""
    return parts.parts_used_together(read_tables(spark, tables_dir))


def failure_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each customer's sites break down again within 30, 90 and 365 days."""
    return visits.failure_intervals(read_table(spark, tables_dir, "work_orders"))


def branch_gap_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What makes each province earn more or less per order than the company."""
    return branches.branch_gap_causes(read_tables(spark, tables_dir))


def fault_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin of breakdowns by the words of their report."""
    return branches.fault_margins(read_tables(spark, tables_dir))


def customer_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of customer names that differ only by typing errors."""
    return names.customer_name_matches(read_table(spark, tables_dir, "work_orders"))


def dispatch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The working day on which each assigned open job starts, per technician."""
    return dispatch.dispatch_plan(read_table(spark, tables_dir, "work_orders"))


# --- Text and JSON helpers over the exports ---


def lenient_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material numbers read leniently from text, with defaults."""
    return rollups.lenient_material_numbers(read_table(spark, tables_dir, "materials"))


def json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's closure check as a JSON object text."""
    return service.order_documents(read_tables(spark, tables_dir))


# --- Loading and streams ---


def load_exports(spark: SparkSession, tables_dir: str, runs: int = 2, folder: str | None = None) -> DataFrame:
    """Loads the four exports into fresh, empty targets ``runs`` times, parent first.

    To restart a broken load, pass the ``folder`` it was given; its targets are kept.

    The first run inserts every row; a repeated run inserts nothing. Returns the rows
    inserted per table and run.
    """
    sources = read_tables(spark, tables_dir)
    exports = {
        "work_orders": sources.work_orders,
        "labor": sources.labor,
        "materials": sources.materials,
        "trips": sources.trips,
    }
    target_root = folder or run_folder(spark, "load_exports")
    report = []
    for run in range(1, runs + 1):
        report += incremental.load_exports(spark, exports, target_root, run)
    return spark.createDataFrame(report, incremental.REPORT_SCHEMA)


def trip_feed_stream_load(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Streams the trip export into a trips target, once per trip key.

    Target and progress lie in ``folder`` (by default a new one); a run that is given the
    folder of an earlier one goes on where that stopped.
    """
    folder = folder or run_folder(spark, "trip_feed")
    source = table_path(tables_dir, "trip[s]")
    query = trip_feed.start_trip_feed(spark, source, f"{folder}/target", f"{folder}/checkpoint")
    query.awaitTermination()
    return trip_feed.read_trip_target(spark, f"{folder}/target")


def labor_hours_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Streams the labor export and keeps hours worked per order up to date.

    Target and progress lie in ``folder`` (by default a new one); a run that is given the
    folder of an earlier one goes on where that stopped.
    """
    folder = folder or run_folder(spark, "labor_hours")
    source = table_path(tables_dir, "labo[r]")
    query = labor_hours.start_labor_hours(spark, source, f"{folder}/target", f"{folder}/checkpoint")
    query.awaitTermination()
    return labor_hours.current_hours(spark, f"{folder}/target")


def margin_alert_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Streams all lines and keeps the list of loss-making orders current.

    Target and progress lie in ``folder`` (by default a new one); a run that is given the
    folder of an earlier one goes on where that stopped.
    """
    folder = folder or run_folder(spark, "margin_alerts")
    sources = {name: table_path(tables_dir, f"{name[:-1]}[{name[-1]}]") for name in ("labor", "materials", "trips")}
    query = margin_alerts.start_margin_alerts(spark, sources, f"{folder}/target", f"{folder}/checkpoint")
    query.awaitTermination()
    return margin_alerts.current_alerts(spark, f"{folder}/target")


def order_upsert(spark: SparkSession, tables_dir: str, loads: int = 2, folder: str | None = None) -> DataFrame:
    """Loads the order export ``loads`` times, later versions of an order replacing earlier ones.

    The stored table lies in ``folder`` (by default a new one).
    """
    orders = read_table(spark, tables_dir, "work_orders")
    folder = folder or run_folder(spark, "order_upsert")
    for _ in range(loads):
        stored = upsert.upsert_orders(spark, orders, folder)
    return upsert.order_versions(stored, orders)
