from decimal import Decimal

from jobledger.operators import rollups
from jobledger.plans import insights
from tests.fixtures import as_dicts


def test_unbilled_trips(edge):
    rows = insights.unbilled_trips(edge.trips).collect()
    assert [(r.cod_zona, r.n_trips, r.n_unbilled, r.lost_cost) for r in rows] == [(1, 3, 2, Decimal("44.00"))]


def test_travel_justification(edge):
    rows = {r.cod_incidencia: r.has_trip for r in insights.travel_justification(edge).collect()}
    assert rows == {2: True, 4: False, 99: False}


def test_trip_price_floor(edge):
    rows = as_dicts(insights.trip_price_floor(edge), "cod_desplazamiento")
    assert (rows[1]["precio_final"], rows[1]["uplift"]) == (Decimal("20.00"), Decimal("20.00"))
    assert (rows[2]["precio_final"], rows[2]["uplift"]) == (Decimal("30.00"), Decimal("0.00"))


def test_technician_hours(edge):
    row = insights.technician_hours(edge.labor).first()
    assert row.n_entries == 5 and row.horas == 4.5
    assert row.venta == Decimal("153.00")


def test_recoverable_revenue(edge):
    row = insights.recoverable_revenue(edge).first()
    assert (row.n_orders, row.n_leak, row.amount) == (5, 1, Decimal("20.00"))


def test_branch_benchmark_folds_accents(edge):
    rows = as_dicts(insights.branch_benchmark(edge), "provincia")
    assert set(rows) == {"MALAGA", "CADIZ"}
    assert rows["MALAGA"]["n_orders"] == 3
    assert max(r["gap_to_best"] for r in rows.values()) >= 0


def test_part_demand_needs_two_orders(edge):
    assert insights.part_demand(edge).count() == 0


def test_hours_per_order(edge):
    rows = {r.cod_incidencia: r.horas for r in rollups.hours_per_order(edge.labor).collect()}
    assert rows == {1: 3.5, 2: 0.0, 4: 0.0, 99: 1.0}


def test_repeat_visits_across_empty_months(spark, edge):
    import datetime as dt

    from jobledger.sources.schemas import WORK_ORDERS
    from jobledger.sources.tables import Tables

    def order(cod, when, sede=9, tipo="Obra"):
        row = {f.name: None for f in WORK_ORDERS.fields}
        row.update(cod_incidencia=cod, cod_sede=sede, tipo=tipo, fecha_incidencia=when)
        return tuple(row[f.name] for f in WORK_ORDERS.fields)

    # Made-up orders of one site: a repeat across an empty February, one too late, one
    # of another job type, and two on the same day.
    rows = [
        order(1, dt.datetime(2026, 1, 31, 9)),
        order(2, dt.datetime(2026, 3, 1, 9)),
        order(3, dt.datetime(2026, 5, 15, 9)),
        order(4, dt.datetime(2026, 5, 20, 9), tipo="Presupuesto"),
        order(5, dt.datetime(2026, 7, 1, 9)),
        order(6, dt.datetime(2026, 7, 1, 9)),
    ]
    tables = Tables(spark.createDataFrame(rows, WORK_ORDERS), edge.labor, edge.materials, edge.trips)
    found = {r.cod_incidencia: (r.previous_order, r.days_since) for r in insights.repeat_visits(tables).collect()}
    assert found == {2: (1, 29.0), 6: (5, 0.0)}


def test_labor_overlaps_across_midnight(spark):
    from decimal import Decimal as D

    from jobledger.sources.schemas import LABOR

    def entry(cod, start, end, user="7"):
        return (cod, 1, user, None, start, end, 1, "Oficial", D("1"), D("1"))

    # Made-up entries: a night shift into the next day, an entry overlapping it, a clean
    # one after it, one of another technician, and a copy of the overlapping entry.
    rows = [
        entry(1, "2026-01-05T22:00:00", "2026-01-06T02:00:00"),
        entry(2, "2026-01-06T01:00:00", "2026-01-06T03:00:00"),
        entry(3, "2026-01-06T03:00:00", "2026-01-06T04:00:00"),
        entry(4, "2026-01-06T01:30:00", "2026-01-06T02:30:00", user="8"),
        entry(2, "2026-01-06T01:00:00", "2026-01-06T03:00:00"),
    ]
    labor = spark.createDataFrame(rows, LABOR)
    found = {r.cod_mano_obra: r.horas_solapadas for r in insights.labor_overlaps(labor).collect()}
    assert found == {2: 1.0}
