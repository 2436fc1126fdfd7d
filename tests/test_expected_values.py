"""Reports over the small invented exports, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

from pyspark.sql import functions as F
from jobledger.functions.status import CORRECTIVE, PREVENTIVE
from jobledger.plans import insights


def _with_orders(tables, **columns: str):
    """The exports with some order columns replaced by SQL expressions."""
    exprs = {name: F.expr(text) for name, text in columns.items()}
    return replace(tables, work_orders=tables.work_orders.withColumns(exprs))


def _rows(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_preventive_candidates(edge):
    tables = _with_orders(
        edge,
        cod_cliente="case when cod_incidencia <= 2 then 1 when cod_incidencia <= 4 then 2 end",
        tipo=f"if(cod_incidencia = 4, '{PREVENTIVE}', '{CORRECTIVE}')",
    )
    assert _rows(insights.preventive_candidates(tables)) == {(1, 1, 2, 0, 1.0), (2, 2, 1, 1, 0.5)}


def test_unvalued_materials(edge):
    rows = insights.unvalued_materials(edge.materials).collect()
    assert [(r.cod_incidencia, r.cod_pieza, r.sin_codigo, r.sin_precio) for r in rows] == [(1, "0", True, True)]


def test_part_demand_of_two_orders(edge):
    tables = _with_orders(edge, provincia_sede="'Cádiz'", tipo="'Obra'")
    assert _rows(insights.part_demand(tables)) == {("Cádiz", "Obra", "501", D(2), 2)}


def test_order_cycle_time_uses_the_latest_row(edge_repeated):
    assert _rows(insights.order_cycle_time(edge_repeated)) == {(None, "MÁLAGA", 1, 25.0, 25.0, 25.0)}


def test_customer_trend_compares_months(edge):
    february = "if(cod_incidencia = 2, fecha_incidencia + interval 1 month, fecha_incidencia)"
    trend = insights.customer_monthly_trend(_with_orders(edge, fecha_incidencia=february))
    assert _rows(trend.where("cliente = 'A'")) == {
        ("A", dt.date(2026, 1, 1), 1, D(165), D(47), None),
        ("A", dt.date(2026, 2, 1), 1, D(30), D(-25), D(-72)),
    }


def test_technician_week(edge):
    (week,) = insights.technician_weekly_hours(edge.labor).collect()
    assert (week.cod_usuario, week.week, week.horas, week.utilization) == ("7", dt.date(2026, 1, 5), 4.5, 4.5 / 40)


def test_zone_travel_margin(edge_repeated):
    (zone,) = insights.zone_travel_margin(edge_repeated.trips).collect()
    assert (zone.cod_zona, zone.n_trips, zone.n_unbilled) == (1, 4, 3)
    assert (zone.coste, zone.venta, zone.margen) == (D(74), D(30), D(-44))


def test_price_of_repeat_visits(edge):
    """All orders at one site on one day; the first is no repeat, nor is one without a date."""
    reported = "if(cod_incidencia < 5, fecha_incidencia, null)"
    tables = _with_orders(edge, cod_sede="9", tipo="'Obra'", fecha_incidencia=reported)
    assert _rows(insights.site_profitability(tables)) == {(9, 5, 3, D(205), D(183), D(22), 0.6)}
    assert _rows(insights.rework_margin(tables)) == {
        ("Obra", "MÁLAGA", 1, D(30), D(55), D(-25)),
        ("Obra", "Malaga", 1, D(0), D(0), D(0)),
        ("Obra", "Cádiz", 1, D(10), D(10), D(0)),
    }
