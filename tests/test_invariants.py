"""Laws that must hold on the shared tables whatever their contents."""

from __future__ import annotations
from jobledger.operators.quality import foreign_key_audit
from jobledger.plans import analytic, margin
from jobledger.sources.tables import Tables, read_tables


def _repartitioned(tables: Tables) -> Tables:
    return Tables(
        work_orders=tables.work_orders.repartition(7),
        labor=tables.labor.repartition(5, "cod_usuario"),
        materials=tables.materials.repartition(3),
        trips=tables.trips.repartition(11, "fecha_hora"),
    )


def test_one_row_per_order(spark, sf001):
    tables = read_tables(spark, sf001)
    n_orders = tables.work_orders.select("cod_incidencia").distinct().count()
    assert margin.gross_margin(tables).count() == n_orders
    assert margin.profitability_view(tables).count() == n_orders
    assert analytic.analytic_table(tables).count() == tables.work_orders.count()
