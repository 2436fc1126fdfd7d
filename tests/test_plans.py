"""Plan checks: no Python in the hot path, filters and column pruning reach the scans."""

from __future__ import annotations

import pytest

from jobledger import jobs
from jobledger.plans import dimensions
from jobledger.sources.tables import read_table

PLANNED = [
    jobs.gross_margin,
    jobs.profitability_view,
    jobs.kpi_summary,
    jobs.closure_validation,
    jobs.analytic_table,
    jobs.order_detail,
    jobs.branch_benchmark,
    jobs.part_demand,
    jobs.quality_report,
    jobs.customer_dimension,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PLANNED, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.gross_margin(spark, sf001))
    for wide in ("notas_internas", "realizado", "descripcion", "fecha_inicio"):
        assert wide not in plan


def test_key_filter_reaches_every_scan(spark, sf001):
    plan = _plan(jobs.order_lookup(spark, sf001, 100000))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) >= 3
    assert all("EqualTo(cod_incidencia,100000)" in line for line in scans)


@pytest.mark.parametrize(
    "query, most", [(jobs.quality_report, 11), (jobs.rework_margin, 7), (jobs.site_profitability, 8), (jobs.repeat_visits, 2)]
)
def test_tables_are_not_read_over_and_over(spark, sf001, query, most):
    assert _plan(query(spark, sf001)).count("FileScan parquet") <= most


def test_order_dimensions_sort_nothing_while_reading(spark, sf001):
    """A reading task has ten rows per order, so it must pass them on instead of holding them all."""
    plan = _plan(dimensions.order_dimensions(read_table(spark, sf001, "work_orders")))
    reading = plan.rsplit("Exchange", 1)[1]
    assert "Generate inline" in reading and "FileScan parquet" in reading
    assert "Aggregate" not in reading and "Sort" not in reading
