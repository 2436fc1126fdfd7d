"""The dispatch plan keeps its rules for every technician, in small and large stretches."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from jobledger import jobs
from jobledger.sources.tables import read_table
from tests.plain import latest, rows_of


@pytest.mark.parametrize("stretch", [500, 3, 2])
def test_plan_keeps_its_rules(spark, sf001, monkeypatch, stretch):
    monkeypatch.setattr("jobledger.plans.dispatch.STRETCH", stretch)
    columns = "cod_tecnico", "prioridad", "localidad_sede", "duracion_planificada"
    orders = latest(rows_of(read_table(spark, sf001, "work_orders"), "cod_incidencia", "fecha_finalizacion", "estado", *columns), *columns)
    expected = {
        cod: (row["cod_tecnico"], row["localidad_sede"], row["prioridad"] == "Urgente")
        for cod, row in orders.items()
        if row["estado"] in ("Asignado", "Preasignada") and row["cod_tecnico"] is not None
    }
    rows = jobs.dispatch_plan(spark, sf001).collect()
    assert len(rows) == len(expected) > 100
    assert {row.cod_incidencia: (row.cod_tecnico, row.localidad_sede, row.urgente) for row in rows} == expected
    plans = defaultdict(list)
    for row in rows:
        assert row.horas > 0
        plans[row.cod_tecnico].append(row)
    assert max(map(len, plans.values())) > 3
    for own in plans.values():
        by_day = defaultdict(list)
        for row in own:
            by_day[row.dia].append(row)
        starts, following = sorted(by_day), 1
        for day in starts:
            hours = [row.horas for row in by_day[day]]
            assert day == following  # no day is idle, and long jobs have theirs to themselves
            assert len(hours) == 1 or sum(hours) <= 8 + 1e-9
            following = day + max(1, math.ceil(sum(hours) / 8 - 1e-9))
        for day, then in zip(starts, starts[1:]):
            assert sum(row.horas for row in by_day[day] + by_day[then]) > 8
            for urgent in (True, False):
                towns = [{row.localidad_sede for row in own if row.urgente == urgent and (row.dia <= day) == early} for early in (True, False)]
                assert len(towns[0] & towns[1]) <= 1
        urgent = [row.dia for row in own if row.urgente]
        assert not urgent or all(row.dia >= max(urgent) for row in own if not row.urgente)
