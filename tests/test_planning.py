"""Planning reports and the customer master against plain recomputations and small made-up rows."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

from jobledger import jobs
from jobledger.plans.customers import customer_master
from jobledger.sources.tables import read_table


def _province(text):
    if text is None:
        return None
    plain = unicodedata.normalize("NFD", text.strip())
    return "".join(c for c in plain if not unicodedata.combining(c)).upper()


def test_technicians_know_the_province_and_share_evenly(spark, sf001):
    staff = defaultdict(set)
    rows = read_table(spark, sf001, "work_orders").select("estado", "provincia_sede", "cod_tecnico").collect()
    for estado, province, technician in rows:
        if estado in ("Finalizado", "Albaranado") and technician is not None and province is not None:
            staff[_province(province)].add(technician)
    given = jobs.assign_technicians(spark, sf001).collect()
    assert len({r.cod_incidencia for r in given}) == len(given) > 0
    loads = defaultdict(Counter)
    for r in given:
        if r.cod_tecnico is None:
            assert not staff.get(r.provincia)
        else:
            assert r.cod_tecnico in staff[r.provincia]
            loads[r.provincia][r.cod_tecnico] += 1
    for province, counts in loads.items():
        numbers = [counts[technician] for technician in staff[province]]
        assert max(numbers) - min(numbers) <= 1


def test_customers_are_linked_through_shared_ids_and_names(spark):
    # Made-up customers: 5 and 3 share a tax id, 3 and 9 a name; 7 has blanks, which link nothing.
    rows = [
        (5, "Norte", "b1 ", 1),
        (3, "Sur", "B1", 2),
        (3, "Sur", "B1", 2),
        (9, " sur", None, 3),
        (7, "", " ", 4),
        (8, "", " ", 4),
        (None, "Sur", "B1", 5),
    ]
    orders = spark.createDataFrame(rows, "cod_cliente long, cliente string, cif string, cod_incidencia long")
    got = sorted(tuple(r) for r in customer_master(orders).collect())
    assert got == [(3, 3, 3, 3), (5, 3, 3, 3), (7, 7, 1, 1), (8, 8, 1, 1), (9, 3, 3, 3)]


def test_loss_risk_is_about_as_good_as_the_general_share(spark, sf001):
    rows = jobs.margin_risk_model(spark, sf001).collect()
    assert all(0 <= r.p_perdida <= 1 for r in rows)
    closed = [r for r in rows if r.perdida is not None]
    learned = [r.perdida for r in closed if r.cod_incidencia % 5]
    held_out = [r for r in closed if r.cod_incidencia % 5 == 0]
    share = sum(learned) / len(learned)
    error = sum((r.p_perdida - r.perdida) ** 2 for r in held_out)
    assert error <= 1.05 * sum((share - r.perdida) ** 2 for r in held_out)
