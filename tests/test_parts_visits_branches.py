"""Reports on parts, visits, branches and names against plain Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from jobledger import jobs
from jobledger.plans import names, visits
from jobledger.sources.tables import read_tables
from tests.plain import clock, latest, low, margins, no_accents, once, part, rows_of, upper

ORDER = ("cod_incidencia", "fecha_finalizacion", "estado")


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_tables(spark, sf001)


def order_parts(tables, orders):
    used = defaultdict(set)
    for row in rows_of(tables.materials, "cod_incidencia", "cod_pieza"):
        if part(row["cod_pieza"]) and row["cod_incidencia"] in orders:
            used[row["cod_incidencia"]].add(part(row["cod_pieza"]))
    return used


def test_unpriced_lines_take_the_last_known_cost(spark, sf001, tables, tmp_path):
    orders = latest(rows_of(tables.work_orders, *ORDER, "fecha_incidencia"), "fecha_incidencia")
    lines, prices = rows_of(tables.materials, "cod_incidencia", "cod_pieza", "descripcion", "unidades", "precio_coste"), defaultdict(list)
    for row in lines:
        row["fecha"] = orders.get(row["cod_incidencia"], {}).get("fecha_incidencia")
        text = (row["descripcion"] or "").strip(" ").lower()
        row["part"] = part(row["cod_pieza"]) or (text and ("text", text)) or None
        row["priced"] = (row["precio_coste"] or 0) > 0
        if row["priced"] and row["part"] and row["fecha"]:
            prices[row["part"]].append((row["fecha"], row["precio_coste"]))
    expected, added = Counter(), defaultdict(Decimal)
    for row in lines:
        known = [x for x in prices[row["part"]] if row["fecha"] and x[0] <= row["fecha"]] if row["part"] else []
        date, cost = (row["fecha"], row["precio_coste"]) if row["priced"] else max(known, default=(None, None))
        expected[*(row[c] for c in ("cod_incidencia", "cod_pieza", "descripcion", "unidades", "precio_coste", "fecha")), cost, date] += 1
        if not row["priced"] and cost:
            added[row["cod_incidencia"]] += (row["unidades"] or 0) * cost
    found = jobs.material_price_asof(spark, sf001, str(tmp_path / "out"))
    assert Counter(map(tuple, found.collect())) == expected
    assert any(x and row["cod_incidencia"] in orders for row, x in ((r, added[r["cod_incidencia"]]) for r in lines))
    restated = spark.read.parquet(str(tmp_path / "out/order_margins")).collect()
    assert len(restated) == len(orders)
    for row in restated:
        assert abs(row.costes_aplicados - row.costes - added[row.cod_incidencia]) <= Decimal("0.02"), row
        assert abs(row.margen - row.margen_aplicado - added[row.cod_incidencia]) <= Decimal("0.02"), row


def test_trips_find_the_entry_they_served(spark, sf001, tables, tmp_path):
    entries, by_visit = [], defaultdict(list)
    for row in once(rows_of(tables.labor, "cod_mano_obra", "cod_incidencia", "cod_usuario", "fecha_inicio", "fecha_fin"), "cod_mano_obra"):
        if start := clock(row["fecha_inicio"]):
            end = max(start, clock(row["fecha_fin"]) or start)
            entries.append((row["cod_mano_obra"], start))
            if row["cod_incidencia"] is not None and row["cod_usuario"] is not None:
                by_visit[row["cod_incidencia"], row["cod_usuario"]].append((start, end, row["cod_mano_obra"]))
    columns = "cod_desplazamiento", "cod_incidencia", "cod_usuario", "fecha_hora", "precio_venta"
    expected, billed = Counter(), set()
    for row in once(rows_of(tables.trips, *columns), "cod_desplazamiento"):
        time, near = row["fecha_hora"], []
        for start, end, key in by_visit.get((row["cod_incidencia"], row["cod_usuario"]), ()):
            away = max(start - time, time - end, dt.timedelta())
            if away <= dt.timedelta(hours=12):
                near.append((away, start, key is None, key or 0, key))
        away, start, _, _, key = min(near, default=(None,) * 5)
        expected[*(row[c] for c in columns), key, start, away and round(away / dt.timedelta(minutes=1), 6) if away is None or away else 0.0] += 1
        if start and (row["precio_venta"] or 0) > 0:
            billed.add((key, start))
    found = jobs.trip_visit_match(spark, sf001, str(tmp_path / "out")).collect()
    assert Counter((*row[:-1], row.minutos if row.minutos is None else round(row.minutos, 6)) for row in found) == expected
    assert sum(row.minutos is not None for row in found) > 0
    left = spark.read.parquet(str(tmp_path / "out/unbilled_visits")).collect()
    assert Counter(row.cod_mano_obra for row in left) == Counter(key for key, start in entries if (key, start) not in billed)


def test_trip_matches_of_long_and_tied_entries(spark):
    # Made-up entries: one of two months, two that are equally near, one without a key.
    t = lambda text: dt.datetime.fromisoformat(text)
    entries = [
        (1, 7, "a", t("2025-01-01T00:00"), t("2025-03-01T00:00")),
        (3, 8, "a", t("2025-01-01T08:00"), t("2025-01-01T09:00")),
        (2, 8, "a", t("2025-01-01T08:00"), t("2025-01-01T09:00")),
        (None, 8, "a", t("2025-01-01T08:00"), t("2025-01-01T09:00")),
        (4, None, "a", t("2025-01-01T08:00"), t("2025-01-01T09:00")),
    ]
    labor = spark.createDataFrame(entries, "cod_mano_obra long, cod_incidencia long, cod_usuario string, inicio timestamp_ntz, fin timestamp_ntz")
    trips = [(1, 7, "a", t("2025-02-10T10:00")), (2, 8, "a", t("2025-01-01T21:00")), (3, 8, "a", t("2025-01-01T21:00:01")), (4, None, "a", t("2025-01-01T08:00"))]
    trips = spark.createDataFrame([(*x, None) for x in trips], "cod_desplazamiento long, cod_incidencia long, cod_usuario string, fecha_hora timestamp_ntz, precio_venta decimal(12,2)")
    found = {row.cod_desplazamiento: (row.cod_mano_obra, row.minutos) for row in visits.match_trips(trips, labor).collect()}
    assert found == {1: (1, 0.0), 2: (2, 720.0), 3: (None, None), 4: (None, None)}
    assert visits.match_trips(trips, labor.limit(0)).where("minutos is null").count() == 4


def test_van_stock_is_enough_and_minimal(spark, sf001, tables):
    orders = latest(rows_of(tables.work_orders, *ORDER, "provincia_sede"), "provincia_sede")
    jobs_of = defaultdict(list)
    for cod, used in order_parts(tables, orders).items():
        if province := upper(orders[cod]["provincia_sede"]):
            jobs_of[province].append(used)
    carried = defaultdict(dict)
    for row in jobs.van_stock(spark, sf001).collect():
        assert row.cod_pieza not in carried[row.provincia]
        carried[row.provincia][row.cod_pieza] = row.n_jobs
    assert set(carried) == set(jobs_of)
    for province, all_jobs in jobs_of.items():
        uses = Counter(x for used in all_jobs for x in used)
        enough = lambda van: 2 * sum(used <= van for used in all_jobs) > len(all_jobs)
        van = set(carried[province])
        assert carried[province] == {x: uses[x] for x in van} and enough(van)
        assert not any(enough(van - {x}) for x in van)
        by_use, first = sorted(uses, key=lambda x: (-uses[x], x)), 1
        while not enough(set(by_use[:first])):
            first += 1
        assert len(van) <= first


def test_recurring_part_sets(spark, sf001, tables):
    orders = latest(rows_of(tables.work_orders, *ORDER, "tipo"), "tipo")
    by_type = defaultdict(list)
    for cod, used in order_parts(tables, orders).items():
        by_type[orders[cod]["tipo"]].append(used)
    expected = {}
    for kind, all_jobs in by_type.items():
        enough = lambda n: n >= 2 and 100 * n >= len(all_jobs)
        uses = Counter(x for used in all_jobs for x in used)
        level = {(x,) for x, n in uses.items() if enough(n)}
        while level:
            wider = Counter()
            for used in all_jobs:
                own = [x for x in sorted(used) if enough(uses[x])]
                wider.update(s + (x,) for s in level if used.issuperset(s) for x in own if x > s[-1])
            level = {s for s, n in wider.items() if enough(n)}
            for s in level:
                share, chance = wider[s] / len(all_jobs), 1.0
                for x in s:
                    chance *= uses[x] / len(all_jobs)
                expected[kind, s] = wider[s], pytest.approx(share), pytest.approx(share / chance)
    found = jobs.parts_used_together(spark, sf001).collect()
    assert len(found) == len(expected) > 0
    assert {(row.tipo, tuple(row.piezas)): (row.n_orders, row.share, row.lift) for row in found} == expected


def test_failure_intervals(spark, sf001, tables):
    columns = "tipo", "fecha_incidencia", "cod_cliente", "cod_sede"
    days = defaultdict(set)
    for row in latest(rows_of(tables.work_orders, *ORDER, *columns), *columns).values():
        if row["tipo"] == "Accion Correctiva" and None not in [row[c] for c in columns]:
            days[row["cod_cliente"], row["cod_sede"]].add(row["fecha_incidencia"].date())
    end, spans = max(max(x) for x in days.values()), defaultdict(list)
    for (customer, _), own in days.items():
        own = sorted(own)
        spans[customer] += [((b - a).days, True) for a, b in zip(own, own[1:])] + [((end - own[-1]).days, False)]
    expected = {}
    for customer, own in spans.items():
        holds, at = 1.0, {}
        for day in range(1, 366):
            if at_risk := sum(n >= day for n, _ in own):
                holds *= 1 - sum(n == day and closed for n, closed in own) / at_risk
            at[day] = pytest.approx(1 - holds)
        expected[customer] = len(own), sum(not closed for _, closed in own), at[30], at[90], at[365]
    found = {row[0]: tuple(row[1:]) for row in jobs.failure_interval(spark, sf001).collect()}
    assert found == expected


def order_margins(tables, *columns):
    lines = margins(
        rows_of(tables.labor, "cod_mano_obra", "cod_incidencia", "coste", "venta"),
        rows_of(tables.materials, "cod_incidencia", "unidades", "precio_coste", "precio_venta"),
        rows_of(tables.trips, "cod_desplazamiento", "cod_incidencia", "precio_coste", "precio_venta"),
    )
    orders = latest(rows_of(tables.work_orders, *ORDER, *columns), *columns)
    return [(row, lines[cod]) for cod, row in orders.items()]


def test_branch_gaps_add_up(spark, sf001, tables):
    groups = defaultdict(list)
    for row, lines in order_margins(tables, "provincia_sede", "tipo"):
        if province := upper(row["provincia_sede"]):
            groups[province, row["tipo"]].append(lines)
    types, everyone = {t for _, t in groups}, sum(map(len, groups.values()))
    mean = lambda rows: [float(sum(column)) / len(rows) for column in zip(*rows)]
    company = {t: [x for (_, kind), rows in groups.items() if kind == t for x in rows] for t in types}
    total = sum(float(sum(x)) for rows in groups.values() for x in rows) / everyone
    found = {row.provincia: row for row in jobs.branch_gap_causes(spark, sf001).collect()}
    assert set(found) == {province for province, _ in groups}
    for province, row in found.items():
        n, due = sum(len(rows) for (p, _), rows in groups.items() if p == province), [0.0] * 4
        own_total = sum(float(sum(x)) for (p, _), rows in groups.items() if p == province for x in rows) / n
        for t in types:
            own = groups.get((province, t), [])
            w, W, theirs = len(own) / n, len(company[t]) / everyone, mean(company[t])
            ours = mean(own) if own else theirs
            due[0] += (w - W) * (sum(ours) + sum(theirs)) / 2
            for at in range(3):
                due[at + 1] += (w + W) * (ours[at] - theirs[at]) / 2
        expected = n, own_total, own_total - total, due[0], due[1], due[3], due[2]
        assert tuple(row)[1:] == pytest.approx(expected, abs=1e-6), province
        assert sum(tuple(row)[4:]) == pytest.approx(row.gap, abs=1e-6)


def test_fault_margins(spark, sf001, tables):
    reports = [
        (set("".join(c if c.isalpha() else " " for c in no_accents((row["arealizar"] or "").lower())).split()), sum(lines))
        for row, lines in order_margins(tables, "tipo", "arealizar")
        if row["tipo"] == "Accion Correctiva"
    ]
    by_word, total = defaultdict(list), sum(margin for _, margin in reports)
    for words, margin in reports:
        for word in words:
            by_word[word].append(margin)
    found = {row.palabra: tuple(row)[1:] for row in jobs.fault_margin(spark, sf001).collect()}
    assert set(found) == set(by_word)
    for word, own in by_word.items():
        mean, others = float(sum(own)) / len(own), len(reports) - len(own)
        gap = mean - float(total - sum(own)) / others if others else None
        n, margin, losses, found_gap = found[word]
        assert (n, margin, losses) == (len(own), pytest.approx(mean), pytest.approx(sum(x < 0 for x in own) / len(own)))
        assert found_gap == (gap if gap is None else pytest.approx(gap)), word


def changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_with_typing_errors(spark):
    # Made-up names with random typing errors, short and very long ones.
    import random

    rng = random.Random(7)
    bases = ["Hotel", "Norte S", "Clínica Sur", "Comunidad 12", "Comunidad de Propietarios Calle Ñ 4", "x" * 98 + "Final del nombre", "años " * 20]
    texts = set(bases)
    for base in bases * 12:
        text = list(base)
        for _ in range(rng.randrange(1, 4)):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(2)] = rng.choice(["", "e", "😀"])
        texts.add("".join(text))
    rows = [(n % 40, rng.choice([text, text.upper(), f"  {text} "])) for n, text in enumerate(sorted(texts) * 2)] + [(1, None), (2, "  ")]
    orders = defaultdict(set)
    for cod, text in rows:
        if text and text.strip(" "):
            orders[text.strip(" ").lower()].add(cod)
    expected = set()
    for a, b in combinations(sorted(orders), 2):
        if abs(len(a) - len(b)) <= 2 and (n := changes(a, b)) <= min(2, min(len(a), len(b)) / 5):
            expected.add((a, b, n, len(orders[a]), len(orders[b])))
    found = names.customer_name_matches(spark.createDataFrame(rows, "cod_incidencia long, cliente string")).collect()
    assert len(expected) > 50 and len(found) == len(expected)
    assert set(map(tuple, found)) == expected
