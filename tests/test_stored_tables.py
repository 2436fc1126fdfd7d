"""Stored tables follow their exports: blocks, order versions, attribute histories, nightly margins."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobledger.operators.blocks import BlockStore
from jobledger.operators.refresh import MARGINS, RUNS, refresh
from jobledger.operators.upsert import current_orders, upsert_orders
from jobledger.plans import margin
from jobledger.plans.history import ATTRIBUTES, NAMES, update_history
from jobledger.sources.schemas import WORK_ORDERS
from jobledger.sources.tables import Tables, read_tables
from tests.plain import low, rows_of, upper


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_tables(spark, sf001)


def test_a_load_counts_only_when_it_is_finished(spark, tmp_path):
    folder, kind = str(tmp_path), "a long, block long"
    rows = lambda *values: spark.createDataFrame([(a, a // 10) for a in values], kind)
    read = lambda blocks=None: sorted(row.a for row in BlockStore(spark, folder).rows("t", "a long", blocks).collect())
    assert read() == []
    BlockStore(spark, folder).finish({"t": rows(1, 2, 11)})
    rows(99).write.partitionBy("block").parquet(f"{folder}/t/2-broken")  # a load that never got to its end
    assert read() == [1, 2, 11] and read({1}) == [11]
    BlockStore(spark, folder).finish({"t": rows(12)}, {"t": rows(3)})
    assert read() == [1, 2, 3, 12]
    BlockStore(spark, folder).finish({"t": rows(4)})
    assert read() == [4, 12]


def test_a_small_load_leaves_other_blocks_alone(spark, tmp_path):
    def orders(*rows):
        names = WORK_ORDERS.fieldNames()
        full = [tuple({"cod_incidencia": cod, "estado": estado}.get(name) for name in names) for cod, estado in rows]
        return spark.createDataFrame(full, WORK_ORDERS)

    upsert_orders(spark, orders((1, "Asignado"), (250_000, "Asignado"), (250_001, "Pendiente")), str(tmp_path))
    before = {path: path.stat().st_mtime_ns for path in Path(tmp_path, "orders").rglob("*.parquet")}
    upsert_orders(spark, orders((250_001, "Revisar"), (250_002, "Asignado")), str(tmp_path))
    after = {path for path in Path(tmp_path, "orders").rglob("*.parquet")} - set(before)
    assert {path.parent.name for path in after} == {"block=2"}
    assert all(path.stat().st_mtime_ns == time for path, time in before.items())
    stored = {row.cod_incidencia: row.estado for row in current_orders(spark, str(tmp_path)).collect()}
    assert stored == {1: "Asignado", 250_000: "Asignado", 250_001: "Revisar", 250_002: "Asignado"}


def test_a_load_rewrites_only_blocks_with_news(spark, tmp_path):
    # Made-up orders: (key, status, close time, customer, name of the agent).
    names = ["cod_incidencia", "estado", "fecha_finalizacion", "cliente", "nombre_agente"]
    day = lambda n: dt.datetime(2025, 1, n)

    def load(*rows):
        full = [tuple(dict(zip(names, row, strict=True)).get(name) for name in WORK_ORDERS.fieldNames()) for row in rows]
        before = set(Path(tmp_path, "orders").rglob("*.parquet"))
        after = upsert_orders(spark, spark.createDataFrame(full, WORK_ORDERS), str(tmp_path)).select(*names).collect()
        assert sorted(map(str, after)) == sorted(map(str, current_orders(spark, str(tmp_path)).select(*names).collect()))
        return {path.parent.name for path in set(Path(tmp_path, "orders").rglob("*.parquet")) - before}, {tuple(row) for row in after}

    assert load() == (set(), set())
    old, new, other = (1, "Asignado", None, "a", None), (1, "Finalizado", day(2), "a", None), (250_000, None, None, "a", None)
    everything = {"block=0", "block=2"}
    assert load(old, new, new, other) == (everything, {new, other})
    assert load(old, new, new, other) == (set(), {new, other})  # the same again
    assert load((1, "Revisar", day(1), "b", "b"), (1, "Albaranado", day(2), "b", "b")) == (set(), {new, other})  # older ones only
    later = (1, "Finalizado", day(3), None, "a")
    assert load(later, other) == ({"block=0"}, {later, other})
    status = (250_000, "", None, "a", None)  # empty text is later than null
    assert load(later, status) == ({"block=2"}, {later, status})
    # Same version, other contents: a value in the next text column only.
    rewritten, files = (250_000, "", None, None, "a"), load((250_000, "", None, None, "a"))
    assert files[0] == {"block=2"} and files[1] in ({later, status}, {later, rewritten})
    keyless = (None, "Asignado", None, "a", None)
    assert load(keyless, later)[1] == files[1] | {keyless} == load(keyless)[1]


# --- Attribute histories ---


def expected_history(orders):
    seen = defaultdict(dict)
    for row in orders:
        for dimension, columns in ATTRIBUTES.items():
            code, time = row[f"cod_{dimension}"], row["fecha_incidencia"]
            if code is not None and time is not None:
                at = seen[dimension, code].setdefault(time, dict.fromkeys(NAMES))
                for name, column in columns.items():
                    value = row[column] if name == "cod_cliente" else upper(row[column])
                    at[name] = max(at[name], value, key=low)
    out = set()
    for key, times in seen.items():
        state, own = None, []
        for time in sorted(times):
            new = tuple(times[time][name] if times[time][name] is not None else (state or [None] * 7)[n] for n, name in enumerate(NAMES))
            if new != state:
                own.append((time, new))
            state = new
        ends = [time for time, _ in own[1:]] + [None]
        out |= {(*key, *new, time, end) for (time, new), end in zip(own, ends)}
    return out


def test_history_is_the_same_however_exports_arrive(spark, tables, tmp_path):
    columns = ["cod_incidencia", "fecha_incidencia", "cod_cliente", "cliente", "cif", "cod_sede", *list(ATTRIBUTES["sede"].values())[:-1]]
    orders = tables.work_orders.select(*columns)
    expected = expected_history(rows_of(orders, *columns))
    assert len(expected) > 200
    assert set(map(tuple, update_history(spark, orders, f"{tmp_path}/once").collect())) == expected
    part = F.pmod(F.hash("cod_incidencia"), F.lit(3))
    for load in (2, 0, 1, 0):
        found = update_history(spark, orders.where(part == load), f"{tmp_path}/parts").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


# --- Nightly margins ---


def test_nightly_margins_equal_one_full_load(spark, tables, tmp_path):
    rng, folder = random.Random(5), str(tmp_path)
    split = lambda table, column: [table.where(F.pmod(F.hash(column), F.lit(3)) == n) for n in range(3)]
    work_orders = split(tables.work_orders, "fecha_incidencia")
    lines = split(tables.labor, "cod_mano_obra"), split(tables.materials, "cod_incidencia"), split(tables.trips, "fecha_hora")
    nights = [Tables(*parts) for parts in zip(work_orders, *lines)]
    expected = {
        row.cod_incidencia: (row.estado, row.venta_total, row.coste_total, row.margen) for row in margin.profitability_view(tables).collect()
    }
    rng.shuffle(nights)
    for night, export in enumerate(nights, 1):
        found = refresh(spark, export, night, folder)
    rows = {row.cod_incidencia: tuple(row)[1:] for row in found.collect()}
    assert len(expected) > 1000 and {cod: row[:4] for cod, row in rows.items()} == expected
    assert {row[4] for row in rows.values()} == {1, 2, 3}
    again = refresh(spark, nights[1], 4, folder)
    assert {row.cod_incidencia: tuple(row)[1:] for row in again.collect()} == rows
    runs = {(row.noche, row.table_name): tuple(row)[2:] for row in BlockStore(spark, folder).rows("runs", RUNS).collect()}
    assert runs[4, "lines"][1:] == (0, 0) and runs[4, "orders"][1:] == (0, 0)
    assert runs[1, "orders"][1] + runs[2, "orders"][1] + runs[3, "orders"][1] == len(expected)


def test_lines_may_arrive_before_their_order(spark, edge, tmp_path):
    none = edge.work_orders.limit(0)
    early = refresh(spark, Tables(none, edge.labor, edge.materials, edge.trips), 1, str(tmp_path))
    assert early.count() == 0
    assert BlockStore(spark, str(tmp_path)).rows("margins", MARGINS).count() > 0
    no_lines = edge.labor.limit(0), edge.materials.limit(0), edge.trips.limit(0)
    found = refresh(spark, Tables(edge.work_orders, *no_lines), 2, str(tmp_path)).collect()
    expected = {row.cod_incidencia: row.margen for row in margin.profitability_view(edge).collect()}
    assert {row.cod_incidencia: row.margen for row in found} == expected
    assert any(value != Decimal(0) for value in expected.values()) and {row.noche for row in found} == {2}
