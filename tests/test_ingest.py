"""Typed loading, reconciliation and order updates on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter
from decimal import Decimal

from jobledger.operators import incremental, ingest, upsert
from jobledger.sources.schemas import MATERIALS, TRIPS, WORK_ORDERS


def _trip_texts(spark, prices):
    # Made-up export texts, some of them malformed on purpose.
    names = TRIPS.fieldNames()
    rows = [{"cod_desplazamiento": str(n), "precio_venta": p, "fecha_hora": "2025-01-02 03:04:05"} for n, p in enumerate(prices)]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], ", ".join(f"{c} string" for c in names))


def test_malformed_values_become_null_and_are_reported(spark, tmp_path):
    texts = _trip_texts(spark, ["35,00", "1e3", " 12.50 ", "-3", "", None, "+.5"])
    report = ingest.typed_ingest({"trips": texts}, str(tmp_path / "typed"))
    assert [tuple(r) for r in report.collect()] == [("trips", "precio_venta", 5, 2)]
    typed = spark.read.parquet(str(tmp_path / "typed" / "trips"))
    assert typed.schema == TRIPS
    prices = [r.precio_venta for r in typed.orderBy("cod_desplazamiento").collect()]
    assert [p if p is None else float(p) for p in prices] == [None, None, 12.5, -3.0, None, None, 0.5]


def test_reconciliation_names_changed_columns_only(spark):
    export = _trip_texts(spark, ["1", "2", None])
    assert ingest.load_reconciliation({"trips": export}, {"trips": export.repartition(3)}).count() == 0
    stored = _trip_texts(spark, ["1", "9", None])
    got = ingest.load_reconciliation({"trips": export}, {"trips": stored}).collect()
    assert [tuple(r) for r in got] == [("trips", "precio_venta", 1, 1)]


def _plain_reconciliation(name, export, stored):
    counts = [
        {column: Counter((row["cod_incidencia"], row[column]) for row in table.collect()) for column in export.columns}
        for table in (export, stored)
    ]
    found = {(name, column, (ours - theirs).total(), (theirs - ours).total()) for column, ours in counts[0].items() for theirs in [counts[1][column]]}
    return {row for row in found if row[2] or row[3]}


def test_reconciliation_counts_odd_rows_like_a_plain_count(spark):
    # Made-up lines: null and repeated order keys, nulls, texts around the length of a digest, a digest as text.
    long, digest = "ñ" * 40, hashlib.sha256(("ñ" * 40).encode()).hexdigest()
    texts = [None, "", "a", "A", " a", "x" * 63, "x" * 64, "x" * 65, long, digest]
    names = MATERIALS.fieldNames()
    line = lambda key, **values: tuple(({"cod_incidencia": key} | values).get(name) for name in names)
    rows = [line(key, descripcion=text, unidades=Decimal(n)) for key in (None, 1, 1, 2) for n, text in enumerate(texts)]
    changed = [line(key, descripcion=digest if text == long else text, marca="b" if n == 2 else None) for key in (None, 1, 3) for n, text in enumerate(texts)]
    export = spark.createDataFrame(rows, MATERIALS)
    for other in (rows + rows, rows[1:], rows[:7] + changed, [line(None)], []):
        stored = spark.createDataFrame(other, MATERIALS)
        for ours, theirs in ((export, stored), (stored, export)):
            got = ingest.load_reconciliation({"materials": ours}, {"materials": theirs}).collect()
            expected = _plain_reconciliation("materials", ours, theirs)
            assert len(got) == len(expected) and {tuple(row) for row in got} == expected


def test_reconciliation_drops_equal_rows_before_it_splits_rows_into_values(spark):
    export = _trip_texts(spark, ["1", "2", "3"])
    stored = _trip_texts(spark, ["1", "2", "3", "4"])
    plan = ingest.load_reconciliation({"trips": export}, {"trips": stored})._jdf.queryExecution().executedPlan().toString()
    before_values = plan.split("Generate inline", 1)[1]
    assert "Exchange hashpartitioning(order_key" in before_values


def _orders(spark, rows):
    full = [tuple(row.get(c) for c in WORK_ORDERS.fieldNames()) for row in rows]
    return spark.createDataFrame(full, WORK_ORDERS)


def test_later_versions_replace_earlier_ones_in_any_order(spark, tmp_path):
    closed = {"cod_incidencia": 1, "estado": "Finalizado", "fecha_finalizacion": dt.datetime(2025, 1, 2)}
    opened = {"cod_incidencia": 1, "estado": "Asignado"}
    other = {"cod_incidencia": 2, "estado": "Pendiente"}
    target = str(tmp_path / "orders")
    # What a load that stopped part-way leaves behind is not part of the table.
    _orders(spark, [other]).write.parquet(f"{target}/version-1-broken")
    assert upsert.current_orders(spark, target).count() == 0
    for batch in ([closed], [opened, other], [closed, other]):
        upsert.upsert_orders(spark, _orders(spark, batch), target)
    got = sorted((r.cod_incidencia, r.estado) for r in upsert.current_orders(spark, target).collect())
    assert got == [(1, "Finalizado"), (2, "Pendiente")]


def test_feeds_with_malformed_values_load_with_a_warning(spark, tmp_path, caplog):
    path = str(tmp_path / "trips.csv")
    _trip_texts(spark, ["35,00", "7.50", None]).coalesce(1).write.option("header", "true").csv(path)
    report = incremental.ingest_manifest(spark, [(path, "trips")], str(tmp_path / "target"), run=1)
    assert report == [("trips", 1, "ok", 3)]
    assert [r.getMessage() for r in caplog.records] == ["trips.precio_venta: 1 of 2 values malformed"]
