"""Queries whose output has no reference SQL, checked by brute force or exact round trip."""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import functions as F

from jobledger import jobs
from jobledger.operators import quality
from jobledger.plans import dimensions
from jobledger.sources.tables import read_table, read_tables


def _lenient(text, default):
    if text is None or text.strip() == "":
        return Decimal(default)
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return Decimal(default)
    if not value.is_finite() or abs(value) >= Decimal("1e10"):
        return Decimal(default)
    return value.quantize(Decimal("0.01"))


def test_lenient_numbers_match_a_plain_parser(spark, sf001):
    rows = jobs.lenient_numbers(spark, sf001).collect()
    assert len(rows) == read_table(spark, sf001, "materials").count()
    for r in rows:
        assert r.cod_pieza_num == _lenient(r.cod_pieza, 0), r.cod_pieza
        assert r.unidades_num == _lenient(r.unidades_txt, 1), r.unidades_txt


def test_lenient_number_odd_texts(spark):
    from jobledger.functions.money import lenient_number

    # Made-up malformed and well-formed number texts.
    texts = ["12abc", " 7 ", "", None, "1e3", "-2.5", "abc", "0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_number(F.col("t"), 0)).collect()]
    assert got == [_lenient(t, 0) for t in texts]


def test_normalize_dimensions_against_brute_force(spark, sf001):
    wo = read_table(spark, sf001, "work_orders").toPandas()
    rows = jobs.normalize_dimensions(spark, sf001).where(F.col("table_name").isin(*dimensions.DIMENSIONS)).collect()
    got = {(r.table_name, int(r.code)): json.loads(r.attributes) for r in rows}

    for name, (code, attributes) in dimensions.DIMENSIONS.items():
        sub = wo[wo[code].notna()]
        for value, group in sub.groupby(code):
            def sort_key(row):
                tie = row[attributes[0]]
                return (
                    row["fecha_incidencia"] if pd.notna(row["fecha_incidencia"]) else pd.Timestamp.min,
                    row["cod_incidencia"],
                    (1, tie) if pd.notna(tie) else (0, ""),
                    tuple((1, row[a]) if pd.notna(row[a]) else (0, "") for a in attributes),
                )

            latest = max((row for _, row in group.iterrows()), key=sort_key)
            decoded = got[(name, int(value))]
            for a in attributes:
                expected = latest[a]
                expected = None if pd.isna(expected) else expected
                if isinstance(expected, float):
                    expected = int(expected)
                assert decoded[a] == expected, (name, value, a)
            assert decoded["n_orders"] == group["cod_incidencia"].nunique()
    assert len(got) == sum(wo[code].dropna().nunique() for code, _ in dimensions.DIMENSIONS.values())


def test_equally_late_site_rows_are_settled_by_owner_number(spark, sf001):
    # Made-up copies of one order that differ only in the owner of its site; as text, 9 would beat 10.
    order = read_table(spark, sf001, "work_orders").where("cod_sede IS NOT NULL AND fecha_incidencia IS NOT NULL").limit(1)
    copies = order.withColumn("cod_cliente", F.explode(F.array(F.lit(9), F.lit(10), F.lit(None)).cast("array<bigint>")))
    site = dimensions.order_dimensions(copies).where("table_name = 'sede'").collect()
    assert [(r.attributes.cod_cliente, r.n_orders) for r in site] == [(10, 1)]


def test_facts_join_back_to_their_dimensions(spark, sf001, tmp_path):
    tables = read_tables(spark, sf001)
    assert tables.materials.where("cod_pieza <> trim(cod_pieza)").count() > 0
    parts = dimensions.write_normalized(tables, str(tmp_path / "normalized"))
    fact = parts["orden"]
    n_orders = tables.work_orders.select("cod_incidencia").distinct().count()
    assert fact.count() == n_orders
    for name, (code, _) in dimensions.DIMENSIONS.items():
        known = fact.where(F.col(code).isNotNull())
        assert known.join(parts[name].select(code), code).count() == known.count(), name
    lines = parts["linea"]
    for name, (export, code, _) in dimensions.LINE_DIMENSIONS.items():
        codes = parts[name].select(F.col(code).alias("cod_concepto"))
        assert codes.count() == codes.distinct().count()
        kind = {"labor": "horas", "materials": "materiales", "trips": "desplazamientos"}[export]
        known = lines.where((F.col("kind") == kind) & F.col("cod_concepto").isNotNull())
        assert known.join(codes, "cod_concepto").count() == known.count(), name
        assert known.select("cod_concepto").distinct().count() == codes.count(), name
    none = parts["pieza"].where("cod_pieza = '0'").first()
    assert none.n_lines > 1 and none.descripcion is None and none.marca is None


def test_surrogate_ids_unique_at_scale(spark, sf001):
    ids = quality.surrogate_keys(read_table(spark, sf001, "materials"))
    n = read_table(spark, sf001, "materials").count()
    assert ids.count() == n
    assert ids.select("line_id").distinct().count() == n
    again = quality.surrogate_keys(read_table(spark, sf001, "materials").repartition(7))
    assert ids.select("line_id").exceptAll(again.select("line_id")).count() == 0
