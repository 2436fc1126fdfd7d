from dataclasses import replace
from decimal import Decimal
from uuid import uuid4

from jobledger.operators import rollups
from jobledger.plans import analytic
from jobledger.sources import files
from tests.fixtures import as_dicts


def test_analytic_columns_keep_null_versus_zero(edge):
    table = analytic.analytic_table(edge)
    assert len(table.columns) == 58
    rows = as_dicts(table, "cod_incidencia")
    expect = {
        1: ("Cerrada", 1.5, 3.5, Decimal("20.00"), Decimal("30.00"), Decimal("38.00"), Decimal("30.00")),
        2: ("Pendiente", 64.0, 0.0, None, None, Decimal("25.00"), Decimal("0.00")),
        3: ("Cerrada", 0.0, None, None, None, None, None),
        4: ("Pendiente", 0.0, 0.0, None, None, None, None),
        5: ("Pendiente", 0.0, None, Decimal("0.00"), Decimal("0.00"), None, None),
    }
    for key, values in expect.items():
        r = rows[key]
        got = (
            r["estado_clasificacion"],
            r["duracionplanificada_h"],
            r["horasimputadas_h"],
            r["importecoste"],
            r["importeventa"],
            r["costedesplaz"],
            r["ventadesplaz"],
        )
        assert got == values, key


def test_analytic_keeps_repeated_order_rows(edge_repeated):
    assert analytic.analytic_table(edge_repeated).count() == 7


def test_hours_coverage_and_rejects(edge):
    cov = analytic.hours_coverage(edge.work_orders, edge.labor).first()
    assert (cov.filas_procesadas, cov.con_horas, cov.sin_horas) == (5, 3, 2)
    rejects = rollups.parse_rejects(edge.labor).collect()
    assert [(r.cod_mano_obra, r.column_name, r.raw_value) for r in rejects] == [(4, "fecha_inicio", "bad")]


def test_snapshot_writes_every_field(spark, edge, tmp_path):
    path, figures = analytic.run_snapshot(edge, str(tmp_path))
    assert path.split("/")[-1].startswith("interv_analitica_")
    assert figures == {"filas_procesadas": 5, "con_horas": 3, "sin_horas": 2}
    profile = as_dicts(files.json_line_profile(spark, path, "cod_incidencia"), "cod_incidencia")
    assert {v["n_keys"] for v in profile.values()} == {58}
    nulls = {
        r["cod_incidencia"]: sum(v is None for v in r.values())
        for r in as_dicts(analytic.analytic_table(edge))
    }
    assert {k: v["n_null"] for k, v in profile.items()} == nulls


def test_snapshot_lists_and_counts_unparsable_dates(spark, edge, tmp_path, caplog):
    for labor, n in ((edge.labor, 1), (edge.labor.where("fecha_inicio <> 'bad'"), 0), (edge.labor.limit(0), 0)):
        caplog.clear()
        path, _ = analytic.run_snapshot(replace(edge, labor=labor), f"{tmp_path}/{uuid4()}")
        assert spark.read.parquet(f"{path}_rechazos").count() == n
        assert [r.getMessage() for r in caplog.records] == [f"{n} unparsable labor dates, listed in {path}_rechazos"] * n


def test_rejects_list_each_distinct_entry_once(spark):
    # Made-up entries: bad, missing and good dates, null keys, whole copies and copies of one date only.
    good = "2025-01-02 03:04"
    rows = [(1, 7, "bad", good), (1, 7, "bad", good), (1, 7, "bad", "2025-13-01 00:00"), (2, None, good, " x"), (None, 7, "", "x"), (None, 7, None, "x"), (None, 7, None, "x"), (3, 7, good, good), (4, 7, None, " ")]
    labor = spark.createDataFrame(rows, "cod_mano_obra long, cod_incidencia long, fecha_inicio string, fecha_fin string")
    rejects = rollups.parse_rejects(labor)
    expected = [(1, 7, "fecha_inicio", "bad"), (1, 7, "fecha_inicio", "bad"), (1, 7, "fecha_fin", "2025-13-01 00:00"), (2, None, "fecha_fin", " x"), (None, 7, "fecha_fin", "x"), (None, 7, "fecha_fin", "x")]
    assert sorted(map(str, map(tuple, rejects.collect()))) == sorted(map(str, expected))
    while_reading = rejects._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]
    assert "Filter" in while_reading  # good entries are not shuffled


def test_json_lines_are_parsed_once(spark, tmp_path):
    # Made-up lines, some of them broken on purpose.
    lines = {'{"k":1,"a":null}': (1, 2, 1), '{"k":null}': (None, 1, 1), '{"a":"x"}': (None, 1, 0), "{}": (None, 0, 0), "": (None,) * 3, '{"k":1': (None,) * 3, "[1]": (None,) * 3, '{"k":" 7 ","a":[null]}': (7, 2, 0)}
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(str(tmp_path / "lines"))
    profile = files.json_line_profile(spark, str(tmp_path / "lines"), "k")
    assert [tuple(row) for row in profile.collect()] == list(lines.values())
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1 and "get_json_object" not in plan
