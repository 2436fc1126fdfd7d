from jobledger.operators import quality
from tests.fixtures import as_dicts


def test_foreign_key_audit_reports_orphans(edge_repeated):
    rows = quality.foreign_key_audit(edge_repeated).collect()
    assert [(r.table_name, r.cod_incidencia, r.n_lines) for r in rows] == [("labor", 99, 1)]


def test_primary_key_audit(edge_repeated):
    rows = {(r.table_name, r.key_value): r.n for r in quality.primary_key_audit(edge_repeated).collect()}
    assert rows == {("work_orders", 2): 2, ("work_orders", 3): 2, ("labor", 1): 2, ("trips", 3): 2}


def test_not_null_audit_counts_blank_dates(edge):
    rows = {(r.table_name, r.column_name): r.n_missing for r in quality.not_null_audit(edge).collect()}
    assert len(rows) == 7
    assert all(v == 0 for v in rows.values())


def test_surrogate_keys_are_unique_and_stable(spark, edge):
    mats = edge.materials.unionByName(edge.materials)  # every line twice, as a re-export would
    ids = quality.surrogate_keys(mats)
    got = sorted(r.line_id for r in ids.collect())
    assert len(got) == len(set(got)) == 6
    shuffled = quality.surrogate_keys(mats.repartition(3).orderBy("descuento"))
    assert sorted(r.line_id for r in shuffled.collect()) == got


def test_null_differs_from_empty_text(spark):
    df = spark.createDataFrame([(None, "x"), ("", "x"), ("x", None)], "a string, b string")
    digests = [r[0] for r in df.select(quality.content_digest(["a", "b"])).collect()]
    assert len(set(digests)) == 3


def test_field_warnings_and_domains(edge):
    warnings = {(r.table_name, r.column_name, r.reason): r.n for r in quality.field_warnings(edge).collect()}
    assert warnings[("labor", "fecha_inicio", "unparsable")] == 1
    assert warnings[("work_orders", "duracion_planificada", "missing")] == 1
    assert warnings[("work_orders", "duracion_planificada", "malformed")] == 2
    assert warnings[("work_orders", "estado", "missing")] == 1
    profile = {(r.column_name, r.value): r.known for r in quality.domain_profile(edge.work_orders).collect()}
    assert profile[("estado", "Revisar")] is False
    assert profile[("estado", None)] is False
    assert profile[("provincia_sede", "MÁLAGA")] is False
    assert profile[("provincia_sede", "Málaga")] is True


def test_closure_completeness(edge):
    rows = as_dicts(quality.closure_completeness(edge.work_orders), "cod_incidencia")
    assert rows[1]["missing"] == ["cod_tecnico", "fecha_asignacion", "fecha_finalizacion", "realizado"]


def test_quality_report(edge_repeated):
    rows = {(r.check_name, r.table_name): r.n for r in quality.quality_report(edge_repeated).collect()}
    assert rows[("repeated_key", "work_orders")] == 4
    assert rows[("orphan_line", "labor")] == 1
    assert rows[("null_order_key", "trips")] == 1
    assert rows[("exact_copy", "work_orders")] == 1
    assert rows[("exact_copy", "labor")] == 1
    assert rows[("unparsable_date", "labor")] == 1


def test_explode_copies_splits_large_groups(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPY_CHUNK", 3)
    df = spark.createDataFrame([("a", 7), ("b", 1)], "v string, n bigint")
    rows = sorted((r.v, r.occurrence) for r in quality.explode_copies(df, "n").collect())
    assert rows == [("a", i) for i in range(1, 8)] + [("b", 1)]
