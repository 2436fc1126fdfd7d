from decimal import Decimal

from jobledger.sources import files
from jobledger.sources.tables import conform_export, lowercase_columns


def test_conform_casts_by_name_and_defaults_only_absent_columns(spark):
    # Made-up raw export text: upper-case headers, a bad number, a bad date, columns out of order.
    raw = spark.createDataFrame(
        [("12abc", "7", None, "2026-01-05T08:00:00"), ("3.50", "8", "Obra", "not a date")],
        "PRECIO_VENTA string, COD_INCIDENCIA string, TIPO string, FECHA_INCIDENCIA string",
    )
    wo = conform_export(raw.select("COD_INCIDENCIA", "TIPO", "FECHA_INCIDENCIA"), "work_orders")
    rows = wo.collect()
    assert [r.cod_incidencia for r in rows] == [7, 8]
    assert rows[0].tipo is None and rows[1].tipo == "Obra"
    assert str(rows[0].fecha_incidencia) == "2026-01-05 08:00:00" and rows[1].fecha_incidencia is None
    assert {r.duracion_planificada for r in rows} == {"00:00"}
    assert {r.vinculado_obra for r in rows} == {"NO"}
    trips = conform_export(raw.select("COD_INCIDENCIA", "PRECIO_VENTA"), "trips")
    assert [r.precio_venta for r in trips.collect()] == [None, Decimal("3.50")]
    assert lowercase_columns(raw).columns == ["precio_venta", "cod_incidencia", "tipo", "fecha_incidencia"]


def test_csv_text_round_trip_keeps_text(spark, edge, tmp_path):
    from pyspark.sql import functions as F

    # Made-up free text with a line break, a quote, a comma, spaces and a leading zero.
    tricky = edge.work_orders.withColumn("realizado", F.lit('línea 1\r\nlínea "2", fin  ')).withColumn(
        "cp_sede", F.lit("04740")
    )
    path = str(tmp_path / "wo")
    files.write_csv(tricky, path)
    text = files.read_csv_text(spark, path)
    assert {r.realizado for r in text.collect()} == {'línea 1\r\nlínea "2", fin  '}
    assert {r.cp_sede for r in text.collect()} == {"04740"}
    assert {r.sintoma for r in text.collect()} == {""}
    typed = files.read_csv_export(spark, path, "work_orders")
    assert typed.schema == edge.work_orders.schema


def test_large_csv_is_read_back_by_several_tasks(spark, tmp_path):
    from pyspark.sql import functions as F

    # Made-up notes, each with a line break, all written by one task.
    n = 2 * files.CSV_ROWS_PER_FILE + 1
    notes = spark.range(0, n, 1, 1).select("id", F.concat(F.lit("línea 1\nlínea "), "id").alias("nota"))
    path = str(tmp_path / "notes")
    files.write_csv(notes, path)
    back = files.read_csv_inferred(spark, path)
    per_file = back.groupBy(F.col("_metadata.file_path").alias("file")).count().collect()
    assert sorted(r["count"] for r in per_file) == [1, files.CSV_ROWS_PER_FILE, files.CSV_ROWS_PER_FILE]
    assert dict(back.dtypes)["id"] == "int"
    assert back.select(F.col("id").cast("bigint"), "nota").exceptAll(notes).count() == 0
