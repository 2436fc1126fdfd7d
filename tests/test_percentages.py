"""Percentages and added reports against values worked out by hand."""

from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from jobledger.functions import money
from jobledger.operators.incremental import read_target
from jobledger.plans import insights
from jobledger.session import _local_root
from jobledger.sources.schemas import SCHEMAS


def test_percentages_are_rounded_once(spark):
    cases = [("1469.76", "2242.71", 34.46, "34.46%"), ("3", "0", 0.0, "0.00%"), ("200", "100", -100.0, "-100.00%"), ("1.9999", "2", 0.01, "0.01%")]
    rows = [(Decimal(cost), Decimal(sale)) for cost, sale, _, _ in cases]
    df = spark.createDataFrame(rows, "c decimal(35,4), v decimal(35,4)").coalesce(1)
    margin = F.col("v") - F.col("c")
    got = df.select(money.margin_pct_rounded(margin, F.col("v")), money.pct_text(margin, F.col("v")), money.margin_pct(margin, F.col("v")), "c", "v").collect()
    assert [(r[0], r[1]) for r in got] == [(number, text) for _, _, number, text in cases]
    for r in got:
        exact = float(100 * Fraction(r.v - r.c) / Fraction(r.v)) if r.v else 0.0
        assert r[2] == pytest.approx(exact, rel=1e-9)


def test_entries_that_end_before_they_start_overlap_nothing(spark):
    day = "2025-03-01T"
    rows = [(1, "a", day + "08:00:00", day + "10:00:00"), (2, "a", day + "09:00:00", day + "07:00:00"), (3, "a", day + "09:30:00", day + "11:00:00")]
    labor = spark.createDataFrame(rows, "cod_mano_obra long, cod_usuario string, fecha_inicio string, fecha_fin string")
    assert [(r.cod_mano_obra, r.horas_solapadas) for r in insights.labor_overlaps(labor).collect()] == [(3, 0.5)]


def test_parts_outside_the_catalogue_have_no_markup(spark):
    rows = [("0", "m", 1, 10, 20), (" 7 ", "m", 2, 10, 15), ("", "m", 1, 1, 1), (None, "m", 1, 1, 1)]
    lines = spark.createDataFrame([(a, b, *map(Decimal, c), Decimal(0)) for a, b, *c in rows], "cod_pieza string, marca string, unidades decimal(12,2), precio_coste decimal(12,2), precio_venta decimal(12,2), descuento decimal(12,2)")
    assert [(r.cod_pieza, r.markup) for r in insights.material_markup(lines).collect()] == [("7", 0.5)]


def test_target_with_only_leftovers_reads_as_empty(spark, tmp_path):
    (tmp_path / "load_run=1" / "_temporary" / "0").mkdir(parents=True)
    assert read_target(spark, str(tmp_path), "trips").count() == 0
    assert read_target(spark, str(tmp_path), "trips", before_run=1).columns == SCHEMAS["trips"].fieldNames()


def test_a_cluster_needs_a_shared_folder():
    assert _local_root("local[4]")
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            _local_root(master)
