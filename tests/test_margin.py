from decimal import Decimal

from jobledger.plans import margin
from tests.fixtures import as_dicts


def test_gross_margin_values_and_order(edge):
    rows = margin.gross_margin(edge).collect()
    assert [r.cod_incidencia for r in rows] == [1, 3, 4, 5, 2]
    by_key = {r.cod_incidencia: (r.ventas, r.costes, r.margen_bruto) for r in rows}
    assert by_key[1] == (Decimal("165.00"), Decimal("118.00"), Decimal("47.00"))
    assert by_key[2] == (Decimal("30.00"), Decimal("55.00"), Decimal("-25.00"))
    assert by_key[3] == (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))
    assert by_key[4] == (Decimal("10.00"), Decimal("10.00"), Decimal("0.00"))
    assert by_key[5] == (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))
    assert 99 not in by_key


def test_repeats_count_once(edge, edge_repeated):
    plain = {r.cod_incidencia: r.margen_bruto for r in margin.gross_margin(edge).collect()}
    repeated = {r.cod_incidencia: r.margen_bruto for r in margin.gross_margin(edge_repeated).collect()}
    assert plain == repeated


def test_latest_row_of_a_repeated_order(edge_repeated):
    view = as_dicts(margin.profitability_view(edge_repeated), "cod_incidencia")
    assert len(view) == 5
    assert view[2]["estado"] == "Finalizado"


def test_profitability_components(edge):
    view = as_dicts(margin.profitability_view(edge), "cod_incidencia")
    one = view[1]
    assert (one["coste_horas"], one["venta_horas"]) == (Decimal("60.00"), Decimal("105.00"))
    assert (one["coste_mat"], one["venta_mat"]) == (Decimal("20.00"), Decimal("30.00"))
    assert (one["coste_desp"], one["venta_desp"]) == (Decimal("38.00"), Decimal("30.00"))
    assert view[3]["margen"] == Decimal("0.00")


def test_margin_pct_and_texts(edge):
    pct = {r.cod_incidencia: r.margen_pct for r in margin.margin_pct(edge).collect()}
    assert abs(pct[1] - 100 * 47 / 165) < 1e-9
    assert abs(pct[2] - (-2500 / 30)) < 1e-9
    assert pct[3] == 0.0
    texts = as_dicts(margin.formatted_amounts(edge), "cod_incidencia")
    assert texts[1]["venta_txt"] == "165.00 €"
    assert texts[1]["pct_txt"] == "28.48%"
    assert texts[2]["pct_txt"] == "-83.33%"
    assert texts[3]["pct_txt"] == "0.00%"


def test_euro_text_groups_thousands(spark):
    from pyspark.sql import functions as F

    from jobledger.functions.money import euro_text, pct_text

    df = spark.createDataFrame([(Decimal("1234.555"), Decimal("-0.001"))], "v decimal(20,4), m decimal(20,4)")
    row = df.select(euro_text(F.col("v")).alias("e"), pct_text(F.col("m"), F.col("v")).alias("p")).first()
    assert row.e == "1,234.56 €"
    assert row.p == "0.00%"


def test_pages_partition_the_ranking(edge):
    ranking = [r.cod_incidencia for r in margin.gross_margin(edge).collect()]
    pages = []
    for page in (1, 2, 3):
        pages += [r.cod_incidencia for r in margin.page_of_ranking(margin.gross_margin(edge), page, 2).orderBy("position").collect()]
    assert pages == ranking
    assert margin.page_of_ranking(margin.gross_margin(edge), 4, 2).count() == 0


def test_exact_sum_keeps_every_digit(spark):
    from pyspark.sql import functions as F

    from jobledger.functions.money import exact_sum

    values = ["0.0001", "9999999999.99", "-0.0049", "123.4567", None]
    df = spark.createDataFrame([(Decimal(v) if v else None,) for v in values], "a decimal(25,4)")
    got = df.agg(exact_sum(F.col("a"))).first()[0]
    assert got == sum(Decimal(v) for v in values if v)
    assert df.where("a is null").agg(exact_sum(F.col("a"))).first()[0] is None


def test_latest_orders_on_a_projection(edge_repeated):
    from jobledger.operators.dedupe import latest_orders

    slim = edge_repeated.work_orders.select("cod_incidencia", "estado", "fecha_finalizacion", "cliente")
    rows = {r.cod_incidencia: r.estado for r in latest_orders(slim, ["estado", "cliente"]).collect()}
    assert rows[2] == "Finalizado" and len(rows) == 5


def test_reading_on_from_a_row_gives_the_whole_ranking(edge):
    ranking = margin.gross_margin(edge)
    rows = ranking.limit(1).collect()
    while more := margin.ranking_after(ranking, rows[-1].margen_bruto, rows[-1].cod_incidencia, 2).collect():
        rows += more
    assert rows == ranking.collect()
