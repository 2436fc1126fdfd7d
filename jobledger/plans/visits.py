"""Visits: which labor entry a trip served, and how soon a site breaks down again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.hours import parse_wallclock
from jobledger.functions.status import CORRECTIVE
from jobledger.operators.dedupe import ORDER_KEY, distinct_lines, latest_orders
from jobledger.session import written

#: Longest time between a trip and the labor entry it served.
MOST_HOURS = 12
_HOUR = 3_600_000_000  # microseconds
HORIZONS = (30, 90, 365)


def labor_visits(labor: DataFrame) -> DataFrame:
    """Labor entries with a readable start, each once: key, order, user, ``inicio`` and ``fin``.

    An end that is unreadable or before the start counts as the start.
    """
    start = parse_wallclock(F.col("fecha_inicio"))
    entries = labor.select("cod_mano_obra", ORDER_KEY, "cod_usuario", start.alias("inicio"), F.greatest(start, parse_wallclock(F.col("fecha_fin"))).alias("fin"))
    return distinct_lines(entries.where("inicio is not null"), "cod_mano_obra")


def _micros(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def match_trips(trips: DataFrame, visits: DataFrame) -> DataFrame:
    """Every trip with the labor entry it served: the nearest of its order and user.

    Columns: ``cod_desplazamiento, cod_incidencia, cod_usuario, fecha_hora, precio_venta`` of the
    trip; ``cod_mano_obra``, ``inicio`` and ``minutos`` (0 within the entry) of the entry, null
    without one. Equally near entries are settled by the earlier start, then the smaller key.

    Trips and entries meet in slots of time, not per order, which spreads an order with very
    many lines. Slots are as long as the entry (next power of two), so an entry of any length
    lies in two slots or three; a trip looks in its slot of each length that occurs.
    """
    own = trips.select("cod_desplazamiento", ORDER_KEY, "cod_usuario", "fecha_hora", "precio_venta")
    numbered = written(distinct_lines(own, "cod_desplazamiento").withColumn("_row", F.monotonically_increasing_id()), "trips")
    reach = MOST_HOURS * _HOUR
    first, last = _micros(F.col("inicio")), _micros(F.col("fin"))
    length = F.ceil(F.log2((last - first + 2 * reach) / reach)).cast("int")
    entries = written(
        visits.where(F.col(ORDER_KEY).isNotNull() & F.col("cod_usuario").isNotNull()).select(
            "*", first.alias("_first"), last.alias("_last"), length.alias("_length")
        ),
        "visits",
    )
    lengths = [row[0] for row in entries.select("_length").distinct().collect()]  # a few dozen at most

    def slot(time: Column, length: Column) -> Column:
        return F.floor(time / (F.pow(F.lit(2), length) * reach)).cast("long")

    near = F.explode(F.sequence(slot(F.col("_first") - reach, F.col("_length")), slot(F.col("_last") + reach, F.col("_length"))))
    entries = entries.withColumn("_slot", near).drop("fin")
    looked = F.array(*[F.struct(F.lit(n).alias("_length"), slot(_micros(F.col("fecha_hora")), F.lit(n)).alias("_slot")) for n in lengths])
    looking = numbered.select("_row", ORDER_KEY, "cod_usuario", _micros(F.col("fecha_hora")).alias("_time"), F.inline(looked)) if lengths else None
    out = [*own.columns, "cod_mano_obra", "inicio", "minutos"]
    if looking is None:
        none = [F.lit(None).cast(kind).alias(name) for name, kind in zip(out[-3:], ("long", "timestamp_ntz", "double"))]
        return numbered.select(*own.columns, *none)
    distance = F.greatest(F.col("_first") - F.col("_time"), F.col("_time") - F.col("_last"), F.lit(0))
    nearest = F.struct(distance.alias("away"), "inicio", F.col("cod_mano_obra").isNull().alias("keyless"), "cod_mano_obra")
    served = (
        looking.join(entries, [ORDER_KEY, "cod_usuario", "_length", "_slot"])
        .where(distance <= reach)
        .groupBy("_row")
        .agg(F.min(nearest).alias("_entry"))
    )
    minutes = (F.col("_entry.away") / (_HOUR / 60)).alias("minutos")
    return numbered.join(served, "_row", "left").select(*own.columns, "_entry.cod_mano_obra", "_entry.inicio", minutes)


def visits_without_billed_trip(visits: DataFrame, matches: DataFrame) -> DataFrame:
    """Labor entries that no trip with a sale price served, whose travel needs a justification."""
    billed = matches.where("precio_venta > 0 and inicio is not null").select(ORDER_KEY, "cod_usuario", "cod_mano_obra", "inicio").distinct()
    same = [visits[c].eqNullSafe(billed[c]) for c in billed.columns]
    return visits.join(billed, same[0] & same[1] & same[2] & same[3], "left_anti")


def failure_intervals(work_orders: DataFrame) -> DataFrame:
    """How likely a customer's site breaks down again within 30, 90 and 365 days.

    One row per ``cod_cliente``: ``n_averias`` (breakdowns), ``n_abiertos`` (sites still waiting
    for their next one) and ``p_30, p_90, p_365``. Breakdowns of one site on one day are one. The
    time since a site's last breakdown counts as far as it went (a product-limit estimate), so
    sites that hold are not taken for sites without data.
    """
    columns = ["tipo", "fecha_incidencia", "cod_cliente", "cod_sede"]
    orders = latest_orders(work_orders, columns, then_by=columns).where(F.col("tipo") == CORRECTIVE)
    days = orders.select("cod_cliente", "cod_sede", F.to_date("fecha_incidencia").alias("dia")).dropna().distinct()
    days = written(days, "breakdowns")
    following = F.lead("dia").over(Window.partitionBy("cod_cliente", "cod_sede").orderBy("dia"))
    spans = days.select("cod_cliente", "dia", following.alias("next"))
    end = F.coalesce("next", days.select(F.max("dia")).scalar())
    lengths = (
        spans.groupBy("cod_cliente", F.datediff(end, "dia").alias("days"))
        .agg(F.count("*").alias("n"), F.count("next").alias("failed"))
        .withColumn("at_risk", F.sum("n").over(Window.partitionBy("cod_cliente").orderBy(F.desc("days"))))
    )
    steps = F.sort_array(F.collect_list(F.when((F.col("days") > 0) & (F.col("days") <= max(HORIZONS)) & (F.col("failed") > 0), F.struct("days", "failed", "at_risk"))))

    def failing(horizon: int) -> Column:
        holds = F.aggregate(
            F.filter("_steps", lambda x: x["days"] <= horizon), F.lit(1.0), lambda p, x: p * (1 - x["failed"] / x["at_risk"])
        )
        return (1 - holds).alias(f"p_{horizon}")

    totals = lengths.groupBy("cod_cliente").agg(F.sum("n").alias("n_averias"), F.sum(F.col("n") - F.col("failed")).alias("n_abiertos"), steps.alias("_steps"))
    return totals.select("cod_cliente", "n_averias", "n_abiertos", *[failing(h) for h in HORIZONS])
