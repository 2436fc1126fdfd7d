"""Plans open jobs into the coming working days of their technicians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.hours import planned_hours
from jobledger.operators.dedupe import ORDER_KEY, latest_orders
from jobledger.session import written

ASSIGNED = ("Asignado", "Preasignada")
#: Minutes of a working day.
DAY = 480
#: Jobs, or stretches of days, that are fitted together at a time.
STRETCH = 500


def _fitted(items: str) -> Column:
    """Places items one after the other: on the last day if they fit there, else on the next.

    Each item has the minutes of its ``first`` and ``last`` day and its number of ``days``. The
    result is such an item again, with the day on which every one ``starts``.
    """

    def place(plan: Column, x: Column) -> Column:
        fits = plan["last"] + x["first"] <= DAY
        start = F.when(fits, plan["days"]).otherwise(plan["days"] + 1)
        last = F.when(fits & (x["days"] == 1), plan["last"] + x["last"]).otherwise(x["last"])
        opening = F.when(fits, plan["last"] + x["first"]).otherwise(x["first"])
        return F.struct(
            F.when(start == 1, opening).otherwise(plan["first"]).alias("first"),
            last.alias("last"),
            (start + x["days"] - 1).alias("days"),
            F.array_append(plan["starts"], start).alias("starts"),
        )

    number = F.lit(0).cast("long")
    nothing = F.struct(number.alias("first"), F.lit(DAY).cast("long").alias("last"), number.alias("days"), F.array().cast("array<long>").alias("starts"))
    return F.aggregate(items, nothing, place)


def dispatch_plan(work_orders: DataFrame) -> DataFrame:
    """The working day, from 1, on which each assigned open job starts.

    One row per job: ``cod_incidencia, cod_tecnico, localidad_sede, urgente, horas, dia``. A
    technician does urgent jobs first, and those of one town together. A job without a planned
    duration takes an hour. A day holds 8 hours; a longer job has its days to itself.

    Jobs are fitted into days in stretches of ``STRETCH``, then the stretches like jobs: the last
    day of one and the first of the next become one day if both fit. So no task ever holds all
    jobs of a technician.
    """
    columns = ["cod_tecnico", "prioridad", "localidad_sede", "duracion_planificada"]
    latest = latest_orders(work_orders, ["estado", *columns], then_by=columns)
    planned = planned_hours(F.col("duracion_planificada"))
    open_jobs = latest.where(F.col("estado").isin(*ASSIGNED) & F.col("cod_tecnico").isNotNull()).select(
        ORDER_KEY,
        "cod_tecnico",
        "localidad_sede",
        F.coalesce(F.col("prioridad") == "Urgente", F.lit(False)).alias("urgente"),
        F.when(planned > 0, planned).otherwise(F.lit(1.0)).alias("horas"),
    )
    in_turn = Window.partitionBy("cod_tecnico").orderBy(F.desc("urgente"), "localidad_sede", ORDER_KEY)
    jobs = written(open_jobs.withColumn("at", (F.row_number().over(in_turn) - 1).cast("long")), "open_jobs")
    minutes = F.round(F.col("horas") * 60).cast("long")
    items = jobs.select("cod_tecnico", "at", minutes.alias("first"), minutes.alias("last"), F.ceil(minutes / DAY).alias("days"))
    most, levels = jobs.agg(F.max("at")).first()[0] or 0, []
    while True:
        stretch = F.floor(F.col("at") / STRETCH).alias("stretch")
        parts = items.groupBy("cod_tecnico", stretch).agg(F.sort_array(F.collect_list(F.struct("at", "first", "last", "days"))).alias("items"))
        fitted = written(parts.select("cod_tecnico", F.col("stretch").alias("at"), _fitted("items").alias("plan")), "fitted_days")
        starts = fitted.select("cod_tecnico", F.col("at").alias("stretch"), F.posexplode("plan.starts").alias("place", "start"))
        levels.append(starts.select("cod_tecnico", (F.col("stretch") * STRETCH + F.col("place")).alias("at"), "start"))
        if most < STRETCH:
            break
        items = fitted.select("cod_tecnico", "at", "plan.first", "plan.last", "plan.days")
        most //= STRETCH
    days = levels.pop()
    while levels:
        earlier = days.select("cod_tecnico", F.col("at").alias("stretch"), (F.col("start") - 1).alias("before"))
        inner = levels.pop().withColumn("stretch", F.floor(F.col("at") / STRETCH))
        days = inner.join(earlier, ["cod_tecnico", "stretch"]).select("cod_tecnico", "at", (F.col("start") + F.col("before")).alias("start"))
    return jobs.join(days, ["cod_tecnico", "at"]).select(
        ORDER_KEY, "cod_tecnico", "localidad_sede", "urgente", "horas", F.col("start").cast("int").alias("dia")
    )
