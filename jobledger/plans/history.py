"""Validity periods of customer and site attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobledger.functions.text import plain_upper
from jobledger.operators.blocks import BlockStore, block_of, touched_blocks
from jobledger.session import written

#: Attributes of each dimension by their name in the history, with the columns they come from.
ATTRIBUTES = {
    "cliente": {"nombre": "cliente", "cif": "cif"},
    "sede": {
        "nombre": "sede",
        "direccion_sede": "direccion_sede",
        "localidad_sede": "localidad_sede",
        "cp_sede": "cp_sede",
        "provincia_sede": "provincia_sede",
        "cod_cliente": "cod_cliente",
    },
}
NAMES = ("nombre", "cif", "direccion_sede", "localidad_sede", "cp_sede", "provincia_sede", "cod_cliente")
_VALUES = ", ".join(f"{name} {'long' if name == 'cod_cliente' else 'string'}" for name in NAMES)
OBSERVATIONS = f"dimension string, codigo long, seen timestamp_ntz, {_VALUES}"
HISTORY = f"dimension string, codigo long, {_VALUES}, valid_from timestamp_ntz, valid_to timestamp_ntz"
#: Codes of one stored block.
CODES_PER_BLOCK = 1000


def observations(work_orders: DataFrame) -> DataFrame:
    """What the orders say of their customer and site at the time they were reported.

    One row per dimension, code and time. Text is trimmed, without accents and upper-cased, and a
    blank says nothing. Of several values at one time the greatest counts.
    """
    entries = []
    for dimension, columns in ATTRIBUTES.items():
        values = [
            (F.lit(None) if name not in columns else F.col(columns[name]) if name == "cod_cliente" else plain_upper(F.col(columns[name])))
            .cast("long" if name == "cod_cliente" else "string")
            .alias(name)
            for name in NAMES
        ]
        entries.append(F.struct(F.lit(dimension).alias("dimension"), F.col(f"cod_{dimension}").alias("codigo"), *values))
    found = work_orders.select(F.col("fecha_incidencia").alias("seen"), F.inline(F.array(*entries)))
    known = found.where("codigo is not null and seen is not null").groupBy("dimension", "codigo", "seen")
    return known.agg(*[F.max(name).alias(name) for name in NAMES])


def _changes(seen: DataFrame, group: list[str]) -> DataFrame:
    """Carries every attribute on within each group, and keeps the first row and those that change one."""
    by_time = Window.partitionBy(*group).orderBy("seen")
    carried = seen.withColumns({name: F.last(name, ignorenulls=True).over(by_time) for name in NAMES})
    state = F.struct(*NAMES)
    return carried.withColumn("_before", F.lag(state).over(by_time)).where(~state.eqNullSafe(F.col("_before"))).drop("_before")


def periods(seen: DataFrame) -> DataFrame:
    """The longest periods without a change of each code, from its observations.

    Each day of a code is first reduced to its changes, so a code that very many orders carry is
    spread over as many tasks as there are days.
    """
    per_day = _changes(seen.withColumn("_day", F.to_date("seen")), ["dimension", "codigo", "_day"])
    found = _changes(per_day, ["dimension", "codigo"])
    following = F.lead("seen").over(Window.partitionBy("dimension", "codigo").orderBy("seen"))
    return found.select("dimension", "codigo", *NAMES, F.col("seen").alias("valid_from"), following.alias("valid_to"))


def current_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history below ``folder``; empty before the first export."""
    return BlockStore(spark, folder).rows("history", HISTORY)


def update_history(spark: SparkSession, work_orders: DataFrame, folder: str) -> DataFrame:
    """Merges an export into the stored history and returns it.

    Rows may come in any order and more than once. The observations are stored too: a late row
    can split a period only where it is known when the old value was seen again. Codes whose
    block the export doesn't touch stay as they are.
    """
    store = BlockStore(spark, folder)
    block = block_of("codigo", CODES_PER_BLOCK)
    new = written(observations(work_orders).select("*", block), "observations")
    columns = [c for c in new.columns if c != "block"]
    stored = store.rows("observations", OBSERVATIONS, touched_blocks(new))
    merged = stored.unionByName(new.select(*columns)).groupBy("dimension", "codigo", "seen").agg(*[F.max(name).alias(name) for name in NAMES])
    merged = written(merged, "merged_observations")
    store.finish({"observations": merged.select("*", block), "history": periods(merged).select("*", block)})
    return current_history(spark, folder)
