"""Master customer list: codes that stand for the same customer, under one master code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.operators.components import components
from jobledger.operators.dedupe import ORDER_KEY
from jobledger.session import written


def customer_master(work_orders: DataFrame) -> DataFrame:
    """Every customer code with its master: ``cod_cliente, cod_maestro, n_codes, n_orders``.

    Codes are one customer if they share a tax id or a name, also through other codes.
    Outer spaces and letter case do not matter; a blank value links nothing. The master is
    the smallest code of a customer, and ``n_orders`` counts the orders of all its codes.

    Each code is linked with the smallest code of every value it carries, so a value shared
    by very many codes gives one link per code and not one per pair.
    """
    named = F.struct(F.lit("cif").alias("kind"), F.lower(F.trim("cif")).alias("value"))
    called = F.struct(F.lit("cliente").alias("kind"), F.lower(F.trim("cliente")).alias("value"))
    known = work_orders.where(F.col("cod_cliente").isNotNull())
    identities = written(
        known.select("cod_cliente", F.inline(F.array(named, called))).where("value <> ''").distinct(), "identities"
    )
    lowest = identities.groupBy("kind", "value").agg(F.min("cod_cliente").alias("low"))
    links = (
        identities.join(lowest, ["kind", "value"])
        .where("low < cod_cliente")
        .select(F.col("cod_cliente").alias("high"), "low")
    )
    masters = components(links).withColumnsRenamed({"node": "cod_cliente", "component": "_lower"})
    orders = known.select("cod_cliente", ORDER_KEY).distinct()
    codes = (
        orders.select("cod_cliente")
        .distinct()
        .join(masters, "cod_cliente", "left")
        .select("cod_cliente", F.coalesce("_lower", "cod_cliente").alias("cod_maestro"))
    )
    totals = (
        orders.join(codes, "cod_cliente")
        .groupBy("cod_maestro")
        .agg(F.count_distinct("cod_cliente").alias("n_codes"), F.count_distinct(ORDER_KEY).alias("n_orders"))
    )
    return codes.join(totals, "cod_maestro").select("cod_cliente", "cod_maestro", "n_codes", "n_orders")
