"""The risk that an order ends at a loss, from what is known when it is reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.status import is_closed
from jobledger.operators.dedupe import ORDER_KEY, latest_orders
from jobledger.operators.ledger import ledger, order_totals, total_cost, total_sale
from jobledger.plans.insights import province_name
from jobledger.sources.tables import Tables

#: A group's own share of losses weighs as much as the general one from this many orders on.
PRIOR_ORDERS = 200


def margin_risk(tables: Tables, prior_orders: int = PRIOR_ORDERS) -> DataFrame:
    """Every order with its outcome and its predicted risk: ``cod_incidencia, perdida, p_perdida``.

    The prediction is the share of losses among closed orders of the same job type, priority
    and province, drawn towards the share of all closed orders where the group is small.
    Orders whose key is divisible by 5 are left out of these shares and can measure the
    error. ``perdida`` is null for open orders.
    """
    latest = latest_orders(tables.work_orders, ["estado", "cod_tipo", "cod_prioridad", "provincia_sede"])
    outcome = order_totals(ledger(tables)).select(ORDER_KEY, (total_cost() > total_sale()).alias("_loss"))
    orders = latest.join(outcome, ORDER_KEY, "left").select(
        ORDER_KEY,
        F.when(is_closed(F.col("estado")), F.coalesce("_loss", F.lit(False))).alias("perdida"),
        # One text per group, so that orders without a type or province form groups too.
        F.concat_ws(
            "|",
            F.coalesce(F.col("cod_tipo").cast("string"), F.lit("?")),
            F.coalesce(F.col("cod_prioridad").cast("string"), F.lit("?")),
            F.coalesce(province_name(F.col("provincia_sede")), F.lit("?")),
        ).alias("_group"),
    )
    learned = orders.where(F.col("perdida").isNotNull() & (F.col(ORDER_KEY) % 5 != 0))
    general = F.coalesce(learned.select(F.avg(F.col("perdida").cast("double"))).scalar(), F.lit(0.5))
    groups = learned.groupBy("_group").agg(F.count("*").alias("_n"), F.count_if("perdida").alias("_losses"))
    losses, seen = F.coalesce("_losses", F.lit(0)), F.coalesce("_n", F.lit(0))
    return orders.join(groups, "_group", "left").select(
        ORDER_KEY, "perdida", ((losses + general * prior_orders) / (seen + prior_orders)).alias("p_perdida")
    )
