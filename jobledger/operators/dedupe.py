"""Resolving repeated rows: the latest row of an order, and child lines counted once.

The order export may carry a key several times (a re-export, or a later status of the
same job). The row that counts is the latest: greatest ``fecha_finalizacion`` (null
lowest), then greatest ``estado`` (null lowest). Rows still tied are ordered by a 64-bit
fingerprint of their code and date columns, then by the selected columns, so every
analysis picks the same row and the choice never depends on partitioning.

Labor and trip exports may repeat a line; rows sharing ``cod_mano_obra`` or
``cod_desplazamiento`` are identical copies and count once. Material lines have no key and
every line counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_KEY = "cod_incidencia"
_LATEST_FIRST = ("fecha_finalizacion", "estado")
# Narrow columns whose fingerprint breaks the remaining ties between rows of one key.
TIE_COLUMNS = (
    "cod_tipo",
    "cod_sintoma",
    "cod_departamento",
    "cod_estado",
    "cod_prioridad",
    "fecha_incidencia",
    "fecha_asignacion",
    "fecha_fin_asig",
    "cod_cliente",
    "cod_agente",
    "cod_sede",
    "cod_responsable",
    "cod_tecnico",
)


def latest_orders(work_orders: DataFrame, columns: Sequence[str] = (), then_by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``cod_incidencia``: its latest row, limited to ``columns``.

    Rows that tie are compared by the columns of ``then_by`` (some of ``columns``) before
    the fingerprint. Planned as a top-1 per key: Spark runs a partial ``WindowGroupLimit``
    before the shuffle, so repeated keys are reduced map-side, and the output stays
    hash-partitioned by the order key for the joins that follow. Only the named columns are
    read.
    """
    wanted = [c for c in columns if c != ORDER_KEY]
    helpers = [c for c in _LATEST_FIRST if c not in wanted]
    ordering = [F.col(c).desc_nulls_last() for c in (*_LATEST_FIRST, *then_by)]
    ordering.append(F.col("_tie").desc())
    ordering += [F.col(c).desc_nulls_last() for c in wanted if c not in _LATEST_FIRST]
    window = Window.partitionBy(ORDER_KEY).orderBy(*ordering)
    present = [c for c in TIE_COLUMNS if c in work_orders.columns]
    tie = (F.xxhash64(*[F.col(c) for c in present]) if present else F.lit(0).cast("bigint")).alias("_tie")
    ranked = work_orders.select(ORDER_KEY, *wanted, *helpers, tie).withColumn("_rank", F.row_number().over(window))
    return ranked.where(F.col("_rank") == 1).select(ORDER_KEY, *wanted)


def order_keys(work_orders: DataFrame) -> DataFrame:
    """The distinct order keys of the order export."""
    return work_orders.select(ORDER_KEY).where(F.col(ORDER_KEY).isNotNull()).distinct()


def distinct_lines(lines: DataFrame, key: str) -> DataFrame:
    """Counts each keyed line once; lines with a null key are each kept.

    Rows sharing a key are identical copies, so a ``distinct`` over the (already pruned)
    columns equals a de-duplication by key. It plans as a hash aggregate with a map-side
    partial step and shuffles on the whole row, which spreads evenly even when one order
    holds a large share of the lines.
    """
    keyed = lines.where(F.col(key).isNotNull()).distinct()
    return keyed.unionByName(lines.where(F.col(key).isNull()))
