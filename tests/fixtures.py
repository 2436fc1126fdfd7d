"""A small invented set of exports that exercises the edge cases.

Every row here is made up for the tests: names, codes and amounts mean nothing. Times are
on 2026-01-05. Unlisted columns are null.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from jobledger.sources.schemas import LABOR, MATERIALS, TRIPS, WORK_ORDERS, ZONE_FLOORS
from jobledger.sources.tables import Tables

DAY = "2026-01-05T"


def _rows(schema, rows: list[dict]) -> list[tuple]:
    return [tuple(r.get(f.name) for f in schema.fields) for r in rows]


def _df(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_rows(schema, rows), schema)


def _order(cod, estado, provincia, cliente, duracion, **extra) -> dict:
    row = {
        "cod_incidencia": cod,
        "estado": estado,
        "provincia_sede": provincia,
        "cliente": cliente,
        "duracion_planificada": duracion,
        "fecha_incidencia": dt.datetime(2026, 1, 5, 8, 0),
    }
    row.update(extra)
    return row


def _labor(cod, order, start, end, coste, venta) -> dict:
    return {
        "cod_mano_obra": cod,
        "cod_incidencia": order,
        "cod_usuario": "7",
        "fecha_inicio": start,
        "fecha_fin": end,
        "cod_categoria_mobra": 1,
        "categoria_mano_obra": "Oficial",
        "coste": Decimal(coste),
        "venta": Decimal(venta),
    }


def _material(order, pieza, unidades, coste, venta, descuento) -> dict:
    return {
        "cod_incidencia": order,
        "cod_pieza": pieza,
        "descripcion": f"pieza {pieza}",
        "unidades": Decimal(unidades),
        "precio_coste": Decimal(coste),
        "precio_venta": Decimal(venta),
        "descuento": Decimal(descuento),
    }


def _trip(cod, order, coste, venta, zona=1) -> dict:
    return {
        "cod_desplazamiento": cod,
        "cod_incidencia": order,
        "cod_obra": 0,
        "cod_zona": zona,
        "nombre_zona": "ZONA",
        "cod_usuario": "7",
        "precio_coste": Decimal(coste),
        "precio_venta": Decimal(venta),
        "fecha_hora": dt.datetime(2026, 1, 5, 7, 30),
    }


ORDERS = [
    _order(1, "Finalizado", "Málaga", "A", "01:30"),
    _order(2, "Asignado", "MÁLAGA", "A", "64:00"),
    _order(3, "Anulado", "Malaga", "B", None),
    _order(4, "Revisar", "Cádiz", "B", "01:30:00"),
    _order(5, None, "Cádiz", "C", "abc"),
]

LABOR_ROWS = [
    _labor(1, 1, DAY + "08:00:00", DAY + "10:30:00", "40", "75"),
    _labor(2, 1, DAY + "09:00:00", DAY + "10:00:00", "20", "30"),
    _labor(3, 2, DAY + "12:00:00", DAY + "11:00:00", "30", "30"),
    _labor(4, 4, "bad", DAY + "10:00:00", "10", "10"),
    _labor(5, 99, DAY + "08:00:00", DAY + "09:00:00", "5", "8"),
]

MATERIAL_ROWS = [
    _material(1, "501", "2", "10", "15", "10"),
    _material(1, "0", "1", "0", "0", "0"),
    _material(5, "501", "0", "10", "15", "0"),
]

TRIP_ROWS = [
    _trip(1, 1, "19", "0"),
    _trip(2, 1, "19", "30"),
    _trip(3, 2, "25", "0"),
]

FLOORS = [
    {"cod_zona": 1, "nombre_zona": "ZONA", "precio_minimo": Decimal("20.00")},
]


def edge_tables(spark: SparkSession, with_repeats: bool = False) -> Tables:
    """The edge-case exports; ``with_repeats`` adds re-exported rows that must not count twice.

    The repeats are: an exact copy of order 3, a later export of order 2 that closed it,
    a copy of labor entry 1, a copy of trip 3, and a trip without an order key.
    """
    orders, labor, mats, trips = list(ORDERS), list(LABOR_ROWS), list(MATERIAL_ROWS), list(TRIP_ROWS)
    if with_repeats:
        orders.append(ORDERS[2])
        orders.append(_order(2, "Finalizado", "MÁLAGA", "A", "64:00", fecha_finalizacion=dt.datetime(2026, 1, 6, 9, 0)))
        labor.append(LABOR_ROWS[0])
        trips.append(TRIP_ROWS[2])
        trips.append(_trip(4, None, "11", "0"))
    return Tables(
        work_orders=_df(spark, WORK_ORDERS, orders),
        labor=_df(spark, LABOR, labor),
        materials=_df(spark, MATERIALS, mats),
        trips=_df(spark, TRIPS, trips),
        zone_floors=_df(spark, ZONE_FLOORS, FLOORS),
    )


def as_dicts(df: DataFrame, key: str | None = None) -> dict | list:
    """Collected rows as plain dicts, keyed by ``key`` when given."""
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return {r[key]: r for r in rows} if key else rows
