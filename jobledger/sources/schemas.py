"""Fixed schemas of the five job-system exports.

Column names are the export headers, lower-cased. Money is ``decimal(12,2)`` euros and
times are zoneless. Labor start and end stay raw text, because the analytics must tell a
missing date from an unparsable one.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


WORK_ORDERS = _struct(
    ("cod_incidencia", LongType()),
    ("num_intervencion", StringType()),
    ("orden_servicio", StringType()),
    ("numero_pedido", StringType()),
    ("cod_tipo", LongType()),
    ("tipo", StringType()),
    ("cod_sintoma", LongType()),
    ("sintoma", StringType()),
    ("cod_departamento", LongType()),
    ("departamento", StringType()),
    ("cod_estado", LongType()),
    ("estado", StringType()),
    ("cod_prioridad", LongType()),
    ("prioridad", StringType()),
    ("es_cita", StringType()),
    ("fecha_incidencia", TimestampNTZType()),
    ("fecha_asignacion", DateType()),
    ("hora_asignacion", StringType()),
    ("fecha_fin_asig", DateType()),
    ("hora_fin_asignacion", StringType()),
    ("fecha_finalizacion", TimestampNTZType()),
    ("duracion_planificada", StringType()),
    ("cod_cliente", LongType()),
    ("cliente", StringType()),
    ("cif", StringType()),
    ("cod_agente", LongType()),
    ("nombre_agente", StringType()),
    ("cod_sede", LongType()),
    ("sede", StringType()),
    ("direccion_sede", StringType()),
    ("localidad_sede", StringType()),
    ("cp_sede", StringType()),
    ("provincia_sede", StringType()),
    ("cod_responsable", LongType()),
    ("responsable", StringType()),
    ("cod_tecnico", LongType()),
    ("nombre_tecnico", StringType()),
    ("codigos_personal", StringType()),
    ("nombres_personal", StringType()),
    ("tipo_mantenimiento", StringType()),
    ("vinculado_obra", StringType()),
    ("vinculado_mantenimiento", StringType()),
    ("arealizar", StringType()),
    ("notas_internas", StringType()),
    ("notas_aviso", StringType()),
    ("a_realizar", StringType()),
    ("realizado", StringType()),
    ("req_informe", StringType()),
    ("obs_informe", StringType()),
    ("req_presupuesto", StringType()),
    ("obs_presupuesto", StringType()),
)

LABOR = _struct(
    ("cod_mano_obra", LongType()),
    ("cod_incidencia", LongType()),
    ("cod_usuario", StringType()),
    ("usuario", StringType()),
    ("fecha_inicio", StringType()),
    ("fecha_fin", StringType()),
    ("cod_categoria_mobra", LongType()),
    ("categoria_mano_obra", StringType()),
    ("coste", MONEY),
    ("venta", MONEY),
)

MATERIALS = _struct(
    ("cod_incidencia", LongType()),
    ("cod_usuario", StringType()),
    ("usuario", StringType()),
    ("cod_pieza", StringType()),
    ("referencia", StringType()),
    ("descripcion", StringType()),
    ("marca", StringType()),
    ("modelo", StringType()),
    ("unidades", MONEY),
    ("precio_coste", MONEY),
    ("precio_venta", MONEY),
    ("descuento", MONEY),
)

TRIPS = _struct(
    ("cod_desplazamiento", LongType()),
    ("cod_incidencia", LongType()),
    ("cod_obra", LongType()),
    ("cod_zona", LongType()),
    ("nombre_zona", StringType()),
    ("cod_usuario", StringType()),
    ("usuario", StringType()),
    ("precio_coste", MONEY),
    ("precio_venta", MONEY),
    ("fecha_hora", TimestampNTZType()),
)

ZONE_FLOORS = _struct(
    ("cod_zona", LongType()),
    ("nombre_zona", StringType()),
    ("precio_minimo", MONEY),
)

SCHEMAS: dict[str, StructType] = {
    "work_orders": WORK_ORDERS,
    "labor": LABOR,
    "materials": MATERIALS,
    "trips": TRIPS,
    "zone_floors": ZONE_FLOORS,
}

# Natural key of each keyed export; material lines have none (see operators.identity).
KEYS: dict[str, str] = {
    "work_orders": "cod_incidencia",
    "labor": "cod_mano_obra",
    "trips": "cod_desplazamiento",
}

# Defaults the source system gives to omitted columns.
DEFAULTS: dict[str, dict[str, str]] = {
    "work_orders": {
        "duracion_planificada": "00:00",
        "vinculado_obra": "NO",
        "vinculado_mantenimiento": "NO",
        "req_informe": "NO",
        "req_presupuesto": "NO",
    },
}
