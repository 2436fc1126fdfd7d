"""Order status domains and the closed/pending classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses of a finished job, and of a job still waiting for work, exactly as the job
# system spells them. Matching is exact: case and spaces matter.
CLOSED_STATUSES = ("Finalizado", "Albaranado", "No facturar", "Anulado")
PENDING_STATUSES = ("Asignado", "Preasignada", "Sin Asignar", "Pendiente")

# Documented job types and provinces, used to flag values outside the known lists.
JOB_TYPES = (
    "Accion Correctiva",
    "Mantenimiento Preventivo",
    "Presupuesto",
    "Obra",
    "Visita Tecnica (No Facturable)",
)
PROVINCES = ("Málaga", "Sevilla", "Almería", "Cádiz", "Granada", "Huelva", "Córdoba", "Melilla", "Madrid")

CORRECTIVE = "Accion Correctiva"
PREVENTIVE = "Mantenimiento Preventivo"


def is_closed(estado: Column) -> Column:
    """True for a closed status; false for anything else, null included."""
    return F.coalesce(estado.isin(*CLOSED_STATUSES), F.lit(False))


def is_pending(estado: Column) -> Column:
    """True for one of the four pending statuses; unknown and null values are neither."""
    return F.coalesce(estado.isin(*PENDING_STATUSES), F.lit(False))


def status_class(estado: Column) -> Column:
    """'Cerrada' for a closed status, otherwise 'Pendiente' (unknown and null included)."""
    return F.when(is_closed(estado), F.lit("Cerrada")).otherwise(F.lit("Pendiente"))
