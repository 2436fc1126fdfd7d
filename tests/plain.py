"""Plain Python versions of the rules that reports share, for tests that recompute them."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import defaultdict


def rows_of(table, *columns):
    """The rows of a DataFrame as dictionaries."""
    return [row.asDict() for row in table.select(*columns).collect()]


def low(value):
    """Sort key that puts null below everything."""
    return (value is not None, value if value is not None else 0)


def latest(orders, *then_by):
    """The latest row of each order: greatest close time, then status, then the given columns."""
    best = {}
    for row in orders:
        key = [low(row[c]) for c in ("fecha_finalizacion", "estado", *then_by)]
        if row["cod_incidencia"] not in best or key > best[row["cod_incidencia"]][0]:
            best[row["cod_incidencia"]] = key, row
    return {cod: row for cod, (_, row) in best.items()}


def no_accents(text):
    plain = unicodedata.normalize("NFD", text)
    return "".join(c for c in plain if not unicodedata.combining(c))


def upper(text):
    """Trimmed, without accents, upper-cased; None if blank."""
    return no_accents((text or "").strip(" ")).upper() or None


def part(code):
    code = (code or "").strip(" ")
    return code if code not in ("", "0") else None


def once(rows, key):
    """Rows that share a key once, and all rows without one."""
    seen = {}
    for n, row in enumerate(rows):
        seen.setdefault((row[key],) if row[key] is not None else (None, n), row)
    return list(seen.values())


def clock(text):
    """The time that labor text names, or None."""
    text = (text or "").strip(" ")
    if not re.fullmatch(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d)?", text, re.ASCII):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def margins(labor, materials, trips):
    """Exact (labor, materials, travel) margin of each order with lines."""
    out = defaultdict(lambda: [0, 0, 0])
    for row in once(labor, "cod_mano_obra"):
        out[row["cod_incidencia"]][0] += (row["venta"] or 0) - (row["coste"] or 0)
    for row in materials:
        units = row["unidades"] or 0
        out[row["cod_incidencia"]][1] += units * (row["precio_venta"] or 0) - units * (row["precio_coste"] or 0)
    for row in once(trips, "cod_desplazamiento"):
        out[row["cod_incidencia"]][2] += (row["precio_venta"] or 0) - (row["precio_coste"] or 0)
    return out
