"""Drawing a bounded training sample from a table of any size."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

_PARTS = 1 << 30


def crc_fold(doc_id: str, parts: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def bounded_sample(rows: DataFrame, id_col: str, most: int) -> pa.Table:
    """About ``most`` rows (all, if there are fewer), chosen by a hash of the id, in id order."""
    total = rows.count()
    share = math.ceil(_PARTS * min(1.0, most / max(1, total)))
    chosen = rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(_PARTS)) < share)
    return chosen.toArrow().sort_by(id_col)
