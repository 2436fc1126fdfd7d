"""Customer names that differ only by typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.operators.dedupe import ORDER_KEY
from jobledger.session import written

#: Most single-character changes between two names, and characters of the shorter name for each.
MOST_CHANGES = 2
CHARACTERS_PER_CHANGE = 5
#: Names up to this length are compared by what is left when characters are dropped.
SHORT = 100
_PIECE = 32


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))


def _rests(name: Column) -> Column:
    """Hashes of the name with up to ``MOST_CHANGES`` characters dropped, as far as it may change.

    Two names that are one change apart are equal after dropping one character from each or from
    one of them, and two changes need two.
    """
    length = F.length(name)
    one = F.transform(F.sequence(F.lit(1), length), lambda at: _without(name, at))
    two = F.flatten(
        F.transform(
            F.sequence(F.lit(1), length - 1),
            lambda at: F.transform(F.sequence(at, length - 1), lambda then: F.xxhash64(_without(_without(name, at), then))),
        )
    )
    rests = F.concat(F.array(F.xxhash64(name)), F.transform(one, lambda x: F.xxhash64(x)))
    return F.when(length >= MOST_CHANGES * CHARACTERS_PER_CHANGE, F.concat(rests, two)).otherwise(rests)


def _pieces(name: Column) -> Column:
    """Hashes of three pieces of a long name, each also moved by up to two places.

    Two changes leave one of the three pieces as it is, though it may have moved.
    """
    keys = [
        F.xxhash64(F.lit(number), F.substring(name, number * _PIECE + 1 + moved, _PIECE))
        for number in range(MOST_CHANGES + 1)
        for moved in range(-MOST_CHANGES, MOST_CHANGES + 1)
        if number * _PIECE + moved >= 0
    ]
    return F.array(*keys)


def customer_name_matches(work_orders: DataFrame) -> DataFrame:
    """Pairs of customer names that are at most two typing errors apart.

    Columns: ``nombre_a`` and ``nombre_b`` (the smaller first), ``distancia`` (characters inserted,
    deleted or replaced; at most 2, and at most a fifth of the shorter name) and the orders that
    carry each name, ``n_orders_a`` and ``n_orders_b``. Outer spaces and letter case don't matter.

    Names meet only where they have a key in common (see ``_rests``), so names that merely begin
    alike are never compared. For very long names, longer pieces serve as keys.
    """
    named = work_orders.select(F.lower(F.trim("cliente")).alias("name"), ORDER_KEY).where("name <> ''")
    names = written(named.distinct().groupBy("name").agg(F.count(ORDER_KEY).alias("n_orders")), "customer_names")
    length = F.length("name")
    name = F.col("name")
    short = names.where(length.between(CHARACTERS_PER_CHANGE, SHORT + MOST_CHANGES)).select("name", "n_orders", F.explode(F.array_distinct(_rests(name))).alias("key"))
    long = names.where(length > SHORT - MOST_CHANGES).select("name", "n_orders", F.explode(F.array_distinct(_pieces(name))).alias("key"))
    keys = written(short.unionByName(long), "name_keys")
    a, b = (keys.select("key", F.col("name").alias(f"nombre_{x}"), F.col("n_orders").alias(f"n_orders_{x}")) for x in "ab")
    pairs = a.join(b, "key").where("nombre_a < nombre_b").drop("key").distinct()
    changes = F.levenshtein("nombre_a", "nombre_b", MOST_CHANGES)
    near = pairs.withColumn("distancia", changes).where(
        (F.col("distancia") >= 0) & (F.col("distancia") * CHARACTERS_PER_CHANGE <= F.least(F.length("nombre_a"), F.length("nombre_b")))
    )
    return near.select("nombre_a", "nombre_b", "distancia", "n_orders_a", "n_orders_b")
