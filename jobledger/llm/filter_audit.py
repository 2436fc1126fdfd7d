"""Shows how document filters overlap: what each removes in every order of applying them.

Each filter has a sorted posting list of the rows that fail it, per part of the corpus and
range of row numbers. A k-way merge walks the lists of one range together and gallops over
stretches that only one list holds. It counts the rows of every exact set of lists, from which
the sizes of all unions and differences follow by adding up.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from jobledger.llm.tables import stored

#: Row numbers of one range, as a power of two; bounds the length of a posting list.
RANGE_BITS = 16
#: All orders of more filters than this would be too many to list.
MOST_FILTERS = 7


def gallop(ids: Sequence[int], target: int, at: int) -> int:
    """The first place from ``at`` on whose id is not below ``target``: double the step, then halve."""
    step = 1
    while at + step < len(ids) and ids[at + step] < target:
        at += step
        step *= 2
    return bisect_left(ids, target, at, min(at + step, len(ids)))


def shared_ids(lists: Sequence[Sequence[int]]) -> Counter[int]:
    """How many ids are in exactly which of the sorted lists; list n is bit n of the key."""
    counts: Counter[int] = Counter()
    at = [0] * len(lists)
    heads = [(ids[0], n) for n, ids in enumerate(lists) if len(ids)]
    heapify(heads)
    while heads:
        lowest, n = heappop(heads)
        holders = [n]
        while heads and heads[0][0] == lowest:
            holders.append(heappop(heads)[1])
        if len(holders) > 1:
            end = at[n] + 1
        else:
            end = gallop(lists[n], heads[0][0], at[n]) if heads else len(lists[n])
        counts[sum(1 << m for m in holders)] += end - at[n]
        for m in holders:
            at[m] += end - at[n] if m == n else 1
            if at[m] < len(lists[m]):
                heappush(heads, (lists[m][at[m]], m))
    return counts


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts, keys, counts = [], [], []
        for part, n_rows, *lists in zip(*(column.to_pylist() for column in batch.columns)):
            found = shared_ids(lists)
            found[0] = n_rows - found.total()
            parts += [part] * len(found)
            keys += found.keys()
            counts += found.values()
        arrays = [pa.array(parts, batch.column(0).type), pa.array(keys, pa.int32()), pa.array(counts, pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["part", "holders", "n"])


def overlaps(rows: DataFrame, part: Column, marks: Sequence[Column]) -> DataFrame:
    """``part``, ``holders``, ``n``: rows of each part by the exact set of marks that they carry.

    Mark n is bit n of ``holders``; a null mark counts as false. A null part is a part like any
    other.
    """
    held = [F.coalesce(mark, F.lit(False)).alias(f"mark{n}") for n, mark in enumerate(marks)]
    numbered = stored(rows.select(part.alias("part"), *held, F.monotonically_increasing_id().alias("id")), "marks")
    postings = numbered.groupBy("part", F.shiftright("id", RANGE_BITS)).agg(
        F.count("*").alias("n_rows"),
        *[F.sort_array(F.collect_list(F.when(F.col(f"mark{n}"), F.col("id")))).alias(f"ids{n}") for n in range(len(marks))],
    )
    kind = numbered.schema["part"].dataType.simpleString()
    lists = postings.select("part", "n_rows", *[f"ids{n}" for n in range(len(marks))])
    found = lists.mapInArrow(_merged, f"part {kind}, holders int, n long")
    return found.groupBy("part", "holders").agg(F.sum("n").alias("n"))


def filter_orders(
    rows: DataFrame, part: Column, failures: dict[str, Column], outcomes: dict[str, Column] | None = None
) -> DataFrame:
    """What every filter removes at every step of every order, in each part of a table.

    ``failures`` says for each filter, named by one letter, which rows fail it. One row per part,
    ``filter_order`` and ``step`` (from 1):

    - ``kept`` after the step and ``removed`` by it;
    - ``redundant``: rows that fail the filter but were removed before;
    - ``unique_fails``: rows that fail this filter alone;
    - one column for each of ``outcomes``: removed rows of which that is true;
    - ``shapley``: what the filter removes, summed over all orders.

    Null conditions are false. Repeated rows all count. An empty table gives no rows.
    """
    names, outcomes = list(failures), outcomes or {}
    if len(names) > MOST_FILTERS or any(len(name) != 1 for name in names):
        raise ValueError(f"pass at most {MOST_FILTERS} filters named by one letter")
    found = overlaps(rows, part, [*failures.values(), *outcomes.values()])
    bits = {name: 1 << n for n, name in enumerate(names)}
    steps = [
        ("".join(order), at + 1, sum(bits[x] for x in order[:at]), bits[name])
        for order in permutations(names)
        for at, name in enumerate(order)
    ]
    fields = "filter_order", "step", "earlier", "own"
    listed = F.lit(json.dumps([dict(zip(fields, step)) for step in steps]))
    each = F.explode(F.from_json(listed, "array<struct<filter_order string, step int, earlier int, own int>>"))
    sets = found.groupBy("part").agg(F.collect_list(F.struct("holders", "n")).alias("sets"))
    all_filters, orders = (1 << len(names)) - 1, factorial(len(names))

    def total(counted, weight=lambda holders: F.lit(1)) -> Column:
        def add(so_far: Column, x: Column) -> Column:
            return so_far + F.when(counted(x["holders"]), x["n"] * weight(x["holders"])).otherwise(0)

        return F.aggregate("sets", F.lit(0).cast("long"), add)

    def fails(holders: Column) -> Column:
        return holders.bitwiseAND(F.col("own")) != 0

    def gone(holders: Column) -> Column:
        return holders.bitwiseAND(F.col("earlier")) != 0

    def first_in(holders: Column) -> Column:
        """Orders in which one given filter comes first of those that a row fails."""
        return F.call_function("div", F.lit(orders).cast("long"), F.bit_count(holders.bitwiseAND(F.lit(all_filters))).cast("long"))

    lost = {
        name: total(lambda x, bit=1 << (len(names) + n): fails(x) & ~gone(x) & (x.bitwiseAND(F.lit(bit)) != 0))
        for n, name in enumerate(outcomes)
    }
    return sets.select("part", "sets", each.alias("at")).select("part", "sets", "at.*").select(
        "part",
        "filter_order",
        "step",
        total(lambda x: ~fails(x) & ~gone(x)).alias("kept"),
        total(lambda x: fails(x) & ~gone(x)).alias("removed"),
        total(lambda x: fails(x) & gone(x)).alias("redundant"),
        total(lambda x: x.bitwiseAND(F.lit(all_filters)) == F.col("own")).alias("unique_fails"),
        *[column.alias(name) for name, column in lost.items()],
        total(fails, first_in).alias("shapley"),
    )
