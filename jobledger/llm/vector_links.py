"""Exact near-duplicate links between embeddings.

Vectors are cut into blocks around a bounded set of centres. Pairs of blocks that the
triangle inequality cannot rule out become one task each, which walks the cover trees of both
blocks together. Crowded cells get further centres of their own. What is still too large then
is cut into several blocks, so a crowded region or a vector that a third of the table repeats
stays within the block size; equal vectors travel once.

An exact search among vectors without any structure has to compare most blocks with each
other. The trees save this work where vectors form clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, functions as F

from jobledger.llm.cover_tree import MARGIN, Tree, close_pairs, cover_paths
from jobledger.llm.tables import stored
from jobledger.llm.text_arrays import spread
from jobledger.operators.components import components

#: Vectors compared in one task on either side.
BLOCK_ROWS = 8192
#: The most centres that are kept in memory; the first sample takes up to half of them.
MOST_CENTRES = 4096
#: How often crowded cells get further centres.
MOST_ROUNDS = 3


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector scaled to length 1 as bytes of doubles; null if it has no direction."""
    for batch in batches:
        out = []
        for value in batch["embedding"]:
            items = value.values
            vector = None
            if items is not None and len(items) and not items.null_count:
                vector = items.to_numpy(zero_copy_only=False).astype(np.float64)
                largest = np.abs(vector).max()
                vector = vector / largest if np.isfinite(largest) and largest > 0 else None
            out.append(None if vector is None else (vector / np.linalg.norm(vector)).tobytes())
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(out, pa.binary())], ["vec_id", "unit"])


def _stacked(column) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


class Cells:
    """Centres of equal dimension for each dimension that occurs in the sample."""

    def __init__(self, centres: list[bytes]):
        self.by_size: dict[int, tuple[int, np.ndarray]] = {}
        self.centres: list[np.ndarray] = []
        for size in sorted({len(x) for x in centres}):
            own = [np.frombuffer(x, np.float64) for x in centres if len(x) == size]
            self.by_size[size] = len(self.centres), np.stack(own)
            self.centres += own

    def nearest(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Cell and distance to its centre; vectors of a dimension without centre get a cell below 0."""
        cell, away = np.array([-len(x) for x in units], np.int64), np.full(len(units), 2.0)
        for size, (first, centres) in self.by_size.items():
            rows = np.array([n for n, x in enumerate(units) if len(x) == size], np.int64)
            for part in np.split(rows, range(4096, len(rows), 4096)):
                if len(part):
                    dots = np.frombuffer(b"".join(units[n] for n in part), np.float64).reshape(len(part), -1) @ centres.T
                    cell[part] = first + dots.argmax(axis=1)
                    away[part] = np.sqrt(np.maximum(2 - 2 * dots.max(axis=1), 0))
        return cell, away

    def may_touch(self, radii: dict[int, float], limit: float) -> dict[int, list[int]]:
        """For each cell, the cells from itself on that can hold a vector within the limit."""
        out = {cell: [cell] for cell in radii}
        for first, centres in self.by_size.values():
            own = np.array([first + n for n in range(len(centres)) if first + n in radii], np.int64)
            reach = np.array([radii[cell] for cell in own.tolist()])
            apart = np.sqrt(np.maximum(2 - 2 * centres[own - first] @ centres[own - first].T, 0))
            for a, b in zip(*np.nonzero(np.triu(apart <= limit + reach[:, None] + reach[None] + MARGIN, 1))):
                out[int(own[a])].append(int(own[b]))
        for lone in (cell for cell in radii if cell < 0):
            size = self.by_size.get(-lone)
            out[lone] += [cell for cell in radii if size and size[0] <= cell < size[0] + len(size[1])]
        return out


def _sampled(nodes: DataFrame, count: int, wanted: int, turn: int) -> list[bytes]:
    """About ``wanted`` of ``count`` vectors, picked by hash so that a repeated task picks the same."""
    order = F.pmod(F.xxhash64("unit", F.lit(turn)), F.lit(1 << 30))
    picked = nodes.where(order <= min(1.0, wanted / max(1, count)) * (1 << 30)).select("unit")
    return picked.orderBy("unit").limit(2 * wanted).toArrow()["unit"].to_pylist()


def _in_cells(nodes: DataFrame, kind: str, block_rows: int, limit: float) -> tuple[DataFrame, Cells, list[Row]]:
    """Vectors with the cell of their nearest centre, the centres, and each cell's radius and size.

    A cell of more than two blocks gets new centres from among its own vectors, unless it is so
    narrow that all its parts would have to be compared anyway.
    """
    spark, count = nodes.sparkSession, nodes.count()
    centres = _sampled(nodes, count, min(MOST_CENTRES // 2, 1 + count // block_rows), 0)
    for turn in range(1, MOST_ROUNDS + 2):
        cells = Cells(centres)
        sent = spark.sparkContext.broadcast(cells)

        def placed(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell, away = sent.value.nearest(batch["unit"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell), pa.array(away)], [*batch.schema.names, "cell", "away"]
                )

        schema = f"unit binary, node {kind}, copies long, cell long, away double"
        in_cells = stored(nodes.select("unit", "node", "copies").mapInArrow(placed, schema), "cells")
        facts = in_cells.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("size")).collect()
        crowded = {r.cell: r.size for r in facts if r.size > 2 * block_rows and r.radius > limit}
        room, rows = MOST_CENTRES - len(centres), sum(crowded.values())
        if turn > MOST_ROUNDS or not crowded or room < 2:
            break
        inside = in_cells.where(F.col("cell").isin(list(crowded)))
        centres = sorted({*centres, *_sampled(inside, rows, min(room // 2, 1 + 2 * rows // block_rows), turn)})
    return in_cells, cells, facts


def _with_paths(radius: float):
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        paths = cover_paths(_stacked(block["unit"]), radius)
        return block.append_column("place", pa.array(np.arange(len(block)))).append_column(
            "path", pa.array(paths.tolist(), pa.list_(pa.int64()))
        )

    return run


def _roots(low: list[np.ndarray], high: list[np.ndarray], count: int) -> np.ndarray:
    """The lowest place that each place is connected with."""
    a, b = np.concatenate([*low, [0]]).astype(np.int64), np.concatenate([*high, [0]]).astype(np.int64)
    root = np.arange(count)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(after, ends, least)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _linked(cosine: float):
    """Links of one pair of blocks: their number for each vector, and a vector it hangs together with."""

    def run(pair: pa.Table) -> pa.Table:
        sides = [pair.filter(pa.compute.equal(pair["side"], side)).sort_by("place") for side in (0, 1)]
        sides = [side for side in sides if len(side)]
        trees = [Tree(_stacked(x["unit"]), np.array(x["path"].to_pylist(), np.int64)) for x in sides]
        left, right = trees[0], trees[-1]
        copies = [x["copies"].to_numpy()[tree.order] for x, tree in zip(sides, trees)]
        shift = len(left.order) if len(trees) == 2 else 0
        count = shift + len(right.order)
        total = [np.concatenate([[0], np.cumsum(x)]) for x in copies]
        links, steps, low, high = np.zeros(count, np.int64), np.zeros((2, count + 1), np.int64), [], []
        for what, a, b in close_pairs(left, right, cosine):
            if what == "vectors":
                np.add.at(links, a, copies[-1][b])
                if shift:
                    np.add.at(links, shift + b, copies[0][a])
                low.append(a)
                high.append(shift + b)
                continue
            (a, a_end), (b, b_end) = a, b
            for first, end, worth in (
                (a, a_end, total[-1][b_end] - total[-1][b]),
                *([(shift + b, shift + b_end, total[0][a_end] - total[0][a])] if shift else []),
            ):
                np.add.at(steps[0], first, worth)
                np.add.at(steps[0], end, -worth)
            low += [np.repeat(shift + b, a_end - a), np.repeat(a, b_end - b)]
            high += [spread(a, a_end - a), spread(shift + b, b_end - b)]
        links += np.cumsum(steps[0])[:count]
        nodes = pa.concat_arrays([x["node"].combine_chunks().take(pa.array(t.order)) for x, t in zip(sides, trees)])
        found = np.flatnonzero(links)
        roots = _roots(low, high, count)[found]
        return pa.table(
            {"node": nodes.take(pa.array(found)), "links": pa.array(links[found]), "other": nodes.take(pa.array(roots))}
        )

    return run


def link_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.95,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Number of links and component of every vector, where links are pairs of at least ``cosine``.

    All rows are compared, in double precision. Vectors that are null, empty or zero or hold
    null or non-finite components link with nothing, and neither do vectors of different
    lengths. Ids must not repeat; a row without an id links with nothing and has no component.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly) and ``component_id`` (the
    smallest id reachable over links).
    """
    if not 0 < cosine < 1:
        raise ValueError("cosine must be between 0 and 1")
    spark, limit = vectors.sparkSession, float(np.sqrt(2 - 2 * cosine))
    rows = vectors.select(vectors[id_col].alias("vec_id"), vectors[vector_col].alias("embedding"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    units = rows.mapInArrow(_unit_vectors, f"vec_id {kind}, unit binary")
    units = stored(units, "unit-vectors")
    different = units.where("unit is not null and vec_id is not null").groupBy("unit")
    nodes = stored(different.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "different-vectors")
    in_cells, cells, facts = _in_cells(nodes, kind, block_rows, limit)
    parts = {r.cell: -(-r.size // block_rows) for r in facts}
    first = dict(zip(parts, np.cumsum([0, *parts.values()]).tolist()))
    touching = cells.may_touch({r.cell: r.radius for r in facts}, limit)
    layout = spark.createDataFrame(
        [(cell, first[cell], parts[cell], [[first[x], first[x] + parts[x]] for x in touching[cell]]) for cell in parts],
        "cell long, first long, parts long, near array<array<long>>",
    )
    schema = f"unit binary, node {kind}, copies long"
    own_block = F.col("first") + F.pmod(F.xxhash64("node"), F.col("parts"))
    blocks = in_cells.join(layout, "cell").select("unit", "node", "copies", own_block.alias("block"))
    trees = stored(
        blocks.groupBy("block").applyInArrow(
            _with_paths(2 * limit), f"{schema}, block long, place long, path array<long>"
        ),
        "cover-trees",
    )
    # Which blocks meet: every block with itself and with the later blocks of touching cells.
    ranges = layout.select(F.explode(F.sequence("first", F.col("first") + F.col("parts") - 1)).alias("a"), "near")
    met = (
        ranges.select("a", F.explode("near").alias("range"))
        .select("a", F.explode(F.expr("sequence(range[0], range[1] - 1)")).alias("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    sides = met.select("a", "b", F.col("a").alias("block"), F.lit(0).alias("side")).unionByName(
        met.where("a < b").select("a", "b", F.col("b").alias("block"), F.lit(1).alias("side"))
    )
    found = stored(
        trees.join(sides, "block")
        .groupBy("a", "b")
        .applyInArrow(_linked(cosine), f"node {kind}, links long, other {kind}"),
        "vector-links",
    )
    ends = found.where("node <> other").select(F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low"))
    roots = components(ends)
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = nodes.select("unit", "node").join(counts, "node", "left").join(roots, "node", "left")
    answer = groups.select("unit", F.coalesce("component", "node").alias("component_id"), (F.col("links") - 1).alias("n_links"))
    known = F.col("vec_id").isNotNull()
    return units.join(answer, "unit", "left").select(
        "vec_id",
        F.coalesce(F.when(known, F.col("n_links")), F.lit(0)).alias("n_links"),
        F.when(known, F.coalesce("component_id", "vec_id")).alias("component_id"),
    )
