"""Nested covers of unit vectors with halving radii, and dual traversal of two of them.

Every vector lies within a level's radius of its node's centre on that level. For two nodes
the distance of their centres and their true radii bound all distances between their
members: pairs of nodes that are too far apart are dropped whole, pairs that are close
enough are linked whole, and only the rest is split on the next level. Bounds are computed
in single precision with a safe margin; what they leave open is decided in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from jobledger.llm.text_arrays import spread

LEVELS = 4
#: More than the error of a distance computed in single precision.
MARGIN = 2e-3
#: Pairs looked at together.
CHUNK = 1 << 17


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def _cover(vectors: np.ndarray, radius: float) -> np.ndarray:
    """For each vector the first centre within the radius; centres are more than that apart."""
    centre, found = np.full(len(vectors), -1), np.zeros(0, np.int64)
    for first in range(0, len(vectors), 512):
        part = np.arange(first, min(first + 512, len(vectors)))
        if len(found):
            near = _distances(vectors[part], vectors[found]) <= radius
            has = near.any(axis=1)
            centre[part[has]] = found[near[has].argmax(axis=1)]
        rest = part[centre[part] < 0]
        near = _distances(vectors[rest], vectors[rest]) <= radius
        new = []
        for at, place in enumerate(rest):
            if centre[place] < 0:
                new.append(place)
                covered = rest[near[at]]
                centre[covered[centre[covered] < 0]] = place
                centre[place] = place
        found = np.concatenate([found, np.array(new, np.int64)])
    return centre


def cover_paths(vectors: np.ndarray, radius: float) -> np.ndarray:
    """The centre of every vector on each of ``LEVELS`` levels, from ``radius`` downwards."""
    vectors = vectors.astype(np.float32)
    paths = np.zeros((len(vectors), LEVELS), np.int64)
    paths[:, 0] = _cover(vectors, radius)
    for level in range(1, LEVELS):
        order = np.argsort(paths[:, level - 1], kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(paths[order, level - 1])) + 1):
            paths[own, level] = own if len(own) == 1 else own[_cover(vectors[own], radius / 2**level)]
    return paths


@dataclass
class Level:
    """Nodes of one level: centre, true radius, and where members and children begin in tree order."""

    centres: np.ndarray
    radii: np.ndarray
    members: np.ndarray
    children: np.ndarray


class Tree:
    """Vectors in tree order, so that every node's members stand together."""

    def __init__(self, vectors: np.ndarray, paths: np.ndarray):
        self.order = np.lexsort(paths.T[::-1])
        self.vectors, self.levels = vectors[self.order], []
        self.single = self.vectors.astype(np.float32)
        paths, opens = paths[self.order], np.zeros(len(vectors), bool)
        opens[:1] = True
        for level in range(LEVELS):
            opens[1:] |= np.diff(paths[:, level]) != 0
            first = np.flatnonzero(opens)
            centres = vectors[paths[first, level]].astype(np.float32)
            node = np.cumsum(opens) - 1
            away = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", self.single, centres[node]), 0))
            radii = np.maximum.reduceat(away, first) if len(first) else away
            sizes = np.diff(np.append(first, len(vectors)))
            radii[sizes == 1] = 0
            self.levels.append(Level(centres, radii, np.append(first, len(vectors)), np.zeros(0)))
        for upper, lower in zip(self.levels, self.levels[1:]):
            upper.children = np.searchsorted(lower.members, upper.members)


def _crossed(a: np.ndarray, b: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray):
    """All pairs between the entries below node a and those below node b, for each pair of nodes."""
    rows, columns = a_bounds[a + 1] - a_bounds[a], b_bounds[b + 1] - b_bounds[b]
    place = spread(np.zeros(len(a)), rows * columns)
    width = np.repeat(columns, rows * columns)
    return (
        np.repeat(a_bounds[a], rows * columns) + place // width,
        np.repeat(b_bounds[b], rows * columns) + place % width,
    )


def _chunks(a: np.ndarray, b: np.ndarray, sizes: np.ndarray):
    """Pieces of the node pairs that open into about ``CHUNK`` pairs each."""
    part = np.cumsum(sizes) // CHUNK
    for own in np.split(np.arange(len(a)), np.flatnonzero(np.diff(part)) + 1):
        if len(own):
            yield a[own], b[own]


def close_pairs(left: Tree, right: Tree, cosine: float):
    """Yields (kind, a, b): ``nodes`` whose members are all close, or close single ``vectors``.

    Nodes are given as (first member, end member) in tree order. Within one tree (``left is
    right``) both orders of a pair are yielded, and every vector with itself.
    """
    limit = float(np.sqrt(2 - 2 * cosine))

    def split(level: int, a: np.ndarray, b: np.ndarray, apart: np.ndarray):
        one, other = left.levels[level], right.levels[level]
        reach = one.radii[a] + other.radii[b]
        inside = apart + reach <= limit - MARGIN
        if inside.any():
            ends = (one.members[a[inside]], one.members[a[inside] + 1]), (
                other.members[b[inside]],
                other.members[b[inside] + 1],
            )
            yield "nodes", *ends
        open_ = ~inside & (apart <= limit + reach + MARGIN)
        a, b = a[open_], b[open_]
        last = level + 1 == LEVELS
        a_bounds, b_bounds = (one.members, other.members) if last else (one.children, other.children)
        sizes = (a_bounds[a + 1] - a_bounds[a]) * (b_bounds[b + 1] - b_bounds[b])
        for own_a, own_b in _chunks(a, b, sizes):
            below_a, below_b = _crossed(own_a, own_b, a_bounds, b_bounds)
            if last:
                same = np.einsum("ij,ij->i", left.vectors[below_a], right.vectors[below_b]) >= cosine
                yield "vectors", below_a[same], below_b[same]
            else:
                one_below, other_below = left.levels[level + 1], right.levels[level + 1]
                dots = np.einsum("ij,ij->i", one_below.centres[below_a], other_below.centres[below_b])
                yield from split(level + 1, below_a, below_b, np.sqrt(np.maximum(2 - 2 * dots, 0)))

    top, other = left.levels[0], right.levels[0]
    # Single vectors apart from wider nodes, so that one wide node does not loosen the bound for all.
    groups = [(own, other.centres[own].T) for own in map(np.flatnonzero, (other.radii == 0, other.radii > 0)) if len(own)]
    for first in range(0, len(top.centres), 1024):
        centres, radii = top.centres[first : first + 1024], top.radii[first : first + 1024]
        for own, others in groups:
            dots = centres @ others
            least = 1 - (limit + MARGIN + radii + other.radii[own].max()) ** 2 / 2
            a, b = np.nonzero(dots >= least[:, None])
            yield from split(0, a + first, own[b], np.sqrt(np.maximum(2 - 2 * dots[a, b], 0)))
