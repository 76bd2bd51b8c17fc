"""Compressing vectors to short codes, with metric trees over their parts.

Each vector is cut into equal parts, and each part is replaced by the number
of the nearest entry in a codebook for its position. The codebooks come from
rounds of assigning every part to its nearest entry and moving the entries to
the mean of their parts, all in whole numbers.

The parts of a block of vectors are kept in a tree of balls that is built
from the middle outwards (an anchors hierarchy): anchors far from each other
divide the parts among them, the nearest balls are joined upwards into one,
and each anchor's own parts are divided the same way. A ball knows the sum
and the count of its parts. In every round, it inherits from the ball around
it the entries that may be nearest to any of its parts, and strikes out those
that can't. Once a single entry is left, the ball is that entry's as a whole,
and its sum and count are added without a look at its parts.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm.common import stored
from claimspark.session import ship_package

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Parts that a ball needs to be divided further.
LEAF = 32
#: Allowance for rounding when whole balls are compared; a ball too close to call is divided instead.
SLACK = 1e-9


class Tree(NamedTuple):
    """Parts in the order of the tree, where each came from, and the balls: the parts ``first`` to ``end`` and two children or -1."""

    parts: np.ndarray
    place: np.ndarray
    first: np.ndarray
    end: np.ndarray
    children: np.ndarray
    sums: np.ndarray
    centre: np.ndarray
    radius: np.ndarray


def _divided(points: np.ndarray) -> np.ndarray:
    """The anchor of each point: about the square root of their number, each new one where a point is furthest from its own."""
    owner, gap = np.zeros(len(points), np.int64), np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    anchors = [points[0]]
    while len(anchors) ** 2 < len(points):
        far = int(gap.argmax())
        if gap[far] == 0:
            break
        new = points[far]
        # A point nearer to its anchor than half the way between both anchors can't be nearer to the new one.
        half = np.sqrt(((np.array(anchors) - new) ** 2).sum(axis=1)) / 2
        near = np.flatnonzero(gap > half[owner] * (1 - SLACK))
        there = np.sqrt(((points[near] - new) ** 2).sum(axis=1))
        moves = there < gap[near]
        owner[near[moves]], gap[near[moves]] = len(anchors), there[moves]
        anchors.append(new)
    return owner


def _joined(points: np.ndarray, balls: list) -> object:
    """One ball of all ``balls`` (nested pairs or arrays of places), always joining the two that make the smallest one."""
    groups = [(ball, points[ball]) for ball in balls]
    centre = np.array([some.mean(axis=0) for _, some in groups])
    radius = np.array([np.sqrt(((some - c) ** 2).sum(axis=1)).max() for (_, some), c in zip(groups, centre, strict=True)])
    weight, nodes = np.array([float(len(ball)) for ball in balls]), [_tree(points, ball) for ball in balls]
    width = np.sqrt(((centre[:, None] - centre) ** 2).sum(axis=2)) + radius[:, None] + radius
    np.fill_diagonal(width, np.inf)
    for _ in range(len(nodes) - 1):
        i, j = divmod(int(width.argmin()), len(nodes))
        nodes[i] = (nodes[i], nodes[j])
        radius[i] = max(width[i, j] / 2, radius[i], radius[j])
        centre[i] = (centre[i] * weight[i] + centre[j] * weight[j]) / (weight[i] + weight[j])
        weight[i] += weight[j]
        gone = ~np.isfinite(width[i])
        gone[j] = True
        width[j], width[:, j] = np.inf, np.inf
        row = np.sqrt(((centre - centre[i]) ** 2).sum(axis=1)) + radius + radius[i]
        row[gone] = np.inf
        width[i], width[:, i] = row, row
        root = nodes[i]
    return root if len(balls) > 1 else nodes[0]


def _tree(points: np.ndarray, places: np.ndarray) -> object:
    if len(places) <= LEAF:
        return places
    owner = _divided(points[places])
    if not owner.any():
        return places
    order = np.argsort(owner, kind="stable")
    return _joined(points, np.split(places[order], np.flatnonzero(np.diff(owner[order])) + 1))


def grow(parts: np.ndarray) -> Tree:
    """The tree of balls over ``parts``, one row of whole numbers for each."""
    points = parts.astype(np.float64)
    places, first, end, children = [], [], [], []
    todo, at = [(_tree(points, np.arange(len(parts))), -1, 0)], 0
    while todo:
        node, parent, side = todo.pop()
        if node is None:  # both children are listed
            end[parent] = at
            continue
        me = len(first)
        first.append(at)
        end.append(at)
        children.append([-1, -1])
        if parent >= 0:
            children[parent][side] = me
        if isinstance(node, tuple):
            todo += [(None, me, 0), (node[1], me, 1), (node[0], me, 0)]
        else:
            places.append(node)
            at += len(node)
            end[me] = at
    place, first, end = np.concatenate(places), np.array(first), np.array(end)
    parts, points = parts[place], points[place]
    totals = np.concatenate([np.zeros((1, parts.shape[1]), np.int64), parts.cumsum(axis=0)])
    sums = totals[end] - totals[first]
    centre = sums / (end - first)[:, None]
    radius = np.array([np.sqrt(((points[a:b] - c) ** 2).sum(axis=1).max()) for a, b, c in zip(first, end, centre, strict=True)])
    return Tree(parts, place, first, end, np.array(children), sums, centre, radius)


def _spread(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of some balls, and which of the balls each lies in."""
    counts = end - first
    ball = np.repeat(np.arange(len(first)), counts)
    return np.arange(len(ball)) - np.repeat(counts.cumsum() - counts, counts) + first[ball], ball


def assign(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Who owns what: balls with the entry that owns each whole, and single parts with theirs; ties go to the lower entry."""
    apart = np.sqrt(((entries[:, None] - entries).astype(np.float64) ** 2).sum(axis=2))
    balls, may = np.array([0]), np.ones((1, len(entries)), bool)
    may[0, [i for i in range(len(entries)) if (apart[i, :i] == 0).any()]] = False
    whole, owners, parts, nearest = [], [], [], []
    while len(balls):
        gap = ((tree.centre[balls][:, None] - entries) ** 2).sum(axis=2)
        gap[~may] = np.inf
        best = gap.argmin(axis=1)
        least = gap[np.arange(len(balls)), best][:, None]
        # No part of the ball lies nearer to an entry whose lead over the best one can't be made up within the radius.
        may &= gap * (1 - SLACK) <= least * (1 + SLACK) + 2 * (1 + SLACK) * tree.radius[balls][:, None] * apart[best]
        alone = may.sum(axis=1) == 1
        whole.append(balls[alone])
        owners.append(best[alone])
        inner = tree.children[balls, 0] >= 0
        last = ~alone & ~inner
        if last.any():
            some, ball = _spread(tree.first[balls[last]], tree.end[balls[last]])
            far = ((tree.parts[some][:, None] - entries) ** 2).sum(axis=2)
            far[~may[last][ball]] = np.iinfo(np.int64).max
            parts.append(some)
            nearest.append(far.argmin(axis=1))
        on = ~alone & inner
        balls, may = tree.children[balls[on]].T.ravel(), np.tile(may[on], (2, 1))
    none = [np.empty(0, np.int64)]
    return tuple(np.concatenate(none + found) for found in (whole, owners, parts, nearest))


def _plant(kept: Sequence[str]):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
            if vectors.shape[1] * 4 * int(np.abs(vectors).max()) ** 2 >= 2 ** 62:
                raise ValueError("components are too large for exact distances in 64 bits")
            trees = [pickle.dumps(grow(part)) for part in np.split(vectors, PARTS, axis=1)]
            columns = [pa.ListArray.from_arrays(pa.array([0, rows], pa.int32()), batch.column(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([trees], pa.list_(pa.binary()))], [*kept, "trees"])

    return blocks


def _tally(codebooks: np.ndarray):
    """Sum and count of the parts of each entry, by part, entry and component."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                for i, packed in enumerate(trees):
                    tree: Tree = pickle.loads(packed.as_py())
                    balls, owners, parts, nearest = assign(tree, codebooks[i])
                    np.add.at(sums[i], owners, tree.sums[balls])
                    np.add.at(counts[i], owners, tree.end[balls] - tree.first[balls])
                    np.add.at(sums[i], nearest, tree.parts[parts])
                    np.add.at(counts[i], nearest, 1)
        part, entry, at = (x.ravel() for x in np.indices(codebooks.shape))
        found = [part, entry, at, sums.ravel(), np.repeat(counts.ravel(), codebooks.shape[2])]
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], ["part", "entry", "at", "total", "n"])

    return tally


def _encode(codebooks: np.ndarray, kept: Sequence[str]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, trees in enumerate(batch.column("trees")):
                codes, errors = [], 0
                for i, packed in enumerate(trees):
                    tree: Tree = pickle.loads(packed.as_py())
                    balls, owners, parts, nearest = assign(tree, codebooks[i])
                    code = np.empty(len(tree.parts), np.int64)
                    inside, ball = _spread(tree.first[balls], tree.end[balls])
                    code[inside], code[parts] = owners[ball], nearest
                    error = ((tree.parts - codebooks[i][code]) ** 2).sum(axis=1)
                    back = np.argsort(tree.place)
                    codes.append(code[back])
                    errors = errors + error[back]
                text = ["".join(f"{c:02x}" for c in code) for code in np.array(codes).T.tolist()]
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[row].values for c in kept), pa.array(text), pa.array(errors)],
                                                 [*kept, "code", "error"])

    return encode


def compressed(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The codes of ``vectors(id, vector, ...)`` as ``(id, ..., code, error)``, and the codebooks by part and entry.

    ``vector`` is an ``array<long>``. A codebook starts as the parts of the
    smallest ids, so there are fewer entries if there are fewer vectors. An
    entry that no part is nearest to stays as it is. A code has two hex
    digits for each part; its error is the squared distance to the vector.
    Null vectors take no part, nor do those that can't be cut into equal
    parts or differ in length from that of the smallest id. Rows that repeat
    an id are vectors of their own. All other columns are kept.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kept = [c for c in vectors.columns if c != "vector"]
    fit = vectors.filter(f"size(vector) > 0 and size(vector) % {PARTS} = 0")
    first = fit.orderBy("id", "vector").select("vector").limit(1).collect()
    length = len(first[0]["vector"]) if first else PARTS
    fit = fit.filter(F.size("vector") == length)
    start = [r["vector"] for r in fit.orderBy("id", "vector").select("vector").limit(entries).collect()]
    codebooks = np.array(start, np.int64).reshape(len(start), PARTS, length // PARTS).transpose(1, 0, 2)
    types = {f.name: f.dataType.simpleString() for f in vectors.schema}
    lists = ", ".join(f"`{c}` array<{types[c]}>" for c in kept)
    blocks = stored(fit.select(*kept, "vector").mapInArrow(_plant(kept), f"{lists}, trees array<binary>"), "trees")
    for _ in range(rounds if len(start) else 0):
        found = blocks.select("trees").mapInArrow(_tally(codebooks), "part long, entry long, at long, total long, n long") \
            .groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0")
        codebooks = codebooks.copy()
        for r in found.collect():
            codebooks[r["part"], r["entry"], r["at"]] = r["total"] // r["n"]
    rows = ", ".join(f"`{c}` {types[c]}" for c in kept)
    return blocks.mapInArrow(_encode(codebooks, kept), f"{rows}, code string, error long"), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, in order, with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
