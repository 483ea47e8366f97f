"""Near-duplicate vectors by a dual traversal of cover trees.

A cover tree nests levels of balls around some of the vectors; from level to
level their radius halves.  Two trees are traversed together: where two balls
lie farther apart than their radii and the wanted distance allow, none of
their vectors can be linked, and where they lie so close that the farthest two
vectors are linked, all are.  Only what is between is looked at on the next
level, so the pairs found are exact.

On the unit sphere a cosine becomes a distance.  A label with more vectors
than a task should hold is first split around some of its vectors into nodes
with known radii, and the traversal starts on the table of these nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.shared import stored
from jobscope.operators.components import connected_components

_SLACK = 1e-9  # for rounding; pairs within it are compared one by one
_HOT = 1000
_ROWS = 256  # of a matrix of distances at a time


class Tree(NamedTuple):
    """A cover tree; nodes and vectors are numbered from 0, the root is node 0."""

    order: np.ndarray  # vectors in the order of the leaves
    center: np.ndarray  # the vector in each node's middle
    radius: np.ndarray  # the distance from there to the node's farthest vector
    begin: np.ndarray  # where each node's vectors are in ``order``
    end: np.ndarray
    children: list[np.ndarray]


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (x @ y.T)))


def _cover(x: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors more than ``radius`` apart of which one is within ``radius`` of each vector, and which one that is."""
    centers, owner = np.zeros(0, np.int64), np.zeros(len(x), np.int64)
    for at in range(0, len(x), 512):
        block = np.arange(at, min(at + 512, len(x)))
        far = np.ones(len(block), bool)
        if len(centers):
            apart = distances(x[block], x[centers])
            nearest = apart.argmin(axis=1)
            far = apart[np.arange(len(block)), nearest] > radius
            owner[block] = nearest
        rest = block[far]
        within, open_, new = distances(x[rest], x[rest]) <= radius, np.ones(len(rest), bool), []
        for i in range(len(rest)):
            if open_[i]:
                owner[rest[open_ & within[i]]] = len(centers) + len(new)
                open_ &= ~within[i]
                open_[i] = False
                owner[rest[i]] = len(centers) + len(new)
                new.append(rest[i])
        centers = np.r_[centers, np.array(new, np.int64)]
    return centers, owner


def cover_tree(x: np.ndarray) -> Tree:
    """Build the tree of unit vectors (rows of ``x``)."""
    order, nodes, children = np.arange(len(x)), [(0, 0, len(x))], []
    radius, reach = [float(distances(x, x[:1]).max())], [1.0]
    for i, (center, begin, end) in enumerate(nodes):  # grows while it runs
        children.append(np.zeros(0, np.int64))
        if end - begin == 1:
            continue
        own, level = order[begin:end].copy(), reach[i]
        while radius[i] <= level > 1e-6:  # levels on which the node would have one child
            level /= 2
        if level < 1e-6:  # as good as equal: each vector is a node of its own
            centers, owner = np.arange(len(own)), np.arange(len(own))
        else:
            centers, owner = _cover(x[own], level)
        by_owner = np.argsort(owner, kind="stable")
        order[begin:end] = own[by_owner]
        edges = np.searchsorted(owner[by_owner], np.arange(len(centers) + 1))
        children[i] = np.arange(len(nodes), len(nodes) + len(centers))
        apart = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", x[own], x[own[centers[owner]]])))
        apart[centers] = 0
        far = np.maximum.reduceat(apart[by_owner], edges[:-1])
        nodes += [(int(own[c]), begin + int(a), begin + int(b)) for c, a, b in zip(centers, edges[:-1], edges[1:], strict=True)]
        radius += np.where(np.diff(edges) == 1, 0, np.maximum(far, _SLACK)).tolist()
        reach += [level / 2] * len(centers)
    center, begin, end = (np.array(c, np.int64) for c in zip(*nodes, strict=True))
    return Tree(order, center, np.array(radius), begin, end, children)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest that links ``a``-``b`` connect it with."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, end, least)
            np.minimum.at(new, label[end], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def linked(x: np.ndarray, copies: np.ndarray, similarity: float, split: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each row of ``x`` is linked with, and a row that it is connected with.

    A row stands for ``copies`` equal vectors and is linked with itself.  With
    ``split``, only links between the rows before it and the others count.
    """
    wanted = np.sqrt(2 - 2 * similarity)
    parts = [(0, len(x))] if split is None else [(0, split), (split, len(x))]
    trees = [cover_tree(x[a:b]) for a, b in parts]
    one, two, shift = trees[0], trees[-1], parts[-1][0]
    mass = [np.r_[0, np.cumsum(copies[a:b][t.order])] for t, (a, b) in zip(trees, parts, strict=True)]
    change = [np.zeros(b - a + 1, np.int64) for a, b in parts]
    ends, joined = [], [np.zeros(len(t.center), bool) for t in trees]
    below = lambda tree, node: tree.children[node] if len(tree.children[node]) else np.array([node])
    meeting = lambda a, b: [(below(one, a)[k : k + _ROWS], below(two, b)) for k in range(0, len(below(one, a)), _ROWS)]
    waiting = meeting(0, 0)
    while waiting:
        a, b = waiting.pop()
        cosine = x[one.center[a]] @ x[shift + two.center[b]].T
        room = one.radius[a][:, None] + two.radius[b][None, :]
        apart = np.sqrt(np.maximum(0, 2 - 2 * cosine))
        all_ = np.where(room > 0, apart + room <= wanted - _SLACK, cosine >= similarity)
        for i, j in np.argwhere((room > 0) & ~all_ & (apart <= room + wanted + _SLACK)):
            waiting += meeting(a[i], b[j])
        if not all_.any():
            continue
        for side, (tree, nodes, others, found) in enumerate(((one, a, mass[-1][two.end[b]] - mass[-1][two.begin[b]], all_), (two, b, mass[0][one.end[a]] - mass[0][one.begin[a]], all_.T))):
            if side and split is None:
                break  # the one tree meets itself, so each pair comes in both orders
            more = found @ others
            np.add.at(change[side], tree.begin[nodes], more)
            np.add.at(change[side], tree.end[nodes], -more)
        joined[0][a[all_.any(axis=1)]] = True
        joined[-1][b[all_.any(axis=0)]] = True
        i, j = np.nonzero(all_)
        root = _roots(len(a) + len(b), i, len(a) + j)
        named = np.r_[one.center[a], shift + two.center[b]]
        ends.append((named, named[root]))
    for tree, wide, (start, _) in zip(trees, joined, parts, strict=True):
        for i in np.flatnonzero(wide & (tree.end - tree.begin > 1)):
            own = tree.order[tree.begin[i] : tree.end[i]]
            ends.append((start + own, np.full(len(own), start + tree.center[i])))
    counts = np.zeros(len(x), np.int64)
    for tree, own, (start, _) in zip(trees, change, parts, strict=True):
        counts[start + tree.order] = np.cumsum(own)[:-1]
    a, b = (np.concatenate(e) for e in zip(*ends, strict=True)) if ends else (np.zeros(0, np.int64),) * 2
    return counts, _roots(len(x), a, b)


def _units(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad)


def _digests(rows: DataFrame) -> DataFrame:
    """A 128-bit digest of each vector beside it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [v.values.to_numpy(zero_copy_only=False) + 0.0 for v in batch.column(batch.schema.get_field_index("vector"))]
            pairs = np.frombuffer(b"".join(blake2b(v.tobytes(), digest_size=16).digest() for v in values), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], [*batch.schema.names, "hi", "lo"])

    return rows.mapInArrow(run, f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, vector {rows.schema['vector'].dataType.simpleString()}, hi long, lo long")


def _split(points: DataFrame, most: int, fan: int, wanted: float) -> tuple[DataFrame, list[DataFrame]]:
    """Split nodes of more than ``most`` vectors around some of these, ``fan`` at most on average, again and again.

    Returns the points with their last nodes, and a table of nodes for each
    level, with their nodes on the level before as ``parent``.
    """
    points, levels, middles = points.withColumn("away", F.lit(None).cast("double")), [], None
    for level in range(12):
        # A node so small that all its vectors are linked need not be split.
        sizes = points.groupBy("node").agg(F.count("id").alias("size"), F.max("away").alias("wide"))
        large = sizes.where((F.col("size") > most) & (F.col("wide").isNull() | (2 * F.col("wide") > wanted - _SLACK))).withColumn("blocks", F.ceil(F.col("size") / most)).drop("wide")
        if not large.take(1):
            break
        own = points.join(large, "node")
        some = F.greatest(F.lit(8), F.least(F.lit(fan), 2 * F.col("blocks")))
        chosen = F.pmod(F.xxhash64("id", F.lit(level)), F.lit(1 << 30)) < (1 << 30) * some / F.col("size")
        middle = own.where(chosen).groupBy("node", "blocks").agg(F.collect_list(F.struct("id", "vector")).alias("middles"))
        middle = stored(middle, "middles")
        dealt = own.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).select("node", "block", "id", "copies", "vector", "away")
        shared = middle.select("node", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("middles.vector").alias("vectors"))

        def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
            place, away = np.full(left.num_rows, -1), left.column("away")
            if right.num_rows and left.num_rows:
                apart = distances(_units(left.column("vector")), _units(right.column("vectors").combine_chunks().flatten()))
                place = apart.argmin(axis=1)
                away = pa.array(apart.min(axis=1))
            return pa.table([left.column("node"), left.column("id"), left.column("copies"), left.column("vector"), away, pa.array(place.astype(np.int32))], ["parent", "id", "copies", "vector", "away", "place"])

        moved = dealt.groupBy("node", "block").cogroup(shared.groupBy("node", "block")).applyInArrow(nearest, f"parent long, id long, copies long, vector {points.schema['vector'].dataType.simpleString()}, away double, place int")
        moved = moved.withColumn("node", F.when(F.col("place") < 0, F.col("parent")).otherwise(F.xxhash64("parent", "place"))).drop("place")
        still = points.join(large, "node", "left_anti").withColumn("parent", F.col("node"))
        points = stored(moved.unionByName(still), "points")
        new = middle.select("node", F.posexplode("middles").alias("place", "m")).select(F.xxhash64("node", "place").alias("node"), F.col("m.id").alias("middle"), F.col("m.vector").alias("center"))
        middles = new if middles is None else middles.unionByName(new)
        nodes = points.groupBy("parent", "node").agg(F.max("away").alias("radius"), F.count("id").alias("size"), F.sum("copies").alias("mass"))
        levels.append(stored(nodes.join(middles, "node", "left"), "nodes"))
        points = points.drop("parent")
    return points, levels


def _node_pairs(points: DataFrame, levels: list[DataFrame], wanted: float) -> DataFrame:
    """Pairs of last nodes (``a`` <= ``b``) that may hold a link; ``whole`` where all their vectors are linked."""
    roots = (levels[0].select(F.col("parent").alias("a")) if levels else points.select(F.col("node").alias("a"))).distinct()
    pairs = roots.select("a", F.col("a").alias("b"), F.lit(False).alias("whole"))
    unit = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    dot = F.aggregate(F.zip_with("a_center", "b_center", lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)
    apart = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * dot / (unit(F.col("a_center")) * unit(F.col("b_center")))))
    room = F.col("a_radius") + F.col("b_radius")
    for nodes in levels:
        side = lambda name: nodes.select(F.col("parent").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("node", "center", "radius", "size", "mass", "middle")))
        met = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").where("a != b or a_node <= b_node")
        met = met.withColumn("apart", F.when(F.col("a_node") == F.col("b_node"), 0.0).otherwise(apart))
        near = met.where(F.coalesce(F.col("apart") <= room + wanted + _SLACK, F.lit(True)))
        found = near.select(
            F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"),
            F.coalesce(F.col("apart") + room <= wanted - _SLACK, F.lit(False)).alias("whole"),
            *(F.when(F.col("a_node") <= F.col("b_node"), F.col(f"{x}_{c}")).otherwise(F.col(f"{y}_{c}")).alias(f"{x}_{c}") for x, y in ("ab", "ba") for c in ("size", "mass", "middle")),
        )
        pairs = stored(found, "node-pairs")
    return pairs


def near_vectors(vectors: DataFrame, similarity: float = 0.98, most: int = 1 << 14, fan: int = 64) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``similarity``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  A task compares at most about ``most`` vectors with as many.

    Columns: ``vec_id``; ``n_links``, how many other vectors it is linked
    with; ``component_id``, the smallest ``vec_id`` reachable over links, its
    own included; ``kept``, whether that is its own.  Rows without a label or
    ``vec_id``, and vectors that are null, zero, or hold null or non-finite
    components, are linked with nothing, and neither are vectors of different
    length.  Each row counts as a vector of its own, repeated ones too.
    """
    wanted = float(np.sqrt(2 - 2 * similarity))
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").alias("vector"))
    good = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    good = F.coalesce(good, F.lit(False))
    rows = stored(_digests(given.where(good)), "vectors")
    keys = ["label", "hi", "lo"]
    classes = rows.groupBy(*keys).agg(F.min("vec_id").alias("id"), F.count("vec_id").alias("copies"))
    named = rows.withColumnRenamed("vec_id", "id").join(classes, [*keys, "id"]).dropDuplicates([*keys])
    # The smallest ``vec_id`` of two different vectors may be the same; a number of their own tells them apart.
    named = stored(named.withColumn("vec_id", F.col("id")).withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    points = named.select("id", "copies", "vector", F.xxhash64("label", F.size("vector")).alias("node"))
    points, levels = _split(points, most, fan, wanted)
    pairs = _node_pairs(points, levels, wanted)

    found = []
    if levels:
        whole = pairs.where("whole")
        ends = whole.select(F.col("a").alias("node"), F.col("b_mass").alias("n"), F.least("a_middle", "b_middle").alias("to")).unionByName(
            whole.where("a != b").select(F.col("b").alias("node"), F.col("a_mass").alias("n"), F.least("a_middle", "b_middle").alias("to")))
        sums = ends.groupBy("node").agg(F.sum("n").alias("n"), F.collect_set("to").alias("to"))
        # Each vector of such a node meets the middle of one of its partners; middles of both meet there too.
        found.append(points.join(sums, "node").select("id", "n", F.col("to")[0].alias("root")))
        middles = levels[-1].join(sums, "node").select(F.col("middle").alias("id"), F.lit(0).cast("long").alias("n"), F.explode("to").alias("root"))
        found.append(middles)
    blocks = points.groupBy("node").agg(F.ceil(F.count("id") / most).alias("blocks"))
    side = lambda name: blocks.select(F.col("node").alias(name), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1).alias(f"{name}_blocks"))
    compared = pairs.where("not whole").select("a", "b").join(side("a"), "a").join(side("b"), "b")
    compared = compared.withColumn("i", F.explode("a_blocks")).withColumn("j", F.explode("b_blocks")).where("a != b or i <= j").select("a", "i", "b", "j")
    dealt = points.join(blocks, "node").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).select("node", "block", "id", "copies", "vector")
    pair = ["a", "i", "b", "j"]
    first = compared.join(dealt, (F.col("a") == F.col("node")) & (F.col("i") == F.col("block"))).withColumn("second", F.lit(False))
    second = compared.where("a != b or i != j").join(dealt, (F.col("b") == F.col("node")) & (F.col("j") == F.col("block"))).withColumn("second", F.lit(True))
    sides = first.unionByName(second).select(*pair, "second", "id", "copies", "vector")

    def meet(rows: pa.Table) -> pa.Table:
        second = rows.column("second").to_numpy()
        order = np.argsort(second, kind="stable")
        alone = all(rows.column(x)[0] == rows.column(y)[0] for x, y in ("ab", "ij"))
        split = None if alone else int((~second).sum())
        ids, n, root = rows.column("id").to_numpy()[order], np.zeros(len(order), np.int64), np.arange(len(order))
        if alone or 0 < split < len(order):
            n, root = linked(_units(rows.column("vector"))[order], rows.column("copies").to_numpy()[order], similarity, split)
        return pa.table([pa.array(ids), pa.array(n), pa.array(ids[root])], ["id", "n", "root"])

    links = sides.groupBy(*pair).applyInArrow(meet, "id long, n long, root long")
    for more in found:
        links = links.unionByName(more)
    links = stored(links, "vector-links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = links.groupBy("id").agg((F.sum("n") - 1).alias("n_links"))
    told = named.select("id", "vec_id", "copies", *keys).join(totals, "id").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = told.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    told = stored(told.join(smallest, "component").select(*keys, "copies", "n_links", "component_id"), "vector-classes")
    # Vectors with a thousandth of all rows as copies are at most a thousand, so they go to the rows.
    many = told.agg(F.sum("copies")).first()[0] or 0
    hot = F.broadcast(told.where(F.col("copies") > many / _HOT).drop("copies"))
    short = rows.select("vec_id", *keys)
    out = short.join(hot, keys).unionByName(short.join(hot, keys, "left_anti").join(told.where(F.col("copies") <= many / _HOT).drop("copies"), keys))
    alone = given.where(~good).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    out = out.select("vec_id", "n_links", "component_id").unionByName(alone)
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
