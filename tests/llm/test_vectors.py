"""Operators on embedding vectors against brute force."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from jobscope.llm.cover_tree import near_vectors
from jobscope.llm.vector_codes import Codebooks, encode_vectors, fit_codebooks, orchard_search, with_label_error

SCHEMA = "vec_id long, embedding array<float>, label int, node long, copies string, id int"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Made-up vectors: random ones, tight and loose groups, copies, scaled copies, and all that can't be compared."""
    rng = np.random.default_rng(1)
    middle = rng.normal(size=(6, 16))
    some = [rng.normal(size=16) for _ in range(150)]
    some += [middle[i % 6] + rng.normal(size=16) * (0.01, 0.1, 0.2)[i % 3] for i in range(240)]
    some += [middle[0]] * 20 + [middle[1] * 3, middle[1] * -1]
    rows = [([float(x) for x in v], int(i) % 4 if i % 11 else None) for i, v in zip(rng.permutation(len(some)), some)]
    rows += [(None, 1), ([0.0] * 16, 1), ([None] + [1.0] * 15, 1), ([float("nan")] * 16, 2), ([float("inf")] + [0.0] * 15, 2), ([], 1)]
    return [(i * 7 % 1009, v, label) for i, (v, label) in enumerate(rows)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(*v, 1, "c", None) for v in vectors], SCHEMA).repartition(3)


def groups(vectors: list[tuple], similarity: float) -> dict:
    found, by_label = {}, collections.defaultdict(list)
    for i, v, label in vectors:
        found[i] = (0, i, True)
        if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            by_label[label].append((i, np.array(v, np.float32).astype(float)))
    for rows in by_label.values():
        ids, x = np.array([i for i, _ in rows]), np.array([v / np.linalg.norm(v) for _, v in rows])
        near, group = x @ x.T >= similarity, ids
        for _ in ids:
            group = np.array([group[row].min() for row in near])
        found |= {int(i): (int(n) - 1, int(g), bool(i == g)) for i, n, g in zip(ids, near.sum(axis=1), group)}
    return found


@pytest.mark.parametrize("limits", [{}, {"most": 20, "fan": 8}])
def test_near_vectors(table, vectors, limits):
    found = {r.vec_id: tuple(r)[1:] for r in near_vectors(table, 0.98, **limits).collect()}
    assert found == groups(vectors, 0.98)


def test_near_vectors_on_empty_and_repeated_rows(spark, table):
    assert near_vectors(table.where("false")).count() == 0
    rows = [(1, [1.0, 2.0], 1)] * 3 + [(1, [2.0, -1.0], 1)] + [(None, [1.0, 2.0], 1)] * 2
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted((r.vec_id or 0, r.n_links) for r in found.collect()) == [(0, 0), (0, 0), (1, 0), (1, 2), (1, 2), (1, 2)]


def test_orchard_search():
    """Small whole numbers, so that ties and equal entries abound."""
    rng = np.random.default_rng(2)
    for size, spread in ((1, 3), (40, 2), (200, 30)):
        points, entries = rng.integers(-spread, spread, (500, 4)), rng.integers(-spread, spread, (size, 4))
        apart = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        best, distance = orchard_search(points, entries)
        assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_vector_codes(table, vectors):
    whole = {i: [int(np.floor(np.float32(x) * 1024.0)) for x in v] for i, v, _ in vectors if v and all(x is not None and np.isfinite(x) for x in v)}
    label = {i: k for i, _, k in vectors}
    order = sorted(whole)
    x = np.array([whole[i] for i in order])
    codes, errors, books = [], 0, []
    for part in range(4):
        own = x[:, 4 * part : 4 * part + 4]
        book = own[:32].copy()
        for step in range(5):
            apart = ((own[:, None] - book[None]) ** 2).sum(axis=2)
            best = apart.argmin(axis=1)
            if step < 4:
                book = np.array([[int(c) // int((best == e).sum()) for c in own[best == e].sum(axis=0)] if (best == e).any() else book[e] for e in range(32)])
        books.append(book), codes.append(best)
        errors = errors + apart.min(axis=1)
    found = fit_codebooks(table, entries=32)
    assert all((a == b).all() for a, b in zip(found.parts, books, strict=True))
    total = collections.Counter()
    for i, e in zip(order, errors):
        total[label[i]] += int(e)
    rows = {r.vec_id: (list(r.codes), r.error, r.label_error) for r in with_label_error(encode_vectors(table, found)).collect()}
    assert rows == {i: ([int(c[k]) for c in codes], int(errors[k]), total[label[i]]) for k, i in enumerate(order)}


def test_vector_codes_without_vectors(table):
    assert fit_codebooks(table.where("embedding is null")) is None
    books = Codebooks([np.zeros((1, 4), np.int64)] * 4, 16)
    assert with_label_error(encode_vectors(table.where("false"), books)).count() == 0
