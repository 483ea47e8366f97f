"""Groups of nearly equal texts against a comparison of all pairs, on made-up adverts."""

from __future__ import annotations

import random

import pytest

from jobscope.operators import crossposts


def _groups(texts: dict[int, str | None], similarity: float = 0.7) -> dict[int, int]:
    """Smallest id of each text's group, by comparing every two texts."""
    sets = {i: {tuple(w[k : k + 3]) for k in range(len(w) - 2)} for i, t in texts.items() if t is not None for w in [t.split(" ")]}
    group = {i: i for i, s in sets.items() if s}
    for a in group:
        for b in group:
            if group[a] != group[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    counts = list(group.values())
    return {i: g for i, g in group.items() if counts.count(g) > 1}


def _adverts(rng: random.Random) -> dict[int, str | None]:
    vocabulary = [f"w{i}" for i in range(400)]
    legal = rng.choices(vocabulary, k=25)
    texts: dict[int, str | None] = {1: None, 2: "", 3: "one two", 4: "one two", 5: "one two three", 6: "one two three"}
    for size in (40, 12, 3, 2, 2, 1, 1, 1):
        words = rng.choices(vocabulary, k=60)
        for _ in range(size):
            copy = list(words)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(60)] = rng.choice(vocabulary)
            texts[len(texts) + 1] = " ".join(copy + legal)
    return texts


@pytest.mark.parametrize("part_rows", [crossposts.PART_ROWS, 5])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(crossposts, "PART_ROWS", part_rows)
    texts = _adverts(random.Random(3))
    rows = spark.createDataFrame(list(texts.items()), "id long, text string")
    found = crossposts.similar_groups(rows, "text").collect()
    assert {r["id"]: r["group_id"] for r in found} == _groups(texts)
    assert len(found) == len({r["id"] for r in found})


def test_groups_need_two_companies(spark):
    text = " ".join(f"word{i}" for i in range(30))
    other = " ".join(f"term{i}" for i in range(30))
    rows = [(1, "North", text), (2, "South", text + " apply now"), (3, "North", text), (4, "East", other), (5, "East", other)]
    corpus = spark.createDataFrame([(i, "j", "t", c, "l", d) for i, c, d in rows], "id long, job string, title string, company string, location string, desc_clean string")
    found = crossposts.cross_posted(corpus).collect()
    assert {(r["group_id"], r["id"], r["company"]) for r in found} == {(1, 1, "North"), (1, 2, "South"), (1, 3, "North")}
    assert crossposts.cross_posted(corpus.limit(0)).count() == 0
