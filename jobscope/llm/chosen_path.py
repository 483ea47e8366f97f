"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles.  Each of several independent
trees branches the documents by minwise tokens: at a node, a coordinate of
the minwise signature is selected, and documents go on together where their
tokens there agree.  Nodes that are small enough are compared exhaustively;
in the others one member gathers what is close to it, and the rest branches
again.  A pair as alike as the threshold stays together in most trees, so the
number of trees sets the recall.

The trees compare signatures only, with a wide margin, and yield loose groups
that hold every link.  Within those, full sets confirm the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.letters import Words, word_hashes
from jobscope.llm.shared import groups_of, stored, texts_of
from jobscope.operators.components import connected_components

_COORDINATES = 64
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BLANKS = np.zeros(256, bool)
_BLANKS[[32, 9, 10, 11, 12, 13]] = True


def shingle_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's shingles, sorted within the text, and how many each text has.

    Words are what stands between white space, A-Z in lower case.  A text of
    fewer than ``words`` words is one shingle; one without words has none.
    """
    raw = b"\n".join([*(t.encode() for t in texts), b""]).lower()
    letters = np.frombuffer(raw, np.uint8)
    inside = np.concatenate([[False], ~_BLANKS[letters]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = turns[::2], turns[1::2]
    ends = np.cumsum(np.fromiter((len(t.encode()) + 1 for t in texts), np.int64, len(texts)))
    hashes = word_hashes(Words(letters, start, end, start))
    count = np.diff(np.concatenate([[0], np.searchsorted(start, ends, "left")]))
    first = np.cumsum(count) - count
    sets = []
    for at, n in zip(first.tolist(), count.tolist(), strict=True):
        size = min(words, n)
        total = np.full(max(0, n - size + 1) if n else 0, size, np.uint64)
        for i in range(size):
            total = (total ^ hashes[at + i : at + n - size + 1 + i]) * _MIX
            total ^= total >> np.uint64(32)
        sets.append(np.unique(total))
    return np.concatenate(sets), np.fromiter(map(len, sets), np.int64, len(sets))


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit digest of the set (``hi``, ``lo``) and its minwise tokens."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(7)
        odd = rng.integers(1 << 62, size=_COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in groups_of(batches):
            sets, sizes = shingle_sets(batch.column(1).to_pylist(), words)
            some = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[some]
            tokens = np.zeros((len(sizes), _COORDINATES), np.int32)
            digest = np.zeros((len(sizes), 2), np.uint64)
            if len(some):
                mixed = sets ^ (sets >> np.uint64(29))
                for i in range(_COORDINATES):
                    tokens[some, i] = np.minimum.reduceat(((mixed * odd[i]) >> np.uint64(32)).astype(np.uint32), starts).view(np.int32)
                digest[some, 0] = np.add.reduceat(mixed * odd[0], starts)
                digest[some, 1] = np.add.reduceat((sets ^ (sets >> np.uint64(17))) * odd[1] >> np.uint64(3), starts)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * _COORDINATES, pa.int32()), pa.array(tokens.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), *(pa.array(digest[:, i].view(np.int64)) for i in range(2)), lists], ["doc_id", "n_shingles", "hi", "lo", "tokens"])

    return texts_of(docs).mapInArrow(sign, "doc_id long, n_shingles long, hi long, lo long, tokens array<int>")


def _spanning(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row that it is connected with."""
    label = np.arange(len(alike))
    while True:
        new = np.minimum(label, np.where(alike, label[None, :], len(alike)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _linked(groups: DataFrame, compare) -> DataFrame:
    """Links ``a``, ``b`` that span the members of each group that ``compare`` finds alike.

    ``groups`` has ``ids`` and ``members``, lists of the same length;
    ``compare`` turns the members (a flat array and each one's length) into a
    symmetric matrix.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for row in range(batch.num_rows):
                ids = batch.column(0)[row].values.to_numpy()
                lists = batch.column(1)[row].values
                flat, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
                first = _spanning(compare(flat, sizes))
                apart = np.flatnonzero(first != np.arange(len(ids)))
                a.append(ids[apart])
                b.append(ids[first[apart]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])

    return groups.select("ids", "members").mapInArrow(link, "a long, b long")


def _in_blocks(rows: DataFrame, group: str, member: str, most: int) -> DataFrame:
    """Gather the rows of each group, at most about ``most`` at a time.

    A larger group is dealt to blocks, and each two of its blocks meet.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("doc_id") / (most / 2)).alias("blocks")).withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    dealt = rows.join(sizes, group).withColumn("own_", own).withColumn("other_", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    keys = [group, F.least("own_", "other_").alias("i_"), F.greatest("own_", "other_").alias("j_")]
    return dealt.groupBy(*keys).agg(F.collect_list(F.struct("doc_id", member)).alias("m")).where("size(m) > 1").select(F.col("m.doc_id").alias("ids"), F.col(f"m.{member}").alias("members"))


def loose_links(signed: DataFrame, similarity: float, trees: int = 10, small: int = 300, depth: int = 8) -> DataFrame:
    """Links that connect any two documents whose signatures come near ``similarity``.

    ``signed`` has ``doc_id`` and ``tokens``, one row for each distinct set.
    """
    near = similarity - 0.2  # over four standard deviations of a signature's estimate
    gather, leave = 0.35, 0.35 + 1 - near  # what leaves has no near partner that isn't gathered too: disagreement is a metric

    def close(flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        tokens = flat.reshape(len(sizes), -1)
        agree = np.zeros((len(tokens), len(tokens)), np.int16)
        for column in tokens.T:
            agree += column[:, None] == column[None, :]
        return agree >= near * _COORDINATES

    token = lambda node: F.element_at("tokens", (F.pmod(node, F.lit(_COORDINATES)) + 1).cast("int"))
    roots = [F.struct(F.lit(t).cast("long").alias("tree"), F.element_at("tokens", 1 + t * _COORDINATES // trees).alias("token")) for t in range(trees)]
    rows = signed.select("doc_id", F.explode(F.array(*roots)).alias("root")).select("doc_id", F.xxhash64("root.tree", "root.token").alias("node"))
    links = []
    for level in range(depth):
        sizes = rows.groupBy("node").agg(F.count("doc_id").alias("size"), F.min("doc_id").alias("pivot")).where("size > 1")
        rows = stored(rows.join(sizes, "node"), "nodes")
        last = level == depth - 1
        tiny = rows if last else rows.where(F.col("size") <= small)
        links.append(stored(_linked(_in_blocks(tiny.join(signed, "doc_id"), "node", "tokens", 4 * small), close), "tree-links"))
        rows = rows.where(F.col("size") > small)
        if last or not rows.take(1):
            break
        pivots = rows.select("node", "pivot").distinct().join(signed.select(F.col("doc_id").alias("pivot"), F.col("tokens").alias("own")), "pivot")
        agree = F.aggregate(F.zip_with("tokens", "own", lambda x, y: (x == y).cast("int")), F.lit(0), lambda x, y: x + y) / _COORDINATES
        rows = stored(rows.select("node", "doc_id").join(signed, "doc_id").join(pivots, "node").withColumn("agree", agree), "branches")
        links.append(rows.where((F.col("agree") >= gather) & (F.col("doc_id") != F.col("pivot"))).select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")))
        branch = F.explode(F.array(*(F.xxhash64("node", F.lit(i), token(F.xxhash64("node", F.lit(i)))) for i in range(2))))
        rows = rows.where(F.col("agree") < leave).select("doc_id", branch.alias("node"))
    out = links[0]
    for more in links[1:]:
        out = out.unionByName(more)
    return out


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, trees: int = 10) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    ``words`` is the length of a shingle.  Columns: ``doc_id``;
    ``n_shingles``, the size of its set; ``component_id``, the smallest
    ``doc_id`` reachable over links, its own included; ``kept``, whether that
    is its own.  Texts without a word are linked with nothing.  Rows that
    share a ``doc_id`` should not occur; equal ones give equal results.  A
    row without a ``doc_id`` is in no group and is kept.
    """
    signed = stored(signatures(docs, words), "signatures")
    keys = ["n_shingles", "hi", "lo"]
    some = signed.where("n_shingles > 0 and doc_id is not null")
    classes = some.groupBy(*keys).agg(F.min("doc_id").alias("class"))
    distinct = stored(some.join(classes, keys).where("doc_id = class").select("doc_id", "tokens").dropDuplicates(["doc_id"]), "distinct-sets")
    groups = connected_components(loose_links(distinct, similarity, trees)).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups_of(batches):
            sets, sizes = shingle_sets(batch.column(1).to_pylist(), words)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), lists], ["doc_id", "group", "shingles"])

    def alike(flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        values, at = np.unique(flat, return_inverse=True)
        starts, found = np.cumsum(sizes) - sizes, np.zeros((len(sizes), len(sizes)), bool)
        for i, (start, size) in enumerate(zip(starts, sizes, strict=True)):
            own = np.zeros(len(values), np.int64)
            own[at[start : start + size]] = 1
            shared = np.add.reduceat(own[at], starts)
            found[i] = 100 * shared >= round(100 * similarity) * (size + sizes - shared)
        return found

    texts = texts_of(docs).join(groups.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "group")
    sets = stored(texts.mapInArrow(read, "doc_id long, group long, shingles array<long>").dropDuplicates(["doc_id"]), "shingles")
    found = connected_components(_linked(_in_blocks(sets, "group", "shingles", 600), alike))
    # As many rows as there are distinct sets with a link, joined to the copies of each set.
    member = found.select(F.col("node").alias("class"), "component")
    of = signed.select("doc_id", *keys).join(classes, keys, "left").join(member, "class", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "class", "doc_id")).otherwise(F.col("doc_id"))
    return of.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
