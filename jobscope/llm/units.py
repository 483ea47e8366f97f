"""Lines of texts: their places and digests, and texts without some of their lines."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobscope.llm.shared import groups_of, map_texts, texts_of

LINES = "doc_id long, line long, start long, length long, hi long, lo long"
_FIELDS = ["doc_id", "line", "start", "length", "hi", "lo"]


def digest(unit: bytes) -> bytes:
    return blake2b(unit, digest_size=16).digest()


def lines_of(docs: DataFrame, key: Callable[[bytes], bytes], once: bool = False, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """One row for each line whose ``key`` isn't empty.

    ``start`` and ``length`` are in bytes of the text's UTF-8; ``hi`` and
    ``lo`` are a 128-bit digest of the key.  ``once`` gives only the first of
    a text's lines with equal keys.  ``wanted`` takes the digests (n x 2) and
    says which lines to return.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups_of(batches):
            rows, digests = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                at, met = 0, set()
                for i, line in enumerate(text.encode().split(b"\n")):
                    if (unit := key(line)) and not (once and unit in met):
                        if once:
                            met.add(unit)
                        rows.append((doc_id, i, at, len(line)))
                        digests.append(digest(unit))
                    at += len(line) + 1
            pairs = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            keep = np.flatnonzero(wanted(pairs)) if wanted and rows else np.arange(len(rows))
            columns = [pa.array([rows[i][k] for i in keep], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(pairs[keep, 0]), pa.array(pairs[keep, 1])], _FIELDS)

    return texts_of(docs).mapInArrow(read, LINES)


def without_lines(docs: DataFrame, dropped: DataFrame, whole: bool = False) -> DataFrame:
    """``doc_id``, ``text`` without the lines numbered in ``dropped`` (``doc_id``, ``lines``), ``n_lines`` before and ``n_dropped``.

    What is left stays in order, joined by line breaks.  ``whole`` adds the
    input row as ``row``.
    """

    def drop(batch: pa.RecordBatch) -> list:
        texts, counts, gone = [], [], []
        for text, numbers in zip(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("text", "lines")), strict=True):
            out = set(numbers or ())
            lines = text.split("\n")
            texts.append("\n".join(x for i, x in enumerate(lines) if i not in out) if out else text)
            counts.append(len(lines))
            gone.append(len(out))
        return [pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())]

    rows = texts_of(docs, whole).join(dropped.hint("shuffle_hash"), "doc_id", "left")
    return map_texts(rows, drop, "text string, n_lines long, n_dropped long")
