"""Remove passages that repeat elsewhere in the corpus, all but their earliest occurrence."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.shared import forget, groups_of, map_texts, stored, texts_of
from jobscope.llm.units import digest

#: Thai, Lao, Burmese, Khmer, kana and Chinese characters: scripts without spaces between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff]")
#: What ends a unit: a line break, blanks after the end of a sentence, or a full stop, exclamation or question mark of full width.
_END = re.compile(rb"\n|(?<=[.!?])[ \t]+|(?<=\xe3\x80\x82|\xef\xbc\x81|\xef\xbc\x9f)(?!\n)")
_REMOVED = "array<struct<start: long, length: long, first_doc_id: long>>"


def units_of(text: bytes) -> list[tuple[int, int, int]]:
    """Start, end and line of each sentence, or part of one, that stands on one line; an empty line is one unit."""
    units, at, line = [], 0, 0
    for end in _END.finditer(text):
        units.append((at, end.start(), line))
        at, line = end.end(), line + (end.group() == b"\n")
    return [*units, (at, len(text), line)]


def passages_of(text: bytes, min_words: int) -> set[tuple[int, int, bytes]]:
    """First unit, last unit and digest of every passage of ``text`` that is compared.

    These are paragraphs, and from each unit on and up to each unit the
    shortest run of units that has ``min_words`` words.  Whatever longer run of
    units two texts share, such runs cover all of it.
    """
    found, numbers, own, sizes, begin, gap = set(), [], [], [0], 0, True
    units = units_of(text)
    for i, (start, end, line) in enumerate([*units, (0, 0, -1)]):
        unit = text[start:end]
        if words := unit.lower().split():
            numbers.append(i)
            own.append(b" ".join(words))
            sizes.append(sizes[-1] + len(words) + (0 if unit.isascii() else len(_UNSPACED.findall(unit.decode())) // 2))
        elif i == len(units) or (i == 0 or units[i - 1][2] != line) and (i + 1 == len(units) or units[i + 1][2] != line):  # an empty line
            if len(own) > begin + 1 and sizes[-1] - sizes[begin] >= min_words:
                found.add((numbers[begin], numbers[-1], digest(b" ".join(own[begin:]))))
            begin = len(own)
    if sizes[-1] < min_words:
        return found
    own = [digest(unit) for unit in own]
    runs = {(a, bisect_left(sizes, sizes[a] + min_words)) for a in range(len(own))}
    runs |= {(bisect_right(sizes, sizes[b] - min_words) - 1, b) for b in range(1, len(sizes))}
    for a, b in runs:
        if a >= 0 and b < len(sizes):
            found.add((numbers[a], numbers[b - 1], own[a] if b == a + 1 else digest(b"".join(own[a:b]))))
    return found


def without_units(text: bytes, gone: dict[int, int]) -> tuple[bytes, list[dict]]:
    """``text`` without the units numbered in ``gone``, and what was removed, line by line.

    ``gone`` says for each unit where it was kept.  A line of which nothing is
    left goes with its line break; blanks after a removed sentence go with it.
    """
    units, lines, removed, i = units_of(text), [], [], 0
    while i < len(units):
        begin, line, rest = units[i][0], units[i][2], []
        stretches: list[dict] = []
        while i < len(units) and units[i][2] == line:
            start, end, _ = units[i]
            to = units[i + 1][0] if i + 1 < len(units) and units[i + 1][2] == line else end
            if i not in gone:
                rest.append(text[start:to])
            elif stretches and stretches[-1]["start"] + stretches[-1]["length"] == start:
                stretches[-1]["length"] = to - stretches[-1]["start"]
                stretches[-1]["first_doc_id"] = min(stretches[-1]["first_doc_id"], gone[i])
            else:
                stretches.append({"start": start, "length": to - start, "first_doc_id": gone[i]})
            i += 1
        if any(rest) or not stretches:
            lines.append(b"".join(rest))
        elif len(stretches) > 1 or stretches[0]["length"] < end - begin:
            stretches = [{"start": begin, "length": end - begin, "first_doc_id": min(x["first_doc_id"] for x in stretches)}]
        removed += stretches
    return b"\n".join(lines), removed


def drop_repeated_units(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Keep only the earliest occurrence of each passage of at least ``min_words`` words.

    A passage is a sentence, a line, a run of neighbouring sentences and
    lines, or a paragraph (what stands between blank lines) however its lines
    are broken; it may start and end within a line.  In scripts without
    spaces two characters count as a word.  Passages are compared in
    lower case (A-Z) with runs of white space as one space, by a 128-bit
    digest.  The earliest is that in the smallest ``doc_id``, then the first
    in its text.

    Columns: ``doc_id``; ``text``, the rest in order, without the breaks of
    lines that went whole; ``n_lines`` before; ``n_bytes`` before;
    ``n_removed``, the bytes removed, line breaks apart; ``n_dropped``, the
    number of removed stretches, each within a line; ``removed``, for each of
    them in order its ``start`` and ``length`` in bytes of the original text
    and ``first_doc_id``, where it was kept.  Null and empty texts stay empty;
    rows that share a ``doc_id`` are treated alike; a row without one keeps
    its text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups_of(batches):
            rows = [(i, *x) for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True) for x in passages_of(text.encode(), min_words)]
            pairs = np.frombuffer(b"".join(x[3] for x in rows), "<i8").reshape(-1, 2)
            columns = [pa.array([x[k] for x in rows], kind) for k, kind in enumerate((pa.int64(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["doc_id", "line", "end", "hi", "lo"])

    def drop(batch: pa.RecordBatch) -> list:
        texts, counts, gone = [], [], []
        for text, spans in zip(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("text", "spans")), strict=True):
            first: dict[int, int] = {}
            for span in spans or ():
                for i in range(span["line"], span["end"] + 1):
                    first[i] = min(first.get(i, span["first_doc_id"]), span["first_doc_id"])
            raw = text.encode()
            rest, own = without_units(raw, first) if first else (raw, [])
            texts.append(rest.decode())
            counts.append((text.count("\n") + 1, len(raw), sum(x["length"] for x in own), len(own)))
            gone.append(own)
        span = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "first_doc_id")]))
        return [pa.array(texts, pa.string()), *(pa.array(c, pa.int64()) for c in zip(*counts, strict=True)), pa.array(gone, span)]

    rows = texts_of(docs).where("doc_id is not null")
    passages = stored(rows.mapInArrow(read, "doc_id long, line int, end int, hi long, lo long"), "passages")
    place = F.struct("doc_id", "line", "end")
    first = passages.groupBy("hi", "lo").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("hi", "lo", "first")
    # In a text that repeats itself a passage may overlap its first occurrence, which stays whole.
    line = F.when(F.col("doc_id") == F.col("first.doc_id"), F.greatest("line", F.col("first.end") + 1)).otherwise(F.col("line"))
    again = passages.join(first, ["hi", "lo"]).where(place != F.col("first")).select("doc_id", line.alias("line"), "end", F.col("first.doc_id").alias("first_doc_id"))
    spans = again.where("line <= end").groupBy("doc_id").agg(F.collect_set(F.struct("line", "end", "first_doc_id")).alias("spans"))
    spans = stored(spans, "passage-spans")
    forget(passages)
    return map_texts(texts_of(docs).join(spans.hint("shuffle_hash"), "doc_id", "left"), drop, f"text string, n_lines long, n_bytes long, n_removed long, n_dropped long, removed {_REMOVED}")
