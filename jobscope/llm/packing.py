"""Pack tokenised documents into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments (pieces of documents)
and of loss-bearing tokens.  Packing is vector bin packing by the dot-product
heuristic: of the waiting pieces that fit, the one whose demands point most
nearly where the sequence still has room goes in next.  When none fits, the
longest waiting document is cut to fill the sequence.

Each task packs the documents that it reads, so no token crosses the network,
and only its last sequence can be short for want of tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.shared import UnitIds, groups_of

#: Separates words that are encoded in one call; a control character that no ordinary text holds.
_MARK = "\x01"
#: Words of printable ASCII characters and Latin letters, whose parts are looked up one by one.
_PLAIN = re.compile("[!-~\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u017f]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\u017f]+|[0-9 ]|[^a-z0-9 \xdf-\xf6\xf8-\u017f]+")
#: The characters that stand for the bytes 127 to 160 and 173 in byte-level vocabularies.
_BYTES = {b: 289 + i for i, b in enumerate([*range(127, 161), 173])}


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def word_ids(path: str) -> UnitIds:
    """Ids by the tokenizer file at ``path``, for words between spaces.

    The tokenizer must never join text across a space, as those that drop
    white space do.  If it also splits words into lower-cased runs of letters,
    single digits and runs of symbols, the parts of plain words are encoded
    apart and remembered, which is several times as fast as whole words.
    What is remembered goes with the returned object, so that a worker has its
    memory back for its next task.
    """
    tokenizer = _tokenizer(path)
    one = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    mark = one(_MARK)

    @lru_cache(maxsize=300_000)
    def part(text: str) -> list[int]:
        text = text if text.isascii() else text.encode().decode("latin-1").translate(_BYTES)
        return [token.id for token in tokenizer.model.tokenize(text)]

    def by_parts(words: list[str]) -> Iterator[list[int]]:
        ids: list[int] = []
        for x in _PARTS.findall(" ".join([*words, ""]).lower()):
            if x == " ":
                yield ids
                ids = []
            else:
                ids += part(x)

    probes = [*map(chr, [*range(33, 127), *range(0xC0, 0x180)]), "It's", "aB'REc'lld9", "12ab", "x--y...", "\xc0\u0130\u0178z"]
    apart = [w for w in probes if _PLAIN.fullmatch(w)]
    splits = [*by_parts(apart)] == [one(w) for w in apart]

    def encode(words: list[str]) -> list[list[int]]:
        plain = [bool(splits and _PLAIN.fullmatch(w)) and "<|" not in w for w in words]
        parted = by_parts([w for w, p in zip(words, plain, strict=True) if p])
        rest = iter(joined([w for w, p in zip(words, plain, strict=True) if not p]))
        return [next(parted if p else rest) for p in plain]

    def joined(words: list[str]) -> list[list[int]]:
        if len(mark) != 1:
            return [one(w) for w in words]
        plain = [w for w in words if _MARK not in w]
        found: list[list[int]] = []
        for i in range(0, len(plain), 500):
            ids = np.array(one(f" {_MARK} ".join(plain[i : i + 500])), np.int64)
            first, *others = np.split(ids, np.flatnonzero(ids == mark[0]))
            found += [first.tolist(), *(x[1:].tolist() for x in others)]
        rest = iter(found)
        return [one(w) if _MARK in w else next(rest) for w in words]

    return UnitIds(encode)


class _Packer:
    """Documents waiting for a place, and the sequences filled so far."""

    def __init__(self, limits: Limits, first: int):
        self.room, self.sequence = np.array(limits, np.int64), first
        self.docs: list[tuple[int | None, np.ndarray, int]] = []  # doc_id, ids, tokens at its start without loss
        self.start: list[int] = []
        self.need = np.zeros((0, 3), np.int64)
        self.pieces: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray, quiet: int) -> None:
        self.docs.append((doc_id, ids, quiet))
        self.start.append(0)
        self.need = np.vstack([self.need, [len(ids), 1, max(0, len(ids) - quiet)]])

    def fill(self) -> None:
        """Fill one sequence from the waiting documents."""
        left, offset = self.room.copy(), 0
        while len(self.docs) and left.min() > 0 or len(self.docs) and not offset:
            fits = np.flatnonzero((self.need <= left).all(axis=1))
            if len(fits):
                i = int(fits[np.argmax((self.need[fits] / self.room) @ (left / self.room))])
                length = int(self.need[i, 0])
            else:
                i = int(np.argmax(self.need[:, 0]))
                length = int(min(left[0], max(0, self.docs[i][2] - self.start[i]) + left[2], self.need[i, 0]))
            doc_id, ids, quiet = self.docs[i]
            start, end = self.start[i], self.start[i] + length
            loss = max(0, end - max(start, quiet))
            self.pieces.append((doc_id, start, length, ids[start:end].tobytes(), loss, len(ids), self.sequence, offset))
            left -= [length, 1, loss]
            offset += length
            if end == len(ids):
                self.docs.pop(i), self.start.pop(i)
                self.need = np.delete(self.need, i, axis=0)
            else:
                self.start[i] = end
                self.need[i] = [len(ids) - end, 1, max(0, len(ids) - max(end, quiet))]
        self.sequence += 1

    def taken(self) -> pa.RecordBatch:
        columns = list(zip(*self.pieces, strict=True)) or [()] * len(_SCHEMA)
        self.pieces = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA)


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("loss_tokens", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def pack_documents(
    docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 1, prompt_chars: str | None = None, waiting: int = 256
) -> DataFrame:
    """Cut and pack all documents; one row for each piece.

    ``tokenizer`` is a tokenizer file that every executor can open; each
    document's ids are followed by ``end_id``, so that an empty or null text
    is one token.  ``prompt_chars`` names a column that says how many
    characters at the start of a text bear no loss (instruction data); null
    counts as 0.  A task holds about ``waiting`` documents at a time.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (binary, little-endian 32-bit), ``loss_tokens``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence,
    without gaps from 0).  Repeated rows are packed as often as they occur;
    an empty table gives no row.
    """
    quiet = F.coalesce(F.col(prompt_chars).cast("long"), F.lit(0)) if prompt_chars else F.lit(0).cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), quiet.alias("quiet"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer)
        split = lambda texts: pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        packer = _Packer(limits, TaskContext.get().partitionId() << 33)
        for batch in groups_of(batches):
            texts, prompts = batch.column(1), batch.column(2)
            words = split(texts)
            ids, lengths = encode(words.flatten())
            ends = np.cumsum(lengths)[np.cumsum(pc.list_value_length(words)) - 1]
            for i, (doc_id, prompt, a, b) in enumerate(zip(batch.column(0).to_pylist(), prompts.to_pylist(), np.r_[0, ends[:-1]], ends, strict=True)):
                quiet = int(encode(split(pa.array([texts[i].as_py()[:prompt]])).flatten())[1].sum()) if prompt > 0 else 0
                packer.add(doc_id, np.append(ids[a:b], end_id).astype("<u4"), quiet)
                while len(packer.docs) > waiting or len(packer.docs) and packer.need[:, 0].sum() > waiting * limits.tokens:
                    packer.fill()
            if packer.pieces:
                yield packer.taken()
        while packer.docs:
            packer.fill()
        yield packer.taken()

    return rows.mapInArrow(pack, "doc_id long, start long, length long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long")
