"""Encode text to subword pieces and back, with each piece's place in the original bytes.

The normalisation that a sentencepiece model asks for is done here: at each
position the longest prefix known to the model's compiled character map is
replaced, and every normalised byte remembers the original byte that it came
from.  The pieces of the normalised text then project back to spans of the
original UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.shared import UnitIds, groups_of, texts_of

#: How a sentencepiece vocabulary writes a space.
SPACE = "▁"


class CharacterMap:
    """A model's compiled character map: a double-array trie and the replacements that its leaves point to."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.replacements = blob[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[at:]``."""
        step = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node, found = step(self.units[0]), None
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= step(unit)
            if unit & 0x100:
                found = (i + 1 - at, self.units[node] & 0x7FFFFFFF)
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(b"\0", found[1])]


class Normalizer:
    """Normalise as a model's specification says, keeping the source of each byte."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, spaces as ``SPACE``, and for each of its bytes, and its end, the original offset."""
        raw = text.encode()
        if self.map is None and not self.squeeze:
            widths = np.where(np.frombuffer(raw, np.uint8) == 32, 3, 1)
            front = 3 if self.prefix and raw else 0
            source = np.concatenate([np.zeros(front, np.int64), np.repeat(np.arange(len(raw)), widths), [len(raw)]])
            return (SPACE if front else "") + text.replace(" ", SPACE), source
        out: list[bytes] = []
        source_of: list[int] = []
        at, blank = 0, self.squeeze
        while at < len(raw):
            found = self.map.longest(raw, at) if self.map else None
            if found is None:
                n = 1 if raw[at] < 0x80 else 2 if raw[at] < 0xE0 else 3 if raw[at] < 0xF0 else 4
                found = (n, raw[at : at + n])
            new = found[1].lstrip(b" ") if blank else found[1]
            if new:
                out.append(new)
                source_of += [at] * len(new)
                blank = self.squeeze and new.endswith(b" ")
            at += found[0]
        joined, end = b"".join(out), len(raw)
        if self.squeeze:
            kept = len(re.sub(rb"(?: |\xe2\x96\x81)+\Z", b"", joined))
            end = source_of[kept] if kept < len(joined) else end
            joined, source_of = joined[:kept], source_of[:kept]
        widths = np.where(np.frombuffer(joined, np.uint8) == 32, 3, 1)
        front = 3 if self.prefix and joined else 0
        first = source_of[:1] * front
        source = np.concatenate([np.array(first, np.int64), np.repeat(np.array(source_of, np.int64), widths), [end]])
        return (SPACE if front else "") + joined.decode().replace(" ", SPACE), source


class PieceModel:
    """A sentencepiece model file, its normaliser, and the pieces of the words met so far."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.normalize = Normalizer(proto.normalizer_spec)
        self.widths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == p.UNKNOWN)
        # A cut is safe where no piece can span it: before a space that follows something else, and around line breaks.
        inner = any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        breaks = any("\n" in p.piece for p in proto.pieces)
        self.unit = re.compile(r"(?s).+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+" if breaks else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        spec = proto.normalizer_spec
        spec.name, spec.precompiled_charsmap = "identity", b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        plain = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.ids = UnitIds(lambda units: plain.encode(units, num_threads=1), most=250_000)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text: ids, and the first and the end byte of each piece."""
        done = [self.normalize(t) for t in texts]
        units = [self.unit.findall(t) for t, _ in done]
        ids, lengths = self.ids([u for x in units for u in x])
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, units)])]
        out = []
        for (text, source), a, b in zip(done, ends[:-1], ends[1:], strict=True):
            own = ids[a:b]
            if (own == self.unknown).any():  # an unknown run has no fixed width
                out.append((own, *self._spans(text, source)))
                continue
            stop = np.cumsum(self.widths[own])
            out.append((own, source[stop - self.widths[own]], source[stop]))
        return out

    def _spans(self, text: str, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = [len(p.surface.encode()) for u in self.unit.findall(text) for p in self.decoder.encode(u, return_type="proto").pieces]
        stop = np.cumsum(found)
        return source[stop - found], source[stop]


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode every text with the sentencepiece model file ``model``, which every executor can open.

    Columns: ``doc_id``, ``ids``, ``starts`` and ``ends``: for each piece, its
    id and its span of the original text's UTF-8 bytes.  A null or empty text
    has no pieces.  One row for each row of ``docs``, repeated ones too.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups_of(batches):
            found = piece_model(model).encode(batch.column(1).to_pylist())
            offsets = pa.array(np.cumsum([0, *(len(x[0]) for x in found)]), pa.int32())
            arrays = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([x[i] for x in found]).astype(np.int32))) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "ids", "starts", "ends"])

    return texts_of(docs).mapInArrow(encode, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``, the text that the model decodes ``ids`` to; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part.column(part.schema.get_field_index("ids"))
                texts = [piece_model(model).decoder.decode(x.values.to_numpy().tolist()) if x.is_valid and len(x.values) else "" for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    from pyspark.sql.types import StringType

    return encoded.drop("text").mapInArrow(decode, encoded.drop("text").schema.add("text", StringType()))
