"""SentencePiece encoding that keeps, for every piece, its place in the original text.

The model's compiled character map (a double-array trie) rewrites the longest
prefix it knows at each position; what it rewrites is recorded byte by byte, so
that every piece of the normalised text projects back to a span of bytes of the
text as it was. Pieces come from the sentencepiece library, which is given the
normalised text whole, with its own normalisation switched off.

Texts are read whole inside one map: no shuffle, and memory is bounded by the
Arrow batch and the longest text. A null text counts as empty and gives just the
begin and end ids.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
ROWS = 64  # documents in a returned batch
NORMALIZER_FIELD, CHARSMAP, DUMMY_PREFIX, TRIM_SPACES, ESCAPE_SPACES = 3, 2, 3, 4, 5


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return value, at


def message_fields(data: bytes) -> dict[int, list]:
    """Values of a protocol-buffer message by field number."""
    fields: dict[int, list] = {}
    at = 0
    while at < len(data):
        tag, at = _varint(data, at)
        kind = tag & 7
        if kind == 0:
            value, at = _varint(data, at)
        else:
            size, at = _varint(data, at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = data[at : at + size], at + size
        fields.setdefault(tag >> 3, []).append(value)
    return fields


class CharacterMap:
    """A compiled map from character sequences to their replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = struct.unpack_from(f"<{size // 4}I", blob, 4) if blob else ()
        self.replacements = blob[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement of the longest known prefix of data[at:], and its length."""
        step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        found, place = None, step(self.units[0])
        for i in range(at, len(data)):
            place ^= data[i]
            unit = self.units[place] if place < len(self.units) else 0
            if unit & 0x800000FF != data[i]:
                break
            place ^= step(unit)
            if unit & 256:
                found = (self.units[place] & 0x7FFFFFFF, i + 1 - at)
        if found is None:
            return None
        return self.replacements[found[0] : self.replacements.index(b"\0", found[0])], found[1]


class PieceCodec:
    """One model: normalisation with alignment, encoding with spans, decoding."""

    def __init__(self, model: str | bytes):
        proto = model
        if isinstance(model, str):
            with open(model, "rb") as file:
                proto = file.read()
        spec = message_fields(message_fields(proto)[NORMALIZER_FIELD][-1])
        flag = lambda field: bool(spec.get(field, [1])[-1])
        self.dummy_prefix, self.trim_spaces, self.escape = flag(DUMMY_PREFIX), flag(TRIM_SPACES), flag(ESCAPE_SPACES)
        charsmap = spec.get(CHARSMAP, [b""])[-1]
        self.map = CharacterMap(charsmap) if charsmap else None
        # A later copy of a field overrides an earlier one: no map, no prefix, no trimming, no escaping.
        plain = bytes([CHARSMAP << 3 | 2, 0, DUMMY_PREFIX << 3, 0, TRIM_SPACES << 3, 0, ESCAPE_SPACES << 3, 0])
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=proto + bytes([NORMALIZER_FIELD << 3 | 2, len(plain)]) + plain)
        names = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        self.unknown = self.library.unk_id()
        self.lengths = np.array([1 if self.library.is_byte(i) else len(n.encode()) for i, n in enumerate(names)])
        # Symbols that the model's author fixed are never rewritten.
        fixed = [names[i].encode() for i, p in enumerate(message_fields(proto)[1]) if message_fields(p).get(3, [1])[-1] == 4]
        self.fixed = re.compile(b"|".join(map(re.escape, sorted(fixed, key=len, reverse=True)))) if fixed else None

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text; for each of its bytes, and its end, the byte of `text` it comes from."""
        data = text.encode()
        space = SPACE if self.escape else " "
        if not data:
            return "", np.zeros(1, np.int64)
        if self.map is None and not self.trim_spaces:
            width = np.where(np.frombuffer(data, np.uint8) == 32, len(space.encode()), 1)
            head = space if self.dummy_prefix else ""
            source = np.concatenate((np.zeros(len(head.encode()), np.int64), np.repeat(np.arange(len(data)), width), [len(data)]))
            return head + text.replace(" ", space), source
        return self._rewrite(data, space.encode())

    def _rewrite(self, data: bytes, space: bytes) -> tuple[str, np.ndarray]:
        parts: list[tuple[bytes, int, int]] = []  # replacement, where its source starts and ends
        at = 0
        while at < len(data):
            kept = self.fixed.match(data, at) if self.fixed else None
            found = None if kept or self.map is None else self.map.longest(data, at)
            if found is None:
                size = len(kept[0]) if kept else 1 + sum(1 for _ in iter(lambda k=iter(data[at + 1 : at + 4]): (next(k, 0) & 0xC0) == 0x80, False))
                found = (data[at : at + size], size)
            parts.append((found[0], at, at + found[1]))
            at += found[1]
        out, source, after_space, end = bytearray(), [], self.trim_spaces, 0
        if self.dummy_prefix:
            lead = next((a for piece, a, _ in parts if not self.trim_spaces or piece.strip(b" ")), None)
            if lead is not None:
                out += space
                source += [lead] * len(space)
        for piece, start, stop in parts:
            if after_space:
                piece = piece.lstrip(b" ")
            if piece:
                escaped = piece.replace(b" ", space)
                out += escaped
                source += [start] * len(escaped)
                after_space = self.trim_spaces and piece.endswith(b" ")
            end = stop
        end = end if out else 0
        if self.trim_spaces:
            while out.endswith(space):
                end = source[-len(space)]
                del out[-len(space) :], source[-len(space) :]
        return out.decode(), np.array([*source, end], np.int64)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each text's piece ids, and for each piece one past its last byte in the text.

        The pieces tile the text: each one starts where the one before it ends.
        """
        normalized = [self.normalize(text) for text in texts]
        out = []
        for found, (text, source) in zip(self.pieces.encode([n for n, _ in normalized], num_threads=1), normalized, strict=True):
            ids = np.array(found, "<u4")
            lengths = self.lengths[ids]
            if (ids == self.unknown).any():
                # An unknown piece covers whatever stands there.
                lengths = np.array([len(p.encode()) for p in self.pieces.encode(text, out_type=str)])
            out.append((ids, source[np.cumsum(lengths)]))
        return out


@lru_cache(maxsize=2)
def codec_for(model_path: str) -> PieceCodec:
    """The codec of a model file, kept for later tasks of the process."""
    return PieceCodec(model_path)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ids, ends and decoded of every document.

    `ids` packs the piece ids, begin and end ids included, and `ends` the byte
    offsets at which the pieces end in the text, both as little-endian unsigned
    32-bit integers. `decoded` is the text that the ids give back.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("ends", pa.binary()), ("decoded", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(model_path)
        begin, end = codec.library.bos_id(), codec.library.eos_id()
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                texts = [text or "" for text in part.column(1).to_pylist()]
                ids, ends = [], []
                for text, (own, until) in zip(texts, codec.encode(texts), strict=True):
                    ids.append(np.concatenate(([begin], own, [end])).astype("<u4"))
                    ends.append(np.concatenate(([0], until, [len(text.encode())])).astype("<u4").tobytes())
                decoded = codec.library.decode([i.tolist() for i in ids])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(ends, pa.binary()), pa.array(decoded, pa.string())], schema=schema)

    return docs.select(docs[id_col].cast("bigint"), docs[text_col]).mapInArrow(run, "doc_id bigint, ids binary, ends binary, decoded string")
