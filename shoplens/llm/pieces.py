"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model file is compiled into a normaliser (white space to the space mark, a
leading mark), arcs for the pieces and byte arcs for characters that no piece
has. An input composed with them is a lattice over its positions, and the
encoding is the lattice's shortest path in the tropical semiring. In a unigram
model an arc weighs its piece's negative log-probability. In a BPE model two
neighbouring pieces belong to the encoding exactly if merging their joined
text gives the same two pieces back, so an arc weighs nothing after a piece it
may follow and infinitely much after any other.
"""

from __future__ import annotations

import math
import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNKNOWN_PENALTY = 10.0
# Ways to cut a text: letters from other characters, at spaces and line breaks, or not at all.
RAISED = "²³¹¼½¾"  # signs that regular expressions count as letters
CUTS = (rf"\n|{SPACE}*[^\W\d_{RAISED}]+|{SPACE}*(?:(?![{SPACE}\n])[\W\d_{RAISED}])+|{SPACE}+", rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+", r"(?s).+")
CACHED = 1_000_000  # words, and pairs of pieces, whose result a Python worker keeps; about 250 MB of words at most
CACHED_CHARS = 48
ROWS_AT_ONCE = 256


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Fields (number, value) of a serialised protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte, at = message[at], at + 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, message[at:at + size]
        at += size


class PieceTransducer:
    """A model compiled for encoding and decoding. ``model`` is the content of a .model file."""

    def __init__(self, model: bytes):
        self.ids, self.scores, self.names, self.texts, self.bytes = {}, {}, [], [], [-1] * 256
        self.kind, self.unknown = UNIGRAM, 0
        spec = {}
        for field, value in _fields(model):
            if field == 1:
                self._add(dict(_fields(value)))
            elif field == 2:
                self.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif field == 3:
                spec = dict(_fields(value))
        if spec.get(2) or spec.get(4, 1):
            raise ValueError("models that rewrite characters or drop white space are not supported")
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models have a shortest-path encoding")
        self.prefix = SPACE if spec.get(3, 1) else ""
        # Every beginning of a piece, with the piece's id where it is a whole one.
        self.prefixes = {p[:i]: -1 for p in self.ids for i in range(1, len(p))} | self.ids
        self.penalty = UNKNOWN_PENALTY - min(self.scores.values(), default=0.0)
        # Paths are found between the places that no piece spans, by the finest way of cutting that fits the model.
        cut = next(c for c in CUTS if all(len(re.findall(c, p)) == 1 for p in self.ids))
        self.chunks = re.compile(cut).findall
        self.pairs, self.words = {}, {}

    def _add(self, piece: dict) -> None:
        text, kind = piece[1].decode("utf-8"), piece.get(3, NORMAL)
        if kind in (NORMAL, USER_DEFINED):
            self.ids[text] = len(self.texts)
            self.scores[text] = struct.unpack("<f", piece.get(2, b"\0" * 4))[0]
        elif kind == BYTE:
            self.bytes[int(text[3:-1], 16)] = len(self.texts)
        elif kind == UNKNOWN:
            self.unknown = len(self.texts)
        self.names.append(text)
        self.texts.append({BYTE: lambda: bytes([int(text[3:-1], 16)]), CONTROL: lambda: b"", UNKNOWN: lambda: " ⁇ ".encode()}
                          .get(kind, lambda: text.replace(SPACE, " ").encode())())

    def _merged(self, text: str) -> list[str]:
        """text's pieces after merging the best-scored neighbours, leftmost first, until none can be merged."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores),
                       default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _fits(self, before: int, piece: int) -> bool:
        """Whether a piece may follow another one (-1: the start, or bytes) in a BPE encoding; remembered in ``pairs``."""
        if len(self.pairs) >= CACHED:
            self.pairs.clear()
        parts = [self.names[i] for i in (before, piece) if i >= 0]
        fits = self.pairs[before << 32 | piece] = self._merged("".join(parts)) == parts
        return fits

    def _weighed_path(self, text: str) -> list[int]:
        """The unigram path: its pieces, with -1 for every character that no piece has."""
        n = len(text)
        cost, last = [0.0] + [math.inf] * n, [-1] * (n + 1)
        for start in range(n):
            for end in range(start + 1, n + 1):
                arc = self.prefixes.get(text[start:end])
                if arc is None:
                    break
                if arc >= 0 and (total := cost[start] - self.scores[self.names[arc]]) < cost[end]:
                    cost[end], last[end] = total, arc
            if text[start] not in self.ids:
                cost[start + 1] = cost[start] + self.penalty
        path, end = [], n
        while end:
            path.append(last[end])
            end -= len(self.names[last[end]]) if last[end] >= 0 else 1
        return path[::-1]

    def _weightless_path(self, text: str) -> list[int]:
        """The BPE path, whose arcs all weigh nothing: a walk that tries the longest piece first.

        Only one such path leads to any place in the text, so a place that
        leads nowhere is tried once and the walk takes linear time.
        """
        path, at, dead, before = [], 0, set(), -1
        ids, pairs, n = self.prefixes, self.pairs, len(text)
        while at < n:
            arcs = []
            for end in range(at + 1, n + 1):
                arc = ids.get(text[at:end])
                if arc is None:
                    break
                if arc >= 0:
                    arcs.append((arc, end))
            while arcs:
                arc, end = arcs.pop()
                if end not in dead:
                    fits = pairs.get(before << 32 | arc)
                    if self._fits(before, arc) if fits is None else fits:
                        break
            else:
                arc, end = -1, at + 1
                if text[at] in self.ids or end in dead:
                    dead.add(at)
                    gone = path.pop()
                    at -= len(self.names[gone]) if gone >= 0 else 1
                    before = path[-1] if path else -1
                    continue
            path.append(arc)
            at, before = end, arc
        return path

    def shortest_path(self, text: str) -> list[int]:
        """Piece ids along the least-weight path over normalised text."""
        found, at = [], 0
        for arc in self._weightless_path(text) if self.kind == BPE else self._weighed_path(text):
            if arc >= 0:
                found.append(arc)
                at += len(self.names[arc])
            else:
                spelled = [self.bytes[b] for b in text[at].encode("utf-8", "surrogatepass")]
                found += [self.unknown] if -1 in spelled else spelled
                at += 1
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; none for a null or empty one."""
        if not text:
            return np.empty(0, dtype=np.int32)
        found, words = [], self.words
        for chunk in self.chunks(self.prefix + text.replace(" ", SPACE)):
            ids = words.get(chunk)
            if ids is None:
                ids = np.array(self.shortest_path(chunk), dtype=np.int32).tobytes()
                if len(chunk) <= CACHED_CHARS:
                    if len(words) >= CACHED:
                        words.clear()
                    words[chunk] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, ids) -> str:
        """The text that ids spell; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def _model(path: str | None) -> bytes:
    with open(path or default_model(), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def compiled(model: bytes, job: str) -> PieceTransducer:
    """The model's transducer, kept with the words it has seen for a Python worker's later tasks of the same job."""
    return PieceTransducer(model)


def decoded(ids: Column, model_path: str | None = None) -> Column:
    """The texts that arrays of piece ids spell; null for a null array."""
    model, job = _model(model_path), uuid.uuid4().hex

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = compiled(model, job)
        for arrays in batches:
            yield pd.Series([None if a is None else transducer.decode(a.tolist()) for a in arrays], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, model_path: str | None = None, text: str = "text") -> DataFrame:
    """docs with ``ids``, ``n_ids`` and ``restored``: whether decoding gives the text back.

    Every row is kept. A null or empty text has no ids and counts as restored;
    a text that holds the space mark itself comes back with a space instead.
    Columns of docs with these names are replaced.
    """
    model, job, own = _model(model_path), uuid.uuid4().hex, ("ids", "n_ids", "restored")
    docs = docs.drop(*own)
    schema = T.StructType(docs.schema.fields + [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("n_ids", T.IntegerType()),
                                                T.StructField("restored", T.BooleanType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model, job)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = [t or "" for t in part.column(text).to_pylist()]
                ids = [transducer.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                restored = [transducer.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                new = [pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(np.diff(ends)), pa.array(restored)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=[*part.schema.names, *own])

    return docs.mapInArrow(encode, schema)
