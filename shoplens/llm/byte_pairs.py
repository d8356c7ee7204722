"""Byte-level BPE encoding and decoding with recursive DuckDB queries over each partition's words.

A rank file names the tokens, each a byte sequence with its rank, which is also
its id. A text is split by a pattern, and every word starts as its bytes. The
merge table holds each pair of tokens that join to a third one, with the rank
of the result. A recursive query joins the positions of all words to it and
contracts each word's leftmost pair of least rank, until no word has one left.
Decoding joins ids to the tokens' bytes and aggregates them in order.

Spark deals out the documents; a Python worker keeps the compiled tables and
the chunks it has met, so a word costs a query once, not at every occurrence.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Contractions, letters, numbers, other signs (each with one space in front) and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if regex.match(r"\s", c))
CHARS_AT_ONCE = 2_000_000     # of text whose tokens are in memory together; a longer text is taken alone
MOST_CHUNKS = 500_000         # whose ids a worker remembers, about 150 MB
LONG_WORD = 256               # bytes from which a word's equal pairs are contracted together

# ``start`` and ``state`` hold one word a row, as the list of its tokens. A row of the inner query is a token's
# position with its right neighbour; the least (rank, position) of a word is the pair to contract.
CONTRACT_WORDS = """
with recursive state(word, tokens) using key (word) as (
  select word, tokens from start
  union all
  select s.word, s.tokens[:place - 1] || [merged] || s.tokens[place + 2:]
  from state s join (
    select word, min((m.merged::hugeint << 40) + place) best, (best >> 40)::int merged, (best & 1099511627775)::bigint place
    from (select word, unnest(tokens[:-2]) l, unnest(tokens[2:]) r, unnest(range(1, len(tokens))) place from state)
    join merges m using (l, r) group by word
  ) b on b.word = s.word
)
select word, tokens from state
"""

# The same for very long words, where one pair a step would take too many steps. All of a word's pairs of least rank
# go at once, every second one where they overlap. This changes nothing as long as the merged token is in no pair of
# lower rank (``settled``); otherwise only the leftmost goes.
CONTRACT_LONG_WORDS = """
with recursive state(word, tokens) using key (word) as (
  select word, tokens from start
  union all
  select word, list(coalesce(merged, token) order by place)
  from (
    select *, coalesce(lag(merged) over (partition by word order by place), -1) as before
    from (
      select word, place, token, case when hit and (case when settled then (place - run) % 2 = 1 else place = leftmost end)
                                      then least_rank end merged
      from (
        select *, min(case when hit then place end) over (partition by word) leftmost,
          coalesce(max(case when not hit then place end) over (partition by word order by place), 0) run
        from (
          select p.word, place, p.l as token, settled, min(merged) over (partition by p.word) least_rank,
            coalesce(merged = least_rank, false) hit
          from (select word, unnest(tokens) l, unnest(tokens[2:] || [-1]) r, unnest(range(1, len(tokens) + 1)) place from state) p
          left join merges m on m.l = p.l and m.r = p.r)
        where least_rank is not null)))
  where before = -1 group by word
)
select word, tokens from state
"""

DECODE = """
select text, unhex(string_agg(digits, '' order by place)) as bytes
from ids join vocabulary using (id) group by text
"""


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _spread(picks: list[int], starts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the picked lists one after the other, behind the places where each list begins and ends."""
    at = np.array(picks, dtype=np.int64)
    sizes = starts[at + 1] - starts[at]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return ends, values[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], sizes)]


class BytePairs:
    """A rank file's tables in a DuckDB connection. ``ranks`` is the content of a .tiktoken file."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, ranks.splitlines()))}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.words = regex.compile(pattern).findall
        # No word spans a place where white space follows anything else, so a text's chunks can be split on their own.
        self.chunks = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+").findall
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        pairs = [(self.ranks[token[:i]], self.ranks[token[i:]], rank) for token, rank in self.ranks.items()
                 for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks]
        self._table("pairs", zip(("l", "r", "merged"), np.array(pairs, dtype=np.int32).reshape(-1, 3).T))
        self.db.execute("""create table merges as select *, merged not in (
            select l from pairs where merged < l union select r from pairs where merged < r) settled from pairs""")
        self._table("tokens", [("id", np.array(list(self.ranks.values()), dtype=np.int32)), ("digits", [t.hex() for t in self.ranks])])
        self.db.execute("create table vocabulary as from tokens")
        self._forget()

    def _table(self, name: str, columns) -> None:
        self.db.register(name, pa.table(dict(columns)))

    def _forget(self) -> None:
        """Start with no remembered chunk: their numbers, and where each one's ids lie in ``found``."""
        self.known, self.found, self.starts = {}, np.empty(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def _contracted(self, words: list[bytes]) -> pa.ListArray:
        """The ids of each word."""
        numbers, lists = [], []
        for query, chosen in ((CONTRACT_WORDS, [i for i, w in enumerate(words) if len(w) < LONG_WORD]),
                              (CONTRACT_LONG_WORDS, [i for i, w in enumerate(words) if len(w) >= LONG_WORD])):
            if chosen:
                picked = [words[i] for i in chosen]
                tokens = self.bytes[np.frombuffer(b"".join(picked), dtype=np.uint8)]
                ends = np.cumsum([0, *map(len, picked)], dtype=np.int32)
                self._table("start", [("word", np.array(chosen, dtype=np.int32)), ("tokens", pa.ListArray.from_arrays(ends, tokens))])
                rows = self.db.sql(query).to_arrow_table()
                numbers.append(rows["word"].to_numpy())
                lists += rows["tokens"].chunks
        return pa.concat_arrays(lists).take(np.argsort(np.concatenate(numbers)))

    def _learn(self, chunks: list[str]) -> None:
        """Find and remember the ids of chunks not met before."""
        split = [self.words(c) for c in chunks]
        # A word that was met as a chunk has its ids already; others are whole tokens or have pairs to contract.
        words = list({w for found in split for w in found}.difference(self.known))
        spelled = [w.encode() for w in words]
        whole = [self.ranks.get(s, -1) for s in spelled]
        tokens, others = ([i for i, rank in enumerate(whole) if (rank >= 0) == kind] for kind in (True, False))
        values, sizes = [self.found, np.array([whole[i] for i in tokens], dtype=np.int32)], [np.ones(len(tokens), dtype=np.int64)]
        if others:
            rest = self._contracted([spelled[i] for i in others])
            values.append(rest.flatten().to_numpy())
            sizes.append(rest.value_lengths().to_numpy())
        number = {words[i]: at for at, i in enumerate(tokens + others, len(self.known))}
        starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])
        picks = [number[w] if w in number else self.known[w] for found in split for w in found]
        bounds, ids = _spread(picks, starts, np.concatenate(values))
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + bounds[np.cumsum([len(found) for found in split])]])
        self.found = np.concatenate([self.found, ids])

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Each text's ids; none for an empty one."""
        split = [self.chunks(t) for t in texts]
        chunks = [c for s in split for c in s]
        if len(self.known) > MOST_CHUNKS:
            self._forget()
        new = set(chunks).difference(self.known)
        if new:
            self._learn(sorted(new))
        bounds, ids = _spread(list(map(self.known.__getitem__, chunks)), self.starts, self.found)
        return pa.ListArray.from_arrays(bounds[np.cumsum([0, *map(len, split)])].astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes each list of ids spells; an id that no token has spells nothing."""
        sizes = np.diff(ids.offsets.to_numpy())
        values = ids.flatten()
        self._table("ids", [("text", np.repeat(np.arange(len(ids), dtype=np.int32), sizes)),
                            ("place", np.arange(len(values), dtype=np.int32)), ("id", values)])
        rows, out = self.db.sql(DECODE).to_arrow_table(), [b""] * len(ids)
        for text, spelled in zip(rows["text"].to_pylist(), rows["bytes"].to_pylist()):
            out[text] = spelled
        return out


def _ranks(path: str | None) -> bytes:
    with open(path or default_ranks(), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def compiled(ranks: bytes, pattern: str) -> BytePairs:
    """The rank file's tables, kept for a Python worker's later tasks."""
    return BytePairs(ranks, pattern)


def _slices(lengths: list[int], most: int) -> Iterator[tuple[int, int]]:
    """(first, count) of consecutive rows whose lengths add up to at most ``most``, or of a single longer row."""
    first, total = 0, 0
    for i, n in enumerate(lengths):
        if i > first and total + n > most:
            yield first, i - first
            first, total = i, 0
        total += n
    if lengths:
        yield first, len(lengths) - first


def encode_documents(docs: DataFrame, ranks_path: str | None = None, pattern: str = PATTERN, text: str = "text") -> DataFrame:
    """docs with ``ids`` and ``n_ids``, and as ``decoded`` the bytes the ids spell.

    Every row is kept. A null or empty text has no ids. Strings of special
    tokens are ordinary text. Columns of docs with these names are replaced.
    """
    ranks, own = _ranks(ranks_path), ("ids", "n_ids", "decoded")
    docs = docs.drop(*own)
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("n_ids", T.LongType()), T.StructField("decoded", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = compiled(ranks, pattern)
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            for first, count in _slices([len(t) for t in texts], CHARS_AT_ONCE):
                ids = pairs.encode(texts[first:first + count])
                new = [ids, pa.array(np.diff(ids.offsets.to_numpy()).astype(np.int64)), pa.array(pairs.decode(ids), pa.binary())]
                yield pa.RecordBatch.from_arrays([*batch.slice(first, count).columns, *new], names=[*batch.schema.names, *own])

    return docs.mapInArrow(encode, schema)


def decoded(ids: Column, ranks_path: str | None = None) -> Column:
    """The bytes that arrays of ids spell; null for a null array. Null ids and unknown ones spell nothing."""
    ranks = _ranks(ranks_path)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = compiled(ranks, PATTERN)
        for arrays in batches:
            filled = pa.array([a or [] for a in arrays.to_pylist()], pa.list_(pa.int32()))
            yield pa.array([b if known else None for b, known in zip(pairs.decode(filled), arrays.is_valid().to_pylist())], pa.binary())

    return decode(ids)
