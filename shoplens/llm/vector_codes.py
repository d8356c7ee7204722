"""Short codes for vectors: each quarter of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by member-resident Lloyd rounds. Parts of vectors lie in
the partition that owns their (position, entry, salt). In a round every owner
adds up its resident members, the codebooks move to the means, and members
look for their nearest entry anew: those that keep it stay where they are, and
only those that change it travel in the next shuffle. The salt spreads an
entry that many vectors share over a quarter of all partitions.

Components are scaled to integers, so sums, means and distances are exact and
reruns agree, whatever order partitions finish in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Scaled components beyond this count as this, so that squared distances of up to 2,048 components fit 64 bits.
LARGEST = (1 << 25) - 1
EXACT_FLOAT = 1 << 53
ROWS_AT_ONCE = 4096


@dataclass
class Codebooks:
    """``entries[p]`` holds the entries of part position p, one a row, in integers."""

    entries: np.ndarray

    def nearest(self, position: int, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, the first of equally near ones, and the squared distance."""
        book, found, far = self.entries[position], [], []
        for at in range(0, len(parts), ROWS_AT_ONCE):
            some = parts[at:at + ROWS_AT_ONCE].astype(np.int64)
            largest = max(int(np.abs(some).max(initial=0)), int(np.abs(book).max(initial=0)))
            # As long as every sum is a whole number that floats hold exactly, their fast product gives the same result.
            kind = np.float64 if 4 * largest ** 2 * some.shape[1] < EXACT_FLOAT else np.int64
            a, b = some.astype(kind), book.astype(kind)
            distances = (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)
            found.append(distances.argmin(axis=1))
            far.append(distances.min(axis=1).astype(np.int64))
        return np.concatenate([*found, np.empty(0, int)]).astype(np.int16), np.concatenate([*far, np.empty(0, np.int64)])

    def digest(self) -> str:
        """SHA-256 of all components as decimal text, by position, entry and place."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _finite(vector: Column) -> Column:
    """Whether a vector has components and all of them are numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & (F.size(vector) > 0), F.lit(False))


def _scaled(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of integers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int32).reshape(-1, width)


def usable(vectors: DataFrame, vector: str = "embedding", width: int | None = None) -> DataFrame:
    """Rows whose vector can be coded: no null or non-finite component, and ``width`` components if given."""
    rows = vectors.where(_finite(F.col(vector)))
    return rows if width is None else rows.where(F.size(vector) == width)


# Parts of one position that lie in one partition: (position, their entries, their salts, the parts themselves).
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def _owned(block: Block, partitions: int) -> Iterator[tuple[int, Block]]:
    """A block cut into one for each partition that owns some of its (position, entry, salt)."""
    position, entry, salt, parts = block
    salts = -(-partitions // PARTS)
    owner = ((position * ENTRIES + entry.astype(np.int64)) * 7_919 + salt % salts) % partitions
    order = np.argsort(owner, kind="stable")
    cuts = np.flatnonzero(np.diff(owner[order])) + 1
    for some in np.split(order, cuts) if len(order) else []:
        yield int(owner[some[0]]), (position, entry[some], salt[some], parts[some])


def _joined(blocks: Iterator[Block]) -> Iterator[Block]:
    """The same parts in fewer blocks of about ``ROWS_AT_ONCE`` parts."""
    waiting, sizes = [[] for _ in range(PARTS)], [0] * PARTS
    for block in blocks:
        position = block[0]
        waiting[position].append(block)
        sizes[position] += len(block[1])
        if sizes[position] >= ROWS_AT_ONCE:
            yield (position, *(np.concatenate(x) for x in list(zip(*waiting[position]))[1:]))
            waiting[position], sizes[position] = [], 0
    for position, some in enumerate(waiting):
        if some:
            yield (position, *(np.concatenate(x) for x in list(zip(*some))[1:]))


def _whole(owner: int) -> int:
    """Blocks are keyed by the number of their partition."""
    return owner


def _sums(members: RDD, width: int) -> np.ndarray:
    """Per position and entry, the sum of all members' components and, last, their number."""
    def add(blocks: Iterator[tuple[int, Block]]) -> Iterator[np.ndarray]:
        total = np.zeros((PARTS, ENTRIES, width + 1), dtype=np.int64)
        for position, entry, _, parts in _joined(block for _, block in blocks):
            order = np.argsort(entry, kind="stable")
            present, first = np.unique(entry[order], return_index=True)
            total[position, present, :width] += np.add.reduceat(parts[order].astype(np.int64), first, axis=0)
            total[position, present, width] += np.diff([*first, len(entry)])
        yield total

    return members.mapPartitions(add).treeReduce(np.add, depth=3)


def _judged(members: RDD, books: Codebooks, partitions: int) -> RDD:
    """Members as (owner, (moves, block)): those that keep their entry, and those on their way to another's owner."""
    def judge(blocks: Iterator[tuple[int, Block]]) -> Iterator[tuple[int, tuple[bool, Block]]]:
        first = next(blocks, None)
        if first is None:
            return
        here = first[0]
        for position, entry, salt, parts in _joined(block for _, block in chain([first], blocks)):
            now = books.nearest(position, parts)[0]
            stays = now == entry
            if stays.any():
                yield here, (False, (position, entry[stays], salt[stays], parts[stays]))
            for owner, block in _owned((position, now[~stays], salt[~stays], parts[~stays]), partitions):
                yield owner, (True, block)

    return members.mapPartitions(judge, preservesPartitioning=True)


def _settled(judged: RDD, partitions: int) -> RDD:
    """Members at their owners again: only those that move are shuffled, and join the others where these are."""
    resident = judged.filter(lambda keyed: not keyed[1][0]).mapValues(lambda found: found[1])
    moving = judged.mapPartitions(lambda rows: ((owner, block) for owner, (moves, block) in rows if moves))
    return resident.union(moving.partitionBy(partitions, _whole))


def learn(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks for vectors of one width, started from the vectors of least key; None if no vector can be coded.

    The width is that of the vector of least key, and must be a multiple of
    four; vectors of other widths are left out. An entry without members stays
    as it is, and fewer vectors than entries give as many entries as vectors.
    """
    rows = usable(vectors, vector)
    first = rows.orderBy(key, vector).select(F.size(vector)).first()
    if first is None:
        return None
    width = first[0]
    if width % PARTS:
        raise ValueError(f"vectors of {width} components can't be cut into {PARTS} equal parts")
    rows = usable(rows, vector, width)
    least = [r[0] for r in rows.orderBy(key, vector).limit(ENTRIES).select(vector).collect()]
    start = Codebooks(np.stack(np.split(_scaled(pa.array(least, pa.list_(pa.float64())), width).astype(np.int64), PARTS, axis=1)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_pydict({"vectors": [_scaled(batch.column(0), width).tobytes()]})

    def enter(found: Iterator) -> Iterator[tuple[int, Block]]:
        seen = 0
        for (block,) in found:
            whole = np.frombuffer(block, dtype=np.int32).reshape(-1, width)
            # Salts follow the order of the scan and stay with their part, so a repeated task sends it the same way.
            salt = np.arange(seen, seen + len(whole), dtype=np.int32)
            seen += len(whole)
            for position, parts in enumerate(np.split(whole, PARTS, axis=1)):
                yield from _owned((position, start.nearest(position, parts)[0], salt, parts), partitions)

    scanned = rows.select(vector).mapInArrow(packed, "vectors binary").rdd
    partitions = max(scanned.getNumPartitions(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    members, books, held = scanned.mapPartitions(enter).partitionBy(partitions, _whole), start, None
    for done in range(1, rounds + 1):
        entries, part = books.entries.shape[1:]
        sums = _sums(members, part)[:, :entries]
        n = sums[:, :, part:]
        books = Codebooks(np.where(n > 0, sums[:, :, :part] // np.maximum(n, 1), books.entries))
        if held is not None and done == rounds:
            held.unpersist()
        if done < rounds:
            judged = _judged(members, books, partitions).persist(StorageLevel.MEMORY_AND_DISK)
            judged.count()
            if held is not None:
                held.unpersist()
            held, members = judged, _settled(judged, partitions)
    return books


def coded(vector: Column, books: Codebooks) -> Column:
    """(code, error) of usable vectors: two hexadecimal digits for each part's entry, and the squared distances summed up."""
    width = PARTS * books.entries.shape[2]

    @F.arrow_udf(T.StructType([T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))
    def code(vectors: pa.Array) -> pa.Array:
        parts = np.split(_scaled(vectors, width), PARTS, axis=1)
        found = [books.nearest(position, p) for position, p in enumerate(parts)]
        digits = np.stack([entry.astype(np.uint8) for entry, _ in found], axis=1)
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in digits], pa.string()),
                                           pa.array(sum(far for _, far in found), pa.int64())], ["code", "error"])

    return code(vector)


def encode_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks | None]:
    """Usable rows of vectors with ``code`` and ``error``, and the codebooks learned from them.

    Left out are null and empty vectors, those with a null or non-finite
    component, and those of another width than the vector of least key.
    Repeated rows are coded alike. Columns with these names are replaced.
    """
    vectors = vectors.drop("code", "error")
    books = learn(vectors, key, vector, rounds)
    if books is None:
        none = vectors.limit(0)
        return none.withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")}), None
    rows = usable(vectors, vector, PARTS * books.entries.shape[2]).withColumn("_coded", coded(F.col(vector), books))
    return rows.withColumns({"code": F.col("_coded.code"), "error": F.col("_coded.error")}).drop("_coded"), books
