"""Compress vectors to one byte for each of a few parts, with codebooks learned exactly in whole numbers.

Vectors are sorted along a Hilbert curve and cut into flat blocks. A block holds its vectors as one
matrix of small integers, and for every component the least and greatest value (its box) and the sum.
In each round a codebook entry stays on a block's shortlist unless another entry is nearer to the whole
box. A part for which one entry is left is settled by the block's sums alone; for the others the
shortlist is compared with each vector. All arithmetic is exact, so results don't depend on the blocks.

Spark holds only the blocks and each task's sums for the entries; the driver holds the codebooks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.llm.text import stage

PARTS = 4
ENTRIES = 256
ROUNDS = 4
BLOCK_ROWS = 512
# Coordinates of the curve and bits of each; together they fill a key of 64 bits.
CURVE_AXES = 16
CURVE_BITS = 4
BLOCK_TYPE = ("ids array<string>, labels array<int>, kind string, vectors binary, "
              "low array<long>, high array<long>, total array<long>")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (whole numbers below 2 ** bits).

    Skilling's method: undo the excess work of each level from the top, then read the Gray code.
    """
    x = cells.astype(np.uint64).T.copy()
    for level in range(bits - 1, 0, -1):
        top, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for i in range(len(x)):
            inverted = (x[i] & top) != 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(inverted, below, swapped)
            if i:
                x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= turn
    key = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << np.uint64(1)) | ((axis >> np.uint64(level)) & np.uint64(1))
    return key


def _curve_keys(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Keys of ``vectors`` whose neighbouring components are summed to at most ``CURVE_AXES`` coordinates."""
    sums = _axes(vectors)
    cells = np.floor((sums - low) / np.maximum(high - low, 1) * (1 << CURVE_BITS))
    return (hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS) >> np.uint64(1)).astype(np.int64)


def _axes(vectors: np.ndarray) -> np.ndarray:
    width = vectors.shape[1]
    return np.add.reduceat(vectors.astype(float), np.unique(np.arange(CURVE_AXES) * width // CURVE_AXES), axis=1)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of a matrix; fails if lengths differ or squared distances could exceed 64 bits."""
    if any(len(v) != width for v in vectors):
        raise ValueError(f"every vector must have {width} components, as the first ones have")
    matrix = np.stack(vectors.to_list()).astype(np.int64)
    if 4 * width * float(max(matrix.max(), -matrix.min())) ** 2 >= 2 ** 63:
        raise ValueError("components are too large for 64-bit squared distances")
    return matrix


def _blocks(vectors: DataFrame, first: np.ndarray) -> DataFrame:
    """The vectors in blocks along the curve, whose scale the ``first`` vectors set."""
    width = first.shape[1]
    low, high = _axes(first).min(axis=0), _axes(first).max(axis=0)

    @F.pandas_udf("long")
    def curve_key(vectors: pd.Series) -> pd.Series:
        return pd.Series(_curve_keys(_matrix(vectors, width), low, high) if len(vectors) else [], dtype="int64")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[start:start + BLOCK_ROWS]
                matrix = _matrix(part["v"], width)
                box = matrix.min(axis=0), matrix.max(axis=0)
                kind = next(k for k in ("int16", "int32", "int64") if np.iinfo(k).min <= box[0].min() and box[1].max() <= np.iinfo(k).max)
                ids, labels = (part[c].astype(object).where(part[c].notna(), None).to_list() for c in ("vec_id", "label"))
                rows.append((ids, labels, kind, matrix.astype(kind).tobytes(), *box, matrix.sum(axis=0)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in BLOCK_TYPE.split(", ")])

    # Ids part equal vectors, however many there are.
    keyed = stage(vectors.withColumn("key", curve_key("v")), "curve-keys")
    in_order = keyed.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id")
    return stage(in_order.select(F.col("vec_id").cast("string"), "label", "v").mapInPandas(pack, BLOCK_TYPE), "vector-blocks")


def shortlist(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Entries of ``book`` that may be nearest to, or tie for, some point between ``low`` and ``high``."""
    nearest = np.maximum(0, np.maximum(low - book, book - high))
    farthest = np.maximum(np.abs(book - low), np.abs(book - high))
    return np.flatnonzero((nearest ** 2).sum(axis=1) <= (farthest ** 2).sum(axis=1).min())


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``points`` the first nearest entry of ``book`` and the squared distance, both exact.

    Doubles hold whole numbers below 2 ** 53 exactly and multiply faster, so they serve for small components.
    """
    greatest = float(max(np.abs(points).max(), np.abs(book).max()))
    kind = float if 4 * points.shape[1] * greatest ** 2 < 2 ** 53 else np.int64
    points, book = points.astype(kind), book.astype(kind)
    distance = (book ** 2).sum(axis=1) - 2 * (points @ book.T)
    best = distance.argmin(axis=1)
    return best, (distance[np.arange(len(points)), best] + (points ** 2).sum(axis=1)).astype(np.int64)


def _read_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.Series, np.ndarray]]:
    for batch in batches:
        for _, block in batch.iterrows():
            yield block, np.frombuffer(block["vectors"], block["kind"]).reshape(len(block["ids"]), -1).astype(np.int64)


def _round(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after every part has gone to its nearest entry and entries have moved to the means."""
    parts, entries, width = books.shape

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for block, matrix in _read_blocks(batches):
            for p in range(parts):
                span = slice(p * width, (p + 1) * width)
                listed = shortlist(block["low"][span], block["high"][span], books[p])
                if len(listed) == 1:
                    counts[p, listed] += len(matrix)
                    totals[p, listed] += block["total"][span]
                    continue
                chosen = listed[nearest_entries(matrix[:, span], books[p][listed])[0]]
                np.add.at(counts[p], chosen, 1)
                np.add.at(totals[p], chosen, matrix[:, span])
        p, e = np.nonzero(counts)
        yield pd.DataFrame({"part": p, "entry": e, "rows": counts[p, e], "total": list(totals[p, e])})

    sums = blocks.mapInPandas(tally, "part int, entry int, rows long, total array<long>").groupBy("part", "entry").agg(
        F.sum("rows").alias("rows"), F.array(*(F.sum(F.get("total", F.lit(i))) for i in range(width))).alias("total"))
    moved = books.copy()
    for row in sums.collect():  # at most one row for each entry
        moved[row["part"], row["entry"]] = np.array(row["total"]) // row["rows"]
    return moved


def learn_and_encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, label, v: whole numbers), and the codebooks (part, entry, component).

    Vectors are cut into ``parts`` equal parts; each part's codebook starts with that part of the first
    ``entries`` vectors by id. Each of ``rounds`` assigns every part to its nearest entry (the first, in
    a tie) and moves each entry in use to the rounded-down mean of its parts. Returns a row for each
    vector: vec_id, label, code (a byte for each part) and error (squared distance to the coded vector).

    Repeated rows and null ids count as vectors of their own; null ids come last. A table without
    vectors has empty codebooks. Null vectors are not allowed, and all must have equal lengths.
    """
    vectors = vectors.select("vec_id", F.col("label").cast("int").alias("label"), F.col("v").cast("array<long>").alias("v"))
    first = [r["v"] for r in vectors.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()]
    if not first:
        return vectors.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    first = _matrix(pd.Series(first), len(first[0]))
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components don't divide into {parts} equal parts")
    books = first.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    blocks = _blocks(vectors, first)
    for _ in range(rounds):
        books = _round(blocks, books)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, matrix in _read_blocks(batches):
            codes, error = [], 0
            for p, book in enumerate(books):
                span = slice(p * book.shape[1], (p + 1) * book.shape[1])
                listed = shortlist(block["low"][span], block["high"][span], book)
                best, distance = nearest_entries(matrix[:, span], book[listed])
                codes.append(listed[best])
                error = error + distance
            packed = [row.tobytes() for row in np.stack(codes, axis=1).astype(np.uint8)]
            labels = pd.array([None if pd.isna(x) else int(x) for x in block["labels"]], dtype="Int64")
            yield pd.DataFrame({"vec_id": block["ids"], "label": labels, "code": packed, "error": error})

    coded = blocks.mapInPandas(encode, "vec_id string, label int, code binary, error long")
    return coded.withColumn("vec_id", F.col("vec_id").cast("long")), books
