"""Tokenise documents and store the token ids in binary files of word-aligned blocks.

Ids are packed Simple-8b style: a 64-bit word starts with a selector of 4 bits that tells how many ids the
other 60 bits hold and how wide each is, from a run of 120 zeros to a single id of 60 bits. A wider id is
kept apart, with a word as its mark. Ids are packed in blocks, and the end of each file lists where every
block starts and which documents the file holds, so that any document can be read alone. All words of
a block with one selector are packed and unpacked together.

Documents are dealt to files by ranges of their ids. The manifest of all files is written last, and readers
open only what it lists.
"""

from __future__ import annotations

import functools
import hashlib
import math
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedlake.llm.text import in_parts

# Ids in a word and bits of each, by selector. Selector 0 marks an id that is kept apart.
PACKINGS = [(1, 0), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
BLOCK_IDS = 1 << 16
# The least id too wide for each selector, from selector 1 on.
_LIMITS = np.array([1 << bits for _, bits in PACKINGS[1:]], np.uint64)
MAGIC = b"TOKENS1\n"
END_ID = 0
# Text in a file; larger tables get larger files instead of more than MAX_FILES.
FILE_BYTES = 32 << 20
MAX_FILES = 50_000
# Characters of text tokenised together, and of pieces whose token ids a Python process remembers.
BATCH_CHARS = 1 << 20
KNOWN_CHARS = 16 << 20
# A space between visible characters: byte-level vocabularies always start a new token there.
_BREAK = re.compile(r" (?<=\S )(?=\S)")
MANIFEST_TYPE = "number int, file string, documents long, ids long, bytes long, sha256 string"
TOKENS_TYPE = "doc_id long, start long, n_tokens long, ids binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold ``ids`` (64-bit unsigned), and the ids kept apart."""
    n = len(ids)
    at = np.arange(n, dtype=np.int32)
    width = np.searchsorted(_LIMITS, ids, side="right").astype(np.uint8)
    selector, following = np.zeros(n, np.uint8), at + 1
    for number in range(len(PACKINGS) - 1, 0, -1):  # from one wide id to many narrow ones
        wider = np.where(width >= number, at, np.int32(n))
        end = np.minimum(at + PACKINGS[number][0], np.int32(n))
        fits = np.minimum.accumulate(wider[::-1])[::-1] >= end
        np.copyto(selector, np.uint8(number), where=fits)
        np.copyto(following, end, where=fits)
    starts, jump, i = [], following.tolist(), 0
    while i < n:
        starts.append(i)
        i = jump[i]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([ids, np.zeros(PACKINGS[1][0], ids.dtype)]).astype(np.uint64)
    for number in np.unique(chosen):
        count, bits = PACKINGS[number]
        if bits:
            held = np.arange(count)
            mine = chosen == number
            words[mine] |= np.bitwise_or.reduce(padded[starts[mine][:, None] + held] << (held * bits).astype(np.uint64), axis=1)
    return words, ids[starts[chosen == 0]]


def unpack(words: np.ndarray, apart: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` put into ``words``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(np.array([count for count, _ in PACKINGS])[selector])
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for number in np.unique(selector):
        count, bits = PACKINGS[number]
        mine = selector == number
        if number == 0:
            ids[ends[mine] - 1] = apart
        elif bits:
            held = np.arange(count)
            values = words[mine][:, None] >> (held * bits).astype(np.uint64) & np.uint64((1 << bits) - 1)
            ids[ends[mine][:, None] - count + held] = values
    return ids[:n]


def _open_folder(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """File system and folder of a path or URI that executors share."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _ipc(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class _File:
    """Writes one file: blocks of ids, a table of the blocks, a table of the documents, and the tables' sizes."""

    def __init__(self, folder: str, number: int):
        self.fs, self.folder = _open_folder(folder)
        self.number = number
        self.temporary = f"{self.folder}/.{uuid.uuid4().hex}.tmp"
        self.out, self.hash, self.size = self.fs.open_output_stream(self.temporary), hashlib.sha256(), 0
        self.doc_ids, self.lengths, self.blocks = [], [], []
        self.waiting, self.held = [], 0
        self._write(MAGIC)

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.hash.update(data)
        self.size += len(data)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK_IDS:
            self._blocks(BLOCK_IDS)

    def _blocks(self, least: int) -> None:
        """Write whole blocks as long as at least ``least`` ids wait."""
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, "<u4")
        while len(ids) >= least and len(ids):
            words, apart = pack(ids[:BLOCK_IDS])
            self.blocks.append((self.size, min(len(ids), BLOCK_IDS), len(words), len(apart)))
            self._write(words.astype("<u8").tobytes() + apart.astype("<u8").tobytes())
            ids = ids[BLOCK_IDS:]
        self.waiting, self.held = [ids], len(ids)

    def close(self) -> dict:
        self._blocks(1)
        columns = zip(*self.blocks) if self.blocks else [[]] * 4
        blocks = _ipc(pa.table([pa.array(c, pa.int64()) for c in columns], ["offset", "ids", "words", "apart"]))
        documents = _ipc(pa.table([pa.array(c, pa.int64()) for c in (self.doc_ids, self.lengths)], ["doc_id", "n_tokens"]))
        self._write(blocks + documents + np.array([len(blocks), len(documents)], "<u8").tobytes())
        self.out.close()
        name = f"tokens-{self.number:05d}.bin"
        self.fs.move(self.temporary, f"{self.folder}/{name}")
        return {"number": self.number, "file": name, "documents": len(self.doc_ids), "ids": sum(self.lengths),
                "bytes": self.size, "sha256": self.hash.hexdigest()}


def load_tokenizer(path: str):
    """The tokenizer of a file. Names of special tokens that stand in a text are ordinary text."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class PieceTokenizer:
    """Tokenises texts piece by piece, cut where a token always starts, and remembers the ids of pieces seen before."""

    def __init__(self, path: str):
        self.tokenizer, self.known, self.chars = load_tokenizer(path), {}, 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if self.chars > KNOWN_CHARS:
            self.known, self.chars = {}, 0
        pieces = [_BREAK.split(text) for text in texts]
        new = list(set().union(*(rest for _, *rest in pieces)).difference(self.known))
        self.known.update(zip(new, self._encode([f" {piece}" for piece in new])))
        self.chars += sum(map(len, new))
        starts = self._encode([first for first, *_ in pieces])
        return [np.frombuffer(start + b"".join(map(self.known.__getitem__, rest)), "<u4") for start, (_, *rest) in zip(starts, pieces)]


@functools.cache
def _piece_tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the token ids of ``docs`` (doc_id, text), each followed by ``end_id``, to the new ``folder``; returns its manifest.

    Files and the documents in them are in ascending order of ids; documents without an id come first,
    rows with equal ids are ordered by their texts. A null text is empty. The folder must be one that the
    driver and all executors share, and ``tokenizer_file`` a file that every executor has.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    in_order = texts.withColumn("digest", F.xxhash64("text"))
    files = min(MAX_FILES, 1 + math.ceil(size / file_bytes))
    in_order = in_order.repartitionByRange(files, "doc_id", "digest").sortWithinPartitions("doc_id", "digest")
    _open_folder(folder)[0].create_dir(_open_folder(folder)[1], recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, out, end = _piece_tokenizer(tokenizer_file), None, np.array([end_id], "<u4")
        for batch in batches:
            texts = in_parts(batch["text"], BATCH_CHARS)
            for doc_id, ids in zip(batch["doc_id"], (ids for part in texts for ids in tokenizer.ids(part))):
                out = out or _File(folder, TaskContext.get().partitionId())
                out.add(doc_id and int(doc_id), np.concatenate([ids, end]))
        if out:
            yield pd.DataFrame([out.close()])

    in_order.select(F.col("doc_id").cast("string"), "text").mapInPandas(write, MANIFEST_TYPE).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a token folder, with their documents, ids, sizes and SHA-256."""
    return spark.read.schema(MANIFEST_TYPE).parquet(f"{folder}/manifest")


def _tables(file: pa.NativeFile) -> tuple[pa.Table, pa.Table]:
    """The tables of blocks and documents at the end of an open file."""
    file.seek(0)
    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    file.seek(file.size() - 16)
    sizes = np.frombuffer(file.read(16), "<u8").astype(int)
    file.seek(file.size() - 16 - int(sizes.sum()))
    return tuple(pa.ipc.open_stream(file.read(int(size))).read_all() for size in sizes)


def _read_blocks(file: pa.NativeFile, blocks: pa.Table) -> Iterator[np.ndarray]:
    for offset, n, words, apart in zip(*(c.to_pylist() for c in blocks.columns)):
        file.seek(offset)
        data = np.frombuffer(file.read(8 * (words + apart)), "<u8")
        yield unpack(data[:words], data[words:], n).astype("<u4")


def _read_documents(file: pa.NativeFile, start: int) -> Iterator[tuple[int | None, int, int, bytes]]:
    """Id, place in all tokens, length and token ids of each document of a file that begins at ``start``."""
    blocks, documents = _tables(file)
    following, held = _read_blocks(file, blocks), [np.zeros(0, "<u4")]
    for doc_id, n in zip(*(c.to_pylist() for c in documents.columns)):
        while sum(map(len, held)) < n:
            held.append(next(following))
        ids = held[0] if len(held) == 1 else np.concatenate(held)
        held = [ids[n:]]
        yield doc_id, start, n, ids[:n].tobytes()
        start += n


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files that the folder's manifest lists, in the order of all tokens by ``start``.

    Columns: doc_id, start (ids of all documents before it), n_tokens, and ids as 32-bit little-endian numbers.
    """
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    files = read_manifest(spark, folder).select("number", "file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, place = _open_folder(folder)
        columns = [c.split()[0] for c in TOKENS_TYPE.split(", ")]
        for name, start in ((n, int(s)) for batch in batches for n, s in zip(batch["file"], batch["start"])):
            with filesystem.open_input_file(f"{place}/{name}") as file:
                rows, held = [], 0
                for row in _read_documents(file, start):
                    rows.append(row)
                    held += len(row[-1])
                    if held >= FILE_BYTES:
                        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return files.repartitionById(max(1, files.count()), F.col("number")).mapInPandas(read, TOKENS_TYPE)
