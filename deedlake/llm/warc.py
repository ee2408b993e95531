"""Write pages as WARC archives with a deterministic layout, and read the archives back.

Pages are dealt to shards by ranges of their ids, cut at quantiles of a sample drawn by hash, and
sorted within each shard. Pages without an id are spread over all shards. A shard's task writes gzip members one after another, starts a new file
once the compressed size is reached, and moves each finished file from a temporary to its final
name. Names and contents depend on the pages alone, so a repeated task writes the same files. The
manifest of all files is written last; readers open only what it lists.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.llm.text import stage

# Payloads of at least this size are stored once; repeats refer to the first.
MIN_REVISIT_BYTES = 100
# Bytes of pages in a shard, until there are SMALL_SHARDS; then shards grow to hold several files each.
SHARD_BYTES = 16 << 20
SMALL_SHARDS = 256
LARGE_SHARD_BYTES = 4 << 30
MAX_SHARDS = 4_096
SAMPLED_IDS = 50_000
FILE_BYTES = 256 << 20
RECORD_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST_TYPE = "file string, records long, bytes long, sha256 string"
RECORD_TYPE = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def _open_folder(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """File system and folder of a path or URI that executors share."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str = RECORD_DATE) -> bytes:
    """One record with regenerated headers; a revisit keeps the response's headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))).replace('%', ''))}")
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Shard:
    """Writes the files of one shard."""

    def __init__(self, folder: str, number: int, file_bytes: int):
        self.fs, self.folder = _open_folder(folder)
        self.number, self.file_bytes, self.files = number, file_bytes, 0
        self.out = None

    def add(self, record: bytes) -> dict | None:
        """Append ``record``; the manifest row of the file if that fills it."""
        if self.out is None:
            self.temporary = f"{self.folder}/.{uuid.uuid4().hex}.tmp"
            self.out, self.hash, self.size, self.records = self.fs.open_output_stream(self.temporary), hashlib.sha256(), 0, 0
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(record) + packer.flush()
        self.out.write(member)
        self.hash.update(member)
        self.size += len(member)
        self.records += 1
        return self.close() if self.size >= self.file_bytes else None

    def close(self) -> dict | None:
        if self.out is None:
            return None
        self.out.close()
        self.out = None
        name = f"pages-{self.number:05d}-{self.files:05d}.warc.gz"
        self.fs.move(self.temporary, f"{self.folder}/{name}")
        self.files += 1
        return {"file": name, "records": self.records, "bytes": self.size, "sha256": self.hash.hexdigest()}


class _Layout:
    """Which shard each page goes to.

    Shards are ranges of page ids. Pages without an id, and those of an id that alone would fill a shard,
    are dealt to all shards by url and payload.
    """

    def __init__(self, sizes: DataFrame, shard_bytes: int):
        total = sizes.agg(F.sum("payload_bytes")).first()[0] or 0
        self.shards = min(1 + total // shard_bytes, SMALL_SHARDS + total // LARGE_SHARD_BYTES, MAX_SHARDS)
        self.dealt, self.bounds = [], []
        if self.shards == 1:
            return
        known = sizes.where("page_id is not null")
        # At most as many ids as there are shards.
        self.dealt = [r["page_id"] for r in known.groupBy("page_id").agg(F.sum("payload_bytes").alias("bytes")).where(
            F.col("bytes") > total / self.shards).collect()]
        drawn = known.where(~F.col("page_id").isin(self.dealt)).select("page_id", F.xxhash64("page_id").alias("h")).orderBy("h", "page_id")
        ids = sorted(r["page_id"] for r in drawn.limit(SAMPLED_IDS).collect())
        self.bounds = sorted({ids[len(ids) * k // self.shards] for k in range(1, self.shards)}) if ids else []

    def shard(self, page_id: Column, mark: Column) -> Column:
        """The shard of a page; ``mark`` is a hash of its url and payload."""
        ranged = F.size(F.filter(F.array(*map(F.lit, self.bounds)).cast("array<bigint>"), lambda b: b <= page_id))
        return F.when(page_id.isNull() | page_id.isin(self.dealt), F.pmod(mark, F.lit(self.shards))).otherwise(ranged).cast("int")


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to the new ``folder`` and return its manifest.

    A null html is an empty payload. Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more
    that with the smallest id is stored; pages with other ids, or none, become revisits of it. The
    folder must be one that the driver and all executors share.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html"), F.lit(""))
    digest = F.sha2(html, 256)
    mark = F.xxhash64("url", digest)
    sizes = stage(pages.select("page_id", F.octet_length(html).cast("long").alias("payload_bytes"), digest.alias("digest"), mark.alias("mark")), "page-digests")
    layout = _Layout(sizes, shard_bytes)
    firsts = sizes.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeats = sizes.join(firsts.where("n > 1 and first is not null"), "digest").where(~F.col("page_id").eqNullSafe(F.col("first")))
    rows = pages.select("page_id", "url", html.alias("html"), digest.alias("digest"), F.lit(None).cast("long").alias("first"),
                        layout.shard(F.col("page_id"), mark).alias("shard")).unionByName(
        repeats.select("page_id", "digest", "first", layout.shard(F.col("page_id"), F.col("mark")).alias("shard")).distinct(), allowMissingColumns=True)
    # A page's note of what it repeats has no html and sorts before the page.
    rows = rows.repartitionById(layout.shards, F.col("shard")).sortWithinPartitions("shard", "page_id", "html", "url")
    _open_folder(folder)[0].create_dir(_open_folder(folder)[1], recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, notes, current, done = None, {}, None, []
        for batch in batches:
            for page_id, url, text, digest, first, number in zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in ("page_id", "url", "html", "digest", "first", "shard"))):
                if writer is None or writer.number != number:
                    done += [writer and writer.close()]
                    writer = _Shard(folder, int(number), file_bytes)
                page_id = None if page_id is None else int(page_id)
                if page_id != current:
                    notes, current = {}, page_id
                if text is None:
                    notes[digest] = int(first)
                    continue
                done.append(writer.add(warc_record(page_id, url, text.encode("utf-8", "replace"), digest, notes.get(digest))))
            yield pd.DataFrame([d for d in done if d], columns=["file", "records", "bytes", "sha256"])
            done = []
        yield pd.DataFrame([d for d in [writer and writer.close()] if d], columns=["file", "records", "bytes", "sha256"])

    rows.mapInPandas(write, MANIFEST_TYPE).coalesce(layout.shards).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of an archive folder, with their records, sizes and SHA-256."""
    return spark.read.schema(MANIFEST_TYPE).parquet(f"{folder}/manifest")


def _records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))


def _page_number(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives that the folder's manifest lists.

    Columns: page_id, url (percent-encoded where it held other than printable ASCII), record_type,
    payload_bytes, payload_digest, refers_to (of revisits) and payload (null for revisits, or for
    all unless ``with_payload``). A response whose payload does not match its digest fails the job.
    """
    files = read_manifest(spark, folder).select("file")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, place = _open_folder(folder)
        for name in (n for batch in batches for n in batch["file"]):
            rows, held = [], 0
            with io.BufferedReader(filesystem.open_input_stream(f"{place}/{name}", compression="gzip"), 1 << 20) as stream:
                for fields, block in _records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    stored = fields["WARC-Type"] == "response"
                    if stored and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: payload of {fields['WARC-Record-ID']} does not match its digest")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    refers = None if stored else _page_number(fields["WARC-Refers-To"])
                    rows.append((_page_number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], size,
                                 digest, refers, payload if stored and with_payload else None))
                    held += len(block)
                    if held > SHARD_BYTES:
                        yield _frame(rows)
                        rows, held = [], 0
            yield _frame(rows)

    count = files.count()
    return files.repartition(max(1, min(count, MAX_SHARDS))).mapInPandas(read, RECORD_TYPE)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD_TYPE.split(", ")], dtype=object)
    return frame.astype({"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})
