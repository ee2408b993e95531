"""Corpus jobs: each applies one operator to the stored tables of a folder.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds ``documents``, ``labels``, ``benchmark``,
``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.llm import (decontaminate, importance, language_id, line_dedup, mixing, secret_scan, simhash, token_files, toxicity,
                          url_filter, vector_codes, vector_search, warc)
from deedlake.llm.text import stage
from deedlake.session import shared_path

# Verdict, host and path of the rules that pages are judged by.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share, and how many lines it lost."""
    return line_dedup.dedup_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that makes it contaminated."""
    found = decontaminate.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def _remainder(column: str, by: int):
    """The checksum of the id's text modulo ``by``, which deals documents to training and held-out sets."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(by))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    model = toxicity.fit(docs.where(~held_out), _table(spark, data_dir, "labels"))
    judged = docs.select("doc_id", held_out.alias("held_out"), toxicity.judge(F.col("text"), model).alias("t"))
    return judged.select("doc_id", "held_out", "t.score", F.when(F.col("t.score") >= 0.5, 1).otherwise(0).alias("predicted"), "t.spans")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern matches, and all spans."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record reads in freshly written archives."""
    folder = shared_path(spark, "page-archives", uuid.uuid4().hex)
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _whole_vectors(spark: SparkSession, data_dir: str, scale: int) -> DataFrame:
    """The stored vectors without null or non-finite components, rounded down to whole multiples of 1 / ``scale``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return _table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, on a grid of 1/256."""
    vectors = _whole_vectors(spark, data_dir, 256).drop("label")
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every vector on a grid of 1/1024, its error, its label's error and a digest of the codebooks."""
    coded, books = vector_codes.learn_and_encode(_whole_vectors(spark, data_dir, 1024))
    coded = stage(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw of those that resemble the benchmark."""
    drawn = importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from freshly written token files."""
    folder = shared_path(spark, "token-files", uuid.uuid4().hex)
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(_table(spark, data_dir, "documents"), folder, tokenizer_file)
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
