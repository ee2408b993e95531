"""Benchmark decontamination: find the test passages that training documents contain.

The windows of ``n`` consecutive words of all benchmark items form a set that is broadcast. Every
word position of every document looks up the window that starts there by a hash of three of its
words, and a hit counts only if all words are equal. Documents are tokenised once and only their
narrow hits are shuffled, so neither a common passage nor a long document gathers in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.llm.text import normal_words, stage

WINDOW_WORDS = 13
# Bounds of one broadcast block of windows. A larger benchmark is looked up block by block.
BLOCK_WINDOWS = 500_000
BLOCK_BYTES = 64 << 20


def _window_key(words: Column, start: Column, length: Column) -> Column:
    """Hash of the first, middle and last word of the window at ``start`` (from 1)."""
    middle = (start + F.floor(length / 2)).cast("int")
    return F.xxhash64(F.element_at(words, start), F.element_at(words, middle), F.element_at(words, start + length - 1))


def benchmark_windows(benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct window of the items' words, with the ids of the items that hold it.

    An item of fewer than ``n`` words is one window; an item without words has none. Items without
    an id make windows but are not listed.
    """
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.lit(n), F.size("words")))
    starts = items.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
    windows = starts.select("item_id", F.slice("words", F.col("start"), F.col("length")).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))


def _hits(docs: DataFrame, windows: DataFrame, lengths: list[int], with_documents: bool) -> DataFrame:
    """A row for each window found in a document and, if asked for, one row (start 0) for each document."""
    tokens = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normal_words(F.col("text")).alias("words"))
    length = F.lit(lengths[0])
    if len(lengths) > 1:
        tokens = tokens.withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
        length = F.col("length")
    # Position 0 stands for the document itself, so word positions count from 1.
    tokens = tokens.select("*", F.posexplode(F.concat(F.array(F.lit("")), F.col("words"))).alias("start", "word"))
    start, words = F.col("start"), F.col("words")
    fits = (start > 0) & (start + length - 1 <= F.size(words))
    tokens = tokens.withColumn("key", F.when(fits, _window_key(words, start, length)))
    table = windows.select(
        _window_key(F.col("window"), F.lit(1), F.size("window")).alias("window_key"), "window", "items")
    same = (F.col("key") == F.col("window_key")) & (F.slice(words, F.greatest(start, F.lit(1)), length) == F.col("window"))
    found = tokens.join(F.broadcast(table), same, "left")
    document = (start == 0) & (length == lengths[0]) & F.lit(with_documents)
    return found.where(document | F.col("items").isNotNull()).select(
        "doc_id", "text_hash", F.size(words).cast("long").alias("n_words"),
        F.when(start > 0, F.struct(start.alias("start"), length.alias("length"))).alias("span"), "items")


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) with what it shares with ``benchmark`` (item_id, text).

    Columns: doc_id, text_hash, n_words, n_hit (words inside any found window), spans (start from 1
    and length in words, overlapping windows apart) and items (ids of the items found, sorted as
    strings). A null or empty text has no words and no hits. Repeated rows get a row each.
    """
    windows = stage(benchmark_windows(benchmark, n), "benchmark-windows")
    size = F.sum(F.length(F.array_join("window", " ")) * 4 + 16 * F.size("window") + 16 * F.size("items"))
    measured = windows.agg(F.count("*").alias("rows"), size.alias("bytes"),
                           F.collect_set(F.size("window")).alias("lengths")).first()
    lengths = sorted(measured["lengths"], reverse=True) or [n]
    blocks = max(1, math.ceil(measured["rows"] / BLOCK_WINDOWS), math.ceil((measured["bytes"] or 0) / BLOCK_BYTES))
    hits = None
    for block in range(blocks):
        part = windows if blocks == 1 else windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        found = _hits(docs, part, lengths, with_documents=block == 0)
        hits = found if hits is None else hits.unionByName(found)
    per_doc = hits.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(F.col("span").isNull()).cast("int").alias("copies"),
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return per_doc.select(
        "doc_id", "text_hash", "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "spans",
        F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("items"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).drop("copy")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words lie in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the contaminated documents; all columns are kept."""
    bad = find_contamination(docs, benchmark, n).where(is_contaminated(F.col("n_hit"), F.col("n_words")))
    bad = stage(bad.select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_hash"])
    return docs.join(bad, same, "left_anti")
