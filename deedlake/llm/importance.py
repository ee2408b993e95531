"""Draw documents that resemble a target text collection, by importance of their n-grams.

Every run of up to ``order`` words is a feature and falls into one of a fixed number of buckets. A
bucket's gain tells how much likelier the target is to use it than the corpus. A document's weight is
the sum of its features' gains; with Gumbel noise added, the highest scores are a random draw in which
each document's chance follows its weight.

Python tasks intern the n-grams of a batch in an open-addressed table, so that a repeated n-gram is put
into its bucket once and each occurrence only looks up its slot. Ranks are counted by ranges of
the score: no task sees more than its range.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedlake.llm.text import in_parts, stage

ORDER = 1
BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = 2024
# Characters of text whose n-grams are interned together.
BATCH_CHARS = 2 << 20
# Lower-cases A-Z and turns the ASCII signs between words into spaces; bytes above 127 belong to words.
_NORMAL = b"".join(c.lower() if c.isalnum() or c > b"\x7f" else b" " for c in (bytes([b]) for b in range(256)))


def intern(grams: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each n-gram in an open-addressed table, and the number of the n-gram that owns each slot (-1: free).

    Equal n-grams, and only they, share a slot. It belongs to one that claimed it while it was free. Another one moves on to the next slot, also if only
    its hash is equal: the bytes decide.
    """
    size = 1 << (2 * len(grams) + 1).bit_length()
    keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
    text = np.array([*grams, None], object)[:-1]
    owner = np.full(size, -1)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    unsettled = np.arange(len(grams))
    while len(unsettled):
        at = slots[unsettled]
        free = owner[at] < 0
        owner[at[free]] = unsettled[free]
        held = owner[at]
        same = keys[held] == keys[unsettled]
        same[same] = text[held[same]] == text[unsettled[same]]
        unsettled = unsettled[~same]
        slots[unsettled] = (slots[unsettled] + 1) & (size - 1)
    return slots, owner


def _features(texts: list[str | None], order: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and features of each text, the slot of every feature in turn, and the bucket and count of every slot."""
    words = [(t or "").encode("utf-8", "replace").translate(_NORMAL).split() for t in texts]
    grams = [g for w in words for n in range(1, order + 1) for g in
             (w if n == 1 else [b" ".join(w[i:i + n]) for i in range(len(w) - n + 1)])]
    n_words = np.array([len(w) for w in words], np.int64)
    n_features = sum(np.maximum(0, n_words - n) for n in range(order))
    slots, owner = intern(grams)
    bucket = np.zeros(len(owner), np.int64)
    used = np.flatnonzero(owner >= 0)
    bucket[used] = [zlib.crc32(grams[i]) % buckets for i in owner[used]]
    return n_words, n_features, slots, bucket, np.bincount(slots, minlength=len(owner))


def bucket_counts(texts: DataFrame, order: int = ORDER, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (a column text) fall into each bucket. Each task adds up its own first."""
    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in in_parts(batch["text"], BATCH_CHARS):
                _, _, _, bucket, count = _features(part, order, buckets)
                np.add.at(counts, bucket, count)
        yield pd.DataFrame({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInPandas(tally, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of how much likelier the target is to use each bucket, in whole thousandths, with one count added to each."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weights(text: Column, gains: np.ndarray, order: int) -> Column:
    @F.pandas_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [np.zeros((3, 0), np.int64)]
            for part in in_parts(texts, BATCH_CHARS):
                n_words, n_features, slots, bucket, _ = _features(part, order, len(gains))
                upto = np.concatenate([[0], np.cumsum(gains[bucket][slots])])
                ends = np.cumsum(n_features)
                found.append(np.stack([n_words, n_features, upto[ends] - upto[ends - n_features]]))
            yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=["n_words", "n_features", "weight"])

    return weigh(text)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in whole thousandths, drawn from a digest of the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(even)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, order: int = ORDER,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """A row for each of ``docs`` (doc_id, text), with its weight for ``target`` (text) and its rank in the draw.

    Columns: doc_id, n_words, n_features, weight, score, and rank: 1 for the highest score, null for those not
    drawn. Of the documents with at least ``min_words`` words ``percent`` percent are drawn, rounded down; of
    equal scores that with the smaller id goes first. A null text has no words and weight 0. Repeated rows
    are drawn one by one; documents without an id share their noise and come last among equals.
    """
    gains = bucket_gains(bucket_counts(docs, order, buckets), bucket_counts(target, order, buckets))
    weighed = docs.select("doc_id", _weights(F.col("text"), gains, order).alias("w")).select("doc_id", "w.*")
    scored = stage(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "importance-scores")
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100

    # Ranges of the order are ranked apart, each from the number of documents in those before it.
    order_by = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranges = stage(scored.where(eligible).repartitionByRange(*order_by).withColumn("range", F.spark_partition_id()), "score-ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order_by)) + F.col("start")
    ranked = ranges.join(F.broadcast(starts), "range").select(*scored.columns, place.cast("long").alias("place"))
    columns = [*scored.columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank")]
    return ranked.select(*columns).unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))
