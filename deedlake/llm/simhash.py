"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint bit is the majority of that bit over the hashes of a text's word shingles. To find all
fingerprints within ``max_bits`` of each other, every bit is given a nonzero vector of
``max_bits + 1`` bits, and each nonzero vector makes a mask of the bits it has an odd product with.
For any ``max_bits`` differing bits some mask avoids them all, so every close pair agrees under at
least one mask. Fingerprints that share no masked value with another are done. For the others the
distance is settled without comparing pairs: two fingerprints are close exactly if some value lies
within half the distance of both, and only a bounded number of fingerprints can lie near one value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedlake.llm.components import connected_components
from deedlake.llm.text import stage

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Hashes whose bits are counted at once.
HASH_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text`` as a signed 64-bit number.

    A-Z count as lower case, words are separated by white space and shingles count as often as they
    occur. Fewer words than a shingle make one shingle; no words make 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), HASH_BLOCK):
        block = hashes[at:at + HASH_BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` as a column."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def covering_masks(max_bits: int) -> list[int]:
    """Masks of which at least one avoids any ``max_bits`` bits, as signed 64-bit numbers."""
    vectors = range(1, 1 << (max_bits + 1))
    own = [1 + bit % len(vectors) for bit in range(BITS)]
    masks = [sum(1 << bit for bit in range(BITS) if (own[bit] & v).bit_count() % 2) for v in vectors]
    return [_signed(m) for m in masks]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect exactly the distinct ``fingerprints`` (fingerprint: long) within ``max_bits`` bits.

    Not every close pair gets a link of its own, but each is connected through close pairs.
    ``max_bits`` is at most 4, as the values near a fingerprint grow with its power.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError(f"max_bits must be from 0 to 4, not {max_bits}")
    value = F.col("fingerprint")
    masked = fingerprints.select("fingerprint", F.posexplode(F.array(
        *(value.bitwiseAND(F.lit(m)) for m in covering_masks(max_bits)))).alias("mask", "masked"))
    shared = masked.groupBy("mask", "masked").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    candidates = masked.join(shared.where("low != high"), ["mask", "masked"]).select("fingerprint").distinct()
    # Flips of up to half the distance, rounded up; ``inner`` marks those up to half rounded down.
    flips = [F.struct(F.lit(_signed(sum(1 << b for b in bits))).alias("flip"), F.lit(n <= max_bits // 2).alias("inner"))
             for n in range((max_bits + 1) // 2 + 1) for bits in combinations(range(BITS), n)]
    near = candidates.select("fingerprint", F.explode(F.array(*flips)).alias("f")).select(
        "fingerprint", value.bitwiseXOR(F.col("f.flip")).alias("value"), "f.inner")
    hub = F.min(F.when(F.col("inner"), value)).over(Window.partitionBy("value"))
    return near.select(value.alias("a"), hub.alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents (doc_id, text) linked by fingerprints at most ``max_bits`` apart.

    Returns a row per document: doc_id, text_hash, fingerprint (long), component (a fingerprint that
    the group shares) and component_id (the group's smallest doc_id). Null texts count as empty ones;
    all texts without words are one group. A group without any doc_id has a null component_id.
    """
    prints = stage(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                               fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    linked = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    distinct = stage(distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")), "grouped-fingerprints")
    groups = distinct.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    groups = distinct.select("fingerprint", "component").join(groups, "component")
    return prints.join(groups, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id.

    Of different texts under that id one stays, and of repeated rows one. All columns are kept.
    """
    found = near_duplicates(docs, shingle_words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = stage(found.groupBy("component", "doc_id").agg(F.min("text_hash").alias("text_hash")), "kept-documents").alias("k")
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")).alias("d")
    rows = rows.join(first, F.col("d.id").eqNullSafe(F.col("k.doc_id")) & (F.col("d.text_hash") == F.col("k.text_hash")), "left_semi")
    repeat = F.row_number().over(Window.partitionBy("id", "text_hash").orderBy("text_hash"))
    return rows.withColumn("repeat", repeat).where("repeat = 1").select("document.*")
