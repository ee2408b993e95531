"""Mixing sources to target weights: take from each source exactly its share of all words.

Documents get hash-random keys. Word counts are summed by source and key range, running sums over
those ranges find the range in which a source's budget ends, and only that range is sorted to find
the document. What a source takes is then a few numbers (whole epochs, last key, words of the last
document), which every document compares itself with; no source is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedlake.llm.text import SPACED_WORD, stage, word_count

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
# Key ranges a source: the top 12 bits of the key.
RANGE_SHIFT = 52


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words for each row of ``sizes`` (source, source_size).

    Sources in code point order (null last) take ``weights`` in turn and share the words of all
    sources. A target stops at ``max_epochs`` times its source's size; the excess goes to the others
    by weight. With sources sorted by cap over weight, the common level of the others is the largest
    of (all words - caps before) / (weights from here on).
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1)
    s = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_epochs))
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    every = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    s = s.withColumn("level", (F.sum("source_size").over(every) - before) / onward)
    return s.select("source", "source_size", F.least("cap", F.max("level").over(every) * F.col("weight")).alias("target"))


def _budgets(sized: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """For each source: size, target, whole epochs and where the last, partial epoch ends."""
    ranges = sized.groupBy("source", F.shiftright("key", RANGE_SHIFT).alias("range")).agg(F.sum("size").alias("words"))
    ranges = stage(ranges, "source-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    words = F.least(F.round("target").cast("long"), F.col("source_size") * max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.expr("words div source_size")).otherwise(F.lit(0).cast("long"))
    targets = targets.withColumn("words", words).withColumn("epochs", epochs).withColumn(
        "rest", F.col("words") - F.col("epochs") * F.col("source_size")).drop("words")
    targets = stage(targets, "source-targets")

    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ends = ranges.withColumn("upto", F.sum("words").over(running)).alias("r").join(
        targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    ends = ends.where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest"))).select(
        F.col("t.source").alias("end_source"), F.col("range").alias("end_range"),
        (F.col("rest") - F.col("upto") + F.col("words")).alias("left"))
    last = sized.join(ends, sized["source"].eqNullSafe(ends["end_source"])
                      & (F.shiftright("key", RANGE_SHIFT) == F.col("end_range")))
    # Rows with equal keys are repeats of one document; they share what is left.
    last = last.groupBy("source", "key", "left").agg(F.sum("size").alias("words"), F.count("*").alias("repeats"))
    running = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    last = last.withColumn("upto", F.sum("words").over(running)).where(
        (F.col("upto") > F.col("left")) & (F.col("upto") - F.col("words") <= F.col("left")))
    last = last.select(F.col("source").alias("end_source"), F.col("key").alias("end_key"),
                       F.expr("(left - upto + words) div repeats").alias("end_words"))
    return stage(targets.join(last, targets["source"].eqNullSafe(last["end_source"]), "left").select(
        F.col("source").alias("budget_source"), "source_size", "target", "epochs", "end_key", "end_words"), "source-budgets")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How many words of each document (doc_id, text, source) the mix takes.

    Returns doc_id, text_hash, size (words of the text; 0 for null), source_size, target (of its
    source), epochs (whole passes that take the document), part (words of it that a last, partial
    pass takes) and taken (all words, repeats counted). At most one document of a source is taken in
    part. Keys depend on the rows alone, so a rerun takes the same.
    """
    sized = stage(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size"))
                  .withColumn("key", F.xxhash64("doc_id", "text_hash")), "document-sizes")
    budgets = _budgets(sized, weights, max_epochs)
    part = F.when(F.col("key") < F.col("end_key"), F.col("size")).when(
        F.col("key") == F.col("end_key"), F.col("end_words")).otherwise(F.lit(0).cast("long"))
    mixed = sized.join(budgets, sized["source"].eqNullSafe(budgets["budget_source"])).withColumn("part", part)
    return mixed.select("doc_id", "source", "text_hash", "size", "source_size", "target", "epochs", "part",
                        (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The documents of the mix, a row for each time one is taken, with its number as ``epoch``.

    The document at which a source's budget ends keeps only the words taken from it. A document
    without words has nothing to take and is left out.
    """
    taken = mix_sources(docs, weights, max_epochs).where("taken > 0").select(
        "doc_id", "source", "text_hash", "size", "epochs", "part").distinct().alias("t")
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64("text").alias("text_hash")).alias("d")
    rows = rows.join(taken, F.col("document.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("d.text_hash") == F.col("t.text_hash"))
                     & F.col("document.source").eqNullSafe(F.col("t.source")))
    passes = F.sequence(F.lit(1).cast("long"), F.col("epochs") + F.when(F.col("part") > 0, 1).otherwise(0))
    rows = rows.select("document", "size", "epochs", "part", F.explode(passes).alias("epoch"))
    cut = (F.col("epoch") > F.col("epochs")) & (F.col("part") < F.col("size"))
    start = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+" + SPACED_WORD + "+){"), F.col("part").cast("string"), F.lit("}+"))
    text = F.when(cut, F.regexp_substr("document.text", start)).otherwise(F.col("document.text"))
    return rows.select(*(text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in docs.columns if c != "epoch"), "epoch")
