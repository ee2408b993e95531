"""Line deduplication by distinct-site spread: find lines that many sites share and keep one copy.

Every line is reduced to a hash. HyperLogLog sketches of the sites that show a line merge while the
lines are aggregated, so no line's sites gather in one place. Lines whose estimate is not clearly
above the threshold get an exact distinct count. A line shown by enough sites is boilerplate: it
stays in the document with the smallest id and goes everywhere else.

Short lines meet by chance, long ones do not: a long line on two sites is a repeated passage and goes
in the same way. Only a document whose other text is known from the line's first document as well keeps
it. That is an edited copy of the whole document, of which nothing but scraps would be left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.llm.text import stage, word_count

MIN_SITES = 8
# Lines of at least this many words are passages, shared once two sites show them.
PASSAGE_WORDS = 50
# Words at either end of a line by which an edited copy of it is known.
END_WORDS = 3
# Relative standard error of the sketches; only estimates over three of them above the threshold do without an exact count.
SKETCH_ERROR = 0.1


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of ``lines`` (line, site, doc_id) on at least ``min_sites`` sites, with the smallest doc_id that shows each."""
    spread = stage(lines.groupBy("line").agg(
        F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.min("doc_id").alias("first_doc"),
        F.count("*").alias("rows")).where(F.col("rows") >= min_sites), "spread-lines")
    surely = F.col("sites") > min_sites * (1 + 3 * SKETCH_ERROR)
    near = spread.where(~surely).select(F.col("line").alias("near_line"))
    counted = lines.join(near, F.col("line") == F.col("near_line")).select("line", "site").distinct()
    counted = counted.groupBy("line").agg(F.count("site").alias("exact")).where(F.col("exact") >= min_sites)
    return spread.where(surely).select("line", "first_doc").unionByName(
        spread.join(counted, "line").select("line", "first_doc"))


def _ends(line: Column) -> Column:
    """Hashes of the first and the last words of ``line``."""
    return F.array(F.hash(F.lit("first"), F.substring_index(line, " ", END_WORDS)),
                   F.hash(F.lit("last"), F.substring_index(line, " ", -END_WORDS)))


def repeated_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Places (doc_id, text_hash, at) of ``lines`` where a shared line goes.

    Shared are boilerplate and passages that two sites or more show. A line stays in the document with the
    smallest id, and in those of which at least half of the text that is not shared is known from that one.
    """
    common = stage(boilerplate_lines(lines, min_sites), "boilerplate")
    passages = lines.where("passage").groupBy("line").agg(
        F.min("site").alias("site"), F.max("site").alias("other_site"), F.min("doc_id").alias("first_doc"))
    passages = passages.where("site != other_site").select("line", "first_doc").join(common, "line", "left_anti")
    shared = stage(common.unionByName(passages), "shared-lines")
    repeats = stage(lines.join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("first_doc"))).select(
        "doc_id", "text_hash", "at", "first_doc", "chars", "size", "passage"), "repeated-lines")
    # Only a document that loses a passage, or half of its text, can be a copy left in scraps.
    losing = repeats.groupBy("doc_id", "text_hash").agg(
        F.sum("chars").alias("lost"), F.max("size").alias("size"), F.max("passage").alias("passage"))
    losing = losing.where("passage or 2 * lost >= size").select("text_hash").distinct()
    # One document stands for all with the same text, so that their lines don't meet in one task.
    pairs = repeats.join(losing, "text_hash", "left_semi").groupBy("text_hash", "first_doc").agg(F.min("doc_id").alias("of_doc")).withColumnRenamed("text_hash", "of_text")
    own = lines.join(shared, "line", "left_anti").select("doc_id", "text_hash", "chars", "ends")
    own = own.join(pairs, own["doc_id"].eqNullSafe(pairs["of_doc"]) & (own["text_hash"] == pairs["of_text"])).select(
        "text_hash", "first_doc", "chars", F.explode("ends").alias("end"))
    known = lines.join(repeats.select(F.col("first_doc").alias("doc_id")).distinct(), "doc_id").select(
        F.col("doc_id").alias("first_doc"), F.explode("ends").alias("end")).distinct().withColumn("known", F.lit(1))
    copies = own.join(known, ["first_doc", "end"], "left").groupBy("text_hash", "first_doc").agg(
        F.sum(F.col("chars") * F.coalesce("known", F.lit(0))).alias("known"), F.sum("chars").alias("all")).where("2 * known >= all")
    return repeats.join(copies, ["text_hash", "first_doc"], "left_anti").select("doc_id", "text_hash", "at")


def dedup_lines(docs: DataFrame, site_column: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` (doc_id, text and more) without the boilerplate lines and repeated passages that another document keeps.

    Lines end at line feeds and are compared without the spaces around them; blank lines always stay.
    A null site counts as none. Adds ``removed_lines`` (0 for untouched and null texts); a text of
    which every line went is empty. Of documents without an id none keeps a line that one with an id
    shows. Repeated rows are treated alike.
    """
    text_hash = F.xxhash64("text")
    split = docs.select("doc_id", F.col(site_column).alias("site"), text_hash.alias("text_hash"),
                        F.length("text").alias("size"), F.posexplode(_lines(F.col("text"))).alias("at", "content"))
    content = F.trim("content")
    lines = stage(split.where(content != "").select(
        "doc_id", "site", "text_hash", "at", "size", F.xxhash64(content).alias("line"), F.length(content).alias("chars"),
        (word_count(content) >= PASSAGE_WORDS).alias("passage"), _ends(content).alias("ends")), "lines")
    gone = repeated_lines(lines, min_sites)
    gone = gone.groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("gone")).alias("g")
    rows = docs.select(F.struct("*").alias("document"), text_hash.alias("text_hash")).alias("d")
    rows = rows.join(gone, F.col("document.doc_id").eqNullSafe(F.col("g.doc_id")) & (F.col("d.text_hash") == F.col("g.text_hash")), "left")
    content = _lines(F.col("document.text"))
    kept = F.element_at(F.transform(F.array(content), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"), lambda i: F.get(lines, i)), "\n")), 1)
    text = F.when(F.col("gone").isNull(), F.col("document.text")).otherwise(kept)
    return rows.select(
        *(text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in docs.columns if c != "removed_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("removed_lines"))
