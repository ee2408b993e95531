"""URL filters: judge pages by nested host and path rules with a sorted sweep.

A host's labels in reverse order make a key under which a host and all its subdomains are one
interval, so the rules' intervals nest or lie apart. Where an interval begins or ends, the stack of
rules active from there on is written down. Pages and these boundaries are sorted together by key,
and each page takes the stack of the last boundary before it. Pages are dealt to lanes at random and
every lane sweeps all boundaries, so a host with a third of all pages is spread like any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedlake.llm.text import ascii_lower

RULE_TYPE = "array<struct<size:int,host_size:int,verdict:string,rule:string,host:string,path:string>>"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def _host_key(host: Column, end: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x01"), F.lit(end))


def _boundaries(rules: DataFrame) -> DataFrame:
    """Begin and end of each rule host's interval, with the rules active from there on."""
    hosts = rules.select("host").distinct()
    labels = F.split("host", r"\.")
    above = hosts.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("above"))
    active = F.struct(
        F.length(F.concat("r.host", "r.path")).alias("size"), F.length("r.host").alias("host_size"), "r.verdict",
        F.concat("r.host", "r.path").alias("rule"), "r.host", "r.path")
    stacks = above.join(rules.alias("r"), F.col("above") == F.col("r.host")).groupBy(above["host"]).agg(
        F.collect_set(active).alias("begun"),
        F.collect_set(F.when(F.col("above") != above["host"], active)).alias("ended"))
    return stacks.select(F.explode(F.array(
        F.struct(_host_key(F.col("host"), "\x01").alias("key"), F.col("begun").alias("stack")),
        F.struct(_host_key(F.col("host"), "\x02").alias("key"), F.col("ended").alias("stack")))).alias("b")).select("b.*")


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] | DataFrame, default: str = "allow",
               id_column: str = "page_id") -> DataFrame:
    """Verdict on the ``url`` of every page.

    ``rules`` holds (verdict, host, path); a rule fits its host and all subdomains if the page's path
    starts with the rule's path. The longest fitting rule wins; of equal ones that with the longer
    host, then ``block`` before ``allow``. Returns the id column, host, path, rule (null if none fits)
    and verdict (then ``default``). A null url has an empty host and path. Repeated pages get a row each.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "verdict string, host string, path string")
    lanes = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(F.col(id_column).alias("id"), url_host(F.col("url")).alias("host"),
                        url_path(F.col("url")).alias("path"), F.pmod(F.xxhash64(id_column, "url"), F.lit(lanes)).alias("lane"))
    urls = urls.withColumns({"key": _host_key(F.col("host"), "\x01"), "stack": F.lit(None).cast(RULE_TYPE), "is_page": F.lit(True)})
    edges = _boundaries(rules).select(
        "key", F.col("stack").cast(RULE_TYPE).alias("stack"), F.lit(False).alias("is_page"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"))
    sweep = Window.partitionBy("lane").orderBy("key", "is_page").rowsBetween(Window.unboundedPreceding, 0)
    swept = urls.unionByName(edges, allowMissingColumns=True).withColumn("active", F.last("stack", ignorenulls=True).over(sweep))
    host, path = F.col("host"), F.col("path")
    fits = F.filter("active", lambda r: ((host == r["host"]) | host.endswith(F.concat(F.lit("."), r["host"])))
                    & path.startswith(r["path"]))
    return swept.where("is_page").withColumn("best", F.array_max(fits)).select(
        F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
