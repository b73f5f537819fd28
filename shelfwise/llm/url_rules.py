"""Judge urls by host and path rules with a sorted sweep, in DataFrame operations only.

A rule names a host and a path prefix; it fits that host and all its subdomains
when the url's path starts with the prefix. Hosts are written with their labels
reversed (``www.example.org`` becomes ``org.example.www``), so the domains above
a url are prefixes of its key, and a path prefix is an interval of the sorted
paths below its host. One sweep over rule boundaries and urls, sorted by host
and path, carries the stack of nested rules that are open at each position; its
top is the longest rule that fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import small, stored
from shelfwise.session import literal_rows, read_table

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
DEFAULT_VERDICT = "allow"
# A sweep over one host's urls is split once the host has more urls than this.
URLS_PER_SWEEP = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.when(F.instr(url, "://") > 0, F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)).otherwise("")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for null or a url without ``://``."""
    return F.when(F.instr(url, "://") > 0, F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)).otherwise("")


def _after_scheme(url: Column) -> Column:
    return url.substr(F.instr(url, "://") + 3, F.length(url))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_boundaries(rules: DataFrame) -> DataFrame:
    """The positions, per host key, where the longest open rule changes, and that rule (null: none).

    A rule opens at its path and closes after every path that starts with it
    (byte FF sorts after all UTF-8 text). The running number of open rules is
    the height of the stack, and the rule on top after a position is the last
    one that opened at that height.
    """
    unique = rules.select(
        F.array_join(_labels(F.translate("host", _UPPER, _LOWER)), ".").alias("host_key"),
        F.coalesce("path", F.lit("")).alias("path"), "host", "verdict",
    ).where("host IS NOT NULL").groupBy("host_key", "path").agg(
        F.max(F.struct("verdict", F.translate("host", _UPPER, _LOWER).alias("host"))).alias("best"))
    rule = F.struct(F.length(F.concat("best.host", "path")).alias("length"), F.length("best.host").alias("host_length"),
                    F.concat("best.host", "path").alias("rule"), F.col("best.verdict").alias("verdict"))
    start = F.col("path").cast("binary")
    end = F.concat(start, F.unhex(F.lit("FF")))
    events = unique.select("host_key", rule.alias("rule"), F.inline(F.array(
        F.struct(start.alias("position"), F.lit(1).alias("step")), F.struct(end.alias("position"), F.lit(-1).alias("step")))))
    height = F.sum("step").over(Window.partitionBy("host_key").orderBy("position"))
    same_height = Window.partitionBy("host_key", "height").orderBy("position")
    top = F.last(F.when(F.col("step") == 1, F.col("rule")), ignorenulls=True).over(same_height)
    return events.withColumn("height", height).select("host_key", "position", top.alias("top"))


def judge_urls(urls: DataFrame, rules: DataFrame, urls_per_sweep: int = URLS_PER_SWEEP) -> DataFrame:
    """url, rule and verdict for each distinct url of ``urls`` that a rule fits.

    The longest rule (host and path together) wins, then the longer host. Of
    equal rules with both verdicts, ``block`` counts. Each url is swept once
    below every rule host above it; hosts with many urls are split over several
    sweeps, each with all of the host's rules.
    """
    boundaries = stored(rule_boundaries(rules), "url-rules")
    deepest = boundaries.agg(F.max(F.size(F.split("host_key", r"\.")))).first()[0] or 0
    distinct = urls.select("url").where("url IS NOT NULL").distinct()
    keyed = distinct.select("url", url_path(F.col("url")).cast("binary").alias("position"), _labels(url_host(F.col("url"))).alias("labels"))
    depth = F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max(deepest, 1)))))
    below = keyed.select("url", "position", "labels", depth.alias("depth")).select(
        "url", "position", F.array_join(F.slice("labels", F.lit(1), F.col("depth")), ".").alias("host_key"))
    rule_hosts = boundaries.select("host_key").distinct()
    sweeps = stored(below.join(small(rule_hosts), "host_key").groupBy("host_key").agg(
        F.ceil(F.count("*") / urls_per_sweep).cast("int").alias("sweeps")), "url-sweeps")
    seekers = below.join(small(sweeps), "host_key").select(
        "host_key", F.pmod(F.xxhash64("url"), F.col("sweeps")).cast("int").alias("sweep"), "position", "url", F.lit(None).alias("state"))
    openers = boundaries.join(small(sweeps), "host_key").select(
        "host_key", F.explode(F.sequence(F.lit(0), F.col("sweeps") - 1)).alias("sweep"), "position",
        F.lit(None).cast("string").alias("url"), F.struct("top").alias("state"))
    sweep = Window.partitionBy("host_key", "sweep").orderBy("position", F.col("url").asc_nulls_first())
    swept = openers.unionByName(seekers).withColumn("top", F.last("state", ignorenulls=True).over(sweep)["top"])
    return (swept.where("url IS NOT NULL AND top IS NOT NULL").groupBy("url").agg(F.max("top").alias("top"))
            .select("url", "top.rule", "top.verdict"))


def filter_pages(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Each page's host, path, the longest rule that fits (null: none) and its verdict.

    Pages without a fitting rule, also those with a null or unusable url, get
    the ``default`` verdict. Repeated rows are judged alike and all returned;
    an empty table gives no rows. Other columns of ``pages`` are not read.
    """
    found = judge_urls(pages, rules).withColumnRenamed("url", "judged_url")
    rows = pages.select("page_id", "url")
    return rows.join(found, F.col("url") == F.col("judged_url"), "left").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"))


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every stored page's url by the standard rules."""
    return filter_pages(read_table(spark, tables_dir, "pages"), literal_rows(spark, RULES, "host string, path string, verdict string"))
