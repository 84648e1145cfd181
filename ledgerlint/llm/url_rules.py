"""Allow and block rules for URLs, matched by a sort-merge range join.

A host's labels are reversed, so that a rule's host covers an interval of
keys, and the intervals of two rules are nested or apart.  Distinct hosts and
rules are sorted together, and a sweep keeps the rules whose interval is
open, one level for each number of labels.  Only DataFrame functions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.llm.texts import partitions
from ledgerlint.plans.storage import checkpointed


OPEN_RULE = "struct<length: int, host_length: int, rule: string, path: string, verdict: string>"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: what follows the first ``://`` up to ``/``, ``?`` or ``#``, and then up to ``?`` or ``#``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _labels(host: Column) -> Column:
    return F.split(host, r"\.", -1)


def open_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and ``open``, the rules of the host and its parent domains, for each distinct host that has any.

    Rules of one host are kept together, so a host should have no more of
    them than one row can hold.
    """
    def keyed(df: DataFrame) -> DataFrame:
        key = F.concat(F.array_join(F.reverse(_labels(F.col("host"))), "."), F.lit("."))
        return df.withColumn("key", key)

    held = F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
        F.concat("host", "path").alias("rule"), "path", "verdict",
    )
    by_host = keyed(rules.groupBy("host").agg(F.collect_set(held).alias("rules"), F.first(F.size(_labels(F.col("host")))).alias("level")))
    levels = [r[0] for r in by_host.select("level").distinct().orderBy("level").collect()]  # as many as a host has labels
    if not levels:
        return hosts.select("host", F.lit(None).cast(f"array<{OPEN_RULE}>").alias("open")).limit(0)
    rows = by_host.select("key", F.lit(None).cast("string").alias("host"), "level", F.struct("key", "rules").alias("entry")).unionByName(
        keyed(hosts), allowMissingColumns=True
    )
    ranges = rows.repartitionByRange(partitions(hosts.sparkSession), "key").withColumn("range", F.spark_partition_id())
    ranges = checkpointed(ranges)
    entry = {n: F.when(F.col("level") == n, F.col("entry")) for n in levels}
    # What is open at the start of a range is the last rule of each level in the ranges before.
    ends = ranges.groupBy("range").agg(*[F.max_by(entry[n], F.when(F.col("level") == n, F.col("key"))).alias(f"end{n}") for n in levels])
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("range", *[F.last(f"end{n}", ignorenulls=True).over(earlier).alias(f"start{n}") for n in levels])
    so_far = Window.partitionBy("range").orderBy("key", F.col("host").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    swept = ranges.select("range", "key", "host", *[F.last(entry[n], ignorenulls=True).over(so_far).alias(f"last{n}") for n in levels])
    stack = F.array(*[F.coalesce(f"last{n}", f"start{n}") for n in levels])
    still_open = F.filter(stack, lambda r: F.startswith(F.col("key"), r["key"]))
    return (
        swept.where("host IS NOT NULL").join(starts, "range")
        .select("host", F.flatten(F.transform(still_open, lambda r: r["rules"])).alias("open")).where(F.size("open") > 0)
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decides and its ``verdict`` for each row.

    Rules have a ``host``, a ``path`` and a ``verdict``.  A rule fits its host
    and all subdomains where the URL's path starts with the rule's; the one
    with the longest text wins, then the one with the longer host.  Without a
    rule, or without a URL, the verdict is ``default``.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).fillna("", ["host", "path"])
    found = urls.join(open_rules(urls.select("host").distinct(), rules), "host", "left")
    best = F.array_max(F.filter("open", lambda r: F.startswith(F.col("path"), r["path"])))
    return found.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
