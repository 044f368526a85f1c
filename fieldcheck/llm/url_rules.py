"""Allow and block rules over URLs, matched by a sorted sweep over canonical keys.

A rule names a host, with all its subdomains, and the start of a path.  With the
host's labels reversed (``com.example``) and the path behind it, every rule is a
key prefix, and all keys with that prefix form one interval in sorted order.
Intervals of prefixes nest, so a sweep over sorted keys has to carry only the
stack of rules that enclose the latest rule start: the deepest of them that is a
prefix of a URL's key is the rule that applies.

Distinct URLs are dealt over slices by hash and each slice is swept with all
rule starts in it.  No slice depends on how URLs spread over hosts, and nothing
is broadcast, so the rule list may be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcheck.llm.frames import ascii_lower, task_slices, without

RULE_SCHEMA = "host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """Text between ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """Text between the host and the next ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def rule_frame(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict) tuples."""
    rows = F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in rules)))
    return spark.range(1).select(rows.alias("host", "path", "verdict"))


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``df``.

    The rule with the most characters in host and path together wins; among
    equally long ones that with the longer host.  A rule given twice counts once,
    and as ``block`` if the two verdicts differ.  Without a rule, ``rule`` is null
    and the verdict is ``default``; this holds for null URLs too.  Work and memory
    for a URL grow in proportion to its length.  Columns of ``df`` with one of the
    four names are replaced.
    """
    names = [c for c in df.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    rows = df.select(*(df[c] for c in names), url_host(df[url]).alias("host"), url_path(df[url]).alias("path"))
    found = match_rules(rows.select("host", "path").distinct(), rules)
    judged = rows.join(found, ["host", "path"], "left")
    return judged.select(
        *(judged[c] for c in names), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule of each distinct (host, path) that any rule fits."""
    slices = task_slices(urls)
    # No rule fits a suffix with more labels than any rule's host, or needs more of a key than the longest rule:
    # keys end there, however long the host and the path of a URL are.
    host, path = F.coalesce("host", F.lit("")), F.coalesce("path", F.lit(""))
    most_labels = rules.select(F.coalesce(F.max(F.size(F.split(host, r"\."))), F.lit(1))).scalar()
    longest = rules.select(F.coalesce(F.max(F.length(host) + F.length(path) + 1), F.lit(1))).scalar()
    labels = F.slice(F.reverse(F.split("host", r"\.")), F.lit(1), most_labels)
    # One key for each host suffix, because a rule's host may be any of them.
    keys = (
        urls.withColumn("slice", F.pmod(F.xxhash64("host", "path"), F.lit(slices)).cast("int"))
        .withColumn("labels", labels)
        .withColumn("depth", F.explode(F.sequence(F.lit(1), F.size("labels"))))
        .select("slice", "host", "path", _key(F.array_join(F.slice("labels", F.lit(1), F.col("depth")), "."), F.col("path")).substr(F.lit(1), longest).alias("key"))
    )
    starts = rule_stacks(rules).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    events = keys.withColumn("stack", F.lit(None).cast(starts.schema["stack"].dataType)).unionByName(
        starts.select("slice", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"), "key", "stack")
    )
    # A rule start sorts before the URLs with the same key.
    sweep = Window.partitionBy("slice").orderBy("key", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    active = events.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("host IS NOT NULL")
    around = F.filter("stack", lambda r: F.startswith(F.col("key"), r["key"]))
    return (
        active.select("slice", "host", "path", F.try_element_at(around, F.lit(-1)).alias("hit"))
        .where("hit IS NOT NULL")
        .groupBy("slice", "host", "path")
        .agg(F.max(F.struct("hit.length", "hit.host_length", "hit.rule", "hit.verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Each distinct rule key with the rules whose intervals enclose it, outermost first, itself last."""
    host = ascii_lower(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    unique = (
        rules.select(host.alias("host"), path.alias("path"), "verdict")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _key(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.col("path")).alias("key"),
            (F.length("host") + F.length("path")).alias("length"),
            F.length("host").alias("host_length"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        )
    )
    prefixes = unique.select(
        F.col("key").alias("start"), F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n")
    ).select("start", F.substring("start", F.lit(1), F.col("n")).alias("key"))
    return (
        prefixes.join(unique, "key")
        .groupBy(F.col("start").alias("key"))
        .agg(F.sort_array(F.collect_list(F.struct("key", "length", "host_length", "rule", "verdict"))).alias("stack"))
    )


def _key(reversed_host: Column, path: Column) -> Column:
    # No host holds a slash, so the one between host and path ends the host's part.
    return F.concat(reversed_host, F.lit("/"), path)
