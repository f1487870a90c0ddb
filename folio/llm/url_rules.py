"""Allow and block lists for URLs, matched by hashed host-suffix and path-prefix expressions.

Every URL stands for a few expressions: each suffix of its host with each prefix of its path that
ends in a slash.  Expressions and rules meet in an equi-join on the first bytes of their digests,
which keeps the joined key small; the full digest and the full path then confirm a rule, and the
longest rule decides.  All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expression(host: Column, path: Column) -> Column:
    """Digest of a host suffix and a path prefix; the host has no slash, so the two can't run together."""
    return F.sha2(F.concat(host, F.lit("/"), path), 256)


def _short(digest: Column) -> Column:
    """The first four bytes of a hexadecimal digest, as a number."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _up_to_slash(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule (``host`` + ``path`` of the rule, or null) and verdict.

    ``rules`` has host (lower case), path and verdict.  A rule fits its host and every subdomain if
    the URL's path starts with the rule's path; the longest rule wins, of equally long ones the one
    with the longer host, and of repeated ones a block.  Where none fits, the verdict is
    ``default``.  Rules with a null are ignored.  A null URL, or one without ``://``, has an empty
    host and path and fits no rule.  Repeated rows and other columns do no harm.
    """
    rules = (rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
             .select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
                     _expression(F.col("host"), _up_to_slash(F.col("path"))).alias("rule_digest")))
    # No rule is deeper than these two numbers, so deeper expressions can't meet one.
    labels, slashes = rules.agg(F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(0)),
                                F.coalesce(F.max(F.length("rule_path") - F.length(F.replace("rule_path", F.lit("/")))), F.lit(0))).first()
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))

    suffixes = F.array(*[F.substring_index("host", ".", -n) for n in range(1, max(1, labels) + 1)])
    prefixes = F.array(F.lit(""), *[F.concat(F.substring_index("path", "/", n), F.lit("/")) for n in range(1, slashes + 1)])
    # substring_index returns the whole text where there are fewer parts; such a prefix is none of the path.
    prefixes = F.array_distinct(F.filter(prefixes, lambda prefix: F.startswith("path", prefix)))
    fitting = (urls.select("host", "path").where("host <> ''").distinct()
               .withColumn("suffix", F.explode(F.array_distinct(suffixes))).withColumn("prefix", F.explode(prefixes))
               .withColumn("digest", _expression(F.col("suffix"), F.col("prefix"))).drop("suffix", "prefix")
               .join(rules, _short(F.col("digest")) == _short(F.col("rule_digest")))
               .where("digest = rule_digest AND startswith(path, rule_path)"))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule), F.length("rule_host"), (F.col("rule_verdict") == "block").alias("block"),
                          rule.alias("rule"), F.col("rule_verdict").alias("verdict")))
    decided = fitting.groupBy("host", "path").agg(best.alias("best"))
    return (urls.join(decided, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
