"""URL filtering by rules and by the reputation of hosts.

Labelled pages say how often a host's pages are bad.  Most hosts have few of them, so a
host's rate is drawn towards that of its registered domain, which is drawn towards that of
its suffix, and that towards the rate of all pages.  Each step is a beta-binomial prior
whose strength is fitted to how much the rates below it differ.  A host is blocked when
even a low bound of its posterior rate is above the limit.

A null url, or one without ``://``, has an empty host and path and is allowed unless
pages without a host have earned a bad reputation.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Some public suffixes of two labels under which names are registered.  Under
#: others, all names count as one domain unless a fuller list is given as ``long_suffixes``.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
                 "com.mx", "com.tr", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk")
LEVELS = ("everything", "suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lowered."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (host and path, like ``example.org/en/``) that fits, or null.

    A rule holds for its host and all subdomains, where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_levels(host: Column, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> dict[str, Column]:
    """The groups a host belongs to, from the widest to itself."""
    long = F.substring_index(host, ".", -2).isin(list(long_suffixes))
    one, two, three = (F.substring_index(host, ".", -n) for n in (1, 2, 3))
    return {"everything": F.lit(""), "suffix": F.when(long, two).otherwise(one),
            "domain": F.when(long, three).otherwise(two), "host": host}


def host_reputation(pages: DataFrame, z: float = 1.64, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """For every host of ``pages`` (host, bad): its labelled pages, posterior rate and low bound.

    ``bad`` is a boolean, or null for pages without a label.  Pages are counted by host
    before anything else, so a host's share of the pages doesn't matter.
    """
    counts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("y"))
    hosts = counts.select(*(c.alias(k) for k, c in host_levels(F.col("host"), long_suffixes).items()), "n", "y")
    n, y = hosts.agg(F.sum("n"), F.sum("y")).first()
    means = hosts.select("everything").distinct().withColumn("mean", F.lit((y + 1) / (n + 2) if n else 0.5))
    for above, level in zip(LEVELS, LEVELS[1:]):
        groups = hosts.groupBy(above, level).agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
        groups = groups.join(means.withColumnRenamed("mean", "prior"), above)
        spread = F.col("n") * F.col("prior") * (1 - F.col("prior"))
        apart, usual, weight = groups.agg(
            F.sum((F.col("y") - F.col("n") * F.col("prior")) ** 2), F.sum(spread), F.sum(spread * (F.col("n") - 1))).first()
        related = min(max((apart - usual) / weight if weight else 0.0, 1e-3), 0.9)
        strength = 1 / related - 1
        seen = F.col("n") + strength
        means = groups.withColumn("mean", (F.col("prior") * strength + F.col("y")) / seen)
        if level != "host":
            means = means.select(level, "mean")
    return means.select("host", "n", "mean", (F.col("mean") - z * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (seen + 1)))
                        .alias("low"))


def judge_urls(pages: DataFrame, block: Sequence[str], allow: Sequence[str], limit: float = 0.5,
               long_suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """Append host, path, rule and verdict to ``pages``, which have a ``url`` and a nullable boolean ``bad``.

    Rules decide first; elsewhere a host is blocked if the low bound of its rate of bad
    pages is above ``limit``.  ``long_suffixes`` are the public suffixes of two labels.
    """
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    blocked = (host_reputation(pages, long_suffixes=long_suffixes).where(F.col("low") > limit)
               .select(F.col("host").alias("bad_host")))
    rule = matching_rule(F.col("host"), F.col("path"), [*block, *allow])
    return (pages.withColumn("rule", rule).join(blocked, F.col("host") == F.col("bad_host"), "left")
            .withColumn("verdict", F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow")
                        .when(F.col("bad_host").isNotNull(), "block").otherwise("allow")).drop("bad_host"))
