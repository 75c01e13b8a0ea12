"""Allow or block urls by rules, and elsewhere by the reputation of their host.

A host's share of bad pages is uncertain where few of its pages are labelled. It is therefore shrunk
towards that of its registered domain, that towards its suffix, and that towards all pages, each by a
beta-binomial prior whose strength comes from how much the groups below it really differ. A host is
blocked if even the lower bound of its posterior share is above a limit. For a host without labelled
pages the posterior is the prior, so that it is judged by the nearest level that has some.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Suffixes of more than one label below which domains are registered.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "gov.uk", "org.uk")
#: Share of bad pages above which a host is blocked, and how many standard deviations below its mean count.
LIMIT, CAUTION = 0.5, 1.64
#: The prior is worth at least and at most so many pages.
WEAKEST, STRONGEST = 2.0, 1000.0


class Rule(NamedTuple):
    """``verdict`` for urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z as a-z; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule (host and path together) that fits, as a struct; null if none does."""

    def fits(rule: Rule) -> Column:
        return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)

    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    found = [F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*found, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _levels(host: Column) -> list[Column]:
    """The host's suffix, registered domain and itself."""
    long = reduce(lambda a, b: a | b, [(host == s) | host.endswith("." + s) for s in LONG_SUFFIXES])
    suffix = F.when(long, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))
    domain = F.when(long, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))
    return [suffix.alias("suffix"), domain.alias("domain"), host.alias("host")]


def _shrink(groups: DataFrame) -> DataFrame:
    """Add ``mean`` and ``pages`` of each group's posterior share, given its parent's share ``prior``.

    The prior's strength is found by moments: the groups' shares vary by chance and by real differences,
    and the smaller the latter, the more pages the prior is worth.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    apart = F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)
    fit = groups.filter("n > 1").agg(
        F.sum(F.col("n") * apart).alias("apart"), F.sum(chance).alias("chance"), F.sum(F.col("n") * chance).alias("all")
    )
    real = F.try_divide(F.col("apart") - F.col("chance"), F.col("all") - F.col("chance"))  # share of the variance; null if all pages agree
    strength = F.when(real > 0, 1 / real - 1).otherwise(STRONGEST)
    fit = fit.select(F.greatest(F.lit(WEAKEST), F.least(F.lit(STRONGEST), F.coalesce(strength, F.lit(STRONGEST)))).alias("strength"))
    worth = fit.first()["strength"]
    pages = F.col("n") + worth
    return groups.withColumn("mean", (F.col("bad") + worth * F.col("prior")) / pages).withColumn("pages", pages)


def reputations(outcomes: DataFrame) -> DataFrame:
    """``host, n, bad, mean, lower`` for each host of ``outcomes`` (``host``, ``bad`` 0 or 1 for each page).

    Pages with another or no ``bad`` count as not labelled; ``n`` is the number of labelled ones. ``mean`` is the posterior share of bad pages and ``lower`` its lower bound.
    """
    known = outcomes.filter("host <> ''").select("host", F.when(F.col("bad").isin(0, 1), F.col("bad")).alias("bad"))
    hosts = known.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = hosts.select(*_levels(F.col("host")), "n", "bad")
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    prior = F.lit((total["bad"] or 0) / (total["n"] or 1))
    parents = None
    for keys in (["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]):
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.withColumn("prior", prior) if parents is None else groups.join(parents, keys[:-1])
        shrunk = _shrink(groups)
        parents = shrunk.select(*keys, F.col("mean").alias("prior"))
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("pages") + 1))
    return shrunk.select("host", "n", "bad", "mean", F.greatest(F.lit(0.0), F.col("mean") - CAUTION * spread).alias("lower"))


def judge_urls(pages: DataFrame, rules: list[Rule], outcomes: DataFrame, limit: float = LIMIT) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_share`` for each row of ``pages`` (``page_id, url``).

    ``outcomes`` has ``page_id`` and ``bad``. The longest fitting rule decides, else the host's
    reputation; urls without a host are allowed.
    """
    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    seen = judged.join(outcomes.select("page_id", "bad"), "page_id", "left").select("host", "bad")
    known = reputations(seen).select("host", F.col("mean").alias("bad_share"), "lower")
    found = first_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("lower") > limit, "block").otherwise("allow")
    return judged.withColumn("found", found).join(known, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "bad_share"
    )
