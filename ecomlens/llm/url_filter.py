"""URL filter: explicit rules first, then the reputation of the host, shrunk towards its domain and suffix."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host and path). A rule holds for its host, all subdomains and all paths that start with its path.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
         ("block", "net/fr/"))
#: Public suffixes of two labels.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp",
                 "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.kr", "co.za")
LEAST_GOOD = 0.5
DEVIATIONS = 1.645
HOT_SHARE = 0.001


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowered; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null; of equal ones, a block."""
    chosen = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[0] != "block")):
        of, slash, start = rule.partition("/")
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(slash + start)
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, value) if chosen is None else chosen.when(fits, value)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if chosen is None else chosen


def _prior_strength(groups: DataFrame) -> float:
    """How many outcomes the prior is worth, by moments: the less the rates of groups differ, the more."""
    row = (groups.where("pages > 0")
           .agg(F.sum("pages").alias("n"), F.sum("good").alias("good"), F.count("*").alias("groups"),
                F.sum(F.col("pages") * F.col("pages")).alias("squares"),
                F.sum(F.col("good") * F.col("good") / F.col("pages")).alias("rates")).head())
    if not row["n"] or row["good"] in (0, row["n"]):
        return 10.0
    n, mean = row["n"], row["good"] / row["n"]
    spread = (row["rates"] - n * mean * mean) / (mean * (1 - mean))
    room = n - row["squares"] / n - (row["groups"] - 1)
    alike = (spread - (row["groups"] - 1)) / room if room > 0 else 0.0
    return 1 / min(max(alike, 0.001), 0.5) - 1


def host_reputations(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``host, good_share, bound`` for each of ``hosts``, from labelled ``outcomes`` (``host``, ``good`` 0 or 1).

    Rates are beta-binomial posteriors: the prior of a suffix is the rate of all pages, that of a registered
    domain the rate of its suffix, and that of a host the rate of its domain. ``bound`` is the lower 95%
    bound of the host's rate. A host without outcomes has the rate of its domain, with a wide bound.
    """
    tail = F.substring_index("host", ".", -2)
    known = outcomes.where("good is not null").groupBy("host").agg(F.count("*").alias("pages"), F.sum("good").alias("good"))
    by_host = (hosts.join(known, "host", "left").fillna(0, ["pages", "good"])
               .withColumn("suffix", F.when(tail.isin(*LONG_SUFFIXES), tail).otherwise(F.substring_index("host", ".", -1)))
               .withColumn("domain", F.when(tail.isin(*LONG_SUFFIXES), F.substring_index("host", ".", -3)).otherwise(tail)))
    by_domain = by_host.groupBy("domain", "suffix").agg(F.sum("pages").alias("pages"), F.sum("good").alias("good"))
    by_suffix = by_domain.groupBy("suffix").agg(F.sum("pages").alias("pages"), F.sum("good").alias("good"))
    total = by_suffix.agg(F.sum("pages").alias("pages"), F.sum("good").alias("good")).head()
    rate = total["good"] / total["pages"] if total["pages"] else 0.5

    def shrunk(prior: Column, strength: float) -> Column:
        return (F.col("good") + prior * strength) / (F.col("pages") + strength)

    suffixes = by_suffix.select("suffix", shrunk(F.lit(rate), _prior_strength(by_suffix)).alias("suffix_rate"))
    domains = by_domain.join(suffixes, "suffix").select(
        "domain", shrunk(F.col("suffix_rate"), _prior_strength(by_domain)).alias("domain_rate"))
    strength = _prior_strength(by_host)
    share = shrunk(F.col("domain_rate"), strength)
    error = F.sqrt(share * (1 - share) / (F.col("pages") + strength + 1))
    return by_host.join(domains, "domain").select("host", share.alias("good_share"),
                                                  (share - DEVIATIONS * error).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               least_good: float = LEAST_GOOD) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id``, ``url``).

    The longest rule that fits gives the verdict. Without one, ``rule`` is null and the page is allowed if
    the lower bound of its host's share of good pages is at least ``least_good``. A null url or one without
    ``://`` has an empty host, which is judged like any other.

    Hosts with more than a thousandth of all pages, of which there are at most a thousand, are joined by
    broadcast, so that none of them fills a task.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    sizes = urls.groupBy("host").agg(F.count("*").alias("size"))
    least = urls.count() * HOT_SHARE
    verdicts = (host_reputations(sizes, outcomes)
                .select("host", F.when(F.col("bound") >= least_good, "allow").otherwise("block").alias("by_host")))
    hot = F.broadcast(sizes.where(F.col("size") > least).select("host"))
    judged = (urls.join(hot, "host").join(F.broadcast(verdicts.join(hot, "host")), "host")
              .unionByName(urls.join(hot, "host", "left_anti").join(verdicts, "host")))
    match = matching_rule(F.col("host"), F.col("path"), rules)
    return judged.withColumn("match", match).select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", "by_host").alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page. A page counts as good if the document that its path numbers has good quality."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    number = F.regexp_extract(url_path(F.col("url")), "/([0-9]{1,18})(?:/|[.]html)?$", 1)
    numbered = pages.select(url_host(F.col("url")).alias("host"), number.alias("number")).where("number <> ''")
    outcomes = numbered.withColumn("doc_id", F.col("number").cast("long")).join(labels, "doc_id").select("host", "good")
    return judge_urls(pages, outcomes)
