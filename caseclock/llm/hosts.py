"""URL filters: list rules first, then the reputation of a page's host.

Known page outcomes are counted per host, registered domain and suffix. Each level's share of bad
pages is shrunk towards the level above through a beta prior, so a host with few labelled pages
follows its domain and an unknown one its suffix. A page is blocked when even the cautious lower
bound of its host's bad share is above the limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A host with its subdomains, and the start of a path, as in example.org/blog/."""

    place: str
    verdict: str

    @property
    def host(self) -> str:
        return self.place.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.place.partition("/")[2]


@dataclass(frozen=True)
class ReputationParameters:
    #: Pseudo-counts with which a level's prior weighs on the level below.
    suffix_strength: float = 20.0
    domain_strength: float = 10.0
    host_strength: float = 5.0
    #: Standard deviations below the posterior mean that the bound lies.
    caution: float = 1.64
    max_bad_share: float = 0.5


def url_host(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark, hash or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct (place, verdict); null where none does."""
    out = F.lit(None).cast("struct<place:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.place), r.place)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.place).alias("place"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def with_domain(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Adds to every host its longest listed public suffix and its registered domain, one label more.

    `suffixes` has a column suffix with values such as co.uk, in lower case. A host whose suffix is not listed,
    like all hosts without a list, has its last label for a suffix.
    """
    tail = lambda labels: F.call_function("substring_index", F.col("host"), F.lit("."), -labels)
    if suffixes is None:
        return hosts.withColumns({"domain": tail(F.lit(2)), "suffix": tail(F.lit(1))})
    deepest = suffixes.agg(F.max(F.size(F.split("suffix", r"\."))).alias("n")).scalar()
    listed = (hosts.select("host", F.explode(F.sequence(F.lit(1), deepest)).alias("labels")).withColumn("suffix", tail(F.col("labels")))
              .join(suffixes.select("suffix").distinct(), "suffix").groupBy("host").agg(F.max("labels").alias("_u_labels")))
    labels = F.coalesce("_u_labels", F.lit(1))
    return hosts.join(listed, "host", "left").withColumns({"domain": tail(labels + 1), "suffix": tail(labels)}).drop("_u_labels")


def host_reputation(pages: DataFrame, p: ReputationParameters = ReputationParameters(),
                    host: str = "host", outcome: str = "bad", suffixes: DataFrame | None = None) -> DataFrame:
    """One row per distinct host: labelled and bad pages, posterior mean and lower bound of its bad share.

    `outcome` is true for bad pages, false for good ones, null for unlabelled ones. `with_domain`
    says what `suffixes` does. Without any labelled page every share is 0.5.
    """
    y = F.col(outcome).cast("int")
    hosts = with_domain(pages.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
                        .agg(F.count(y).alias("n"), F.coalesce(F.sum(y), F.lit(0)).alias("k")), suffixes)
    shrunk = lambda k, n, prior, strength: (k + F.lit(strength) * prior) / (n + F.lit(strength))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("dn"), F.sum("k").alias("dk"))
    suffixes = domains.groupBy("suffix").agg(F.sum("dn").alias("sn"), F.sum("dk").alias("sk"))
    whole = suffixes.agg(((F.coalesce(F.sum("sk"), F.lit(0)) + 1) / (F.coalesce(F.sum("sn"), F.lit(0)) + 2))).scalar()
    suffixes = suffixes.withColumn("suffix_share", shrunk(F.col("sk"), F.col("sn"), whole, p.suffix_strength))
    domains = (domains.join(suffixes, "suffix")
               .withColumn("domain_share", shrunk(F.col("dk"), F.col("dn"), F.col("suffix_share"), p.domain_strength))
               .select("domain", "domain_share"))
    a = F.col("k") + p.host_strength * F.col("domain_share")
    b = F.col("n") - F.col("k") + p.host_strength * (1 - F.col("domain_share"))
    mean = a / (a + b)
    return (hosts.join(domains, "domain")
            .select("host", "n", "k", mean.alias("bad_share"),
                    (mean - p.caution * F.sqrt(mean * (1 - mean) / (a + b + 1))).alias("bad_share_low")))


def judge_urls(pages: DataFrame, rules: list[Rule], p: ReputationParameters = ReputationParameters(),
               url: str = "url", suffixes: DataFrame | None = None) -> DataFrame:
    """Adds host, path, rule, verdict (allow or block) and the host's shares to every row.

    Pages that a rule decides are the labelled outcomes from which hosts earn their reputation; the
    rule's verdict stands for them. A null url, or one without ://, has an empty host and path and is
    judged as the empty host. A table of public `suffixes` keeps sites under one of them apart. Repeated rows are judged alike. Added columns replace input columns of
    the same name.
    """
    known = (pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
             .withColumn("_u_rule", matched_rule(F.col("host"), F.col("path"), rules)))
    outcomes = known.select("host", (F.col("_u_rule.verdict") == "block").alias("bad"))
    shares = host_reputation(outcomes, p, suffixes=suffixes).select(F.col("host").alias("_u_host"), "bad_share", "bad_share_low")
    earned = F.when(F.col("bad_share_low") > p.max_bad_share, "block").otherwise("allow")
    return (known.drop("bad_share", "bad_share_low").join(shares, F.col("host") == F.col("_u_host"), "left")
            .withColumns({"rule": F.col("_u_rule.place"), "verdict": F.coalesce("_u_rule.verdict", earned)})
            .drop("_u_rule", "_u_host"))
