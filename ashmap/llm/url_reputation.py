"""URL filters: explicit host rules, and empirical-Bayes host reputations where no rule fits.

Pages whose outcome is known (bad or not) give each host a rate of bad pages. Few pages say
little, so a host's rate is shrunk towards that of its registered domain, a domain's towards its
suffix, and a suffix's towards all pages. Each level has a beta prior whose weight follows from how
much rates differ at that level beyond chance, and leaves out the pages of the member that it is for. A host is blocked when the lower bound of its
posterior bad rate passes a limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ashmap.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Suffixes of two labels under which domains are registered: these words before any country code, and some that countries have besides.
SHARED_SUFFIX = r"^(co|com|org|net|ac|edu|gov|or|ne|go)\.[a-z]{2}$"
LONG_SUFFIXES = ("me.uk", "ltd.uk", "plc.uk", "sch.uk", "nhs.uk", "police.uk", "id.au", "asn.au", "ad.jp", "ed.jp", "gr.jp", "lg.jp",
                 "govt.nz", "school.nz", "gen.nz", "gob.mx", "gob.ar", "gob.es", "nom.es", "gouv.fr", "asso.fr", "gv.at", "re.kr", "pe.kr",
                 "firm.in", "gen.in", "ind.in", "nic.in", "res.in", "web.id", "sch.id", "in.ua", "in.th", "web.tr", "k12.tr", "idv.tw")
#: Share of bad pages that a host's lower bound must pass to be blocked, and that bound's distance
#: from the mean in standard deviations (one-sided 95 %).
LIMIT, DEVIATIONS = 0.5, 1.645
LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> dict[str, Column]:
    """host (A-Z lowered) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    return {"host": F.coalesce(F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.lit("")),
            "path": F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))}


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of name and verdict; null if none does."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def site_levels(host: Column) -> dict[str, Column]:
    """Registered domain and suffix of a host, whatever its port or user part. An IP address is its own."""
    name = F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    address = name.rlike(r"^([0-9]+(\.[0-9]+){3}|\[.*\])$")
    two = F.substring_index(name, ".", -2)
    long = two.rlike(SHARED_SUFFIX) | two.isin(*LONG_SUFFIXES)
    return {"domain": F.when(address, name).when(long, F.substring_index(name, ".", -3)).otherwise(two),
            "suffix": F.when(address, name).when(long, two).otherwise(F.substring_index(name, ".", -1))}


def _prior_weight(rates: DataFrame) -> float:
    """How many pages a level's prior counts for: few if the rates of its members (columns bad, pages
    and the parent's rate) differ much more than chance would have it, many if they don't."""
    p, n = F.col("parent_rate"), F.col("pages")
    r = rates.where("pages > 1").agg(
        F.sum((F.col("bad") - n * p) ** 2 - n * p * (1 - p)).alias("excess"), F.sum(n * (n - 1) * p * (1 - p)).alias("most")).first()
    if not r["most"]:
        return 10.0
    correlation = min(0.5, max(0.001, r["excess"] / r["most"]))  # of two pages of one member
    return 1 / correlation - 1


def reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior bad rate per host from ``outcomes`` (host, bad 0/1, number of such pages; null outcomes and empty hosts don't count).

    Returns host, pages, bad_rate and lower_bound for every host of ``outcomes``, and for each domain
    and suffix what a host there without pages gets: columns level and name tell which.
    """
    hosts = outcomes.where("bad is not null and host != ''").groupBy("host").agg(
        F.sum((F.col("bad") * F.col("pages")).cast("double")).alias("bad"), F.sum("pages").alias("pages"))
    hosts = materialize(outcomes.sparkSession, hosts).withColumns(site_levels(F.col("host")))  # every level reads them
    parent = hosts.agg(F.lit("").alias("up"), F.coalesce(F.sum("bad"), F.lit(0.0)).alias("up_bad"), F.coalesce(F.sum("pages"), F.lit(0)).alias("up_pages"),
                       F.lit(0.5).alias("up_a"), F.lit(0.5).alias("up_b"))
    out = None
    for level, above in zip(LEVELS, (F.lit(""), F.col("suffix"), F.col("domain"))):
        own = hosts.groupBy(F.col(level).alias("name"), above.alias("up")).agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))
        others = (F.col("up_bad") - F.col("bad") + F.col("up_a")) / (F.col("up_pages") - F.col("pages") + F.col("up_a") + F.col("up_b"))
        own = own.join(parent, "up").select("name", "bad", "pages", others.alias("parent_rate"))
        weight = _prior_weight(own)
        own = own.select("name", "bad", "pages", (weight * F.col("parent_rate")).alias("a0"), (weight * (1 - F.col("parent_rate"))).alias("b0"))
        a, b = F.col("bad") + F.col("a0"), F.col("pages") - F.col("bad") + F.col("b0")
        rate = a / (a + b)
        known = own.select(F.lit(level).alias("level"), "name", "pages", rate.alias("bad_rate"),
                           (rate - DEVIATIONS * F.sqrt(a * b / (a + b) ** 2 / (a + b + 1))).alias("lower_bound"))
        out = known if out is None else out.unionByName(known)
        parent = own.select(F.col("name").alias("up"), F.col("bad").alias("up_bad"), F.col("pages").alias("up_pages"),
                            F.col("a0").alias("up_a"), F.col("b0").alias("up_b"))
    return out


def judge(pages: DataFrame, rules: list[Rule], outcomes: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict and bad_rate of every row of ``pages`` (page_id, url).

    The longest fitting rule decides. Otherwise a page is blocked if the reputation of its host, or
    without known pages of its domain or suffix, has a lower bound over LIMIT. Hosts of which nothing
    is known are allowed. Repeated rows are each judged.
    """
    parts = pages.select("page_id", "url").withColumns(url_parts(F.col("url"))).withColumns(site_levels(F.col("host")))
    parts = parts.withColumn("_rule", matching_rule(rules, F.col("host"), F.col("path")))
    known = reputations(outcomes)
    for level in LEVELS:
        own = known.where(F.col("level") == level).select(F.col("name").alias(level), F.struct("lower_bound", "bad_rate").alias(f"_{level}"))
        parts = parts.join(own, level, "left")
    best = F.coalesce("_host", "_domain", "_suffix")
    method = F.when(best["lower_bound"] > LIMIT, "block").otherwise("allow")
    return parts.select("page_id", "host", "path", F.col("_rule.name").alias("rule"),
                        F.coalesce("_rule.verdict", method).alias("verdict"), best["bad_rate"].alias("bad_rate"))
