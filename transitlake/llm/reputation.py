"""URL filters: fixed rules first, then the reputation of the host.

Reputation comes from pages with a known outcome (bad or not). Most hosts have
few, so each host's share of bad pages is shrunk toward that of its registered
domain, the domain's toward its suffix, and the suffix's toward the whole web,
by beta-binomial priors. How strongly is estimated from the data: the more
alike the members of a level are, the stronger. A host is blocked if even the
lower bound of its share is above a limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.frames import LOWER, UPPER, staged, without

#: Suffixes of two labels under which domains are registered; all others have one label.
TWO_LABEL_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "co.kr",
                      "co.in", "co.za", "com.br", "com.mx", "com.ar", "com.tr", "com.cn", "com.tw", "com.sg", "com.hk"]


@dataclass(frozen=True)
class Rule:
    """Allow or block a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """The suffix and the registered domain of a host; an address of numbers, or a single label, is its own domain."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@|:\d*$", ""), r"\.$", "")
    two = F.substring_index(name, ".", -2)
    suffix = F.when(two.isin(TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(name, ".", -1))
    domain = F.when(two.isin(TWO_LABEL_SUFFIXES), F.substring_index(name, ".", -3)).otherwise(two)
    numbers = name.rlike(r"^[\d.]+$|^\[")
    return F.when(numbers, F.lit("")).otherwise(suffix), F.when(numbers, name).otherwise(domain)


def _strength(members: DataFrame) -> tuple[float, float]:
    """The share of bad pages over all members, and how many pages a prior for one more member is worth.

    The spread of the members' shares beyond what chance gives, by the method
    of moments. Bounded to 1 and 10,000 pages.
    """
    n, bad = F.col("pages").cast("double"), F.col("bad_pages").cast("double")
    sums = members.where("pages > 0").agg(F.sum(n).alias("n"), F.sum(bad).alias("bad"), F.count("*").alias("k"),
                                          F.sum(bad * bad / n).alias("sq"), F.sum(n * n).alias("nn"))
    mean = F.coalesce(F.try_divide("bad", "n"), F.lit(0.0))
    noise = mean * (1 - mean)
    between = F.try_divide(F.col("sq") - F.col("n") * mean * mean - (F.col("k") - 1) * noise, F.col("n") - F.try_divide("nn", "n"))
    alike = F.least(F.greatest(F.coalesce(F.try_divide(between, noise), F.lit(0.0)), F.lit(1e-4)), F.lit(0.5))
    return tuple(sums.select(mean, (1 - alike) / alike).first())


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """One row for each host in ``outcomes`` (host, bad boolean; null outcomes count as none).

    Gives pages (with an outcome), bad_pages, bad_rate (the posterior mean) and
    lower_bound, which the true rate exceeds with a probability of about 95%.
    """
    suffix, domain = suffix_and_domain(F.col("host"))
    hosts = (outcomes.groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad_pages"))
             .withColumns({"_suffix": suffix, "_domain": domain}))
    hosts = staged(hosts, "hosts")
    sums = [F.sum("pages").alias("pages"), F.sum("bad_pages").alias("bad_pages")]
    domains = hosts.groupBy("_suffix", "_domain").agg(*sums)
    suffixes = domains.groupBy("_suffix").agg(*sums)

    def shrunk(members: DataFrame, into: str) -> DataFrame:
        """Posterior mean of each member, given its parent's in ``_prior``; null takes the mean of all."""
        mean, strength = _strength(members)
        prior = F.coalesce("_prior", F.lit(mean))
        weight = F.col("pages") + F.lit(strength)
        return members.withColumn("_weight", weight).withColumn(into, (F.col("bad_pages") + prior * strength) / weight)

    top = shrunk(suffixes.withColumn("_prior", F.lit(None).cast("double")), "_prior").select("_suffix", "_prior")
    middle = shrunk(domains.join(top, "_suffix"), "_prior").select("_suffix", "_domain", "_prior")
    out = shrunk(hosts.join(middle, ["_suffix", "_domain"]), "bad_rate")
    spread = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("_weight") + 1))
    return out.select("host", "pages", "bad_pages", "bad_rate", F.greatest(F.lit(0.0), F.col("bad_rate") - z * spread).alias("lower_bound"))


def judge_urls(pages: DataFrame, rules: list[Rule], limit: float = 0.5) -> DataFrame:
    """Add host, path, rule, verdict (allow or block), bad_rate and lower_bound to pages (url, bad).

    ``bad`` is a page's known outcome, or null. The rule with the longest text
    wins (the first among equals) and overrides reputation. A url without a host
    has no reputation and is allowed unless other such pages prove bad. Columns
    of these names are replaced.
    """
    pages = (without(pages, ["host", "path", "rule", "verdict", "bad_rate", "lower_bound"])
             .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}))
    reputation = host_reputation(pages.select("host", "bad")).select("host", "bad_rate", "lower_bound")
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("lower_bound") > limit, "block").otherwise("allow")
    for r in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):  # the last one wins
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return pages.join(reputation, "host").withColumns({"rule": rule, "verdict": verdict})
