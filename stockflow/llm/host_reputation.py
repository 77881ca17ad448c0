"""URL filter by empirical-Bayes host reputation.

The share of bad pages on a host is estimated from labelled pages and shrunk through beta-binomial
priors: a host towards its registered domain, a domain towards its suffix, a suffix towards all
pages. How strongly each level is pulled comes from the spread that the labels show there. A URL is
blocked when even the lower bound of its host's posterior exceeds the allowed share. Stated rules
for hosts and paths go first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.common import ascii_lower, broadcast_if_small, stored


#: Suffixes of two labels under which anyone can register a domain; the common ones, not all.
LONG_SUFFIXES = [
    f"{kind}.{country}" for country, kinds in {
        "uk": "co org me ltd plc net ac gov", "au": "com net org edu gov id", "nz": "co net org ac govt", "za": "co org net ac gov",
        "jp": "co ne or ac go", "kr": "co or ne ac go", "in": "co net org ac gov", "il": "co org ac", "br": "com net org gov",
        "ar": "com net org gob", "mx": "com org gob", "co": "com net org", "tr": "com net org gov", "cn": "com net org gov edu",
        "tw": "com net org", "hk": "com net org", "sg": "com net org", "my": "com net org", "id": "co or ac go", "th": "co or ac go",
    }.items() for kind in kinds.split()]


@dataclass(frozen=True)
class Rule:
    """``target`` is a host and a path prefix, as ``example.com/en/``; it holds for subdomains too."""

    target: str
    verdict: str


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """(target, verdict) of the longest rule that fits, else nulls."""
    target, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.target), r.target)):
        name, slash, rest = rule.target.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        target = F.when(fits, F.lit(rule.target)).otherwise(target)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return target, verdict


def _levels(host: Column) -> dict[str, Column]:
    """Keys from the widest level to the host. The registered domain has one label more than the suffix."""
    last, two, three = (F.substring_index(host, ".", -n) for n in (1, 2, 3))
    long = two.isin(LONG_SUFFIXES)
    return {"suffix": F.when(long, two).otherwise(last), "domain": F.when(long, three).otherwise(two), "host": host}


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages per labelled host.

    ``outcomes`` has host and bad (0 or 1; rows with a null are ignored). One row per labelled host:
    suffix, domain, host, and for each of these levels its labelled pages (``host_n``) and the mean
    and deviation of its posterior. Half a page of either kind is added overall, so means stay inside (0, 1).
    """
    seen = outcomes.where(F.col("bad").isNotNull() & F.col("host").isNotNull())
    counts = stored(seen.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("k"))
                    .select(*(c.alias(k) for k, c in _levels(F.col("host")).items()), "n", "k"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("k"), F.lit(0)).alias("k")).first()
    parent_mean = (total["k"] + 0.5) / (total["n"] + 1.0)
    table, parent = None, None
    for level in ("suffix", "domain", "host"):
        above = [] if parent is None else [parent]
        own = counts.groupBy(*above, level).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        if table is None:
            own = own.withColumn("_m", F.lit(parent_mean))
        else:
            own = own.join(table.withColumn("_m", F.col(f"{parent}_mean")), parent)
        strength = _prior_strength(own)
        a, b = F.col("_m") * strength + F.col("k"), (1 - F.col("_m")) * strength + F.col("n") - F.col("k")
        mean = a / (a + b)
        own = (own.withColumn(f"{level}_mean", mean).withColumn(f"{level}_n", F.col("n"))
               .withColumn(f"{level}_deviation", F.sqrt(mean * (1 - mean) / (a + b + 1))))
        table, parent = own.drop("n", "k", "_m"), level
    return table


def _prior_strength(own: DataFrame) -> float:
    """Pages that the prior is worth, from the spread of the groups around their parents' means.

    For a beta-binomial with correlation r, n * (share - mean)^2 / (mean * (1 - mean)) has the
    expectation 1 + (n - 1) * r, which gives r from sums over all groups.
    """
    spread = F.col("n") * F.pow(F.col("k") / F.col("n") - F.col("_m"), 2) / (F.col("_m") * (1 - F.col("_m")))
    sums = own.agg(F.sum(spread).alias("s"), F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n")).first()
    if not sums["groups"] or sums["n"] <= sums["groups"]:
        return 10.0
    r = min(0.5, max(0.001, (sums["s"] - sums["groups"]) / (sums["n"] - sums["groups"])))
    return 1 / r - 1


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], allowed: float = 0.35,
               deviations: float = 1.64) -> DataFrame:
    """Verdict for every page: columns page_id, url, host, path, rule, bad_share, bound, verdict.

    A fitting rule decides; else a page is blocked when mean - ``deviations`` * deviation of its host
    exceeds ``allowed``. Unlabelled hosts take the posterior of their domain, then of their suffix;
    pages with neither are allowed. A null URL or one without ``://`` has an empty host and is allowed.
    """
    known = stored(host_reputations(outcomes))
    found = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = found.withColumns({f"_{k}": c for k, c in _levels(F.col("host")).items()})
    for level in ("suffix", "domain", "host"):
        side = known.select(F.col(level).alias(f"_{level}"), f"{level}_mean", f"{level}_deviation").distinct()
        found = found.join(broadcast_if_small(side, 200), f"_{level}", "left")
    mean = F.coalesce("host_mean", "domain_mean", "suffix_mean")
    deviation = F.coalesce("host_deviation", "domain_deviation", "suffix_deviation")
    bound = F.greatest(mean - deviations * deviation, F.lit(0.0))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(bound > allowed, "block").otherwise("allow")
    return found.select("page_id", "url", "host", "path", rule.alias("rule"), mean.alias("bad_share"),
                        bound.alias("bound"), F.coalesce(verdict, own).alias("verdict"))


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled pages as (host, bad): a page shows the document whose number ends its path.

    A document is bad if it is labelled toxic or of low quality; unlabelled pages are left out.
    """
    number = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.html?)?/?$", 1)
    shown = (pages.select(url_host(F.col("url")).alias("host"), number.alias("_number"))
             .select("host", F.expr("try_cast(_number as bigint)").alias("doc_id")))
    bad = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).when(
        F.col("toxic").isNotNull() | F.col("quality").isNotNull(), 0)
    return shown.join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("host", "bad")
