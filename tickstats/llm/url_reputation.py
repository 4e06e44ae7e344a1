"""URL filter by host reputation.

Listed hosts follow explicit rules.  All others are judged by the outcomes of
labelled pages: the share of good pages of a host is shrunk towards that of its
registered domain, which is shrunk towards its suffix, which is shrunk towards
all pages.  Each level is a beta-binomial model whose prior strength is estimated
from the spread of the level's groups.  A page is blocked only when even the
upper posterior bound of its host's share is low, so hosts with little evidence
are left alone.
"""

from __future__ import annotations

from math import prod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.storage import read_collection, saved


class HostRule(NamedTuple):
    verdict: str
    rule: str  # host, then the start of the path


DEFAULT_RULES = (
    HostRule("allow", "com/"),
    HostRule("block", "example.com/en/"),
    HostRule("allow", "www.example.com/en/"),
    HostRule("block", "net/es/"),
    HostRule("block", "net/fr/"),
)
LEAST_GOOD = 0.5
DEVIATIONS = 1.64  # a one-sided bound of 95 %
STRENGTH = (1.0, 200.0)  # limits of a prior's weight, in pages

# Below a country code, names of these kinds are open to everybody: example.co.uk is a domain, co.uk a suffix.
# An address in numbers stands for itself.
_NUMBERS = r"^[0-9.]+$"
_PUBLIC = r"(?:(?:ac|co|com|edu|go|gob|gouv|gov|id|ltd|me|mil|ne|net|nom|or|org|plc|sch)\.[a-z]{2}|[^.]+)$"
SUFFIX = rf"{_NUMBERS}|(?<![^.]){_PUBLIC}"
DOMAIN = rf"{_NUMBERS}|(?<![^.])(?:[^.]+\.)?{_PUBLIC}"

ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&#x27;": "'", "&nbsp;": " ", "&amp;": "&"}


def with_address(pages: DataFrame, *more: Column) -> DataFrame:
    """``page_id, host, path`` of every page and ``more``; both are empty without ``://`` or url."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.select("page_id", F.translate(host, upper, upper.lower()).alias("host"), path.alias("path"), *more)


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return F.concat(F.lit("."), F.col("host")).endswith("." + host) & F.col("path").startswith(slash + path)


def listed(rules: tuple[HostRule, ...]) -> tuple[Column, Column]:
    """The longest rule that fits an address and its verdict, NULL if none fits."""
    rule = verdict = None
    for r in sorted(rules, key=lambda r: -len(r.rule)):
        fits = _fits(r.rule)
        rule = F.when(fits, r.rule) if rule is None else rule.when(fits, r.rule)
        verdict = F.when(fits, r.verdict) if verdict is None else verdict.when(fits, r.verdict)
    return (F.lit(None).cast("string"),) * 2 if rule is None else (rule, verdict)


def reputation_names() -> dict[str, Column]:
    """What an address is judged by: its ``host`` without a port, the registered ``domain`` and its public ``suffix``."""
    host = F.regexp_replace("host", r"\.?(:[0-9]*)?$", "")
    return {"host": host, "domain": F.regexp_extract(host, DOMAIN, 0), "suffix": F.regexp_extract(host, SUFFIX, 0)}


def _strength(groups: DataFrame) -> float:
    """Weight of a level's beta priors by the method of moments, from groups (``good``, ``total`` and their ``prior`` mean)."""
    noise = F.col("prior") * (1 - F.col("prior"))
    row = groups.where("total > 1").agg(
        F.sum(F.col("total") * F.pow(F.col("good") / F.col("total") - F.col("prior"), 2)).alias("spread"),
        F.sum(noise).alias("noise"),
        F.sum(noise * (F.col("total") - 1)).alias("pairs"),
    ).first()
    if not row["pairs"]:
        return STRENGTH[1]
    # Correlation within groups beyond what counting noise alone would give.
    extra = (row["spread"] - row["noise"]) / row["pairs"]
    return min(max(1 / extra - 1, STRENGTH[0]), STRENGTH[1]) if extra > 0 else STRENGTH[1]


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages for every host, domain and suffix of ``outcomes`` (``host, good, total``).

    Returns ``level, name, share, weight``: the beta posterior's mean, and the weight
    in pages of what it says about a single host.  A host's own posterior counts in
    full.  However many pages a domain or suffix has, it says no more about a host
    without labelled pages than the hosts below it are alike.
    """
    hosts = saved(
        outcomes.select("good", "total", *[c.alias(n) for n, c in reputation_names().items()])
        .groupBy("host", "domain", "suffix").agg(F.sum("good").alias("good"), F.sum("total").alias("total")),
        "host-outcomes",
    )
    whole = hosts.agg(F.sum("good"), F.sum("total")).first()
    mean = (whole[0] or 0) / whole[1] if whole[1] else 1.0
    prior, levels, weights = None, [], []
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level] + [above] * (above is not None)
        groups = hosts.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("total").alias("total"))
        groups = groups.join(prior, above) if prior is not None else groups.withColumn("prior", F.lit(mean))
        weight = _strength(groups)
        share = (F.col("good") + F.col("prior") * weight) / (F.col("total") + weight)
        levels.append(groups.select(
            F.lit(level).alias("level"), F.col(level).alias("name"), share.alias("share"), (F.col("total") + weight).alias("weight")
        ))
        weights.append(weight)
        prior = groups.select(F.col(level), share.alias("prior"))
    # Each level below a group adds the spread of its own groups.
    alike = lambda weight: weight / (weight + 1)
    about_host = lambda below: 1 / (1 - alike(F.col("weight")) * prod(map(alike, below))) - 1
    suffixes, domains = (levels[i].withColumn("weight", about_host(weights[i + 1 :])) for i in (0, 1))
    return suffixes.union(domains).union(levels[2])


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[HostRule, ...] = DEFAULT_RULES) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, good_share, upper_bound``.

    A fitting rule decides; otherwise the reputation of the host, or of its
    domain or suffix when no page of the host is labelled.  Unknown suffixes,
    NULL urls and urls without a host are allowed unless a rule says otherwise.
    """
    rule, verdict = listed(rules)
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    bounds = saved(
        host_reputation(outcomes).select("level", "name", "share", F.least(F.col("share") + DEVIATIONS * spread, F.lit(1.0)).alias("bound")),
        "host-reputation",
    )
    addresses = with_address(pages)
    # Judge each host once; a busy host then costs one row for each task.
    names = reputation_names()
    hosts = addresses.select("host").distinct().select("host", *[c.alias(f"{n}_name") for n, c in names.items()])
    for level in names:
        hosts = hosts.join(
            bounds.where(F.col("level") == level).select(
                F.col("name").alias(f"{level}_name"), F.col("share").alias(f"{level}_share"), F.col("bound").alias(f"{level}_bound")
            ),
            f"{level}_name", "left",
        )
    first = lambda what: F.coalesce(*[F.col(f"{level}_{what}") for level in names])
    judged = saved(hosts.select("host", first("share").alias("good_share"), first("bound").alias("upper_bound")), "judged-hosts")
    learned = F.when(F.col("upper_bound") < LEAST_GOOD, "block").otherwise("allow")
    return addresses.join(judged, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "good_share", "upper_bound"
    )


def _digest(text: Column) -> Column:
    """The SHA-256 of a text without its white space, NULL if nothing is left."""
    letters = F.regexp_replace(text, r"[\x20\x09-\x0D\xA0]+", "")
    return F.when(letters != "", F.unhex(F.sha2(letters, 256)))


def shown_text(html: Column) -> Column:
    """The text of a page's article without its heading and tags; empty without an article."""
    article = F.regexp_extract(F.coalesce(html, F.lit("")), r"(?s)<article[^>]*>(.*)</article>", 1)
    text = F.regexp_replace(article, r"(?s)<h1.*?</h1>|<[^>]*>", " ")
    for escaped, character in ENTITIES.items():
        text = F.replace(text, F.lit(escaped), F.lit(character))
    return text


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Good and labelled page counts of hosts, from labelled documents that pages show.

    A page shows a document when its article is the document's whole text, whatever the
    white space.  Both sides are counted by text before they meet, so a text shared by very
    many pages or documents stays one row for each host.  Copies with
    different labels count by their mean.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = docs.select("doc_id", _digest(F.col("text")).alias("shown")).join(
        labels.where("quality IS NOT NULL").select("doc_id", good.cast("int").alias("good")), "doc_id"
    )
    known = saved(known.groupBy("shown").agg(F.avg("good").alias("share")), "text-outcomes")
    shown = with_address(pages, _digest(shown_text(F.col("html"))).alias("shown"))
    return shown.groupBy("host", "shown").count().join(known, "shown").select(
        "host", (F.col("share") * F.col("count")).alias("good"), F.col("count").alias("total")
    )


def url_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every page by the listed rules and the reputation of its host."""
    pages, docs, labels = (read_collection(spark, data_dir, t) for t in ("pages", "documents", "labels"))
    return filter_urls(pages, page_outcomes(pages, docs, labels))
