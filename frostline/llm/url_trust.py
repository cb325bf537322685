"""URL filter: site rules first, then trust and distrust spread over the link graph.

Hosts whose pages the rules allow pass trust along their links, as personalised
PageRank does; hosts whose pages are blocked pass distrust backwards, to the
hosts that link to them. Each is measured against the rank that all pages
spread in the same way, so a host's scores are shares between 0 and 1 and their
threshold holds for a graph of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from frostline.llm.text import load, lower_ascii
from frostline.session import materialize

URL = "(?s)^.*?://([^/?#]*)([^?#]*)"
LINKED_HOST = "(?i)<a\\s[^>]*?href\\s*=\\s*[\"']?(?:[a-z]+:)?//([^/?#\"'>\\s]+)"

# (verdict, host and path): a rule fits its host with all subdomains, for paths that start with its own.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for null or a text without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, URL, n), F.lit(""))
    return lower_ascii(part(1)), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        site, slash, start = rule.partition("/")
        fit = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and their number ``n``.

    Relative links stay on their page's host and are no edges.
    """
    links = pages.select("host", F.explode(F.regexp_extract_all(html, F.lit(LINKED_HOST), 1)).alias("target"))
    return (links.select(F.col("host").alias("source"), lower_ascii(F.col("target")).alias("target"))
            .filter("source <> target and source <> ''").groupBy("source", "target").agg(F.count("*").alias("n")))


def spread(seeds: DataFrame, links: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Rank that reaches each host from its seeds: ``trust`` and ``trust_all`` along
    the links, ``distrust`` and ``distrust_all`` against them.

    ``seeds`` has ``host``, ``allowed``, ``blocked`` and ``pages``. Rank that
    meets no further link is not handed on.
    """
    links = materialize(links)
    ahead = links.groupBy("source").agg(F.sum("n").alias("total"))
    back = links.groupBy("target").agg(F.sum("n").alias("total"))
    steps = materialize(
        links.join(ahead, "source").select(F.col("source").alias("host"), F.col("target").alias("to"),
                                           (F.col("n") / F.col("total")).alias("ahead"), F.lit(0.0).alias("back"))
        .unionByName(links.join(back, "target").select(
            F.col("target").alias("host"), F.col("source").alias("to"),
            F.lit(0.0).alias("ahead"), (F.col("n") / F.col("total")).alias("back"))))
    start = {"trust": "allowed", "trust_all": "pages", "distrust": "blocked", "distrust_all": "pages"}
    hosts = seeds.select("host").unionByName(steps.select("host")).distinct().join(seeds, "host", "left")
    hosts = materialize(hosts.select("host", *[
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"{name}_seed") for name, c in start.items()]))
    rank = hosts.select("host", *[F.col(f"{name}_seed").alias(name) for name in start])
    if steps.isEmpty():
        return rank
    for turn in range(rounds):
        given = rank.join(steps, "host").groupBy(F.col("to").alias("host")).agg(*[
            F.sum(F.col(name) * F.col("ahead" if name.startswith("trust") else "back")).alias(f"{name}_in") for name in start])
        rank = hosts.join(given, "host", "left").select("host", *[
            ((1 - damping) * F.col(f"{name}_seed") + damping * F.coalesce(f"{name}_in", F.lit(0.0))).alias(name) for name in start])
        if turn % 5 == 4:
            rank = materialize(rank)
    return rank


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, key: str = "page_id", url: str = "url",
               html: str = "html", threshold: float = 0.5) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's shares.

    A page that no rule fits is blocked when at least ``threshold`` of the rank
    its host gets against the links is distrust, and more than its share of
    trust. Null html has no links; pages without a host are allowed.
    """
    host, path = url_parts(F.col(url))
    parted = pages.select(F.col(key).alias("page_id"), host.alias("host"), path.alias("path"), F.col(html).alias("html"))
    parted = parted.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    seeds = parted.filter("host <> ''").groupBy("host").agg(
        F.count_if(F.col("fit.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("fit.verdict") == "block").alias("blocked"), F.count("*").alias("pages"))
    rank = spread(seeds, host_links(parted))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    shares = rank.select("host", share("trust", "trust_all").alias("trust_share"),
                         share("distrust", "distrust_all").alias("distrust_share"))
    bad = (F.col("distrust_share") >= threshold) & (F.col("distrust_share") > F.col("trust_share"))
    return parted.drop("html").join(shares, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        "trust_share", "distrust_share")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the rules and its host's place in the link graph."""
    return judge_urls(load(spark, data_dir, "pages"))
