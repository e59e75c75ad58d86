"""Allowing and blocking pages by their URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow.llm.bloom import blocked_filter, possible_members
from wxflow.llm.common import ascii_lower, saved

#: Verdicts by host and path: each holds for the host, its subdomains, and all paths below.
RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]
#: Advertising, spam, gambling, adult and pharmacy sites to leave out where no rule says otherwise,
#: each under any domain ending.
BLOCKED_SITES = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty for a URL that is null or lacks ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"^(?s).*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def site_entries(pages: DataFrame, sites: DataFrame, url: str = "url") -> DataFrame:
    """An ``entry`` for each ``site`` under each domain ending with which it occurs in the pages' hosts.

    A site is one label of a host, such as ``shop`` in ``www.shop.example.com``;
    the ending is what follows it, and never empty.
    """
    labels = F.split("host", r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1),
        lambda i: F.struct(
            F.get(labels, i - 1).alias("site"), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("ending")
        ),
    )
    hosts = pages.select(host_and_path(F.col(url))[0].alias("host")).distinct().where(F.size(labels) > 1)
    found = hosts.select(F.inline(endings)).where("ending != ''").join(sites, "site", "left_semi")
    return found.select(F.concat("site", F.lit("."), "ending", F.lit("/")).alias("entry")).distinct()


def listed_matches(places: DataFrame, listed: DataFrame) -> DataFrame:
    """Listed entries that fit a place, one row for each of both.

    ``places`` has ``host`` and ``path``, ``listed`` has ``entry`` (a host and
    the start of a path, canonical) and any other columns. All canonical URLs
    that would fit a place are looked up in a blocked Bloom filter of the
    entries; an exact join on the possible hits removes the false ones.
    """
    lengths = [
        row[0]
        for row in listed.select((F.length("entry") - F.locate("/", F.col("entry")) + 1).alias("n")).distinct().collect()
    ]
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)), F.isnotnull)
    probes = (
        places.select("host", "path", F.explode(hosts).alias("site"))
        .select("host", "path", "site", F.explode(starts).alias("start"))
        .select("host", "path", F.concat("site", "start").alias("entry"))
    )
    return possible_members(probes, "entry", blocked_filter(listed, "entry")).join(listed, "entry")


def judge_urls(
    pages: DataFrame, rules: DataFrame, blocked: DataFrame, page_id: str = "page_id", url: str = "url"
) -> DataFrame:
    """The verdict on every page's URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``listed``.

    ``rules`` has ``entry`` and ``verdict``, ``blocked`` has ``entry``. The
    longest rule that fits decides; without one a page is blocked if an entry
    of ``blocked`` fits (the longest is in ``listed``) and allowed otherwise.
    Pages with a null or malformed URL have an empty host and path, which no
    entry fits. Repeated pages are returned as often as they occur.

    Each distinct host and start of a path is looked up once, so a site with
    very many pages costs no more than others. The lengths of the listed
    paths, at most as many as a URL has characters, are read by the driver.
    """
    host, path = host_and_path(F.col(url))
    judged = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    listed = rules.select("entry", "verdict").unionByName(blocked.select("entry", F.lit(None).cast("string").alias("verdict")))
    longest = listed.agg(F.max(F.length("entry"))).first()[0] or 0
    judged = judged.withColumn("start", F.substring("path", 1, longest))
    places = judged.select("host", F.col("start").alias("path")).distinct()
    by_length = F.struct(F.length("entry").alias("n"), "entry", "verdict")
    best = (
        listed_matches(places, listed)
        .groupBy("host", F.col("path").alias("start"))
        .agg(
            F.max(F.when(F.col("verdict").isNotNull(), by_length)).alias("by_rule"),
            F.max(F.when(F.col("verdict").isNull(), by_length)).alias("by_list"),
        )
    )
    return judged.join(best, ["host", "start"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("by_rule.entry").alias("rule"),
        F.coalesce("by_rule.verdict", F.when(F.col("by_list").isNotNull(), "block"), F.lit("allow")).alias("verdict"),
        F.col("by_list.entry").alias("listed"),
    )


def _table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A few literal rows as a table."""
    values = [F.struct(*(F.lit(v).alias(n) for v, n in zip(row, names))) for row in rows]
    return spark.range(1).select(F.inline(F.array(*values)))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules and the list of blocked sites."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    sites = _table(spark, [(site,) for site in BLOCKED_SITES], ["site"])
    return judge_urls(pages, _table(spark, RULES, ["entry", "verdict"]), saved(site_entries(pages, sites), "blocked-sites"))
