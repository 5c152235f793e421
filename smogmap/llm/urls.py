"""URL rules, extended to unlisted hosts by trust and distrust over links."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.llm.common import saved

# Host (with its subdomains), path prefix, verdict.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)href\s*=\s*["']?[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def fitting_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits columns host and path, as struct(size, rule, verdict), or null."""
    fits = [F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path),
                   F.struct(F.lit(len(host + path)).alias("size"), F.lit(host + path).alias("rule"),
                            F.lit(verdict).alias("verdict"))) for host, path, verdict in rules]
    return F.greatest(*fits) if len(fits) > 1 else fits[0]


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct (src, dst) links between hosts, with those between a host and its parent domain."""
    links = pages.select(F.col("host").alias("src"), F.explode("links").alias("dst")).filter("src <> ''").distinct()
    hosts = links.select("src").union(links.select("dst")).union(pages.select("host").filter("host <> ''")).distinct()
    labels = hosts.select(F.split("src", r"\.").alias("labels")).filter("size(labels) > 2")
    family = labels.select("labels", F.explode(F.sequence(F.lit(1), F.size("labels") - 2)).alias("at")).select(
        F.array_join(F.expr("slice(labels, at, size(labels))"), ".").alias("src"),
        F.array_join(F.expr("slice(labels, at + 1, size(labels))"), ".").alias("dst"))
    return links.union(family).union(family.select("dst", "src")).filter("src <> dst").distinct()


def host_trust(spark: SparkSession, edges: DataFrame, seeds: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """(host, trust, distrust): personalised PageRank along links, and against them from blocked seeds.

    ``seeds`` holds (host, allowed, blocked) page counts.
    """
    out = edges.groupBy(F.col("src").alias("at")).agg((1 / F.count("*")).alias("share"))
    back = edges.groupBy(F.col("dst").alias("at")).agg((1 / F.count("*")).alias("share"))
    forward = edges.join(out, edges["src"] == out["at"]).select("src", "dst", F.col("share").alias("t"), F.lit(0.0).alias("d"))
    reverse = edges.join(back, edges["dst"] == back["at"]).select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(0.0).alias("t"), F.col("share").alias("d"))
    moves = saved(spark, forward.union(reverse), "moves")
    allowed, blocked = seeds.agg(F.sum("allowed"), F.sum("blocked")).first()
    start = saved(spark, seeds.select("host", (F.col("allowed") / F.lit(float(allowed or 1))).alias("trust"),
                                      (F.col("blocked") / F.lit(float(blocked or 1))).alias("distrust")), "start")
    ranks = start
    for _ in range(rounds):
        sent = ranks.join(moves, ranks["host"] == moves["src"]).select(
            F.col("dst").alias("host"), (damping * F.col("trust") * F.col("t")).alias("trust"),
            (damping * F.col("distrust") * F.col("d")).alias("distrust"))
        kept = start.select("host", ((1 - damping) * F.col("trust")).alias("trust"),
                            ((1 - damping) * F.col("distrust")).alias("distrust"))
        ranks = saved(spark, sent.union(kept).groupBy("host").agg(
            F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")), "ranks")
    return ranks


def judge_urls(spark: SparkSession, pages: DataFrame, rules: list[tuple[str, str, str]] = RULES,
               max_distrust: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, distrust_share) of every page.

    Where no rule fits, a page is blocked if distrust makes up more than
    ``max_distrust`` of what its host receives.  Hosts that receive nothing,
    null urls and urls without a host are allowed.  Repeated rows stay.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    parsed = saved(spark, pages.select(
        "page_id", lower_ascii(F.regexp_extract(url, ADDRESS, 1)).alias("host"), F.regexp_extract(url, ADDRESS, 2).alias("path"),
        F.array_distinct(F.regexp_extract_all(lower_ascii(F.coalesce("html", F.lit(""))), F.lit(LINK), F.lit(1))).alias("links"),
    ).withColumn("fit", fitting_rule(rules)), "parsed")
    seeds = parsed.filter("host <> ''").groupBy("host").agg(
        F.count(F.when(F.col("fit.verdict") == "allow", 1)).alias("allowed"),
        F.count(F.when(F.col("fit.verdict") == "block", 1)).alias("blocked"))
    ranks = host_trust(spark, saved(spark, host_edges(parsed), "edges"), seeds)
    share = ranks.select("host", F.expr("try_divide(distrust, trust + distrust)").alias("distrust_share"))
    learned = F.when(F.col("distrust_share") > max_distrust, "block").otherwise("allow")
    return parsed.join(share, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict"),
        "distrust_share")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(spark, spark.read.parquet(f"{tables_dir}/pages.parquet"))
