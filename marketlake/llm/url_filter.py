"""URL filter: explicit rules first, then trust and distrust spread over links between hosts.

Trust starts at hosts that rules allow and follows links; distrust starts at hosts that rules block and
follows links backwards, since whoever links to bad hosts is suspect. Both are personalised PageRanks,
computed by joins over host edges. Pages that no rule covers get the verdict of their host: block where
distrust outweighs trust.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_table, written

# Host, path and verdict. A rule covers its host and all subdomains where the path starts with the rule's.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
DAMPING = 0.85
ROUNDS = 30
TOLERANCE = 1e-6
# A host is blocked when its distrust is more than this share of its trust and distrust together.
DISTRUST_SHARE = 0.5

LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?(//[^/?#"'\s<>][^"'\s<>]*)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that covers a page, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        covers = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(covers, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source, target, links, allow, block`` between different hosts, from the absolute links of all pages.

    ``allow`` and ``block`` count the links whose address a rule decides that way.
    """
    found = F.explode(F.regexp_extract_all(F.col(html_col), F.lit(LINK), F.lit(1)))
    links = pages.select(host_of(F.col(url_col)).alias("source"), found.alias("link")).withColumn("link", F.concat(F.lit(":"), "link"))
    links = links.select("source", host_of(F.col("link")).alias("target"), path_of(F.col("link")).alias("path")).where("source <> '' AND source <> target")
    # A link to a bare host leads to its front page.
    path = F.when(F.col("path") == "", "/").otherwise(F.col("path"))
    verdict = matching_rule(F.col("target"), path, rules)["verdict"]
    counts = [F.count_if(F.col("verdict") == v).alias(v) for v in ("allow", "block")]
    return links.withColumn("verdict", verdict).groupBy("source", "target").agg(F.count("*").alias("links"), *counts)


def spread_scores(seeds: DataFrame, edges: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of every ``kind`` of score at once.

    ``seeds``: ``kind, host, weight``, the weights of a kind adding up to 1; ``edges``: ``kind, source, target,
    share``, the shares of a source adding up to 1. Returns ``kind, host, score``. What reaches a host without
    outgoing edges returns to the seeds. Each round is written, so a lost executor repeats one round at most.
    """
    seeds, edges = written(seeds, "seeds"), written(edges, "edges")
    leaving = written(edges.select("kind", F.col("source").alias("host")).distinct(), "leaving")
    scores = written(seeds.select("kind", "host", F.col("weight").alias("score")), "scores")
    for _ in range(rounds):
        moved = (
            edges.join(scores.withColumnRenamed("host", "source"), ["kind", "source"])
            .groupBy("kind", F.col("target").alias("host"))
            .agg(F.sum(F.col("share") * F.col("score") * damping).alias("score"))
        )
        # One number per kind: the score that no edge carries on, and the restarts.
        kept = scores.join(leaving, ["kind", "host"], "left_anti").groupBy("kind").agg(F.sum("score").alias("stuck"))
        restarted = (
            seeds.join(F.broadcast(kept), "kind", "left")
            .select("kind", "host", (F.col("weight") * (1 - damping + damping * F.coalesce("stuck", F.lit(0.0)))).alias("score"))
        )
        latest = written(moved.unionByName(restarted).groupBy("kind", "host").agg(F.sum("score").alias("score")), "scores")
        changes = latest.alias("a").join(scores.alias("b"), ["kind", "host"], "full")
        change = changes.agg(F.sum(F.abs(F.coalesce("a.score", F.lit(0.0)) - F.coalesce("b.score", F.lit(0.0))))).first()[0]
        scores = latest
        if (change or 0.0) < tolerance:
            break
    return scores


def judge_pages(
    pages: DataFrame,
    rules: tuple[tuple[str, str, str], ...] = RULES,
    distrust_share: float = DISTRUST_SHARE,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Verdict on every page's URL.

    Returns ``page_id, host, path, rule, verdict, trust, distrust``, one row per input row. ``rule`` is null
    where no rule covers the URL; then the host's scores decide, and a host that neither trust nor distrust
    reaches is allowed, as is a URL that is null or has no host. Other columns of the input are not carried
    and may have any name.
    """
    parts = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    ruled = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))

    # A host seeds trust or distrust if rules decide most of its pages that way, or most links to it if it has no page here.
    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    hosts = written(ruled.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")), "hosts")
    links = written(host_links(pages, rules, url_col, html_col), "links")
    part = lambda verdict: F.sum(verdict) / F.sum("links")
    linked = links.groupBy(F.col("target").alias("host")).agg(part("allow").alias("trust"), part("block").alias("distrust"))
    hosts = written(hosts.unionByName(linked.join(hosts, "host", "left_anti")), "hosts")
    seeds, edges = [], []
    for kind, source, target in (("trust", "source", "target"), ("distrust", "target", "source")):
        chosen = hosts.where(F.col(kind) > 0.5)
        total = chosen.agg(F.sum(kind)).first()[0] or 1.0
        seeds.append(chosen.select(F.lit(kind).alias("kind"), "host", (F.col(kind) / total).alias("weight")))
        out = links.groupBy(F.col(source).alias("source")).agg(F.sum("links").alias("all"))
        ends = links.select(F.col(source).alias("source"), F.col(target).alias("target"), "links")
        edges.append(ends.join(out, "source").select(F.lit(kind).alias("kind"), "source", "target", (F.col("links") / F.col("all")).alias("share")))
    scores = spread_scores(reduce(DataFrame.unionByName, seeds), reduce(DataFrame.unionByName, edges))
    of_kind = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    by_host = scores.groupBy("host").agg(of_kind("trust"), of_kind("distrust"))

    scored = ruled.join(by_host, "host", "left").na.fill(0.0, ["trust", "distrust"])
    spread = F.when(F.col("distrust") > distrust_share * (F.col("trust") + F.col("distrust")), "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", spread).alias("verdict"), "trust", "distrust"
    )


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_pages(read_table(spark, base_dir, "pages"))
