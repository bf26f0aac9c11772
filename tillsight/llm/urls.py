"""Allow or block page addresses: by rules, and by the company a host keeps.

Rules name a host (with its subdomains) and a path prefix; the longest that fits decides. Pages
without a rule get their host's verdict. It comes from two personalised PageRanks over the links
between hosts: trust flows from hosts whose pages the rules allow to the hosts they link to, and
distrust flows backwards, from hosts whose pages are blocked to the hosts that link to them. A host's own
judged pages count for themselves; for the others it takes on trust by the share of its incoming links that trusted
hosts give, and distrust by the share of its own links that lead to distrusted ones. Both are shares from 0 to 1, so
verdicts do not shift as the crawl grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import keep

# (verdict, host, path prefix)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
BLOCK_SHARE = 0.5
TOLERANCE = 1e-4


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _decision(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null where none fits."""
    name = verdict = F.lit(None).cast("string")
    for action, rule_host, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        name = F.when(fits, F.lit(rule_host + prefix)).otherwise(name)
        verdict = F.when(fits, F.lit(action)).otherwise(verdict)
    return name, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts, from ``pages`` (host, html). A page counts
    each host it links to once."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK)), lambda h: F.translate(h, UPPER, LOWER)))
    return (
        pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
        .where("source <> target and source <> '' and target <> ''")
        .groupBy("source", "target").agg(F.count("*").alias("links"))
    )


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust): the seeds' shares after they spread along ``links``.

    A host's score is its own share, and for the rest of it the damped average over its neighbours. Each round is
    one join and one aggregation over all host links, for both scores at once, and writes its scores to the
    shared folder. Every round shrinks the changes by the damping factor at least, so it ends: when no score moves by
    more than the tolerance.
    """
    ends = links.selectExpr("stack(2, 'trust', source, target, 'distrust', target, source) as (kind, giver, taker)", "links")
    total = ends.groupBy("kind", "taker").agg(F.sum("links").alias("total"))
    flows = keep(ends.join(total, ["kind", "taker"]).select("kind", "giver", "taker", (F.col("links") / F.col("total")).alias("part")))
    own = seeds.selectExpr("host", "stack(2, 'trust', trust, 'distrust', distrust) as (kind, seed)").where("seed > 0")
    own = keep(own.select("kind", "host", "seed"))
    scores = own.withColumnRenamed("seed", "score")
    none = F.lit(0.0)
    while True:
        given = flows.join(scores, (flows.kind == scores.kind) & (flows.giver == scores.host)).select(
            flows.kind, F.col("taker").alias("host"), none.alias("seed"), (F.col("part") * F.col("score")).alias("given"),
            none.alias("was"))
        moved = keep(
            given.unionByName(own.select("kind", "host", "seed", none.alias("given"), none.alias("was")))
            .unionByName(scores.select("kind", "host", none.alias("seed"), none.alias("given"), F.col("score").alias("was")))
            .groupBy("kind", "host").agg(*[F.sum(c).alias(c) for c in ("seed", "given", "was")])
            .select("kind", "host", (F.col("seed") + (1 - F.col("seed")) * DAMPING * F.col("given")).alias("score"), "was")
        )
        change = moved.agg(F.max(F.abs(F.col("score") - F.col("was")))).first()[0]
        scores = moved.select("kind", "host", "score")
        if change is None or change < TOLERANCE:
            break
    return scores.groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("score")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0.0)).alias("distrust"),
    )


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every row of ``pages`` (page_id,
    url, html).

    A host seeds trust and distrust with the shares of its pages that rules allow and block. A
    host is blocked if its distrust is a half or more and at least as large as its trust. Pages without a host are
    allowed.
    """
    page = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    rule, ruled = _decision(F.col("host"), F.col("path"), rules)
    judged = page.select("page_id", "host", "path", rule.alias("rule"), ruled.alias("ruled"))
    seeds = judged.where("host <> ''").groupBy("host").agg(
        F.avg((F.coalesce("ruled", F.lit("")) == "allow").cast("double")).alias("trust"),
        F.avg((F.coalesce("ruled", F.lit("")) == "block").cast("double")).alias("distrust"),
    )
    scores = keep(spread(seeds, keep(host_links(page)))).withColumnRenamed("host", "_host")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    bad = (distrust >= trust) & (distrust >= BLOCK_SHARE)
    return judged.join(scores, F.col("host") == F.col("_host"), "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )
