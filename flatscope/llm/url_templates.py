"""URL filters: rules by host and path, and a tree of path templates for the rest.

A rule holds for its host, all subdomains and every path that begins as its own
does; the longest fitting rule decides. Pages that fit a rule serve as labelled
examples for the others. Per host, paths form a tree of segments. At each
branching, a segment keeps its name only if it has some pages and its blocked
share differs from its siblings' by more than chance explains. Other segments
with labelled pages are statistically alike, and merge into the wildcard branch
``*``. A template is rejected when nearly all of its labelled pages are blocked,
after smoothing with the share of the branch above.

Segments without labelled pages merge into a branch of their own, ``?``, which
no path can hold as a name. Nothing is known of them but the section they are
in, so they take its share. A host's first segments are in no section, and are
allowed.

Every path is followed for a few segments. From there on, the tree only grows
where a branch holds allowed, blocked and unlabelled pages, since deeper segments
can only tell something new about those.

Every step is a partially aggregated group or a join that Spark can split, so a
host with most of the pages needs no special care.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.llm.common import stored

DEPTH = 4  # segments to follow in every path


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    block: bool


def split_url(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host`` and ``path``; both parts are empty where ``url`` is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.select("page_id", F.translate(part(1), upper, upper.lower()).alias("host"), part(2).alias("path"))


def _longest_rule(rules: list[Rule]) -> F.Column:
    """The longest fitting rule, as ``host`` and ``path`` in one string, with its verdict; null if none fits."""
    best = F.lit(None).cast("struct<rule:string,blocked:boolean>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.block, r.host + r.path)):
        fits = (((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path))
        best = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.block).alias("blocked"))).otherwise(best)
    return best


def judge(spark: SparkSession, pages: DataFrame, rules: list[Rule], least: int = 5, sure: float = 2.6,
          smoothing: float = 4.0, purity: float = 0.9) -> DataFrame:
    """Judge each page (``page_id``, ``url``) by rule or template.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``template`` and ``verdict`` (``allow`` or ``block``). A named segment has
    ``least`` pages, and its blocked share is ``sure`` standard errors from the
    branching's. A template needs a
    smoothed blocked share of ``purity`` to be rejected. ``rules`` is a list kept
    by hand; a fitting one always wins over the template.
    """
    blocked = F.col("hit.blocked").cast("int")
    # Stored first, because each rule looks at both parts again.
    rows = (stored(spark, split_url(pages), "urls").withColumn("hit", _longest_rule(rules))
            .select("page_id", "host", "path", F.col("hit.rule").alias("rule"), blocked.alias("blocked"),
                    F.split(F.regexp_replace("path", "^/", ""), "/").alias("segments"), F.lit("").alias("template")))
    overall, deepest = rows.agg(F.coalesce(F.avg("blocked"), F.lit(0.0)), F.max(F.size("segments"))).first()
    rows = rows.withColumn("share", F.lit(float(overall)))
    sums = [F.count(F.lit(1)).alias("n"), F.count("blocked").alias("labelled"),
            F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")]
    smooth = lambda bad, labelled: (F.col(bad) + smoothing * F.col("share")) / (F.col(labelled) + smoothing)
    settled = []
    for depth in range(deepest or 0):
        if depth >= DEPTH:
            rows = stored(spark, rows, "url-tree")
            settled.append(rows.where("NOT unclear"))
            rows = rows.where("unclear")
            if rows.isEmpty():
                break
        rows = stored(spark, rows.withColumn("segment", F.coalesce(F.get("segments", F.lit(depth)), F.lit(""))), "url-tree")
        children = rows.groupBy("host", "template", "share", "segment").agg(*sums)
        nodes = children.groupBy("host", "template").agg(
            *[F.sum(c).alias(f"all_{c}") for c in ("labelled", "bad")])
        rate = F.col("all_bad") / F.greatest("all_labelled", F.lit(1))
        error = F.sqrt(F.greatest(rate * (1 - rate), F.lit(1e-9)) / F.greatest("labelled", F.lit(1)))
        own = ((F.col("n") >= least)
               & (F.abs(F.col("bad") / F.greatest("labelled", F.lit(1)) - rate) > sure * error))
        named = stored(spark, children.join(nodes, ["host", "template"]).withColumn(
            "branch", F.concat("template", F.lit("/"), F.when(F.col("segment") == "", "").when(F.col("labelled") == 0, "?")
                               .when(own, F.col("segment")).otherwise("*"))), "url-branches")
        share = smooth("bad", "labelled")
        if depth == 0:
            share = F.when(F.col("labelled") > 0, share).otherwise(0.0)
        shares = (named.groupBy("host", "template", "branch")
                  .agg(*[F.sum(c).alias(c) for c in ("n", "bad", "labelled")], F.first("share").alias("share"))
                  .select("host", "template", "branch", share.alias("branch_share"),
                          ((F.col("bad") > 0) & (F.col("bad") < F.col("labelled")) & (F.col("labelled") < F.col("n"))).alias("unclear")))
        branches = named.select("host", "template", "segment", "branch").join(shares, ["host", "template", "branch"])
        rows = (rows.drop("unclear").join(branches, ["host", "template", "segment"])
                .select("page_id", "host", "path", "rule", "blocked", "segments",
                        F.col("branch").alias("template"), F.col("branch_share").alias("share"), "unclear"))
    for part in settled:
        rows = rows.unionByName(part)
    bad = F.coalesce(F.col("blocked") == 1, F.col("share") >= purity)
    return rows.select("page_id", "host", "path", "rule", F.regexp_replace("template", "/+$", "").alias("template"),
                       F.when(bad, "block").otherwise("allow").alias("verdict"))
