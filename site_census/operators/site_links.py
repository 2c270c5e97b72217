"""Rank sites by the links that other sites give them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from site_census.functions.text import url_host
from site_census.session import checkpoint

# Share of a site's score that it passes on through its links.
DAMPING = 0.85
# The search ends when no site's score moved by more than this share of it.
PRECISION = 1e-5
# Link steps between two looks at the change.
STEPS = 6


def site_of(url: Column) -> Column:
    """Host of an http or https URL without one leading 'www.'; NULL for anything else."""
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    return F.when(F.lower(url).rlike("^https?://") & (host != ""), host)


def site_graph(links: DataFrame) -> DataFrame:
    """Each pair of different sites with a link from the first to the second, once: ``src, dst``."""
    pairs = links.select(site_of(F.col("src")).alias("src"), site_of(F.col("dst")).alias("dst"))
    return pairs.filter("src != dst").distinct()


def site_rank(pages: DataFrame, links: DataFrame) -> DataFrame:
    """``site, inbound_sites, outbound_sites, score`` of every site that holds a page or is linked to.

    A site shares 0.85 of its score among the sites it links to; the rest, and
    the scores of sites without links, go to all sites alike.  What all sites
    get alike only scales the scores.  So weights are found in which every site
    starts from 1, and they are divided by their sum at the end.  Only sites
    with links take part in the rounds; the others pass nothing on.
    """
    graph = checkpoint(site_graph(links))
    outbound = graph.groupBy("src").agg(F.count(F.lit(1)).alias("outbound_sites"))
    shares = checkpoint(graph.join(outbound, "src").select("src", "dst", (DAMPING / F.col("outbound_sites")).alias("share")))
    givers = checkpoint(outbound.select(F.col("src").alias("site"), "outbound_sites"))
    inner = checkpoint(shares.join(givers.select(F.col("site").alias("dst")), "dst", "left_semi").select("src", "dst", "share"))

    def step(weights: DataFrame, along: DataFrame, sites: DataFrame) -> DataFrame:
        given = along.join(weights, along["src"] == weights["site"]).select(
            F.col("dst").alias("site"), (F.col("share") * F.col("weight")).alias("part")
        )
        own = sites.select("site", F.lit(1.0).alias("part"))
        return own.unionByName(given).groupBy("site").agg(F.sum("part").alias("weight"))

    weights = givers.select("site", F.lit(1.0).alias("weight"))
    while True:
        for _ in range(STEPS - 1):
            weights = step(weights, inner, givers)
        before = checkpoint(weights)
        weights = checkpoint(step(before, inner, givers))
        moved = weights.join(before.withColumnRenamed("weight", "old"), "site").agg(F.max((F.col("weight") - F.col("old")) / F.col("weight")))
        if (moved.first()[0] or 0) < PRECISION:
            break
    held = pages.filter(F.col("http_status") == 200).select(site_of(F.col("url")).alias("site"))
    targets = links.select(site_of(F.col("dst")).alias("site"))
    sites = held.union(targets).filter("site IS NOT NULL").distinct()
    ranked = checkpoint(step(weights, shares, sites))
    total = ranked.agg(F.sum("weight")).first()[0]
    inbound = graph.groupBy(F.col("dst").alias("site")).agg(F.count(F.lit(1)).alias("inbound_sites"))
    return ranked.join(inbound, "site", "left").join(givers, "site", "left").select(
        "site",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("inbound_sites", "outbound_sites")],
        (F.col("weight") / F.lit(total)).alias("score"),
    )
