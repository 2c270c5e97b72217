"""Subdomain stage: finder output to one count per domain.

Finders run in a fixed order until one exits 0 with output.  A row's count is
its number of non-blank output lines (repeats and odd lines counted); a
non-zero or missing exit code, or lost output, counts 0.  Per finder the
largest count of its rows counts, and the domain takes the first finder in
order with a count above 0.  One aggregation on the stripped domain computes
all four finder counts at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from site_census.functions.text import strip

# Finders in the order they are tried.
SOURCES = ["assetfinder", "subfinder", "amass", "dnsx"]
# The usual host-name prefixes tried for every domain.
CANDIDATE_PREFIXES = ["www", "mail", "ftp", "ns1", "ns2", "webmail", "blog", "cpanel"]


def line_count(stdout: Column, exit_code: Column) -> Column:
    """Non-blank lines of a finder run; 0 unless it exited 0 with output."""
    n = F.size(F.filter(F.split(stdout, "\n"), lambda line: strip(line) != ""))
    return F.when((exit_code == 0) & stdout.isNotNull(), n).otherwise(F.lit(0)).cast("long")


def source_counts(results: DataFrame) -> DataFrame:
    """Per stripped domain: the largest line count of each finder."""
    rows = results.select(
        strip(F.col("domain")).alias("domain"),
        "source",
        line_count(F.col("stdout"), F.col("exit_code")).alias("n"),
    )
    return rows.groupBy("domain").agg(
        *[F.max(F.when(F.col("source") == s, F.col("n"))).alias(s) for s in SOURCES]
    )


def chosen_source(counts: DataFrame) -> DataFrame:
    """``domain, source, subdomain_count``: the first finder with output, or 'none'."""
    source = None
    count = None
    for s in SOURCES:
        cond = F.coalesce(F.col(s), F.lit(0)) > 0
        source = F.when(cond, F.lit(s)) if source is None else source.when(cond, F.lit(s))
        count = F.when(cond, F.col(s)) if count is None else count.when(cond, F.col(s))
    return counts.select(
        "domain", source.otherwise(F.lit("none")).alias("source"), count.otherwise(F.lit(0)).cast("long").alias("subdomain_count")
    )


def subdomain_counts(domains: DataFrame, results: DataFrame) -> DataFrame:
    """``domain, subdomain_count`` for each distinct domain of ``domains``; 0 without rows."""
    chosen = chosen_source(source_counts(results)).select("domain", "subdomain_count")
    return (
        domains.select("domain")
        .distinct()
        .join(chosen, "domain", "left")
        .select("domain", F.coalesce(F.col("subdomain_count"), F.lit(0)).cast("long").alias("subdomain_count"))
    )


def source_yield(results: DataFrame) -> DataFrame:
    """Per chosen finder (or 'none'): domains it supplied and their total count."""
    return (
        chosen_source(source_counts(results))
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("domains"), F.sum("subdomain_count").cast("long").alias("lines"))
    )


def subdomain_candidates(domains: DataFrame, prefixes: list[str] | None = None) -> DataFrame:
    """Eight candidate host names per distinct domain: ``domain, prefix, candidate``."""
    prefixes = prefixes or CANDIDATE_PREFIXES
    return (
        domains.select("domain")
        .distinct()
        .select("domain", F.explode(F.array(*[F.lit(p) for p in prefixes])).alias("prefix"))
        .select("domain", "prefix", F.concat_ws(".", "prefix", "domain").alias("candidate"))
    )


# The same result stated in SQL (DuckDB) over ``subdomain_results``; used by the tests.

SUBDOMAIN_SOURCE_YIELD_SQL = r"""
WITH r AS (
    SELECT regexp_replace(domain, '^\s+|\s+$', '', 'g') AS domain, source,
           CASE WHEN exit_code = 0 AND stdout IS NOT NULL
                THEN len(list_filter(string_split(stdout, chr(10)),
                                     lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g') <> ''))
                ELSE 0 END AS n
    FROM subdomain_results),
     p AS (
    SELECT domain,
           max(CASE WHEN source = 'assetfinder' THEN n END) AS a,
           max(CASE WHEN source = 'subfinder' THEN n END) AS s,
           max(CASE WHEN source = 'amass' THEN n END) AS m,
           max(CASE WHEN source = 'dnsx' THEN n END) AS d
    FROM r GROUP BY domain),
     c AS (
    SELECT CASE WHEN a > 0 THEN 'assetfinder' WHEN s > 0 THEN 'subfinder'
                WHEN m > 0 THEN 'amass' WHEN d > 0 THEN 'dnsx' ELSE 'none' END AS source,
           CASE WHEN a > 0 THEN a WHEN s > 0 THEN s WHEN m > 0 THEN m WHEN d > 0 THEN d ELSE 0 END AS n
    FROM p)
SELECT source, count(*) AS domains, CAST(sum(n) AS BIGINT) AS lines FROM c GROUP BY source
"""


def candidate_hits(domains: DataFrame, results: DataFrame, prefixes: list[str] | None = None) -> DataFrame:
    """For each domain and usual prefix: was the candidate reported, and by which finders?

    A finder reports a name when a run that exited 0 printed it on a line of
    its own (compared after stripping).  ``sources`` lists the finders in
    their usual order.
    """
    candidates = subdomain_candidates(domains, prefixes)
    lines = results.filter((F.col("exit_code") == 0) & F.col("stdout").isNotNull()).select(
        strip(F.col("domain")).alias("domain"), "source", F.explode(F.split("stdout", "\n")).alias("_line")
    )
    reported = (
        lines.select("domain", "source", strip(F.col("_line")).alias("candidate"))
        .filter(F.col("candidate") != "")
        .distinct()
    )
    rank = F.array(*[F.lit(s) for s in SOURCES])
    found = reported.groupBy("domain", "candidate").agg(F.collect_set("source").alias("_sources"))
    ordered = F.filter(rank, lambda s: F.array_contains(F.col("_sources"), s))
    joined = candidates.join(found, ["domain", "candidate"], "left")
    return joined.select(
        "domain", "prefix", "candidate",
        F.col("_sources").isNotNull().alias("found"),
        F.coalesce(ordered, F.array().cast("array<string>")).alias("sources"),
    )
