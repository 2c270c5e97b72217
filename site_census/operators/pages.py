"""Page stage from spider logs, earlier outputs, and resuming.

A domain's log-based page count is the number of distinct URLs in its latest
spider log that start with ``https://<domain>`` (matched literally) and run to
the next white space.  Look-alike hosts (``https://d.other.example``) count, as
the spider's own prefix match does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from site_census.functions.text import literal_prefix_pattern, strip

# An integer as a page count: optional sign, then ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def latest_logs(logs: DataFrame) -> DataFrame:
    """Latest capture per domain (ties: greater log): ``domain, log, error``."""
    return (
        logs.groupBy("domain")
        .agg(F.max(F.struct("captured_at", "log", "error")).alias("_l"))
        .select("domain", "_l.log", "_l.error")
    )


def log_page_count(domain_col: str = "domain") -> F.Column:
    """Distinct URLs under ``https://<domain>`` in ``log``; 0 on error or no log."""
    pattern = literal_prefix_pattern(F.concat(F.lit("https://"), F.col(domain_col)))
    urls = F.regexp_extract_all(F.col("log"), pattern, F.lit(0))
    n = F.size(F.array_distinct(urls))
    return F.when(F.col("error").isNotNull() | F.col("log").isNull(), F.lit(0)).otherwise(n).cast("long")


def page_counts_from_logs(domains: DataFrame, logs: DataFrame) -> DataFrame:
    """``domain, pages_count`` for each distinct domain; 0 without a log row."""
    counted = latest_logs(logs).select("domain", log_page_count().alias("pages_count"))
    return (
        domains.select("domain")
        .distinct()
        .join(counted, "domain", "left")
        .select("domain", F.coalesce(F.col("pages_count"), F.lit(0)).cast("long").alias("pages_count"))
    )


def completed_page_counts(prior: DataFrame) -> DataFrame:
    """Per stripped domain, its last (largest ``seq``) row whose count is an integer.

    The key keeps quotes and case as written; only surrounding white space goes.
    """
    rows = prior.select(
        "seq", strip(F.col("domain")).alias("domain"), strip(F.col("pages_count")).alias("_count")
    ).filter(
        F.col("domain").isNotNull() & (F.col("domain") != "") & F.col("_count").rlike(INTEGER_PATTERN)
    )
    return (
        rows.groupBy("domain")
        .agg(F.max_by(F.col("_count"), F.col("seq")).alias("_count"), F.max("seq").alias("seq"))
        .select("domain", F.col("_count").try_cast("long").alias("pages_count"), "seq")
    )


def carry_forward(domains: DataFrame, completed: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored counts for finished domains ('prior'), fresh counts for the rest ('fresh')."""
    keys = domains.select("domain").distinct()
    prior = keys.join(completed.select("domain", "pages_count"), "domain", "inner").withColumn(
        "source", F.lit("prior")
    )
    rest = keys.join(completed.select("domain"), "domain", "left_anti").join(
        fresh.select("domain", "pages_count"), "domain", "left"
    )
    rest = rest.select("domain", F.coalesce(F.col("pages_count"), F.lit(0)).cast("long").alias("pages_count"), F.lit("fresh").alias("source"))
    return prior.select("domain", "pages_count", "source").unionByName(rest)


def as_prior_output(merged: DataFrame) -> DataFrame:
    """A merged page table in the shape of an earlier page-count output."""
    return merged.select(
        F.xxhash64("domain").alias("seq"), "domain", F.col("pages_count").cast("string").alias("pages_count")
    )


# The same result stated in SQL (DuckDB) over ``prior_page_counts``; used by the tests.

COMPLETED_PAGE_COUNTS_SQL = r"""
WITH r AS (
    SELECT seq,
           regexp_replace(domain, '^\s+|\s+$', '', 'g') AS domain,
           regexp_replace(pages_count, '^\s+|\s+$', '', 'g') AS c
    FROM prior_page_counts),
     d AS (
    SELECT *, row_number() OVER (PARTITION BY domain ORDER BY seq DESC) AS rn
    FROM r WHERE domain IS NOT NULL AND domain <> '' AND regexp_full_match(c, '[+-]?[0-9]+'))
SELECT domain, CAST(c AS BIGINT) AS pages_count, seq FROM d WHERE rn = 1
"""
