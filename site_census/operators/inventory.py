"""Reports over the loaded inventory table (all values stored as text).

These are the queries of the report form: the filter facets, the filtered
export with matching sites per TLD, and the sorted views of the raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from site_census.functions.text import strip
from site_census.operators.ordering import global_rank, rank_within

FACETS = ["tld", "registrar_name", "registrar_country"]
# Names ending in this suffix come first in the sorted view.
PREFERRED_SUFFIX = ".nl"
# Below this estimate, a per-TLD distinct count is computed exactly.
EXACT_BELOW = 200
# HLL sketch size (log2 of buckets): relative standard error about 1.04 / 2**(14 / 2), i.e. 0.8%.
HLL_LG_K = 14


def facet_values(inventory: DataFrame) -> DataFrame:
    """Distinct non-empty values of the three filter columns, ranked per facet."""
    stacked = inventory.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).alias("value")) for f in FACETS]))
    )
    values = stacked.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    return rank_within(values, ["facet"], [F.col("value").asc()]).select("facet", "value", "rank")


def sites_per_tld(rows: DataFrame) -> DataFrame:
    """Exact distinct non-NULL domains per TLD (NULL TLD is its own group)."""
    return rows.groupBy("tld").agg(F.countDistinct("domain").alias("site_count"))


def approx_sites_per_tld(rows: DataFrame, lg_k: int = HLL_LG_K, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Estimated distinct domains per TLD, exact for small groups.

    A HyperLogLog sketch (``hll_sketch_agg``) per group has a fixed size, so a
    huge TLD costs no more memory than a small one, and partial sketches merge
    map-side.  Groups whose estimate is under ``exact_below`` are recounted
    exactly; only their rows take part in that second, small aggregation.
    """
    approx = rows.groupBy("tld").agg(F.hll_sketch_estimate(F.hll_sketch_agg("domain", lg_k)).alias("_approx"))
    # Joins against per-TLD aggregates are planned as shuffle joins; adaptive
    # execution turns them into broadcasts once the aggregate's measured size
    # is known to be small, without computing it twice.
    small = approx.filter(F.col("_approx") < exact_below).select(F.col("tld").alias("_tld"))
    exact = (
        rows.join(small, F.col("tld").eqNullSafe(F.col("_tld")), "left_semi")
        .groupBy(F.col("tld").alias("_tld"))
        .agg(F.countDistinct("domain").alias("_exact"))
    )
    joined = approx.join(exact, F.col("tld").eqNullSafe(F.col("_tld")), "left")
    return joined.select(
        "tld", F.coalesce(F.col("_exact"), F.col("_approx")).cast("double").alias("site_count_estimate")
    )


def sorted_order(domain: Column, row_no: Column, suffix: str = PREFERRED_SUFFIX) -> list[Column]:
    """Sort keys: names ending ``suffix`` first, then others, then NULL; by name, row."""
    group = F.when(domain.isNull(), F.lit(2)).when(domain.endswith(suffix), F.lit(0)).otherwise(F.lit(1))
    return [group.asc(), domain.asc(), row_no.asc()]


def report_choice_counts(inventory: DataFrame) -> DataFrame:
    """Rows and distinct sites for every filter request that some row meets.

    A request picks a value in some of the three filter columns and leaves the
    others open (''); spellings that differ in case or outer white space are one value.
    """
    facets = ["tld", "registrar_name", "registrar_country"]
    rows = inventory.select(*[F.nullif(F.lower(strip(F.col(c))), F.lit("")).alias(c) for c in facets], F.lower(strip(F.col("domain"))).alias("domain"))
    # Rows of one site and spelling are added up before each is dealt to the eight patterns.
    rows = rows.groupBy(*facets, "domain").agg(F.count(F.lit(1)).alias("n"))
    patterns = [[c for i, c in enumerate(facets) if bits >> i & 1] for bits in range(8)]
    requests = F.explode(
        F.array_compact(
            F.array(*[
                F.when(
                    F.lit(True) if not picked else F.array_size(F.array_compact(F.array(*picked))) == len(picked),
                    F.struct(*[(F.col(c) if c in picked else F.lit("")).alias(c) for c in facets]),
                )
                for picked in patterns
            ])
        )
    )
    by_site = rows.select(requests.alias("r"), "domain", "n").groupBy("r", "domain").agg(F.sum("n").alias("n"))
    return by_site.groupBy("r").agg(F.sum("n").alias("row_count"), F.count("domain").alias("site_count")).select(
        "r.*", "row_count", "site_count"
    )


def sorted_domains(rows: DataFrame, suffix: str = PREFERRED_SUFFIX) -> DataFrame:
    """``row_no, domain, rank`` in sorted-view order."""
    return global_rank(rows.select("row_no", "domain"), sorted_order(F.col("domain"), F.col("row_no"), suffix))


def top_domains(rows: DataFrame, k: int = 10, suffix: str = PREFERRED_SUFFIX) -> DataFrame:
    """The first ``k`` rows of the sorted view (a top-k, not a full sort)."""
    order = sorted_order(F.col("domain"), F.col("row_no"), suffix)
    top = rows.select("row_no", "domain").orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is fine.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("rank", "row_no", "domain")


def first_row_per_domain(rows: DataFrame) -> DataFrame:
    """One row per non-NULL domain: the smallest ``row_no`` and the number of copies."""
    return (
        rows.filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.min("row_no").alias("row_no"), F.count(F.lit(1)).alias("copies"))
    )


def facet_filter(rows: DataFrame, tld: str = "nl", registrar: str = "", country: str = "") -> DataFrame:
    """Exact equality filters; an empty argument means no filter on that column.

    The filters are plain comparisons on the scanned columns, so they reach the
    Parquet reader as pushed filters.
    """
    for column, value in (("tld", tld), ("registrar_name", registrar), ("registrar_country", country)):
        if value:
            rows = rows.filter(F.col(column) == F.lit(value))
    return rows


def with_site_count(filtered: DataFrame) -> DataFrame:
    """Attach distinct matching domains per TLD of the filtered rows (0 when none)."""
    counts = sites_per_tld(filtered).select(F.col("tld").alias("_tld"), F.col("site_count").alias("_sites"))
    joined = filtered.join(counts, F.col("tld").eqNullSafe(F.col("_tld")), "left")
    return joined.select(
        *filtered.columns, F.coalesce(F.col("_sites"), F.lit(0)).cast("long").alias("site_count")
    )


def domain_report(rows: DataFrame, tld: str = "nl", registrar: str = "", country: str = "") -> DataFrame:
    """The report form's query: filtered rows with matching sites per TLD."""
    return with_site_count(facet_filter(rows, tld, registrar, country))


# The same result stated in SQL (DuckDB) for the inventory reports, over the table
# ``inventory_rows``; used by the tests to check the DataFrame jobs.

SITES_PER_TLD_SQL = """
SELECT tld, count(DISTINCT domain) AS site_count
FROM inventory_rows
GROUP BY tld
"""

FACET_VALUES_SQL = """
WITH v AS (
    SELECT 'tld' AS facet, tld AS value FROM inventory_rows
    UNION SELECT 'registrar_name', registrar_name FROM inventory_rows
    UNION SELECT 'registrar_country', registrar_country FROM inventory_rows
)
SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY value) AS rank
FROM v
WHERE value IS NOT NULL AND value <> ''
"""

_SORTED_SQL = """
SELECT row_no, domain,
       row_number() OVER (
           ORDER BY CASE WHEN domain IS NULL THEN 2 WHEN ends_with(domain, '.nl') THEN 0 ELSE 1 END,
                    domain, row_no) AS rank
FROM inventory_rows
"""

SORTED_DOMAINS_SQL = _SORTED_SQL

TOP_DOMAINS_SQL = f"""
SELECT rank, row_no, domain FROM ({_SORTED_SQL}) WHERE rank <= 10
"""

FIRST_ROW_PER_DOMAIN_SQL = """
SELECT domain, min(row_no) AS row_no, count(*) AS copies
FROM inventory_rows
WHERE domain IS NOT NULL
GROUP BY domain
"""

DOMAIN_REPORT_SQL = """
WITH r AS (SELECT * FROM inventory_rows WHERE tld = 'nl'),
     s AS (SELECT tld, count(DISTINCT domain) AS site_count FROM r GROUP BY tld)
SELECT r.*, coalesce(s.site_count, 0) AS site_count
FROM r LEFT JOIN s ON r.tld IS NOT DISTINCT FROM s.tld
"""

INVENTORY_CSV_ROUND_TRIP_SQL = """
SELECT * FROM inventory_rows
"""
