"""Stage tables built from an inventory folder.

Each function reads the input tables it needs from ``base`` (a folder of
``<name>.parquet`` tables).  The stages that many queries share (domain lines,
the domain table, registration rows, registered domains, page links) are
written once per version of their inputs and read back by every later query,
as a pipeline's stage tables are; the named queries in
:mod:`site_census.plans.queries` compose them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from site_census.operators import domains as dom
from site_census.operators import audit, dns, links, pages, rdap, subdomains
from site_census.session import reuse_stage
from site_census.sources.archives import archive_lines
from site_census.sources.tables import read_table


def domain_lines(spark: SparkSession, base: str) -> DataFrame:
    """Non-blank lines of every list archive: ``archive, member, line_no, domain``."""
    return reuse_stage(
        spark, "domain_lines", base, ["list_archives"], lambda: archive_lines(read_table(spark, base, "list_archives"))
    )


def server_rows(spark: SparkSession, base: str) -> DataFrame:
    """TLD-to-server rows of the bootstrap document, with service order."""
    return dom.rdap_server_rows(read_table(spark, base, "rdap_bootstrap"))


def domain_rows(spark: SparkSession, base: str) -> DataFrame:
    """Domain table with input-order columns (archive, member, line_no, service_pos)."""
    return reuse_stage(
        spark, "domain_rows", base, ["list_archives", "rdap_bootstrap"],
        lambda: dom.domain_link_rows(domain_lines(spark, base), server_rows(spark, base), materialized=True),
    )


def responses(spark: SparkSession, base: str) -> DataFrame:
    """The registration look-up attempts of an inventory folder."""
    return read_table(spark, base, "rdap_responses")


def registration_rows(spark: SparkSession, base: str, address: bool = True) -> DataFrame:
    """Domain-table rows with the registration fields of their chosen response."""
    return reuse_stage(
        spark, "registration_rows" if address else "registration_rows_no_address", base,
        ["list_archives", "rdap_bootstrap", "rdap_responses"],
        lambda: rdap.registration_rows(domain_rows(spark, base), responses(spark, base), address),
    )


def registered_domains(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct registered domain with the fields of one response.

    A domain whose TLD maps to two servers can have two saved responses; the
    earliest (``fetched_at``, ``seq``) of them stands for the domain.
    """
    def build() -> DataFrame:
        rows = registration_rows(spark, base).drop(*dom.DOMAIN_ORDER)
        payload = [c for c in rows.columns if c not in ("domain",)]
        return (
            rows.groupBy("domain")
            .agg(F.min_by(F.struct(*payload), F.struct("fetched_at", "seq")).alias("_r"))
            .select("domain", "_r.*")
        )

    return reuse_stage(spark, "registered_domains", base, ["list_archives", "rdap_bootstrap", "rdap_responses"], build)


def registered_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct registered domains with their TLD: ``domain, tld``."""
    return reuse_stage(
        spark, "registered_names", base, ["list_archives", "rdap_bootstrap", "rdap_responses"],
        lambda: registration_rows(spark, base).select("domain", "tld").distinct(),
    )


def page_links(spark: SparkSession, base: str) -> DataFrame:
    """Anchors of every stored page (``src, pos, dst``), parsed once per page version."""
    return reuse_stage(
        spark, "page_links", base, ["web_pages"], lambda: links.page_links(read_table(spark, base, "web_pages"))
    )


# Per-domain stage tables over the registered domains.  Each is a shared stage:
# the reports that read it (coverage, shares, adoption, mismatches, the
# complete table) reuse one build per input version.

_REGISTRATION_INPUTS = ["list_archives", "rdap_bootstrap", "rdap_responses"]


def subdomain_stage(spark: SparkSession, base: str) -> DataFrame:
    """``domain, subdomain_count`` per registered domain."""
    return reuse_stage(
        spark, "subdomain_stage", base, [*_REGISTRATION_INPUTS, "subdomain_results"],
        lambda: subdomains.subdomain_counts(registered_names(spark, base), read_table(spark, base, "subdomain_results")),
    )


def dns_stage(spark: SparkSession, base: str) -> DataFrame:
    """The ten DNS columns per registered domain."""
    return reuse_stage(
        spark, "dns_stage", base, [*_REGISTRATION_INPUTS, "dns_responses"],
        lambda: dns.dns_profile(registered_names(spark, base), read_table(spark, base, "dns_responses")),
    )


def page_stage(spark: SparkSession, base: str) -> DataFrame:
    """``domain, pages_count`` per registered domain, from spider logs."""
    return reuse_stage(
        spark, "page_stage", base, [*_REGISTRATION_INPUTS, "crawl_logs"],
        lambda: pages.page_counts_from_logs(registered_names(spark, base), read_table(spark, base, "crawl_logs")),
    )


def audit_stage(spark: SparkSession, base: str) -> DataFrame:
    """The five audit columns per registered domain."""
    return reuse_stage(
        spark, "audit_stage", base, [*_REGISTRATION_INPUTS, "audit_attempts"],
        lambda: audit.audit_outcomes(registered_names(spark, base), read_table(spark, base, "audit_attempts")),
    )


def crawl_stage(spark: SparkSession, base: str, cap: int = links.CRAWL_CAP) -> DataFrame:
    """``domain, pages_count``: stored pages reachable from each registered domain's home page."""

    def build() -> DataFrame:
        names = registered_names(spark, base)
        stored = read_table(spark, base, "web_pages")
        seeds = names.select("domain", F.concat(F.lit("https://"), F.col("domain")).alias("seed"))
        counts = links.reachable_pages_capped(seeds, stored, page_links(spark, base), cap)
        return names.select("domain").join(counts, "domain", "left").select(
            "domain", F.coalesce(F.col("pages_count"), F.lit(1)).cast("long").alias("pages_count")
        )

    return reuse_stage(spark, f"crawl_stage_cap{cap}", base, [*_REGISTRATION_INPUTS, "web_pages"], build)
