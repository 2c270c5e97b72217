"""Named queries over an inventory folder.

Each function takes a session and ``base``, a folder of ``<name>.parquet``
input tables, and returns a DataFrame.  Queries that produce a stage table
write it to the shared folder (see :mod:`site_census.session`) and return
what they wrote, read back; the shared stages of :mod:`site_census.plans.stages`
are written once per session and input version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from site_census.functions.text import strip
from site_census.operators import analytics, domains as dom, inventory, links, lookalikes, pages, rdap, redirects, refresh, site_links, subdomains
from site_census.plans import stages
from site_census.operators.ordering import global_rank
from site_census.session import checkpoint, save_table, shared_root, table_path
from site_census.sources import loads
from site_census.sources.archives import archive_file_lines
from site_census.sources.csv_io import read_stage_csv, write_stage_csv
from site_census.sources.tables import read_table

# Stages whose captures are tracked for coverage, with the column that names
# the domain in each capture table.
CAPTURE_STAGES = ["subdomains", "dns", "pages", "audit"]


# ---------------------------------------------------------------- domains ---


def domain_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every non-blank line of every list archive, with archive, member and line number."""
    return stages.domain_lines(spark, base)


def rdap_server_map(spark: SparkSession, base: str) -> DataFrame:
    """The bootstrap document flattened to one row per TLD and server; written as a table."""
    return save_table(dom.rdap_server_map(read_table(spark, base, "rdap_bootstrap")), "rdap_server_map", base)


def domain_link_table(spark: SparkSession, base: str) -> DataFrame:
    """Domain table: total count, TLD, registration server and look-up link; written."""
    return stages.domain_rows(spark, base).select(*dom.DOMAIN_TABLE_COLUMNS)


def seed_urls(spark: SparkSession, base: str) -> DataFrame:
    """Crawl and audit start URLs for each distinct listed domain."""
    return dom.seed_urls(stages.domain_lines(spark, base))


def landing_sites(spark: SparkSession, base: str) -> DataFrame:
    """Where each listed domain's address finally leads, so that forwarding and parked domains are not crawled as sites."""
    return redirects.landing_sites(seed_urls(spark, base), read_table(spark, base, "redirect_answers"))


def lookalike_domains(spark: SparkSession, base: str) -> DataFrame:
    """Listed names that imitate a protected name, with the kind of slip and when they were first listed."""
    archives = read_table(spark, base, "list_archives").select(F.col("path").alias("archive"), "modified_at")
    listed = stages.domain_lines(spark, base).join(archives, "archive")
    return lookalikes.lookalike_domains(listed, read_table(spark, base, "protected_names"))


def priority_order(spark: SparkSession, base: str) -> DataFrame:
    """Domain lines ranked for fetching: bare .nl, deeper .nl, the rest."""
    return dom.priority_order(stages.domain_lines(spark, base))


def list_line_issues(spark: SparkSession, base: str) -> DataFrame:
    """Domain lines that are not plain lower-case host names, one row per issue; quarantined."""
    return save_table(dom.list_line_issues(stages.domain_lines(spark, base)), "line_quarantine", base)


def duplicate_list_entries(spark: SparkSession, base: str) -> DataFrame:
    """Domains listed more than once, with line and archive counts."""
    return dom.duplicate_list_entries(stages.domain_lines(spark, base))


def load_raw_data(spark: SparkSession, base: str, ignore_case: bool = False) -> DataFrame:
    """Load the domain table into the text-only raw table and create its sorted view.

    One row per domain (the first in input order), normalised names, text
    values; the table replaces any earlier one.  With ``ignore_case``, ``A.nl``
    and ``a.nl`` are one domain.  Views ``raw_data`` and ``sorted_raw_data``
    (.nl names first, then by domain) are registered.
    """
    rows = stages.domain_rows(spark, base)
    first = dom.first_rows(rows, "domain", dom.DOMAIN_ORDER, ignore_case).select(*dom.DOMAIN_TABLE_COLUMNS)
    ready = loads.normalize_for_load(first, "domain")
    loaded = loads.load_table(ready, table_path(spark, "raw_data", base))
    loaded.createOrReplaceTempView("raw_data")
    suffix_first = F.col("domain").endswith(inventory.PREFERRED_SUFFIX).desc()
    loaded.orderBy(suffix_first, F.col("domain").asc()).createOrReplaceTempView("sorted_raw_data")
    return loaded


def import_list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load one row per name from every zip archive and text list (``*.txt``) under ``folder``.

    Names that differ only in case are one.  ``count`` is the number of
    non-blank lines in the whole folder; the result is written as a table.
    """
    texts = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt").text(folder)
    )
    names = checkpoint(dom.listed_names(archive_file_lines(spark, folder), dom.domain_list(texts)))
    total = names.agg(F.sum(F.col("archive_lines") + F.col("text_lines"))).first()[0]
    table = names.select("domain", F.lit(total).cast("long").alias("count"), "tld", "archive_lines", "text_lines")
    return loads.load_table(table, table_path(spark, "listed_names", folder))


# ----------------------------------------------------------- registration ---


def expiring_domains(spark: SparkSession, base: str) -> DataFrame:
    """When each registration expires, and the days left at its latest look-up."""
    return rdap.registration_expiry(stages.responses(spark, base))


def report_choice_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and sites behind every choice of TLD, registrar and country."""
    return inventory.report_choice_counts(read_table(spark, base, "inventory_rows"))


def registration_table(spark: SparkSession, base: str) -> DataFrame:
    """Domain-table rows with the twenty registration fields of a saved look-up; written."""
    return stages.registration_rows(spark, base).select(*dom.DOMAIN_TABLE_COLUMNS, *rdap.FIELDS_WITH_ADDRESS)


def registration_table_no_address(spark: SparkSession, base: str) -> DataFrame:
    """The registration stage without the registrar's address fields; written."""
    return stages.registration_rows(spark, base, address=False).select(
        *dom.DOMAIN_TABLE_COLUMNS, *rdap.FIELDS_WITHOUT_ADDRESS
    )


def rdap_entity_contacts(spark: SparkSession, base: str) -> DataFrame:
    """One contact row per top-level entity of each link's chosen response."""
    return rdap.entity_contacts(stages.responses(spark, base))


def rdap_body_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Status-200 responses whose body is not a JSON object; quarantined."""
    return save_table(rdap.body_rejects(stages.responses(spark, base)), "rdap_quarantine", base)


def fetch_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Look-up attempts per server and outcome."""
    return rdap.fetch_outcomes(stages.responses(spark, base))


def throttle_flags(spark: SparkSession, base: str) -> DataFrame:
    """Running rate-limit count per run and server, flagged from the fifteenth."""
    return rdap.throttle_flags(stages.responses(spark, base))


def pending_rdap_links(spark: SparkSession, base: str) -> DataFrame:
    """Domain-table rows whose link has no saved look-up yet."""
    return rdap.pending_links(stages.domain_rows(spark, base), stages.responses(spark, base))


def _registered(spark: SparkSession, base: str) -> DataFrame:
    """Distinct registered domains with one response's fields."""
    return stages.registered_domains(spark, base)


def registrar_share_by_tld(spark: SparkSession, base: str) -> DataFrame:
    """Registered domains per registrar within each TLD, with their share."""
    return analytics.registrar_share_by_tld(_registered(spark, base))


def registrations_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Registered domains per TLD and registration year."""
    return analytics.registrations_by_year(_registered(spark, base))


def dnssec_adoption_by_tld(spark: SparkSession, base: str) -> DataFrame:
    """Share of registered domains with a signed delegation, per TLD."""
    return analytics.dnssec_adoption_by_tld(_registered(spark, base))


def nameserver_share(spark: SparkSession, base: str) -> DataFrame:
    """Name servers ranked by registered domains delegating to them."""
    return analytics.nameserver_share(_registered(spark, base))


def ownership_groups(spark: SparkSession, base: str) -> DataFrame:
    """Registered domains grouped through shared registrant or technical e-mail."""
    return analytics.ownership_groups(_registered(spark, base))


# -------------------------------------------------------------- per stage ---


def _names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct registered domains and their TLD."""
    return stages.registered_names(spark, base)


def subdomain_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Eight usual host-name candidates per registered domain."""
    return subdomains.subdomain_candidates(_names(spark, base))


def subdomain_count_table(spark: SparkSession, base: str) -> DataFrame:
    """Subdomain count per registered domain from the first finder with output; written."""
    return stages.subdomain_stage(spark, base)


def dns_profile_table(spark: SparkSession, base: str) -> DataFrame:
    """The ten DNS columns per registered domain; written."""
    return stages.dns_stage(spark, base)


def page_count_table(spark: SparkSession, base: str) -> DataFrame:
    """Distinct crawled URLs per registered domain from its spider log; written."""
    return stages.page_stage(spark, base)


def crawl_page_count_table(spark: SparkSession, base: str) -> DataFrame:
    """Stored pages reachable from each registered domain's home page, capped at 300; written."""
    return stages.crawl_stage(spark, base)


def accessibility_table(spark: SparkSession, base: str) -> DataFrame:
    """Audit counts, status and error per registered domain; written."""
    return stages.audit_stage(spark, base)


def _profiles_with_tld(spark: SparkSession, base: str) -> DataFrame:
    return stages.dns_stage(spark, base).join(_names(spark, base), "domain", "inner")


def mail_host_share(spark: SparkSession, base: str) -> DataFrame:
    """Registered domains per mail exchanger host."""
    return analytics.mail_host_share(_profiles_with_tld(spark, base))


def dmarc_policy_by_tld(spark: SparkSession, base: str) -> DataFrame:
    """Registered domains per TLD and DMARC policy."""
    return analytics.dmarc_policy_by_tld(_profiles_with_tld(spark, base))


def shared_addresses(spark: SparkSession, base: str) -> DataFrame:
    """IPv4 addresses shared by two or more registered domains, ranked."""
    return analytics.shared_addresses(_profiles_with_tld(spark, base))


def spf_adoption_by_tld(spark: SparkSession, base: str) -> DataFrame:
    """Share of registered domains publishing SPF, per TLD."""
    return analytics.spf_adoption_by_tld(_profiles_with_tld(spark, base))


def nameserver_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Registered domains whose registry and DNS name servers differ."""
    registered = _registered(spark, base)
    return analytics.nameserver_mismatch(registered, stages.dns_stage(spark, base))


def accessibility_by_tld(spark: SparkSession, base: str) -> DataFrame:
    """Audit outcomes and violation counts per TLD."""
    names = _names(spark, base)
    return analytics.accessibility_by_tld(stages.audit_stage(spark, base).join(names, "domain", "inner"))


def page_count_by_method(spark: SparkSession, base: str) -> DataFrame:
    """Log-based and crawl-based page counts per registered domain, and their difference."""
    logged = stages.page_stage(spark, base).withColumnRenamed("pages_count", "log_count")
    crawled = stages.crawl_stage(spark, base).withColumnRenamed("pages_count", "crawl_count")
    return logged.join(crawled, "domain", "inner").select(
        "domain", "log_count", "crawl_count", (F.col("log_count") - F.col("crawl_count")).alias("difference")
    )


def _capture_keys(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {
        "subdomains": read_table(spark, base, "subdomain_results").select(strip(F.col("domain")).alias("domain")),
        "dns": read_table(spark, base, "dns_responses").select(F.col("qname").alias("domain")),
        "pages": read_table(spark, base, "crawl_logs").select("domain"),
        "audit": read_table(spark, base, "audit_attempts").select("domain"),
    }


def pending_stage_work(spark: SparkSession, base: str) -> DataFrame:
    """Per stage, the registered domains that still lack a capture."""
    flags = analytics.capture_flags(_names(spark, base), _capture_keys(spark, base))
    return analytics.pending_stage_work(flags, CAPTURE_STAGES)


def stage_coverage_by_tld(spark: SparkSession, base: str) -> DataFrame:
    """Per TLD, how far domains got: lines, domains, mapped, registered, captured per stage."""
    table = stages.domain_rows(spark, base).select(*dom.DOMAIN_TABLE_COLUMNS)
    registered = stages.registered_names(spark, base).select("domain")
    flags = analytics.capture_flags(registered, _capture_keys(spark, base))
    return analytics.stage_coverage_by_tld(table, flags, CAPTURE_STAGES)


def subdomain_source_yield(spark: SparkSession, base: str) -> DataFrame:
    """Which finder supplied each domain's count, and how often none did."""
    return subdomains.source_yield(read_table(spark, base, "subdomain_results"))


# ---------------------------------------------------------------- pages ---


def page_links(spark: SparkSession, base: str) -> DataFrame:
    """Absolute target of every anchor on every stored page."""
    return stages.page_links(spark, base)


def dead_internal_links(spark: SparkSession, base: str) -> DataFrame:
    """Same-site links to pages missing from the store or stored with an error."""
    stored = read_table(spark, base, "web_pages")
    return links.dead_internal_links(stored, stages.page_links(spark, base))


def pages_by_depth(spark: SparkSession, base: str) -> DataFrame:
    """Pages within five same-host link steps of each site's home page, with depth."""
    stored = read_table(spark, base, "web_pages")
    return links.reachable_pages_by_depth(links.site_seeds(stored), stages.page_links(spark, base))


def site_rank(spark: SparkSession, base: str) -> DataFrame:
    """Sites of the page store and of its links, scored by the links other sites give them."""
    return site_links.site_rank(read_table(spark, base, "web_pages"), stages.page_links(spark, base))


def completed_page_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per domain, the last earlier page-count row holding a valid integer."""
    return pages.completed_page_counts(read_table(spark, base, "prior_page_counts"))


def resume_page_counts(spark: SparkSession, base: str) -> DataFrame:
    """Reuse stored counts for finished domains and count the rest afresh; written."""
    names = _names(spark, base)
    completed = pages.completed_page_counts(read_table(spark, base, "prior_page_counts"))
    merged = pages.carry_forward(names, completed, stages.page_stage(spark, base))
    return save_table(merged, "page_stage_resumed", base)


# ------------------------------------------------------------- inventory ---


def _inventory(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "inventory_rows")


def domain_report(
    spark: SparkSession, base: str, tld: str = "nl", registrar: str = "", country: str = "",
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Filtered inventory rows with matching sites per TLD, exported under the run time."""
    report = save_table(inventory.domain_report(_inventory(spark, base), tld, registrar, country), "domain_report", base)
    when = run_time or dt.datetime.now(dt.timezone.utc)
    loads.export_report(report, f"{shared_root(spark)}/reports", when, prefix="domain_report")
    return report


def facet_values(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct values of the three filter columns."""
    return inventory.facet_values(_inventory(spark, base))


def sites_per_tld(spark: SparkSession, base: str) -> DataFrame:
    """Distinct domains per TLD of the inventory."""
    return inventory.sites_per_tld(_inventory(spark, base))


def approx_sites_per_tld(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct domains per TLD, exact for small TLDs."""
    return inventory.approx_sites_per_tld(_inventory(spark, base))


def sorted_domains(spark: SparkSession, base: str) -> DataFrame:
    """Inventory rows ranked .nl first, then by name."""
    return inventory.sorted_domains(_inventory(spark, base))


def top_domains(spark: SparkSession, base: str) -> DataFrame:
    """The first ten rows of the sorted inventory."""
    return inventory.top_domains(_inventory(spark, base))


def first_row_per_domain(spark: SparkSession, base: str) -> DataFrame:
    """One inventory row per domain: the first inserted, with its copy count."""
    return inventory.first_row_per_domain(_inventory(spark, base))


def inventory_csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """The inventory written as headered CSV and read back with its declared schema."""
    rows = _inventory(spark, base)
    path = table_path(spark, "inventory_csv", base)
    write_stage_csv(rows, path)
    return read_stage_csv(spark, path, rows.schema)


# ----------------------------------------------------------------- audits ---


def _attempts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "audit_attempts")


# ----------------------------------------------------- further reports ---


def candidate_hits(spark: SparkSession, base: str) -> DataFrame:
    """Which of the eight usual host names each finder reported, per registered domain."""
    return subdomains.candidate_hits(_names(spark, base), read_table(spark, base, "subdomain_results"))


def crawl_depth_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per TLD, how crawl page counts are spread and how many sites reach the cap."""
    names = _names(spark, base)
    counts = stages.crawl_stage(spark, base).join(names, "domain", "inner")
    return analytics.crawl_depth_profile(counts, links.CRAWL_CAP)


def registration_changes(spark: SparkSession, base: str) -> DataFrame:
    """Registration fields that changed between a link's first and latest saved look-up, across runs."""
    return rdap.registration_changes(stages.responses(spark, base))
