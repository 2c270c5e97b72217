"""Analytics over the enriched stage tables.

Inputs are per-domain tables (one row per distinct registered domain), so
every aggregate here is keyed by TLD, registrar, host or address after one
shuffle, with partial aggregation absorbing hot keys.  Rankings use the
distributed :func:`~site_census.operators.ordering.global_rank`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from site_census.functions.text import strip, strip_one_trailing_dot
from site_census.operators.audit import FAILED, PASSED
from site_census.operators.ordering import global_rank
from site_census.session import checkpoint

ERROR_PREFIX = "Error: "
SPF_PREFIX = "v=spf1"


def _split_cell(cell: Column) -> Column:
    """Answers of a DNS cell; empty for '' and for errors."""
    usable = (cell != "") & ~cell.startswith(ERROR_PREFIX)
    return F.when(usable, F.split(cell, r" \| ")).otherwise(F.array().cast("array<string>"))


def _normalize_names(items: Column) -> Column:
    """Non-empty items, lower-cased, one trailing dot removed, sorted, unique."""
    kept = F.filter(items, lambda x: x != "")
    return F.array_sort(F.array_distinct(F.transform(kept, lambda x: strip_one_trailing_dot(F.lower(x)))))


def registrar_share_by_tld(domains: DataFrame) -> DataFrame:
    """Domains per (TLD, registrar) and their share of the TLD's domains."""
    per = domains.groupBy("tld", "registrar_name").agg(F.count(F.lit(1)).alias("domains"))
    # One row per (tld, registrar) remains, so a window per TLD is small.
    total = F.sum("domains").over(Window.partitionBy("tld"))
    return per.select("tld", "registrar_name", "domains", (F.col("domains") / total).cast("double").alias("share"))


def registrations_by_year(domains: DataFrame) -> DataFrame:
    """Domains per TLD and registration year (NULL when the date has no 4-digit year)."""
    head = F.substring("registration_date", 1, 4)
    year = F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))
    return domains.groupBy("tld", year.alias("year")).agg(F.count(F.lit(1)).alias("domains"))


def dnssec_adoption_by_tld(domains: DataFrame) -> DataFrame:
    """Domains per TLD, how many have a signed delegation, and the share."""
    signed = F.sum(F.when(F.col("secureDNS_delegationSigned"), 1).otherwise(0)).cast("long")
    per = domains.groupBy("tld").agg(F.count(F.lit(1)).alias("domains"), signed.alias("signed"))
    return per.withColumn("share", (F.col("signed") / F.col("domains")).cast("double"))


def nameserver_share(domains: DataFrame) -> DataFrame:
    """Name servers (normalised) ranked by the domains that delegate to them."""
    names = _normalize_names(F.split("nameservers", ","))
    per = domains.select("domain", F.explode(names).alias("nameserver")).groupBy("nameserver").agg(
        F.count(F.lit(1)).alias("domains")
    )
    return global_rank(per, [F.col("domains").desc(), F.col("nameserver").asc()]).select("nameserver", "domains", "rank")


def mail_host_share(profiles: DataFrame) -> DataFrame:
    """Domains per mail exchanger host taken from the MX cell."""
    answers = _split_cell(F.col("nslookupMX"))
    hosts = F.transform(
        answers, lambda a: strip_one_trailing_dot(F.lower(F.regexp_extract(a, r"^\S*\s+(.*)$", 1)))
    )
    rows = profiles.select("domain", F.explode(F.array_distinct(F.filter(hosts, lambda h: h != ""))).alias("mail_host"))
    return rows.groupBy("mail_host").agg(F.count(F.lit(1)).alias("domains"))


def dmarc_policy(cell: Column) -> Column:
    """'error', 'missing', or the lower-cased ``p`` tag of the first record."""
    first = F.get(F.split(cell, r" \| "), 0)
    tags = F.transform(
        F.filter(F.split(first, ";"), lambda t: t.contains("=")),
        lambda t: F.struct(strip(F.substring_index(t, "=", 1)).alias("k"), strip(F.regexp_extract(t, r"(?s)^[^=]*=(.*)$", 1)).alias("v")),
    )
    p = F.get(F.filter(tags, lambda t: t["k"] == "p"), 0)["v"]
    return (
        F.when(cell.startswith(ERROR_PREFIX), F.lit("error"))
        .when((cell == "") | p.isNull(), F.lit("missing"))
        .otherwise(F.lower(p))
    )


def dmarc_policy_by_tld(profiles: DataFrame) -> DataFrame:
    """Distinct domains per TLD and DMARC policy."""
    return profiles.groupBy("tld", dmarc_policy(F.col("nslookuptxt_dmarc")).alias("policy")).agg(
        F.countDistinct("domain").alias("domains")
    )


def shared_addresses(profiles: DataFrame) -> DataFrame:
    """A-record addresses held by two or more domains, ranked."""
    rows = profiles.select("domain", F.explode(F.array_distinct(_split_cell(F.col("nslookupA")))).alias("address"))
    per = rows.groupBy("address").agg(F.count(F.lit(1)).alias("domains")).filter(F.col("domains") >= 2)
    return global_rank(per, [F.col("domains").desc(), F.col("address").asc()]).select("address", "domains", "rank")


def nameserver_mismatch(domains: DataFrame, profiles: DataFrame) -> DataFrame:
    """Domains whose registry name servers and DNS name servers differ (both non-empty)."""
    rdap_ns = _normalize_names(F.split("nameservers", ","))
    dns_ns = _normalize_names(_split_cell(F.col("nslookupNS")))
    joined = domains.select("domain", "nameservers").join(profiles.select("domain", "nslookupNS"), "domain", "inner")
    out = joined.select("domain", rdap_ns.alias("rdap_ns"), dns_ns.alias("dns_ns"))
    return out.filter((F.size("rdap_ns") > 0) & (F.size("dns_ns") > 0) & (F.col("rdap_ns") != F.col("dns_ns")))


def spf_adoption_by_tld(profiles: DataFrame) -> DataFrame:
    """Domains per TLD, those publishing SPF, those whose TXT look-up failed, and the share."""
    cell = F.col("nslookupTXT")
    has_spf = F.exists(_split_cell(cell), lambda a: F.lower(a).startswith(SPF_PREFIX))
    per = profiles.groupBy("tld").agg(
        F.count(F.lit(1)).alias("domains"),
        F.sum(has_spf.cast("long")).alias("with_spf"),
        F.sum(cell.startswith(ERROR_PREFIX).cast("long")).alias("errors"),
    )
    return per.withColumn("share", (F.col("with_spf") / F.col("domains")).cast("double"))


def accessibility_by_tld(outcomes: DataFrame) -> DataFrame:
    """``outcomes``: audit columns plus ``tld``, one row per registered domain."""
    passed = F.col("audit_status") == PASSED
    return outcomes.groupBy("tld").agg(
        F.count("audit_status").alias("audited"),
        F.sum(passed.cast("long")).alias("passed"),
        F.sum((F.col("audit_status") == FAILED).cast("long")).alias("failed"),
        F.avg(F.when(passed, F.col("violationCount"))).cast("double").alias("avg_violations"),
        F.max(F.when(passed, F.col("violationCount"))).cast("long").alias("max_violations"),
    ).select(
        "tld",
        F.coalesce("audited", F.lit(0)).cast("long").alias("audited"),
        F.coalesce("passed", F.lit(0)).cast("long").alias("passed"),
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        "avg_violations",
        "max_violations",
    )


def ownership_groups(domains: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Domains linked through shared registrant or technical e-mail addresses.

    Connected components over the bipartite domain-address graph, never the
    domain pairs (one address shared by a third of all domains would give
    billions of pairs).  Each round: an address takes the smallest label of its
    domains, a domain the smallest label of its addresses, and then the label
    of its label (pointer jumping), so long chains shrink geometrically.  All
    steps are aggregations with map-side combining or joins on one row per
    key; labels are checkpointed every round.  A label is always a domain of
    the same group, so the final label is the group's smallest domain.
    """
    emails = F.array(F.lower(strip(F.col("registrant_email"))), F.lower(strip(F.col("tech_email"))))
    edges = checkpoint(
        domains.select(
            "domain", F.explode(F.array_distinct(F.filter(emails, lambda e: e.isNotNull() & (e != "")))).alias("email")
        )
    )
    labels = checkpoint(edges.select("domain").distinct().withColumn("label", F.col("domain")))
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        by_email = edges.join(labels, "domain").groupBy("email").agg(F.min("label").alias("_l"))
        proposed = edges.join(by_email, "email").groupBy("domain").agg(F.min("_l").alias("_new"))
        hooked = labels.join(proposed, "domain", "left").select(
            "domain", F.least("label", F.coalesce("_new", "label")).alias("label"), F.col("label").alias("_old")
        )
        parent = hooked.select(F.col("domain").alias("_p"), F.col("label").alias("_pl"))
        jumped = hooked.join(parent, hooked["label"] == parent["_p"], "left").select(
            "domain", F.least("label", F.coalesce("_pl", "label")).alias("label"), "_old"
        )
        updated = checkpoint(jumped.withColumn("_changed", F.col("label") != F.col("_old")))
        labels = updated.select("domain", "label")
        if updated.filter(F.col("_changed")).isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    return labels.join(sizes, "label").select("domain", F.col("label").alias("group_id"), "group_size")


def capture_flags(domains: DataFrame, captures: dict[str, DataFrame]) -> DataFrame:
    """``domain`` plus one boolean per stage: does the stage hold a capture?"""
    out = domains.select("domain").distinct()
    for stage, keys in captures.items():
        marked = keys.select(F.col("domain").alias("domain")).distinct().withColumn(stage, F.lit(True))
        out = out.join(marked, "domain", "left").withColumn(stage, F.coalesce(F.col(stage), F.lit(False)))
    return out


def pending_stage_work(flags: DataFrame, stages: list[str]) -> DataFrame:
    """One row per stage and domain without a capture for that stage."""
    pairs = flags.select(
        "domain", F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("_has")) for s in stages]))
    )
    return pairs.filter(~F.col("_has")).select("stage", "domain")


def stage_coverage_by_tld(domain_table: DataFrame, registered_flags: DataFrame, stages: list[str]) -> DataFrame:
    """Per TLD: lines, domains, mapped, registered, then domains captured per stage."""
    per_domain = domain_table.groupBy("tld", "domain").agg(
        F.count(F.lit(1)).alias("_lines"), F.max((F.col("rdap_link") != "").cast("int")).alias("_mapped")
    )
    flags = registered_flags.withColumn("_registered", F.lit(1))
    joined = per_domain.join(flags, "domain", "left")
    aggs = [
        F.sum("_lines").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("domains"),
        F.sum("_mapped").cast("long").alias("mapped"),
        F.count("_registered").alias("registered"),
    ]
    aggs += [F.sum(F.coalesce(F.col(s), F.lit(False)).cast("long")).alias(s) for s in stages]
    return joined.groupBy("tld").agg(*aggs)


def crawl_depth_profile(crawl_counts: DataFrame, cap: int) -> DataFrame:
    """Per TLD: sites crawled, single-page sites, sites at the cap, and page-count spread.

    ``crawl_counts`` has ``domain, tld, pages_count`` (one row per domain).
    The median is ``percentile_approx``, exact for fewer than 10,000 sites per TLD.
    """
    n = F.col("pages_count")
    return crawl_counts.groupBy("tld").agg(
        F.count(F.lit(1)).alias("sites"),
        F.sum((n == 1).cast("long")).alias("single_page"),
        F.sum((n >= cap).cast("long")).alias("at_cap"),
        F.avg(n).cast("double").alias("avg_pages"),
        F.percentile_approx(n, 0.5).cast("long").alias("median_pages"),
        F.max(n).cast("long").alias("max_pages"),
    )
