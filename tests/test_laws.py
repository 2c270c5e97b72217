"""Laws the queries obey on the real tables (sf0.01 and the odd tables)."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from site_census.operators import inventory, pages
from site_census.plans import queries, stages


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_pending_plus_registered_is_every_linked_row(spark, base):
    linked = Counter(
        (r["domain"], r["rdap_link"]) for r in queries.domain_link_table(spark, base).filter("rdap_link != ''").collect()
    )
    pending = Counter(tuple(r) for r in queries.pending_rdap_links(spark, base).collect())
    registered = Counter((r["domain"], r["rdap_link"]) for r in queries.registration_table(spark, base).collect())
    assert pending + registered == linked


def test_rows_per_line_follow_servers_of_the_tld(spark, base):
    servers = Counter(r["tld"] for r in queries.rdap_server_map(spark, base).collect())
    lines = queries.domain_lines(spark, base).count()
    table = queries.domain_link_table(spark, base).collect()
    per_tld_lines = Counter(r["tld"] for r in queries.domain_lines(spark, base).select(
        F.when(F.instr("domain", ".") > 0, F.substring_index("domain", ".", -1)).otherwise("").alias("tld")
    ).collect())
    assert len(table) == sum(n * max(1, servers.get(t, 0)) for t, n in per_tld_lines.items())
    assert {r["count"] for r in table} == {lines}


def test_stage_coverage_never_grows_after_registration(spark, base):
    for r in queries.stage_coverage_by_tld(spark, base).collect():
        assert r["lines"] >= r["domains"] >= r["mapped"] >= r["registered"]
        assert all(r[s] <= r["registered"] for s in ("subdomains", "dns", "pages", "audit"))


def test_registrar_shares_sum_to_one(spark, base):
    total = defaultdict(float)
    for r in queries.registrar_share_by_tld(spark, base).collect():
        total[r["tld"]] += r["share"]
    assert all(abs(v - 1.0) < 1e-9 for v in total.values())


def test_unfiltered_report_returns_every_row(spark, base):
    rows = spark.read.parquet(os.path.join(base, "inventory_rows.parquet"))
    assert inventory.domain_report(rows, "", "", "").count() == rows.count()


def test_resume_twice_is_all_prior(spark, base):
    names = stages.registered_names(spark, base)
    first = queries.resume_page_counts(spark, base)
    first_rows = {tuple(r[:2]) for r in first.collect()}
    again = pages.carry_forward(names, pages.completed_page_counts(pages.as_prior_output(first)), stages.page_stage(spark, base))
    rows = again.collect()
    assert {tuple(r[:2]) for r in rows} == first_rows and {r["source"] for r in rows} == {"prior"}
