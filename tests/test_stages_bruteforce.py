"""Stage queries checked against the plain-Python rules on small tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from site_census.operators import rdap
from site_census.plans import queries
from tests import bruteforce as bf
from tests.helpers import diff

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def base(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_domain_lines(spark, base):
    got = Counter(tuple(r) for r in queries.domain_lines(spark, base).collect())
    want = Counter(bf.lines(base))
    assert got == want, diff(got, want)


def test_domain_link_table(spark, base):
    got = Counter(tuple(r) for r in queries.domain_link_table(spark, base).collect())
    want = Counter((r["domain"], r["count"], r["tld"], r["rdap"], r["rdap_link"]) for r in bf.domain_rows(base))
    assert got == want, diff(got, want)


def test_rdap_server_map(spark, base):
    got = Counter(tuple(r) for r in queries.rdap_server_map(spark, base).collect())
    want = Counter((t, u) for t, u, _ in bf.servers(base))
    assert got == want, diff(got, want)


def test_registration_table(spark, base):
    cols = ["domain", "count", "tld", "rdap", "rdap_link", *rdap.FIELDS_WITH_ADDRESS]
    got = Counter(tuple(r) for r in queries.registration_table(spark, base).collect())
    want = Counter(tuple(r[c] for c in cols) for r in bf.registration(base))
    assert got == want, diff(got, want)


def test_subdomain_count_table(spark, base):
    got = {r[0]: r[1] for r in queries.subdomain_count_table(spark, base).collect()}
    assert got == bf.subdomain_counts(base)


def test_page_count_table(spark, base):
    got = {r[0]: r[1] for r in queries.page_count_table(spark, base).collect()}
    assert got == bf.page_counts(base)


def test_accessibility_table(spark, base):
    got = {r[0]: tuple(r[1:]) for r in queries.accessibility_table(spark, base).collect()}
    assert got == bf.audit(base)


def test_page_links(spark, base):
    got = Counter(tuple(r) for r in queries.page_links(spark, base).collect())
    want = Counter(bf.page_links(base))
    assert got == want, diff(got, want)


def test_crawl_page_count_table(spark, base):
    got = {r[0]: r[1] for r in queries.crawl_page_count_table(spark, base).collect()}
    assert got == bf.crawl_counts(base)


def test_crawl_depth_profile(spark, base):
    counts = bf.crawl_counts(base)
    tld = {d: bf.tld_of(d) for d in counts}
    got = {r["tld"]: r for r in queries.crawl_depth_profile(spark, base).collect()}
    for t in set(tld.values()):
        values = [counts[d] for d in counts if tld[d] == t]
        r = got[t]
        assert (r["sites"], r["single_page"], r["at_cap"], r["max_pages"]) == (
            len(values), sum(v == 1 for v in values), sum(v >= 300 for v in values), max(values)
        )
        assert abs(r["avg_pages"] - sum(values) / len(values)) < 1e-9


def test_ownership_groups(spark, base):
    got = {r["domain"]: (r["group_id"], r["group_size"]) for r in queries.ownership_groups(spark, base).collect()}
    assert got == bf.ownership_groups(base)


def test_pages_by_depth(spark, base):
    got = {tuple(r) for r in queries.pages_by_depth(spark, base).collect()}
    want = bf.pages_by_depth(base)
    assert got == want, (sorted(got - want)[:3], sorted(want - got)[:3])
