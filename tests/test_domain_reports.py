"""Reports over registered domains, list entries and stored pages, compared with plain-Python rules."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict
from urllib.parse import urldefrag, urlsplit

import pytest

from site_census.operators import analytics, links, rdap
from site_census.plans import queries
from tests import bruteforce as bf


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _same(frame, want) -> None:
    """The rows of ``frame`` are exactly ``want``, repeats counted."""
    got = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in frame.collect())
    want = Counter(want)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def _cell(text: str) -> list[str]:
    return [] if text == "" or text.startswith("Error: ") else text.split(" | ")


def _names(values: list[str]) -> list[str]:
    return sorted({v.lower().removesuffix(".") for v in values if v})


def _ranked(counts: dict[str, int]) -> list[tuple]:
    order = sorted(counts, key=lambda k: (-counts[k], k))
    return [(k, counts[k], i) for i, k in enumerate(order, start=1)]


def test_seed_urls(spark, base):
    domains = {line[3] for line in bf.lines(base)}
    want = [(d, "https://" + d, d if d.startswith(("http://", "https://")) else "http://" + d) for d in domains]
    _same(queries.seed_urls(spark, base), want)


def test_duplicate_list_entries(spark, base):
    archives = defaultdict(list)
    for archive, _, _, domain in bf.lines(base):
        archives[domain].append(archive)
    want = [(d, len(found), len(set(found))) for d, found in archives.items() if len(found) > 1]
    _same(queries.duplicate_list_entries(spark, base), want)


def test_registration_table_without_address(spark, base):
    columns = [c for c in rdap.FIELDS_WITH_ADDRESS if c.removeprefix("registrar_") not in ("addr", "city", "region", "postalcode", "country")]
    assert len(columns) == 15
    got = queries.registration_table_no_address(spark, base)
    assert got.columns == ["domain", "count", "tld", "rdap", "rdap_link", *columns]
    _same(got, [tuple(r[c] for c in got.columns) for r in bf.registration(base)])


def test_entity_contacts(spark, base):
    want = []
    for link, response in bf.chosen(base).items():
        for pos, entity in enumerate(json.loads(response["body"]).get("entities") or []):
            want.append((link, pos, tuple(entity.get("roles") or []), *bf.contact(entity).values()))
    got = queries.rdap_entity_contacts(spark, base)
    _same(got.select("rdap_link", "pos", "roles", "name", "email", "addr", "city", "region", "postalcode", "country"), want)


def test_registration_reports(spark, base):
    found = bf.registered_fields(base)
    years, signed, servers = Counter(), defaultdict(list), Counter()
    for row in found.values():
        year = row["registration_date"][:4]
        years[row["tld"], int(year) if len(year) == 4 and year.isascii() and year.isdigit() else None] += 1
        signed[row["tld"]].append(row["secureDNS_delegationSigned"])
        servers.update(_names(row["nameservers"].split(",")))
    _same(queries.registrations_by_year(spark, base), [(*k, n) for k, n in years.items()])
    _same(
        queries.dnssec_adoption_by_tld(spark, base),
        [(tld, len(flags), sum(flags), sum(flags) / len(flags)) for tld, flags in signed.items()],
    )
    _same(queries.nameserver_share(spark, base), _ranked(servers))


def test_dns_reports(spark, base):
    profiles = bf.dns_profile(base)
    hosts, policies, addresses, spf = Counter(), Counter(), Counter(), defaultdict(list)
    for domain, cells in profiles.items():
        tld = bf.tld_of(domain)
        answers = [a.split(None, 1) for a in _cell(cells[3])]
        hosts.update({a[1].lower().removesuffix(".") for a in answers if len(a) == 2} - {""})
        record = cells[9].split(" | ")[0]
        tags = [[part.strip() for part in tag.split("=", 1)] for tag in record.split(";") if "=" in tag]
        policy = next((value.lower() for name, value in tags if name == "p"), "missing")
        policies[tld, "error" if cells[9].startswith("Error: ") else policy] += 1
        addresses.update(set(_cell(cells[0])))
        has_spf = any(a.lower().startswith("v=spf1") for a in _cell(cells[5]))
        spf[tld].append((has_spf, cells[5].startswith("Error: ")))
    _same(queries.mail_host_share(spark, base), hosts.items())
    _same(queries.dmarc_policy_by_tld(spark, base), [(*k, n) for k, n in policies.items()])
    _same(queries.shared_addresses(spark, base), _ranked({a: n for a, n in addresses.items() if n > 1}))
    want = []
    for tld, flags in spf.items():
        with_spf, errors = (sum(column) for column in zip(*flags))
        want.append((tld, len(flags), with_spf, errors, with_spf / len(flags)))
    _same(queries.spf_adoption_by_tld(spark, base), want)


def test_nameserver_mismatch(spark, base):
    profiles = bf.dns_profile(base)
    want = []
    for domain, row in bf.registered_fields(base).items():
        registry, found = _names(row["nameservers"].split(",")), _names(_cell(profiles[domain][4]))
        if registry and found and registry != found:
            want.append((domain, tuple(registry), tuple(found)))
    _same(queries.nameserver_mismatch(spark, base), want)


def test_nameserver_mismatch_compares_sets_of_names(spark):
    rows = [
        ("same.nl", "NS2.a.nl.,ns1.a.nl", "ns1.a.nl. | ns2.a.nl. | ns1.a.nl"),
        ("moved.nl", "ns1.a.nl,,ns2.a.nl", "ns9.b.nl. | NS1.a.nl."),
        ("failed.nl", "ns1.a.nl", "Error: timed out"),
        ("silent.nl", "ns1.a.nl", ""),
        ("unlisted.nl", "", "ns1.a.nl."),
    ]
    registry = spark.createDataFrame([r[:2] for r in rows], "domain string, nameservers string")
    found = spark.createDataFrame([(r[0], r[2]) for r in rows], "domain string, nslookupNS string")
    _same(
        analytics.nameserver_mismatch(registry, found),
        [("moved.nl", ("ns1.a.nl", "ns2.a.nl"), ("ns1.a.nl", "ns9.b.nl"))],
    )


def test_accessibility_by_tld(spark, base):
    per = defaultdict(list)
    for domain, outcome in bf.audit(base).items():
        per[bf.tld_of(domain)].append(outcome)
    got = {r["tld"]: tuple(r)[1:] for r in queries.accessibility_by_tld(spark, base).collect()}
    assert set(got) == set(per)
    for tld, outcomes in per.items():
        violations = [o[1] for o in outcomes if o[3] == "✅"]
        failed = sum(o[3] == "❌" for o in outcomes)
        mean = pytest.approx(sum(violations) / len(violations)) if violations else None
        assert got[tld] == (len(violations) + failed, len(violations), failed, mean, max(violations, default=None))


def test_page_count_by_method(spark, base):
    logged, crawled = bf.page_counts(base), bf.crawl_counts(base)
    _same(queries.page_count_by_method(spark, base), [(d, n, crawled[d], n - crawled[d]) for d, n in logged.items()])


def test_pending_stage_work(spark, base):
    captured = {
        "subdomains": {(r["domain"] or "").strip() for r in bf.table(base, "subdomain_results")},
        "dns": {r["qname"] for r in bf.table(base, "dns_responses")},
        "pages": {r["domain"] for r in bf.table(base, "crawl_logs")},
        "audit": {r["domain"] for r in bf.table(base, "audit_attempts")},
    }
    want = [(stage, d) for stage, names in captured.items() for d in bf.registered(base) if d not in names]
    _same(queries.pending_stage_work(spark, base), want)


def test_dead_internal_links(spark, base):
    latest = {}
    for page in sorted(bf.table(base, "web_pages"), key=lambda r: (r["fetched_at"], r["page_id"])):
        latest[page["url"]] = page["http_status"]
    want = set()
    for src, _, dst in bf.page_links(base):
        host = urlsplit(src).netloc.lower()
        status = latest.get(urldefrag(dst)[0])
        if host and urlsplit(dst).netloc.lower() == host and status != 200:
            want.add((src, dst, status))
    _same(queries.dead_internal_links(spark, base), want)


def test_long_chain_is_followed_over_many_rounds(spark):
    """The URLs found so far are merged on the way; none is lost or counted twice."""
    steps = 2 * links.MERGE_ROUNDS + 3
    urls = ["https://chain.nl", *[f"https://chain.nl/{i}" for i in range(steps)]]
    edges = [(a, 0, b) for a, b in zip(urls, urls[1:])] + [(urls[-1], 0, urls[0])]
    pages = spark.createDataFrame([(u, 200, i, i) for i, u in enumerate(urls)], "url string, http_status int, page_id long, fetched_at long")
    found = spark.createDataFrame(edges, "src string, pos int, dst string")
    seeds = spark.createDataFrame([("chain.nl", urls[0])], "domain string, seed string")
    _same(links.reachable_pages_capped(seeds, pages, found), [("chain.nl", steps + 1)])
