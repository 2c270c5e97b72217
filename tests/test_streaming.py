"""Incremental stages: stream equals batch, restarts add nothing, resets start over."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest

from site_census.operators import  domains as dom, pages, rdap, subdomains
from site_census.plans import incremental, queries, stages
from tests.helpers import diff, rows_of_spark


@pytest.fixture(params=["sf0.01", "odd"])
def arrivals(request, data_dir):
    """Copy a table into a folder of part files that arrive one by one."""
    source = os.path.join(data_dir, request.param)
    if not os.path.isdir(source):
        pytest.skip(f"no {request.param} tables")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def split(name: str, parts: int, sort_by: list[str] | None = None) -> list:
        tbl = pq.read_table(os.path.join(source, f"{name}.parquet"))
        if sort_by:
            tbl = tbl.sort_by([(c, "ascending") for c in sort_by])
        step = -(-tbl.num_rows // parts)
        return [tbl.slice(i * step, step) for i in range(parts)]

    def land(name: str, chunk, index: int) -> None:
        folder = os.path.join(target, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        pq.write_table(chunk, os.path.join(folder, f"part-{index:04d}.parquet"))
        time.sleep(0.05)

    return source, target, split, land


def test_throttle_flags_stream_corrects_earlier_rows(spark, arrivals):
    source, target, split, land = arrivals
    chunks = split("rdap_responses", 3, ["fetched_at"])
    land("rdap_responses", chunks[2], 0)  # the latest attempts arrive first
    land("rdap_responses", chunks[0], 1)
    early = incremental.incremental_throttle_flags(spark, target)
    assert early.count() == early.select("seq").distinct().count() > 0
    land("rdap_responses", chunks[1], 2)
    land("rdap_responses", chunks[2], 3)  # the same rows once more
    want = rows_of_spark(rdap.throttle_flags(spark.read.parquet(f"{source}/rdap_responses.parquet")))
    for _ in range(2):  # a restart adds nothing
        got = rows_of_spark(incremental.incremental_throttle_flags(spark, target))
        assert got == want, diff(got, want)


def test_page_counts_stream_matches_batch(spark, arrivals):
    source, target, split, land = arrivals
    for i, chunk in enumerate(split("crawl_logs", 2)):
        land("crawl_logs", chunk, i)
        got = incremental.incremental_page_counts(spark, target)
    logs = spark.read.parquet(f"{source}/crawl_logs.parquet")
    want = rows_of_spark(pages.latest_logs(logs).select("domain", pages.log_page_count().alias("pages_count")))
    assert rows_of_spark(got) == want


def test_subdomain_stream_reset_starts_over_with_same_rows(spark, arrivals):
    source, target, split, land = arrivals
    for i, chunk in enumerate(split("subdomain_results", 3)):
        land("subdomain_results", chunk, i)
        got = rows_of_spark(incremental.incremental_subdomain_counts(spark, target))
    results = spark.read.parquet(f"{source}/subdomain_results.parquet")
    want = rows_of_spark(subdomains.chosen_source(subdomains.source_counts(results)).select("domain", "subdomain_count"))
    assert got == want
    before = incremental.stream_home(spark, "subdomain_counts", target)
    reset = rows_of_spark(incremental.incremental_subdomain_counts(spark, target, reset=True))
    after = incremental.stream_home(spark, "subdomain_counts", target)
    assert reset == want and after != before


def test_registration_stream_writes_each_link_once(spark, arrivals):
    source, target, split, land = arrivals
    chunks = split("rdap_responses", 3, ["fetched_at", "seq"])
    for i, chunk in enumerate(chunks):
        land("rdap_responses", chunk, i)
        got = incremental.incremental_registration(spark, target)
    # Rows written twice arrive again: nothing changes.
    land("rdap_responses", chunks[1], 3)
    got = incremental.incremental_registration(spark, target)
    responses = spark.read.parquet(f"{source}/rdap_responses.parquet")
    batch = rdap.earliest_fields(responses).select("rdap_link", *rdap.FIELDS_WITH_ADDRESS)
    assert got.count() == got.select("rdap_link").distinct().count()
    assert rows_of_spark(got) == rows_of_spark(batch)


def test_domain_links_stream_writes_each_domain_once(spark, arrivals):
    source, target, split, land = arrivals
    land("list_archives", pq.read_table(f"{source}/list_archives.parquet"), 0)
    shutil.copy(f"{source}/rdap_bootstrap.parquet", f"{target}/rdap_bootstrap.parquet")
    got = incremental.incremental_domain_links(spark, target)
    again = incremental.incremental_domain_links(spark, target)
    batch = queries.domain_link_table(spark, source)
    assert got.count() == batch.select("domain").distinct().count() == again.count()
    first_rows = dom.first_rows(stages.domain_rows(spark, source), "domain", dom.DOMAIN_ORDER)
    want = Counter((r["domain"], r["tld"], r["rdap"], r["rdap_link"]) for r in first_rows.collect())
    have = Counter((r["domain"], r["tld"], r["rdap"], r["rdap_link"]) for r in got.collect())
    assert have == want
    assert {r["count"] for r in got.collect()} == {batch.first()["count"]}


# Made-up captures of one name: stream, its folder, table, columns and a row.
MOMENT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RESPONSE = "seq long, run_id string, rdap_link string, attempt int, http_status int, body string, fetched_at timestamp"
SMALL_FILES = [
    ("throttle_flags", "throttle_flags", "rdap_responses", RESPONSE, (1, "r", "https://r.example/domain/a.nl", 1, 429, None, MOMENT)),
    ("registration", "registration", "rdap_responses", RESPONSE, (1, "r", "https://r.example/domain/a.nl", 1, 200, "{}", MOMENT)),
    ("audit_outcomes", "audit_outcomes", "audit_attempts", "domain string, attempt int, result string, error string, captured_at timestamp", ("a.nl", 1, None, "timeout", MOMENT)),
    ("page_counts", "page_counts", "crawl_logs", "domain string, log string, error string, captured_at timestamp", ("a.nl", "https://a.nl/x", None, MOMENT)),
    ("subdomain_counts", "subdomain_counts", "subdomain_results", "domain string, source string, exit_code int, stdout string, captured_at timestamp", ("a.nl", "amass", 0, "www.a.nl", MOMENT)),
    ("dns_profile", "dns_latest", "dns_responses", "qname string, qtype string, stdout string, error string, captured_at timestamp", ("a.nl", "SOA", None, "refused", MOMENT)),
]


@pytest.mark.parametrize("stream, folder, table, columns, row", SMALL_FILES, ids=[case[0] for case in SMALL_FILES])
def test_small_files_share_a_batch(spark, tmp_path, stream, folder, table, columns, row):
    rows = spark.createDataFrame([row] * 4, columns).coalesce(1)
    rows.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/{table}.parquet")
    assert getattr(incremental, f"incremental_{stream}")(spark, str(tmp_path)).count() == 1
    commits = f"{incremental.stream_home(spark, folder, str(tmp_path))}/checkpoint/commits"
    assert spark.read.format("binaryFile").load(commits).count() == 1
