"""Inventory refresh and changes, list folders, site ranks and the accessibility backlog."""

from __future__ import annotations

import json
import os
import re
import tempfile
import zipfile
from collections import defaultdict
from urllib.parse import urlsplit

import numpy as np
import pytest

from site_census.__main__ import main
from site_census.operators import refresh, site_links
from site_census.plans import queries, stages
from site_census.sources.tables import read_table
from site_census.streaming import incremental

INVENTORY = "row_no bigint, domain string, count string, tld string, securedns_delegationsigned string, error string"


def _sides(spark):
    stored = spark.createDataFrame(
        [
            (2, "A.nl", "9", "nl", "1", None), (1, "a.nl", "8", "nl", "1", None), (3, "old.nl", "9", "nl", None, "x"),
            (4, None, "9", "nl", None, None), (5, "b.nl", "9", "nl", "0", "timeout"),
        ],
        INVENTORY,
    )
    fresh = spark.createDataFrame(
        [("a.NL", 7, "nl", True, "", 2), ("a.nl", 7, "zz", True, "", 5), ("b.nl", 7, "nl", True, None, 3), ("new.nl", 7, "nl", None, None, 4)],
        "domain string, count bigint, tld string, secureDNS_delegationSigned boolean, error string, line_no bigint",
    )
    return refresh.one_per_domain(stored, ["row_no"]), refresh.one_per_domain(fresh, ["line_no"])


def test_fresh_rows_replace_stored_ones_whole(spark):
    got = {r["domain"]: tuple(r)[1:] for r in refresh.merged_inventory(*_sides(spark)).collect()}
    assert got == {
        "a.NL": ("7", "nl", "True", "", "fresh"),
        "b.nl": ("7", "nl", "True", None, "fresh"),
        "new.nl": ("7", "nl", None, None, "fresh"),
        "old.nl": ("9", "nl", None, "x", "stored"),
    }


def test_changes_name_new_missing_and_changed_fields(spark):
    got = {tuple(r) for r in refresh.inventory_changes(*_sides(spark)).collect()}
    assert got == {
        ("new.nl", "new", "", None, None),
        ("old.nl", "missing", "", None, None),
        ("b.nl", "changed", "securedns_delegationsigned", "0", "True"),
        ("b.nl", "changed", "error", "timeout", None),
    }


def test_zip_and_text_lists_are_loaded_together(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(root, "deep"))
    with zipfile.ZipFile(os.path.join(root, "deep", "a.zip"), "w") as zf:
        zf.writestr("x.csv", b"b.nl\r\n\r\n B.nl\t\nc")
    with open(os.path.join(root, "more.txt"), "wb") as f:
        f.write(b"b.NL\n\n\xffd.com\r\n")
    got = {tuple(r) for r in queries.import_list_folder(spark, root).collect()}
    assert got == {("B.nl", 5, "nl", 2, 1), ("c", 5, "", 1, 0), ("d.com", 5, "com", 0, 1)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_site_rank_solves_the_equations(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")

    def site(url):
        try:
            host = urlsplit(url).hostname if re.match("(?i)https?://", url) else None
        except ValueError:
            host = None
        return host.removeprefix("www.") if host else None

    links = [(site(r["src"]), site(r["dst"])) for r in stages.page_links(spark, base).collect()]
    pages = read_table(spark, base, "web_pages").filter("http_status = 200").select("url").collect()
    sites = sorted({site(r["url"]) for r in pages} | {d for _, d in links if d} - {None})
    place = {s: i for i, s in enumerate(sites)}
    out = defaultdict(set)
    for a, b in links:
        if a and b and a != b:
            out[a].add(b)
    n = len(sites)
    moves = np.full((n, n), 1 / n)
    for a, targets in out.items():
        moves[:, place[a]] = 0
        moves[[place[b] for b in targets], place[a]] = 1 / len(targets)
    want = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    got = {r["site"]: r for r in queries.site_rank(spark, base).collect()}
    assert sorted(got) == sites
    assert np.allclose([got[s]["score"] for s in sites], want, rtol=1e-3)
    assert {s: got[s]["outbound_sites"] for s in sites} == {s: len(out[s]) for s in sites}
    assert sum(r["inbound_sites"] for r in got.values()) == sum(map(len, out.values()))


def test_site_rank_without_links(spark):
    pages = spark.createDataFrame([("https://a.nl/", 200), ("https://www.b.nl/x", 200), ("https://c.nl/", 404)], "url string, http_status int")
    links = spark.createDataFrame([], "src string, pos int, dst string")
    got = {(r["site"], r["score"]) for r in site_links.site_rank(pages, links).collect()}
    assert got == {("a.nl", 0.5), ("b.nl", 0.5)}


def test_keyed_rows_survive_a_batch_that_writes_all_keys(spark, monkeypatch):
    import pandas as pd

    monkeypatch.setattr(incremental, "FULL_EVERY", 2)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, (key, value) in enumerate([("a", 1), ("b", 2), ("c", 3), ("a", 4), ("d", 5)]):
        os.makedirs(f"{root}/in", exist_ok=True)
        pd.DataFrame({"k": [key], "v": [value]}).to_parquet(f"{root}/in/{i}.parquet")
        stream = spark.readStream.schema("k string, v bigint").parquet(f"{root}/in").groupBy("k").agg({"v": "max"}).toDF("k", "v")
        got = incremental.run_keyed_state(stream, lambda b: b, f"{root}/out", f"{root}/checkpoint", key="k")
    assert {tuple(r) for r in got.collect()} == {("a", 4), ("b", 2), ("c", 3), ("d", 5)}


def test_report_filters_on_the_command_line(spark, data_dir, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    monkeypatch.setattr("site_census.__main__.build_session", lambda *args, **kwargs: spark)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    main(["domain_report", base, "--tld", "", "--country", "NL", "--out", out])
    want = read_table(spark, base, "inventory_rows").filter("registrar_country = 'NL'").count()
    assert spark.read.parquet(out).count() == want > 0
    with pytest.raises(SystemExit):
        main(["facet_values", base, "--tld", "nl"])
