"""Chains followed by doubling, and the crawl over blocks of every size; all sites are made up for the tests."""

import random

import pytest

from site_census.operators import links
from site_census.operators.chains import chain_ends


def _stored(spark, ways):
    """One page for each URL, with its links."""
    return spark.createDataFrame(
        [(i, url, "".join(f'<a href="{to}">x</a>' for to in out)) for i, (url, out) in enumerate(sorted(ways.items()))],
        "page_id bigint, url string, html string",
    ).selectExpr("page_id", "url", "200 AS http_status", "TIMESTAMP '2026-11-01 00:00:00' AS fetched_at", "html")


def _count(seed, ways, cap):
    seen, queue = {seed}, [seed]
    for url in queue:
        for to in ways.get(url, ways.get(url + "/", ()) if url.count("/") == 2 else ()):
            if to.startswith(seed) and to not in seen:
                seen.add(to)
                queue.append(to)
    return min(cap, len(seen))


def _ways():
    draw = random.Random(6)
    ways = {f"https://chain.nl/{i}": [f"https://chain.nl/{i + 1}"] for i in range(250)}
    ways["https://chain.nl"] = ["https://chain.nl/0"]
    ways["https://ring.nl"] = ["https://ring.nl/0"]
    ways |= {f"https://ring.nl/{i}": [f"https://ring.nl/{(i + 1) % 90}"] for i in range(90)}
    ways |= {f"https://lost.nl/{i}": [f"https://lost.nl/{(i + 1) % 40}"] for i in range(40)}  # a ring that no page leads to
    ways["https://lost.nl"] = ["https://lost.nl/a", "https://other.nl/"]
    pages = [f"https://web.nl/{i}" for i in range(200)]
    ways |= {p: draw.sample(pages, draw.choice([0, 1, 1, 1, 2, 3])) for p in pages}
    ways["https://web.nl/"] = pages[:3]
    ways["https://odd.nl/start?x#y"] = ["https://odd.nl/start?x#y1", "https://odd.nl/b"]
    ways["https://odd.nl/start?x#y1"] = ["https://odd.nl/start?x#y12"]
    return ways


@pytest.mark.parametrize("block_links, cap", [(7, 300), (60, 40), (100_000, 300)])
def test_crawl_counts_do_not_depend_on_blocks(spark, block_links, cap):
    ways = _ways()
    pages = _stored(spark, ways)
    names = ["chain.nl", "ring.nl", "lost.nl", "web.nl", "none.nl", "odd.nl/start?x#y"]
    seeds = spark.createDataFrame([(n, "https://" + n) for n in names], "domain string, seed string")
    got = links.reachable_pages_capped(seeds, pages, links.page_links(pages), cap, block_links)
    assert {r["domain"]: r["pages_count"] for r in got.collect()} == {n: _count("https://" + n, ways, cap) for n in names}


def test_chain_over_many_blocks_takes_few_rounds(spark, monkeypatch):
    ways = {f"https://a.nl/{i}": [f"https://a.nl/{i + 1}"] for i in range(290)} | {"https://a.nl": ["https://a.nl/0"]}
    pages, rounds = _stored(spark, ways), []
    search = links._search_block
    monkeypatch.setattr(links, "_search_block", lambda cap: rounds.append(cap) or search(cap))
    seeds = spark.createDataFrame([("a.nl", "https://a.nl")], "domain string, seed string")
    assert links.reachable_pages_capped(seeds, pages, links.page_links(pages), 300, 10).first()["pages_count"] == 292
    assert len(rounds) <= 4


def test_ends_of_chains_and_rings(spark):
    pairs = {f"a{i}": f"a{i + 1}" for i in range(100)} | {f"r{i}": f"r{(i + 1) % 7}" for i in range(7)} | {"x": "r3", "y": "a50", "self": "self"}
    found = chain_ends(spark.createDataFrame(list(pairs.items()), "node string, next string"))
    got = {r["node"]: (r["end"], r["steps"]) for r in found.collect()}
    assert got == {n: ("a100", 100 - int(n[1:])) if n[0] == "a" else (None, None) for n in pairs if n != "y"} | {"y": ("a100", 51)}
