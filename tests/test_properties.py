"""Properties: expressions agree with their plain definitions; results ignore partitioning."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from site_census.functions.text import after_last_dot, is_json_object, strip

WHITE = [" ", "\t", "\r", "\n", "\x0b", "\x0c", "\x1c", "\x1f", "\x85", "\xa0", " ", "　"]
texts = st.lists(st.one_of(st.sampled_from(WHITE), st.sampled_from(list("ab.-é"))), max_size=12).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_strip_and_tld_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(strip("v").alias("s"), after_last_dot("v").alias("t")).collect()
    for v, row in zip(values, got):
        assert row["s"] == v.strip()
        assert row["t"] == (v.rsplit(".", 1)[1] if "." in v else "")


def _is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=8,
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(json_values.map(json.dumps), json_values.map(lambda v: json.dumps(v)[:-1])), min_size=1, max_size=15))
def test_json_object_test_matches_json_loads(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [r[0] for r in df.select(is_json_object("b")).collect()]
    assert got == [_is_object(b) for b in bodies]


def test_crawl_and_ranks_do_not_depend_on_partitioning(spark, data_dir):
    from site_census.operators import domains as dom, inventory, links
    from site_census.sources.archives import archive_lines

    base = f"{data_dir}/sf0.01"
    stored = spark.read.parquet(f"{base}/web_pages.parquet")
    found = links.page_links(stored)
    seeds = stored.select(F.regexp_extract("url", r"^(https://[^/]*)", 1).alias("seed")).distinct().filter("seed != ''")
    seeds = seeds.select(F.col("seed").alias("domain"), "seed")
    inv = spark.read.parquet(f"{base}/inventory_rows.parquet")
    lines = archive_lines(spark.read.parquet(f"{base}/list_archives.parquet"))

    def run():
        return (
            sorted(map(tuple, links.reachable_pages_capped(seeds, stored, found, cap=50).collect())),
            sorted(map(tuple, dom.priority_order(lines).collect())),
            sorted(map(tuple, inventory.facet_values(inv).collect())),
        )

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = run()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
    assert max(n for _, n in one[0]) > 1
