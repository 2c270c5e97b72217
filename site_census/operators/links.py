"""Link graph over stored pages: anchors, reachability and dead links.

Anchor extraction is the one HTML step and runs in ``mapInArrow`` with the
standard ``html.parser`` (script contents and comments are not markup there)
and ``urljoin``; one expression finds the links of ordinary, well-formed pages
sooner.  Reachability first assigns pages to the sites that can use them
(equi-joins on URL authorities), then looks up their links.  The capped crawl
then deals the links to blocks of bounded size: many small sites share one, a
large site has several.  A task follows links within its block as far as they
lead, and only URLs of other blocks wait for the next round.  The depth search
takes one link step a round.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from site_census.functions.text import url_authority, url_host
from site_census.operators.chains import chain_ends
from site_census.session import checkpoint, save_table

# Pages parsed for one Arrow batch of links.
_PAGES = 256
# Text, and well-formed tags that neither link nor change how what follows is read.
_PLAIN_MARKUP = re.compile(
    r"""[^<]*+(?:<(?!(?:a|base|script|style|textarea|title|iframe|noembed|noframes|noscript|xmp|plaintext|svg|math)[\s/>])
    [a-z][a-z0-9]*(?:[ \t\n\r\f]+[a-z][a-z0-9-]*="[^"]*")*+[ \t\n\r\f]*/?>[^<]*+
    |</[a-z][a-z0-9]*>[^<]*+)*+""",
    re.VERBOSE | re.IGNORECASE | re.ASCII,
)
# What ordinary pages hold between two links, and the next ``<a>`` or ``<base>`` with its address, or the end of the page.
_ATTRIBUTE = r"""[ \t\n\r\f]+(?!href=)[a-z][a-z0-9-]*=(?:"[^"]*"|'[^']*')"""
_ATTRIBUTES = rf"(?:{_ATTRIBUTE.replace('(?!href=)', '')})*+"
_NEXT_LINK = re.compile(
    rf"""[^<]*+(?:(?:
    <(?!(?:a|base|script|style|textarea|title|iframe|noembed|noframes|noscript|xmp|plaintext|svg|math)[\s/>])[a-z][a-z0-9]*{_ATTRIBUTES}[ \t\n\r\f]*/?>
    |</[a-z][a-z0-9]*>
    |<!doctype[ ][a-z]+>
    |<!--[\w \n](?:[^-]|-(?!-))*+-->
    |<title>[^<]*+</title>
    |<(script|style){_ATTRIBUTES}>[^<]*+(?:<(?!!--|/\s*(?:script|style))[^<]*+)*+</\1>
    )[^<]*+)*+
    (?:\Z|<(a|base)(?:{_ATTRIBUTE})*+(?:[ \t\n\r\f]+href=(?:"([^"]*)"|'([^']*)'))?+{_ATTRIBUTES}[ \t\n\r\f]*/?>)""",
    re.VERBOSE | re.IGNORECASE | re.ASCII,
)
_OTHER_REFERENCE = re.compile(r"&(?!amp;)")
# Addresses that are absolute as they stand, those that only lack the site, and the site of a page.
_SAFE_PATH = r"(?:/[\w%~-]+(?:\.\w+)*+)*+/?(?:(?<=.)\?[\w%~=&.-]+)?(?:(?<=.)\#[\w%~=&.-]+)?"
_ABSOLUTE = re.compile(r"https?://[a-z0-9.-]+(?::[0-9]+)?(?=/)" + _SAFE_PATH, re.ASCII)
_FROM_ROOT = re.compile(r"(?=/)" + _SAFE_PATH, re.ASCII)
_SITE = re.compile(r"https?://[a-z0-9.-]+(?::[0-9]+)?(?=/|$)", re.ASCII)
# Page-count cap of the browser crawl and depth limit of the same-host crawl.
CRAWL_CAP = 300
MAX_DEPTH = 5
# Links of one site, or of several small ones, that a task searches at once.
BLOCK_LINKS = 100_000
# Rounds after which the URLs found so far are written together, so that plans stay short.
MERGE_ROUNDS = 10

# The anchor parser runs on executors; shipping it by value means the
# executors need only pyarrow and the standard library, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _AnchorParser(HTMLParser):
    """Collects ``<a href>`` values and the first ``<base href>`` of a page.

    Runs of plain markup are passed over at once.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []
        self.base: str | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            for name, value in attrs:
                if name == "href":
                    self.hrefs.append(value or "")
                    break
        elif tag == "base" and self.base is None:
            for name, value in attrs:
                if name == "href" and value is not None:
                    self.base = value.strip()
                    break

    handle_startendtag = handle_starttag

    def _past_plain_markup(self, i: int) -> int:
        return i if i < 0 or self.cdata_elem is not None else _PLAIN_MARKUP.match(self.rawdata, i).end()

    def parse_starttag(self, i: int) -> int:
        end = self._past_plain_markup(i)
        return end if end > i else self._past_plain_markup(super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._past_plain_markup(super().parse_endtag(i))

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...`` is a comment up to the next ``>`` in HTML, whatever it says."""
        return self.parse_bogus_comment(i)


def _ordinary_addresses(html: str) -> tuple[list[str], str | None] | None:
    """The ``<a href>`` values and the first ``<base href>`` of a page, or None where only a parser can tell."""
    hrefs, bases, at = [], [], 0
    while at < len(html):
        found = _NEXT_LINK.match(html, at)
        if found is None:
            return None
        at = found.end()
        _, tag, quoted, href = found.groups()
        href = quoted if href is None else href
        if href is None:
            continue
        if "&" in href:
            if _OTHER_REFERENCE.search(href):
                return None
            href = href.replace("&amp;", "&")
        (hrefs if tag in "aA" else bases).append(href)
    return hrefs, bases[0].strip() if bases else None


def _parsed_addresses(html: str) -> tuple[list[str], str | None]:
    """What :func:`_ordinary_addresses` returns, for any page."""
    parser = _AnchorParser()
    parser.feed(html)
    parser.close()
    return parser.hrefs, parser.base


def anchors_of(url: str, html: str) -> list[str]:
    """Absolute targets of the page's anchors, in document order."""
    hrefs, first_base = _ordinary_addresses(html) or _parsed_addresses(html)
    try:
        base = urljoin(url, first_base) if first_base else url
    except ValueError:  # a base that is no URL counts for nothing
        base = url
    site = _SITE.match(base)
    out = []
    for href in hrefs:
        href = href.strip()
        if _ABSOLUTE.fullmatch(href):
            out.append(href)
            continue
        if site and _FROM_ROOT.fullmatch(href):
            out.append(site[0] + href)
            continue
        try:
            out.append(urljoin(base, href))
        except ValueError:
            out.append(href)
    return out


def latest_pages(pages: DataFrame) -> DataFrame:
    """Latest fetch of every URL (ties: larger page_id): ``url, http_status, page_id``."""
    return (
        pages.groupBy("url")
        .agg(F.max_by(F.struct("http_status", "page_id"), F.struct("fetched_at", "page_id")).alias("_p"))
        .select("url", "_p.http_status", "_p.page_id")
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Every anchor of every stored page: ``src, pos, dst``.

    Per URL, the latest fetch with status 200 counts.  Pages are parsed where
    they are read, so only their links are moved to find the latest fetch.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _PAGES):
                part = batch.slice(at, _PAGES)
                found = [anchors_of(*page) for page in zip(part["url"].to_pylist(), part["html"].to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part["url"], part["fetched_at"], part["page_id"], pa.array(found, pa.list_(pa.string()))],
                    names=["url", "fetched_at", "page_id", "links"],
                )

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("url", "fetched_at", "page_id")}
    stored = pages.filter((F.col("http_status") == 200) & F.col("url").isNotNull() & F.col("html").isNotNull())
    parsed = stored.select(*kinds, "html").mapInArrow(parse, ", ".join(f"{c} {t}" for c, t in kinds.items()) + ", links array<string>")
    latest = parsed.groupBy("url").agg(F.max_by("links", F.struct("fetched_at", "page_id")).alias("links"))
    return latest.select(F.col("url").alias("src"), F.posexplode("links").alias("pos", "dst"))


def loaded_urls(pages: DataFrame) -> DataFrame:
    """URLs whose latest fetch has status 200."""
    return latest_pages(pages).filter(F.col("http_status") == 200).select("url")


def _strip_fragment(c: Column) -> Column:
    return F.regexp_replace(c, "#.*$", "")


def dead_internal_links(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Same-host links to pages missing from the store or stored with an error."""
    latest = latest_pages(pages).select(F.col("url").alias("_target"), F.col("http_status").alias("status"))
    same_host = links.filter((url_host(F.col("src")) != "") & (url_host(F.col("src")) == url_host(F.col("dst"))))
    cand = same_host.select("src", "dst", _strip_fragment(F.col("dst")).alias("_target")).distinct()
    joined = cand.join(latest, "_target", "left")
    return joined.filter(F.col("status").isNull() | (F.col("status") != 200)).select(
        "src", "dst", F.col("status").cast("int").alias("status")
    )


def _site_pages(sites: DataFrame, pages: DataFrame) -> DataFrame:
    """``domain, seed, key, src``: the stored pages that each site's crawl can load.

    A reached URL ``key`` loads the page ``src`` when its latest fetch is 200; a
    URL without a path also loads through the stored ``<url>/``.  A crawl only
    visits URLs that start with its seed.  Sites are found per URL authority:
    each distinct authority is expanded to its prefixes (bounded by its length)
    and equi-joined with the seeds' authorities, so no page is compared with
    every site.
    """
    def authority(url: str) -> Column:
        return F.regexp_extract(url, r"^https://([^/?#]*)", 1)

    loaded = save_table(loaded_urls(pages).withColumn("_auth", authority("url")).where("_auth != ''"), "crawl_pages", "")
    own = loaded.select(F.col("url").alias("key"), F.col("url").alias("src"), "_auth")
    no_path = own.where(F.length("key") == F.length("_auth") + len("https://"))
    via_slash = loaded.where(F.col("url") == F.concat(F.lit("https://"), "_auth", F.lit("/"))).select(
        F.regexp_replace("url", "/$", "").alias("key"), F.col("url").alias("src"), "_auth"
    )
    keyed = own.unionByName(via_slash.join(no_path.select("key"), "key", "left_anti"))
    starts = loaded.select("_auth").distinct().select("_auth", F.explode(F.sequence(F.lit(1), F.length("_auth"))).alias("_i"))
    owners = starts.select("_auth", F.expr("substring(_auth, 1, _i)").alias("_start")).join(
        sites.select("domain", "seed", authority("seed").alias("_start")), "_start"
    )
    return keyed.join(owners, "_auth").where(F.col("key").startswith(F.col("seed"))).select("domain", "seed", "key", "src")


def site_subgraphs(sites: DataFrame, pages: DataFrame, links: DataFrame) -> DataFrame:
    """``domain, key, dst``: the different links that each site's crawl can follow to another URL.

    Pages are given to sites before their links are looked up, so links are moved once.
    """
    own = save_table(_site_pages(sites, pages), "crawl_site_pages", "")
    usable = links.select("src", "dst").join(own, "src").where(
        F.col("dst").startswith(F.col("seed")) & (F.col("dst") != F.col("seed")) & (F.col("dst") != F.col("key"))
    )
    # Each key has one page, so ``src`` changes no row; with it, the rows stay where the join put them.
    return usable.select("src", "domain", "key", "dst").distinct().drop("src")


def _shorten_chains(edges: DataFrame) -> DataFrame:
    """Edges of ``domain, key, dst, pages`` in which each chain of URLs is one URL that stands for many.

    A URL with one way in and one way out is passed exactly when the URL before
    it is.  A row of them keeps its first URL, which leads to where the last one
    led; ``pages`` is the number of URLs that ``dst`` stands for.
    """
    edges = save_table(edges, "crawl_chains", "")
    inner = (
        edges.groupBy("domain", F.col("key").alias("url")).agg(F.count(F.lit(1)).alias("out"), F.max("dst").alias("next"))
        .join(edges.groupBy("domain", F.col("dst").alias("url")).agg(F.count(F.lit(1)).alias("in")), ["domain", "url"])
        .where("`out` = 1 AND `in` = 1")
    )
    ends = chain_ends(inner.select(F.struct("domain", "url").alias("node"), F.struct("domain", F.col("next").alias("url")).alias("next")))
    ends = ends.select("node.domain", "node.url", F.col("end.url").alias("end"), "steps")
    from_chain = ends.select("domain", F.col("url").alias("key"), F.lit(True).alias("inside"), "end")
    into_chain = ends.select("domain", F.col("url").alias("dst"), F.lit(True).alias("enters"), "steps")
    marked = edges.join(from_chain, ["domain", "key"], "left").join(into_chain, ["domain", "dst"], "left")
    ways_in = marked.where("inside IS NULL").select("domain", "key", "dst", F.coalesce("steps", F.lit(1)).cast("long").alias("pages"))
    firsts = marked.where("inside IS NULL AND enters").select("domain", F.col("dst").alias("key"))
    onward = firsts.join(from_chain, ["domain", "key"]).select("domain", "key", F.col("end").alias("dst"), F.lit(1).cast("long").alias("pages"))
    return ways_in.unionByName(onward)


def _search_block(cap: int):
    """Follow the links of one block from the URLs that are new to it."""

    def search(edges: pa.Table, reached: pa.Table) -> pa.Table:
        sites: dict[str, tuple[dict[str, int], list[str]]] = {}
        for domain, url, pages, is_new in zip(*(reached[c].to_pylist() for c in ("domain", "url", "pages", "is_new"))):
            seen, queue = sites.setdefault(domain, ({}, []))
            seen[url] = pages
            if is_new:
                queue.append(url)
        ways: dict[tuple[str, str], list[tuple[str, int]]] = {}
        for domain, key, dst, pages in zip(*(edges[c].to_pylist() for c in ("domain", "key", "dst", "pages"))):
            if domain in sites:
                ways.setdefault((domain, key), []).append((dst, pages))
        found = []
        for domain, (seen, queue) in sites.items():
            size = sum(seen.values())
            for url in queue:  # grows while it is read
                for dst, pages in ways.get((domain, url), ()) if size < cap else ():
                    if dst not in seen:
                        seen[dst] = pages
                        size += pages
                        queue.append(dst)
                        found.append((domain, dst, pages))
        block = edges["block"][0] if edges.num_rows else pa.scalar(None, pa.int64())
        columns = list(zip(*found)) or [(), (), ()]
        kinds = (pa.string(), pa.string(), pa.int64())
        return pa.table([*[pa.array(c, t) for c, t in zip(columns, kinds)], pa.repeat(block, len(found))], names=["domain", "url", "pages", "from_block"])

    return search


def reachable_pages_capped(
    seeds: DataFrame, pages: DataFrame, links: DataFrame, cap: int = CRAWL_CAP, block_links: int = BLOCK_LINKS
) -> DataFrame:
    """``domain, pages_count``: URLs reachable from each seed under its prefix, capped.

    ``seeds`` has ``domain`` and ``seed`` (the start URL, also the prefix).  The
    seed and reached pages that fail to load count, so the minimum is 1.  A block
    holds about ``block_links`` links.  Sites are retired once they reach ``cap``.
    Where a site is spread over several blocks, its chains are shortened first, so
    that they do not take a round for every step.
    """
    sites = seeds.select("domain", "seed").distinct()
    edges = save_table(site_subgraphs(sites, pages, links), "crawl_links", "")
    large = edges.groupBy("domain").count().where(F.col("count") > block_links)
    large = save_table(large.select("domain", F.ceil(F.col("count") / block_links).alias("parts")), "crawl_large_sites", "")
    split = edges.join(large.select("domain"), "domain", "left_semi")
    whole = edges.join(large.select("domain"), "domain", "left_anti").withColumn("pages", F.lit(1).cast("long"))
    if not large.isEmpty():
        whole = whole.unionByName(_shorten_chains(split))
    blocks = max(edges.count() // block_links + 1, int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def placed(rows: DataFrame, url: str) -> DataFrame:
        part = F.when(F.isnull("parts"), 0).otherwise(F.pmod(F.xxhash64(url), "parts"))
        return rows.join(large, "domain", "left").withColumn("block", F.pmod(F.xxhash64("domain", part), F.lit(blocks))).drop("parts")

    edges = save_table(placed(whole, "key"), "crawl_blocks", "")
    start = sites.select("domain", F.col("seed").alias("url"), F.lit(1).cast("long").alias("pages"))
    reached = save_table(placed(start, "url"), "crawl_reached", "")
    known = reached.withColumn("is_new", F.lit(True))
    while True:
        found = edges.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
            _search_block(cap), "domain string, url string, pages long, from_block long"
        )
        found = placed(found, "url").groupBy("domain", "url").agg(
            F.max("pages").alias("pages"), F.max("block").alias("block"), F.min(F.col("from_block") != F.col("block")).alias("waits")
        )
        new = save_table(found.join(reached.select("domain", "url"), ["domain", "url"], "left_anti"), "crawl_reached", "")
        reached = reached.unionByName(new.drop("waits"))
        sizes = reached.groupBy("domain").agg(F.sum("pages").alias("size"))
        if new.where("waits").isEmpty():
            return sizes.select("domain", F.least("size", F.lit(cap)).cast("long").alias("pages_count"))
        waiting = new.where("waits").join(sizes.where(F.col("size") < cap), "domain", "left_semi")
        waiting = waiting.select("domain", "url", F.lit(True).alias("is_new"))
        known = reached.join(waiting.select("domain").distinct(), "domain", "left_semi").join(waiting, ["domain", "url"], "left")
        known = known.withColumn("is_new", F.coalesce("is_new", F.lit(False)))


def site_seeds(pages: DataFrame) -> DataFrame:
    """One seed per distinct scheme and host of the stored URLs: ``seed``."""
    origin = F.regexp_extract(F.col("url"), r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
    return pages.select(origin.alias("_o")).filter(F.col("_o") != "").distinct().select(
        F.concat(F.col("_o"), F.lit("/")).alias("seed")
    )


def _depth_rounds(seeds: DataFrame, follow: DataFrame, max_depth: int) -> DataFrame:
    """``seed, url, depth`` by rounds, one per depth, that all sites take together."""
    spark = seeds.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    follow = checkpoint(follow.repartition(parts, "src"))
    frontier = visited = checkpoint(seeds.select("seed", F.col("seed").alias("url"), F.lit(0).alias("depth")))
    for depth in range(1, max_depth + 1):
        step = (
            frontier.join(follow.drop("seed"), (frontier["url"] == follow["src"]) & (frontier["seed"] == follow["_for"]))
            .select(frontier["seed"], F.col("dst").alias("url"))
            .distinct()
        )
        new = step.join(visited.select("seed", "url"), ["seed", "url"], "left_anti")
        frontier = checkpoint(new.select("seed", "url", F.lit(depth).alias("depth")))
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
        if depth % MERGE_ROUNDS == 0:
            visited = checkpoint(visited)
    return visited


def reachable_pages_by_depth(seeds: DataFrame, links: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """``seed, url, depth``: pages within ``max_depth`` same-host links of each seed.

    A link is followed when it is http(s) with the seed's host and port
    (case-insensitive), fragment removed; shortest depth is kept.  Every
    followed link has its source and target on the seed's authority, so the
    links are assigned to seeds by an equi-join on the lower-cased authority.
    """
    seeds = seeds.select("seed", F.lower(url_authority(F.col("seed"))).alias("_seed_auth")).distinct()
    follow = links.select(
        "src", _strip_fragment(F.col("dst")).alias("dst"), F.lower(url_authority(F.col("dst"))).alias("_auth")
    ).filter(F.lower(F.col("dst")).rlike("^https?://") & (F.lower(url_authority(F.col("src"))) == F.col("_auth")))
    sub = checkpoint(
        follow.join(seeds, follow["_auth"] == seeds["_seed_auth"]).select(F.col("seed").alias("_for"), "src", "dst").distinct()
    )
    return _depth_rounds(seeds, sub, max_depth).select("seed", "url", F.col("depth").cast("int").alias("depth"))
