"""Where addresses lead: redirects followed from answer to answer, however many there are."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from site_census.operators.chains import chain_ends

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
_URL = re.compile(r"([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*@)?([^/?#]*)([^?#]*)([^#]*)", re.DOTALL)

# URLs are resolved on executors, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compared_url(url: str) -> str:
    """The URL with scheme and host in lower case, ``/`` for an empty path and no fragment."""
    parts = _URL.match(url)
    if not parts:
        return url.split("#", 1)[0]
    scheme, user, host, path, query = parts.groups(default="")
    return scheme.lower() + user + host.lower() + (path or "/") + query


def redirect_target(url: str, location: str | None) -> str | None:
    """The URL that a ``Location`` header sends to, in compared form; None when it is missing or blank."""
    location = (location or "").strip()
    if not location:
        return None
    try:
        return compared_url(urljoin(url, location))
    except ValueError:  # no URL at all, such as an unclosed bracket in the host
        return compared_url(location)


def latest_answers(answers: DataFrame) -> DataFrame:
    """``url, http_status, target``: the latest answer of each URL, and where it redirects, if it does.

    Of answers at the same time, the smallest status and then the smallest
    location count, nulls last.
    """

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = [compared_url(url) for url in batch["url"].to_pylist()]
            targets = [redirect_target(url, to) for url, to in zip(urls, batch["location"].to_pylist())]
            yield pa.record_batch(
                [pa.array(urls, pa.string()), batch["http_status"], batch["location"], batch["fetched_at"], pa.array(targets, pa.string())],
                names=["url", "http_status", "location", "fetched_at", "target"],
            )

    columns = answers.where("url IS NOT NULL").select("url", F.col("http_status").cast("int").alias("http_status"), "location", "fetched_at")
    resolved = columns.mapInArrow(resolve, "url string, http_status int, location string, fetched_at timestamp, target string")
    order = F.struct(-F.unix_micros("fetched_at"), F.isnull("http_status"), "http_status", F.isnull("location"), "location")
    latest = resolved.groupBy("url").agg(F.min_by(F.struct("http_status", "target"), order).alias("answer"))
    target = F.when(F.col("answer.http_status").isin(*REDIRECT_STATUSES), F.col("answer.target"))
    return latest.select("url", "answer.http_status", target.alias("target"))


def landing_sites(seeds: DataFrame, answers: DataFrame) -> DataFrame:
    """``domain, outcome, landing_url, hops`` of every ``domain`` whose ``audit_url`` has an answer.

    ``outcome`` is ``loop`` when a URL comes back, and then there is no landing
    URL; for the last URL it is ``loaded`` with status 200, ``failed`` with any
    other answer and ``unknown`` without one.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = pa.array([compared_url(url) for url in batch["audit_url"].to_pylist()], pa.string())
            yield pa.record_batch([batch["domain"], urls], names=["domain", "url"])

    latest = latest_answers(answers)
    ends = chain_ends(latest.where("target IS NOT NULL").select(F.col("url").alias("node"), F.col("target").alias("next")))
    starts = seeds.select("domain", "audit_url").mapInArrow(compare, "domain string, url string")
    leads = starts.join(latest.select("url"), "url").join(ends.withColumnRenamed("node", "url").withColumn("moves", F.lit(True)), "url", "left")
    leads = leads.withColumn("landing_url", F.when(F.isnull("moves"), F.col("url")).otherwise(F.col("end")))
    last = latest.select(F.col("url").alias("landing_url"), "http_status", F.lit(True).alias("answered"))
    outcome = (
        F.when(F.isnull("landing_url"), "loop").when(F.isnull("answered"), "unknown")
        .when(F.col("http_status") == 200, "loaded").otherwise("failed")
    )
    hops = F.when(F.isnotnull("landing_url"), F.coalesce("steps", F.lit(0))).cast("long")
    return leads.join(last, "landing_url", "left").select("domain", outcome.alias("outcome"), "landing_url", hops.alias("hops"))
