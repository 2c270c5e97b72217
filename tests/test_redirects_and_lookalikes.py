"""Landing sites and lookalike names against plain versions of their rules; all names are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from site_census.operators import lookalikes, redirects

ANSWER = "url string, http_status int, location string, fetched_at timestamp"


def _day(n):
    return dt.datetime(2026, 11, n)


def test_landing_sites(spark):
    chain = [(f"http://c.nl/{i}", 302, f"{i + 1}", _day(1)) for i in range(400)]
    answers = chain + [
        ("http://a.nl", 301, " HTTPS://WWW.A.nl#top ", _day(1)), ("https://www.a.nl/", 200, None, _day(1)),
        ("http://b.nl/", 301, "http://old.nl/", _day(1)), ("http://B.nl", 308, "/nl?x=1", _day(2)), ("http://b.nl/nl?x=1", 404, None, _day(2)),
        ("http://c.nl", 307, "//c.nl/0", _day(1)), ("http://d.nl", 302, "http://e.nl", _day(1)), ("http://e.nl", 302, "http://d.nl/", _day(1)),
        ("http://f.nl", 302, "http://e.nl", _day(1)), ("http://g.nl", 301, "  ", _day(1)), ("http://h.nl", None, None, _day(1)),
        ("http://i.nl", 200, "http://a.nl", _day(1)), ("http://j.nl", 302, "http://b2.nl", _day(3)), ("http://j.nl", 302, "http://b1.nl", _day(3)),
        ("http://k.nl", 302, "http://[", _day(1)), ("http://l.nl", 302, "http://l.nl/#again", _day(1)),
    ]
    names = [*"abcdefghijkl", "none"]
    seeds = spark.createDataFrame([(n + ".nl", f"http://{n}.nl") for n in names], "domain string, audit_url string")
    table = spark.createDataFrame(answers * 2, ANSWER)
    got = {r["domain"][0]: tuple(r)[1:] for r in redirects.landing_sites(seeds, table).collect()}
    loop = ("loop", None, None)
    assert got == {
        "a": ("loaded", "https://www.a.nl/", 1), "b": ("failed", "http://b.nl/nl?x=1", 1), "c": ("unknown", "http://c.nl/400", 401),
        "d": loop, "e": loop, "f": loop, "g": ("failed", "http://g.nl/", 0), "h": ("failed", "http://h.nl/", 0),
        "i": ("loaded", "http://i.nl/", 0), "j": ("unknown", "http://b1.nl/", 1), "k": ("unknown", "http://[/", 1), "l": loop,
    }
    assert redirects.landing_sites(seeds, table.limit(0)).count() == 0


def _slip(p, q):
    if p == q:
        return "none"
    if q in {p[:i] + p[i + 1 :] for i in range(len(p))}:
        return "dropped"
    if p in {q[:i] + q[i + 1 :] for i in range(len(q))}:
        return "added"
    apart = [i for i in range(len(p)) if len(p) == len(q) and p[i] != q[i]]
    if len(apart) == 1:
        return "replaced"
    if len(apart) == 2 and apart[1] == apart[0] + 1 and p[apart[0]] == q[apart[1]] and p[apart[1]] == q[apart[0]]:
        return "exchanged"


@pytest.mark.parametrize("word", ["abab", "aab", "a"])
def test_lookalikes_of_every_near_name(spark, word):
    stems = {word, ""}
    for _ in range(2):
        stems |= {s[:i] + c + s[i + k :] for s in stems for i in range(len(s) + 1) for c in ("", "a", "b", "é") for k in (0, 1)}
    listed = sorted(s + tld for s in stems for tld in (".nl", ".be", ""))
    rows = [(f" {n.upper()}.", _day(2)) for n in listed] + [(n, _day(1 + len(n) % 3)) for n in listed] + [(None, _day(1))]
    watched = spark.createDataFrame([(word + ".nl",), (f"{word}.NL. ",), (None,), (" ",)], "domain string")
    found = lookalikes.lookalike_domains(spark.createDataFrame(rows, "domain string, modified_at timestamp"), watched)
    names = {n[:-1] if n.endswith(".") else n for n in listed} - {"", word + ".nl"}
    expected = {(word + ".nl", n, _slip(word, n.rsplit(".", 1)[0])) for n in names}
    got = found.collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(e for e in expected if e[2])
    assert {r["first_listed_at"] for r in got} <= {_day(1), _day(2)}
    assert found.where(F.col("listed_name") == "").count() == 0
