"""Expiry and filter-choice reports against plain Python, and registrations arriving out of order."""

import datetime as dt
import itertools
import json
import tempfile

from site_census.operators import rdap
from site_census.plans import incremental, queries
from tests import bruteforce

RESPONSE = "seq long, run_id string, rdap_link string, attempt int, http_status int, body string, error string, fetched_at timestamp"


def _response(seq, link, day, status=200, **body):
    return (seq, "r", f"https://s/domain/{link}", 1, status, json.dumps(body), None, dt.datetime(2026, 11, day))


def test_expiry_dates(spark):
    dates = {
        "day.nl": "2026-12-01", "utc.nl": "2026-11-30T12:00:00.5Z", "east.nl": "2026-12-01T00:30:00+01:00", "past.nl": "2026-10-31",
        "odd.nl": "1 Dec 2026", "impossible.nl": "2026-02-30", "none.nl": None,
    }
    rows = [
        _response(i, link, 1, events=[{"eventAction": "expiration", "eventDate": date}]) for i, (link, date) in enumerate(dates.items())
    ]
    later = _response(99, "day.nl", 2, events=[{"eventAction": "expiration", "eventDate": "2027-01-01"}])
    got = {r["domain"]: r["days_left"] for r in rdap.registration_expiry(spark.createDataFrame([*rows, later, later], RESPONSE)).collect()}
    assert got == {
        "day.nl": 60, "utc.nl": 29, "east.nl": 29, "past.nl": -1, "odd.nl": None, "impossible.nl": None, "none.nl": None
    }


def test_choice_counts(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    want = {}
    for row in bruteforce.table(base, "inventory_rows"):
        values = [(row[c] or "").strip().lower() for c in ("tld", "registrar_name", "registrar_country")]
        for request in set(itertools.product(*[{v, ""} for v in values])):
            found = want.setdefault(request, [0, set()])
            found[0] += 1
            found[1] |= {row["domain"].strip().lower()} if row["domain"] is not None else set()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in queries.report_choice_counts(spark, base).collect()}
    assert got == {k: (n, len(sites)) for k, (n, sites) in want.items()}


def test_registrations_arrive_in_any_order(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = [
        [_response(1, "a.nl", 3, status=404)],
        [_response(2, "a.nl", 5, ldhName="later")],
        [_response(3, "a.nl", 4, ldhName="earlier"), _response(4, "b.nl", 4, ldhName="b")],
    ]
    seen = []
    for rows in files:
        spark.createDataFrame(rows, RESPONSE).coalesce(1).write.mode("append").parquet(f"{base}/rdap_responses.parquet")
        seen.append({r["ldhName"] for r in incremental.incremental_registration(spark, base).collect()})
    assert seen == [set(), {"later"}, {"earlier", "b"}]
