"""Plain-Python versions of the stage rules, for checking the Spark jobs.

Everything here works row by row on small tables read with pyarrow.  It is
written from the stated rules, not from the Spark code, so the two only agree
when both follow the rules.
"""

from __future__ import annotations

import html
import io
import json
import os
import re
import zipfile
from collections import defaultdict
from urllib.parse import urljoin

import pyarrow.parquet as pq

ROLE_PRIORITY = ["registrant", "administrative", "technical", "registrar", "reseller"]
PREFIX = {"registrant": "registrant", "administrative": "admin", "technical": "tech", "registrar": "registrar", "reseller": "reseller"}
TAGS = {"wcag2a", "wcag2aa", "wcag21a", "wcag21aa", "best-practice"}
SOURCES = ["assetfinder", "subfinder", "amass", "dnsx"]
PATTERNS = {
    "A": r"Address:\s*(.+)", "AAAA": r"Address:\s*(.+)", "CNAME": r"canonical name = (.+)",
    "MX": r"mail exchanger = (.+)", "NS": r"nameserver = (.+)", "TXT": r'text = "(.*)"',
    "SRV": r"mail addr = (.+)", "SOA": r"serial = (.+)", "PTR": r"Name:\s*(.+)",
}
SLOTS = ["A", "AAAA", "CNAME", "MX", "NS", "TXT", "SRV", "SOA"]


def table(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def lines(base: str) -> list[tuple]:
    out = []
    for row in table(base, "list_archives"):
        with zipfile.ZipFile(io.BytesIO(row["content"])) as zf:
            for info in zf.infolist():
                if info.is_dir():
                    continue
                text = zf.read(info).decode("utf-8", errors="ignore")
                parts = re.split(r"\r\n|\r|\n", text)
                if parts and parts[-1] == "":
                    parts.pop()
                for no, line in enumerate(parts, start=1):
                    if line.strip():
                        out.append((row["path"], info.filename, no, line.strip()))
    return out


def servers(base: str) -> list[tuple]:
    out = []
    for row in table(base, "rdap_bootstrap"):
        try:
            doc = json.loads(row["body"])
        except ValueError:
            continue
        for pos, svc in enumerate(doc.get("services") or []):
            urls = svc[1] if len(svc) > 1 and svc[1] else []
            for tld in svc[0]:
                out.append((tld, urls[0] if urls else None, pos))
    return out


def tld_of(d: str) -> str:
    return d.rsplit(".", 1)[1] if "." in d else ""


def domain_rows(base: str) -> list[dict]:
    ls = lines(base)
    by_tld = defaultdict(list)
    for tld, rdap, pos in servers(base):
        by_tld[tld].append((rdap, pos))
    out = []
    for archive, member, no, d in ls:
        tld = tld_of(d)
        for rdap, pos in by_tld.get(tld) or [(None, None)]:
            link = "" if rdap is None else rdap.rstrip("/") + "/domain/" + d
            out.append(dict(domain=d, count=len(ls), tld=tld, rdap=rdap, rdap_link=link,
                            _order=(archive, member, no, pos if pos is not None else -1)))
    return out


def _object(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None


def chosen(base: str) -> dict[str, dict]:
    best = {}
    for r in table(base, "rdap_responses"):
        if r["http_status"] != 200 or _object(r["body"]) is None:
            continue
        key = (r["fetched_at"], r["seq"])
        if r["rdap_link"] not in best or key < best[r["rdap_link"]][0]:
            best[r["rdap_link"]] = (key, r)
    return {k: v[1] for k, v in best.items()}


def _text(v) -> str:
    if v is None:
        return ""
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def contact(entity: dict) -> dict:
    items = []
    vc = entity.get("vcardArray")
    if isinstance(vc, list) and len(vc) > 1 and isinstance(vc[1], list):
        items = vc[1]
    out = {"name": "", "email": "", "addr": "", "city": "", "region": "", "postalcode": "", "country": ""}
    for it in items:
        if not isinstance(it, list) or len(it) < 4:
            continue
        if it[0] == "fn":
            out["name"] = _text(it[3])
        elif it[0] == "email":
            out["email"] = _text(it[3])
        elif it[0] == "adr" and isinstance(it[3], list) and len(it[3]) >= 7:
            for k, i in zip(["addr", "city", "region", "postalcode", "country"], range(2, 7)):
                out[k] = _text(it[3][i])
    return out


def fields(doc: dict) -> dict:
    f = {"ldhName": _text(doc.get("ldhName")), "status": ",".join(_text(s) for s in (doc.get("status") or []))}
    for col, action in (("registration_date", "registration"), ("last_changed_date", "last changed"),
                        ("last_update_rdap_date", "last update of RDAP database")):
        f[col] = ""
        for ev in doc.get("events") or []:
            if ev and ev.get("eventAction") == action:
                f[col] = _text(ev.get("eventDate"))
    roles = {}
    for e in doc.get("entities") or []:
        rs = e.get("roles") or []
        role = next((r for r in ROLE_PRIORITY if r in rs), None)
        if role:
            roles[role] = contact(e)
    for role in ROLE_PRIORITY:
        c = roles.get(role, contact({}))
        p = PREFIX[role]
        f[f"{p}_name"] = c["name"]
        if role in ("registrant", "administrative", "technical"):
            f[f"{p}_email"] = c["email"]
        if role == "registrar":
            for k in ("addr", "city", "region", "postalcode", "country"):
                f[f"registrar_{k}"] = c[k]
    f["nameservers"] = ",".join(_text((n or {}).get("ldhName")) for n in (doc.get("nameservers") or []))
    f["secureDNS_delegationSigned"] = bool(((doc.get("secureDNS") or {}).get("delegationSigned")) or False)
    return f


def registration(base: str) -> list[dict]:
    picked = chosen(base)
    out = []
    for row in domain_rows(base):
        r = picked.get(row["rdap_link"]) if row["rdap_link"] else None
        if r is not None:
            out.append({**row, **fields(json.loads(r["body"])), "_key": (r["fetched_at"], r["seq"])})
    return out


def registered(base: str) -> list[str]:
    return sorted({r["domain"] for r in registration(base)})


def _latest(rows, key, order):
    best = {}
    for r in rows:
        k = key(r)
        o = order(r)
        if k not in best or o > best[k][0]:
            best[k] = (o, r)
    return {k: v[1] for k, v in best.items()}


def _answers(stdout: str, qtype: str) -> list[str]:
    out = []
    for line in (stdout or "").split("\n"):
        m = re.search(PATTERNS[qtype], line, re.S)
        if m:
            out.append(m.group(1).strip())
    return out


def _drop(values):
    return [v for v in values if not (v.startswith("127.0.0.53") or v.startswith("127.0.0.1"))]


def dns_profile(base: str) -> dict[str, tuple]:
    latest = _latest(table(base, "dns_responses"), lambda r: (r["qname"], r["qtype"]),
                     lambda r: (r["captured_at"], r["stdout"] is not None, r["stdout"] or ""))
    out = {}
    for d in registered(base):
        cells = []
        a_values = []
        for t in SLOTS:
            r = latest.get((d, t))
            if r is None:
                cells.append("")
                continue
            if r["error"] is not None:
                cells.append("Error: " + r["error"])
                continue
            vals = _answers(r["stdout"], t)
            if t in ("A", "AAAA"):
                vals = _drop(vals)
            if t == "A":
                a_values = vals
            cells.append(" | ".join(vals))
        ptr = []
        for a in a_values:
            r = latest.get((a, "PTR"))
            if r is None:
                continue
            ptr += ["Error: " + r["error"]] if r["error"] is not None else _drop(_answers(r["stdout"], "PTR"))
        r = latest.get(("_dmarc." + d, "TXT"))
        if r is None:
            dmarc = ""
        elif r["error"] is not None:
            dmarc = "Error: " + r["error"]
        else:
            vals = []
            for line in (r["stdout"] or "").split("\n"):
                if "\t" in line and 'text = "' in line:
                    vals.append(line.split('text = "', 1)[1].rstrip('"').strip())
            dmarc = " | ".join(vals)
        out[d] = tuple(cells) + (" | ".join(ptr), dmarc)
    return out


def subdomain_counts(base: str) -> dict[str, int]:
    per = defaultdict(dict)
    for r in table(base, "subdomain_results"):
        n = 0
        if r["exit_code"] == 0 and r["stdout"] is not None:
            n = sum(1 for line in r["stdout"].split("\n") if line.strip())
        d = r["domain"].strip()
        per[d][r["source"]] = max(per[d].get(r["source"], 0), n)
    out = {}
    for d in registered(base):
        out[d] = next((per[d][s] for s in SOURCES if per.get(d, {}).get(s, 0) > 0), 0)
    return out


def page_counts(base: str) -> dict[str, int]:
    latest = _latest(table(base, "crawl_logs"), lambda r: r["domain"],
                     lambda r: (r["captured_at"], r["log"] is not None, r["log"] or ""))
    out = {}
    for d in registered(base):
        r = latest.get(d)
        if r is None or r["error"] is not None or r["log"] is None:
            out[d] = 0
        else:
            out[d] = len(set(re.findall(re.escape("https://" + d) + r"[^\s]*", r["log"])))
    return out


def audit(base: str) -> dict[str, tuple]:
    per = defaultdict(list)
    for r in table(base, "audit_attempts"):
        per[r["domain"]].append(r)
    out = {}
    for d in registered(base):
        rows = per.get(d, [])
        ok = [r for r in rows if r["error"] is None and _object(r["result"]) is not None]
        if ok:
            first = min(ok, key=lambda r: (r["attempt"], r["captured_at"]))
            doc = json.loads(first["result"])
            counts = tuple(
                sum(1 for rule in (doc.get(k) or []) if TAGS & set((rule or {}).get("tags") or []))
                for k in ("passes", "violations", "incomplete")
            )
            out[d] = counts + ("✅", "")
        elif rows:
            last = max(rows, key=lambda r: (r["attempt"], r["captured_at"]))
            out[d] = (None, None, None, "❌", last["error"])
        else:
            out[d] = (None, None, None, None, None)
    return out


def anchors(url: str, text: str) -> list[str]:
    """Absolute targets of ``<a href>`` outside comments and scripts, found with patterns."""
    text = re.sub(r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "", text)
    value = r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""

    def targets(tag: str) -> list[str]:
        tags = re.findall(rf"""(?is)<{tag}(\s(?:[^>"']|"[^"]*"|'[^']*')*)>""", text)
        found = [re.search("(?is)" + value, attributes) for attributes in tags]
        return [html.unescape("".join(m.groups(""))).strip() for m in found if m]

    start = urljoin(url, next(iter(targets("base")), ""))
    return [urljoin(start, target) for target in targets("a")]


def page_links(base: str) -> list[tuple]:
    best = _latest([r for r in table(base, "web_pages") if r["http_status"] == 200], lambda r: r["url"],
                   lambda r: (r["fetched_at"], r["page_id"]))
    return [(u, i, dst) for u, r in best.items() for i, dst in enumerate(anchors(u, r["html"]))]


def crawl_counts(base: str, cap: int = 300, domains: list[str] | None = None) -> dict[str, int]:
    latest = _latest(table(base, "web_pages"), lambda r: r["url"], lambda r: (r["fetched_at"], r["page_id"]))
    loaded = {u for u, r in latest.items() if r["http_status"] == 200}
    out_links = defaultdict(list)
    for src, _, dst in page_links(base):
        out_links[src].append(dst)

    def links_of(u):
        if u in loaded:
            return out_links[u]
        if re.fullmatch(r"[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", u) and u + "/" in loaded:
            return out_links[u + "/"]
        return []

    out = {}
    for d in registered(base) if domains is None else domains:
        seed = "https://" + d
        seen = {seed}
        todo = [seed]
        while todo:
            u = todo.pop()
            for v in links_of(u):
                if v.startswith(seed) and v not in seen:
                    seen.add(v)
                    todo.append(v)
        out[d] = min(cap, len(seen))
    return out


def registered_fields(base: str) -> dict[str, dict]:
    """Per registered domain, the fields of its earliest saved response."""
    best = {}
    for r in registration(base):
        if r["domain"] not in best or r["_key"] < best[r["domain"]]["_key"]:
            best[r["domain"]] = r
    return best


def ownership_groups(base: str) -> dict[str, tuple]:
    fields = registered_fields(base)
    parent = {d: d for d in fields}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for d, r in fields.items():
        for e in (r["registrant_email"], r["tech_email"]):
            e = (e or "").strip().lower()
            if not e:
                continue
            if e in owner:
                a, b = find(owner[e]), find(d)
                parent[max(a, b)] = min(a, b)
            else:
                owner[e] = d
    emailed = {d for d, r in fields.items() if (r["registrant_email"] or "").strip() or (r["tech_email"] or "").strip()}
    groups = defaultdict(list)
    for d in emailed:
        groups[find(d)].append(d)
    return {d: (min(ms), len(ms)) for ms in groups.values() if len(ms) >= 2 for d in ms}


def pages_by_depth(base: str, max_depth: int = 5) -> set[tuple]:
    def authority(u):
        m = re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", u)
        return m.group(1).lower() if m else ""

    out_links = defaultdict(list)
    for src, _, dst in page_links(base):
        out_links[src].append(re.sub(r"#.*$", "", dst, flags=re.S))
    seeds = set()
    for r in table(base, "web_pages"):
        m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", r["url"])
        if m and m.group(1):
            seeds.add(m.group(1) + "/")
    rows = set()
    for seed in seeds:
        auth = authority(seed)
        depth = {seed: 0}
        level = [seed]
        for d in range(1, max_depth + 1):
            nxt = []
            for u in level:
                for v in out_links.get(u, ()):
                    if v.lower().startswith(("http://", "https://")) and authority(v) == auth and v not in depth:
                        depth[v] = d
                        nxt.append(v)
            level = nxt
        rows |= {(seed, u, d) for u, d in depth.items()}
    return rows
