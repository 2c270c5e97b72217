"""Registration (RDAP) stage: captured look-up attempts to registration fields.

``rdap_responses`` holds one row per HTTP attempt.  A link's *chosen* response
is its earliest (``fetched_at``, then ``seq``) attempt with status 200 whose body
is a JSON object.  The chosen bodies are parsed once with ``from_json`` and
flattened with higher-order functions; the vCard arrays, whose items mix types,
are read as text and parsed a second time.  Everything stays JVM-side.

Shuffles: one aggregation on ``rdap_link`` (partial, so a link re-fetched many
times is combined map-side) and one join on ``rdap_link``; a link shared by
many domain lines is handled by adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from site_census.functions.text import is_json, is_json_object

BODY_SCHEMA = (
    "ldhName string, status array<string>, "
    "events array<string>, entities array<string>, nameservers array<string>, "
    "secureDNS struct<delegationSigned:boolean>"
)
# List items are read one by one, so an item of the wrong type costs only itself.
EVENT_SCHEMA = "eventAction string, eventDate string"
ENTITY_SCHEMA = "roles array<string>, vcardArray array<string>"
NAMESERVER_SCHEMA = "ldhName string"
# Event actions that give the three date columns.
EVENT_COLUMNS = {
    "registration_date": "registration",
    "last_changed_date": "last changed",
    "last_update_rdap_date": "last update of RDAP database",
}
# Contact roles in priority order: an entity fills the first of these it has.
ROLE_PRIORITY = ["registrant", "administrative", "technical", "registrar", "reseller"]
# Output column prefix per role.
ROLE_PREFIX = {
    "registrant": "registrant",
    "administrative": "admin",
    "technical": "tech",
    "registrar": "registrar",
    "reseller": "reseller",
}
ADDRESS_FIELDS = ["addr", "city", "region", "postalcode", "country"]
# Positions (0-based) of the address fields inside a jCard ``adr`` value.
ADDRESS_POSITIONS = [2, 3, 4, 5, 6]
MIN_ADDRESS_ITEMS = 7

FIELDS_WITH_ADDRESS = [
    "ldhName", "status", "registration_date", "last_changed_date", "last_update_rdap_date",
    "registrant_name", "registrant_email", "admin_name", "admin_email", "tech_name", "tech_email",
    "registrar_name", "registrar_addr", "registrar_city", "registrar_region", "registrar_postalcode",
    "registrar_country", "reseller_name", "nameservers", "secureDNS_delegationSigned",
]
FIELDS_WITHOUT_ADDRESS = [
    f for f in FIELDS_WITH_ADDRESS if f not in {f"registrar_{a}" for a in ADDRESS_FIELDS}
]


def is_saved() -> Column:
    """An attempt whose answer is usable: HTTP 200 with a JSON-object body."""
    return (F.col("http_status") == 200) & is_json_object("body")


def server_of(link: Column) -> Column:
    """The registration server of a look-up link: text before the first '/domain/'."""
    return F.substring_index(link, "/domain/", 1)


def _last(arr: Column, pred) -> Column:
    return F.try_element_at(F.filter(arr, pred), F.lit(-1))


def _field_equals(field: str, value: str):
    """Predicate for ``filter``: the element's ``field`` equals ``value``."""
    return lambda x: x[field] == value


def _items(values: Column, schema: str) -> Column:
    """Each JSON text of a list parsed by ``schema``; no list counts as an empty one."""
    return F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda x: F.from_json(x, schema))


def _entities(values: Column) -> Column:
    """Roles and parsed jCard items of every entity."""
    return F.transform(
        _items(values, ENTITY_SCHEMA),
        lambda e: F.struct(
            F.coalesce(e["roles"], F.array().cast("array<string>")).alias("roles"),
            _items(F.from_json(F.get(e["vcardArray"], 1), "array<string>"), "array<string>").alias("items"),
        ),
    )


def _entity_contact(entity: Column, address: bool = True) -> Column:
    """Contact fields of one entity from its jCard: last fn, last email, last full adr."""
    items = entity["items"]
    fields = {
        "roles": entity["roles"],
        "name": F.coalesce(F.get(_last(items, lambda x: F.get(x, 0) == "fn"), 3), F.lit("")),
        "email": F.coalesce(F.get(_last(items, lambda x: F.get(x, 0) == "email"), 3), F.lit("")),
    }
    if address:
        adr_values = F.transform(
            F.filter(items, lambda x: F.get(x, 0) == "adr"), lambda x: F.from_json(F.get(x, 3), "array<string>")
        )
        adr = _last(adr_values, lambda a: F.coalesce(F.size(a), F.lit(0)) >= MIN_ADDRESS_ITEMS)
        for name, pos in zip(ADDRESS_FIELDS, ADDRESS_POSITIONS):
            fields[name] = F.coalesce(F.get(adr, pos), F.lit(""))
    return F.struct(*[v.alias(k) for k, v in fields.items()])


def _role_of(roles: Column) -> Column:
    expr = None
    for role in ROLE_PRIORITY:
        cond = F.array_contains(roles, role)
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    return expr


def parse_registration(chosen: DataFrame, address: bool = True, extra: dict[str, Column] | None = None) -> DataFrame:
    """Registration fields of each chosen response (``rdap_link`` + fields).

    Keeps ``fetched_at`` and ``seq`` of the response so that callers can pick
    one response per domain, and adds the ``extra`` columns over ``body``.
    """
    extra = extra or {}
    doc = F.from_json("body", BODY_SCHEMA)
    parsed = chosen.select("rdap_link", "fetched_at", "seq", doc.alias("j"), *[c.alias(n) for n, c in extra.items()])
    contacts = F.transform(
        _entities(F.col("j.entities")),
        lambda e: F.struct(
            _role_of(e["roles"]).alias("role"),
            _entity_contact(e, address).alias("c"),
        ),
    )
    parsed = parsed.withColumn("_contacts", contacts)
    cols: dict[str, Column] = {
        "ldhName": F.coalesce(F.col("j.ldhName"), F.lit("")),
        "status": F.coalesce(F.array_join(F.col("j.status"), ",", ""), F.lit("")),
    }
    for out, action in EVENT_COLUMNS.items():
        cols[out] = F.coalesce(
            _last(_items(F.col("j.events"), EVENT_SCHEMA), _field_equals("eventAction", action))["eventDate"], F.lit("")
        )
    for role in ROLE_PRIORITY:
        last = _last(F.col("_contacts"), _field_equals("role", role))["c"]
        prefix = ROLE_PREFIX[role]
        cols[f"{prefix}_name"] = F.coalesce(last["name"], F.lit(""))
        if role in ("registrant", "administrative", "technical"):
            cols[f"{prefix}_email"] = F.coalesce(last["email"], F.lit(""))
        if role == "registrar" and address:
            for name in ADDRESS_FIELDS:
                cols[f"registrar_{name}"] = F.coalesce(last[name], F.lit(""))
    cols["nameservers"] = F.coalesce(
        F.array_join(F.transform(_items(F.col("j.nameservers"), NAMESERVER_SCHEMA), lambda n: F.coalesce(n["ldhName"], F.lit(""))), ",", ""),
        F.lit(""),
    )
    cols["secureDNS_delegationSigned"] = F.coalesce(F.col("j.secureDNS.delegationSigned"), F.lit(False))
    names = FIELDS_WITH_ADDRESS if address else FIELDS_WITHOUT_ADDRESS
    return parsed.select("rdap_link", *[cols[n].alias(n) for n in names], "fetched_at", "seq", *extra)


def earliest_fields(responses: DataFrame, address: bool = True) -> DataFrame:
    """Registration fields of each link's earliest saved attempt.

    Bodies are parsed where they are read, so only the short fields are moved
    and, in a stream, kept as state.
    """
    parsed = parse_registration(responses.filter(is_saved()), address)
    fields = F.struct(*[c for c in parsed.columns if c != "rdap_link"])
    return (
        parsed.groupBy("rdap_link")
        .agg(F.min_by(fields, F.struct("fetched_at", "seq")).alias("_r"))
        .select("rdap_link", "_r.*")
    )


def registration_expiry(responses: DataFrame) -> DataFrame:
    """When each registration expires, and the days left at its latest saved look-up.

    The date is that of the last event called ``expiration``: a day, meaning
    midnight UTC, or a time with an offset.  A date that is missing, impossible
    or written otherwise gives NULL.
    """
    events = _items(F.from_json("body", BODY_SCHEMA)["events"], EVENT_SCHEMA)
    date = _last(events, _field_equals("eventAction", "expiration"))["eventDate"]
    found = parse_registration(responses.filter(is_saved()), extra={"date": date})
    latest = found.groupBy("rdap_link").agg(
        F.max_by(F.struct("registrar_name", "fetched_at", "date"), F.struct("fetched_at", "seq")).alias("_r")
    ).select("rdap_link", "_r.*")
    # With an offset in the text, the session's time zone plays no part.
    text = F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat("date", F.lit("T00:00:00Z"))).when(
        F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"), F.col("date")
    )
    expires = F.expr("try_cast(_text AS timestamp)")
    left = F.floor((F.unix_micros("expires_at") - F.unix_micros("checked_at")) / F.lit(86_400_000_000))
    return (
        latest.withColumn("_text", text)
        .select(
            "rdap_link",
            F.expr("substring(rdap_link, instr(rdap_link, '/domain/') + 8)").alias("domain"),
            "registrar_name", F.col("fetched_at").alias("checked_at"), expires.alias("expires_at"),
        )
        .withColumn("days_left", left.cast("long"))
    )


def registration_rows(domain_rows: DataFrame, responses: DataFrame, address: bool = True) -> DataFrame:
    """Domain-table rows joined to their link's chosen response; others drop.

    Output: the domain-table columns, the registration fields, and the chosen
    response's ``fetched_at``/``seq`` plus any input-order columns carried in.
    """
    parsed = earliest_fields(responses, address)
    linked = domain_rows.filter(F.col("rdap_link") != "")
    return linked.join(parsed, "rdap_link", "inner")


def entity_contacts(responses: DataFrame) -> DataFrame:
    """One contact row per top-level entity of each link's chosen response."""
    entities = _entities(F.from_json("body", BODY_SCHEMA)["entities"])
    contacts = F.transform(entities, lambda e: _entity_contact(e, address=True))
    parsed = responses.filter(is_saved()).select("rdap_link", "fetched_at", "seq", contacts.alias("contacts"))
    chosen = parsed.groupBy("rdap_link").agg(F.min_by("contacts", F.struct("fetched_at", "seq")).alias("contacts"))
    return chosen.select("rdap_link", F.posexplode("contacts").alias("pos", "c")).select(
        "rdap_link", "pos", "c.roles", "c.name", "c.email", *[f"c.{a}" for a in ADDRESS_FIELDS]
    )


def distinct_attempts(responses: DataFrame) -> DataFrame:
    """Attempts with repeated ``seq`` (rows written twice) counted once."""
    return responses.dropDuplicates(["seq"])


def body_rejects(responses: DataFrame) -> DataFrame:
    """Status-200 attempts whose body is not a JSON object, with the reason."""
    ok = distinct_attempts(responses).filter(F.col("http_status") == 200)
    reason = (
        F.when(~is_json("body"), F.lit("invalid_json"))
        .when(~is_json_object("body"), F.lit("not_object"))
    )
    return ok.select("seq", "run_id", "rdap_link", reason.alias("reason")).filter(F.col("reason").isNotNull())


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Attempts per server and outcome: saved, bad_body, rate_limited, other_status, error."""
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), F.lit("error"))
        .when((status == 200) & is_json_object("body"), F.lit("saved"))
        .when(status == 200, F.lit("bad_body"))
        .when(status == 429, F.lit("rate_limited"))
        .otherwise(F.lit("other_status"))
    )
    return (
        distinct_attempts(responses)
        .select(server_of(F.col("rdap_link")).alias("server"), outcome.alias("outcome"))
        .groupBy("server", "outcome")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def throttle_flags(responses: DataFrame, threshold: int = 15, block_size: int = 1_000_000) -> DataFrame:
    """Running count of HTTP 429 answers per run and server, in ``seq`` order, flagged from ``threshold`` on."""
    return flag_attempts(distinct_attempts(responses), threshold, block_size)


def flag_attempts(attempts: DataFrame, threshold: int = 15, block_size: int = 1_000_000) -> DataFrame:
    """:func:`throttle_flags` of attempts that each occur once.

    A run/server pair can hold a large share of all attempts (a burst of 429s
    on one server), so the running count is not one window over the pair.
    Rows are cut into ``seq`` blocks of ``block_size``; the window runs inside
    each (run, server, block), and the 429s of all earlier blocks of the pair
    are added from a small per-block table.  ``seq`` is unique per attempt, so
    no window partition holds more than ``block_size`` rows.
    """
    rows = attempts.select(
        "seq", "run_id", server_of(F.col("rdap_link")).alias("server"), "http_status",
        F.floor(F.col("seq") / F.lit(block_size)).cast("long").alias("_block"),
        F.when(F.col("http_status") == 429, F.lit(1)).otherwise(F.lit(0)).alias("_hit"),
    )
    pair = ["run_id", "server"]
    blocks = rows.groupBy(*pair, "_block").agg(F.sum("_hit").alias("_hits"))
    before = Window.partitionBy(*pair).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*pair, "_block", F.coalesce(F.sum("_hits").over(before), F.lit(0)).alias("_carry"))
    within = Window.partitionBy(*pair, "_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.withColumn("_run", F.sum("_hit").over(within))
    out = counted.join(blocks, [*pair, "_block"], "left")
    count = (F.col("_run") + F.coalesce(F.col("_carry"), F.lit(0))).cast("long")
    return out.select(
        "seq", "run_id", "server", "http_status",
        count.alias("rate_limit_count"), (count >= threshold).alias("throttled"),
    )


def saved_links(responses: DataFrame) -> DataFrame:
    """Distinct links with at least one saved attempt."""
    return responses.filter(is_saved()).select("rdap_link").distinct()


def pending_links(domain_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Domain-table rows with a link that has no saved attempt yet."""
    linked = domain_rows.filter(F.col("rdap_link") != "")
    return linked.join(saved_links(responses), "rdap_link", "left_anti").select("domain", "rdap_link")


# The same result stated in SQL (DuckDB) over ``rdap_responses``; used by the tests.

_SERVER_SQL = (
    "CASE WHEN position('/domain/' IN rdap_link) > 0 "
    "THEN substr(rdap_link, 1, position('/domain/' IN rdap_link) - 1) ELSE rdap_link END"
)
_IS_OBJECT_SQL = "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"

FETCH_OUTCOMES_SQL = f"""
WITH a AS (SELECT DISTINCT seq, rdap_link, http_status, body FROM rdap_responses)
SELECT {_SERVER_SQL} AS server,
       CASE WHEN http_status IS NULL THEN 'error'
            WHEN http_status = 200 AND {_IS_OBJECT_SQL} THEN 'saved'
            WHEN http_status = 200 THEN 'bad_body'
            WHEN http_status = 429 THEN 'rate_limited'
            ELSE 'other_status' END AS outcome,
       count(*) AS n
FROM a
GROUP BY ALL
"""

THROTTLE_FLAGS_SQL = f"""
WITH a AS (SELECT DISTINCT seq, run_id, {_SERVER_SQL} AS server, http_status FROM rdap_responses),
     c AS (
        SELECT seq, run_id, server, http_status,
               CAST(sum(CASE WHEN http_status = 429 THEN 1 ELSE 0 END) OVER (
                   PARTITION BY run_id, server ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rate_limit_count
        FROM a)
SELECT seq, run_id, server, http_status, rate_limit_count, rate_limit_count >= 15 AS throttled
FROM c
"""

RDAP_BODY_REJECTS_SQL = """
SELECT DISTINCT seq, run_id, rdap_link,
       CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json' ELSE 'not_object' END AS reason
FROM rdap_responses
WHERE http_status = 200
  AND CASE WHEN body IS NULL THEN true
           WHEN NOT json_valid(body) THEN true
           ELSE json_type(body) <> 'OBJECT' END
"""


# Registration fields compared between a link's first and latest saved response.
CHANGE_FIELDS = ["registrar_name", "nameservers", "secureDNS_delegationSigned", "status"]


def registration_changes(responses: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """For links saved in more than one run: fields whose value changed.

    Bodies are parsed where they are read.  One aggregation on ``rdap_link``
    keeps the fields of the first and of the latest saved attempt (by
    ``fetched_at``, then ``seq``) and the smallest and largest run.  One row per
    link and changed field.
    """
    fields = fields or CHANGE_FIELDS
    order = F.struct("fetched_at", "seq")
    parsed = parse_registration(responses.filter(is_saved()), extra={"run_id": F.col("run_id")})
    values = F.struct(*[F.col(f).cast("string").alias(f) for f in fields])
    ends = (
        parsed.groupBy("rdap_link")
        .agg(
            F.min_by(values, order).alias("first"), F.max_by(values, order).alias("last"),
            F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"),
        )
        # Two or more runs exactly when the smallest and largest run differ.
        .filter(F.col("first_run") != F.col("last_run"))
    )
    changes = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col("first")[f].alias("first_value"), F.col("last")[f].alias("latest_value"))
        for f in fields
    ])
    return ends.select("rdap_link", F.inline(changes)).filter(~F.col("first_value").eqNullSafe(F.col("latest_value")))
