"""The domain table: list lines, TLDs, registration servers and look-up links.

Stage 1 of the pipeline.  Lines come from :mod:`site_census.sources.archives`;
the TLD-to-server map is flattened from the registration bootstrap document
and broadcast (its size is bounded by the number of TLDs and is checked).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from site_census.functions.text import after_last_dot, strip
from site_census.operators.ordering import global_rank
from site_census.session import checkpoint

BOOTSTRAP_SCHEMA = "services array<array<array<string>>>"
DOMAIN_TABLE_COLUMNS = ["domain", "count", "tld", "rdap", "rdap_link"]
# Input order of the domain table: list position, then bootstrap service order.
DOMAIN_ORDER = ["archive", "member", "line_no", "service_pos"]
# Issue names of list-line validation, in the order they are checked.
LINE_ISSUES = [
    "upper_case",
    "trailing_dot",
    "no_dot",
    "non_ascii",
    "bad_character",
    "too_long",
    "long_label",
    "empty_label",
]
# Longest host name and longest label allowed in DNS.
MAX_NAME_LENGTH = 253
MAX_LABEL_LENGTH = 63


def with_tld(df: DataFrame, col: str = "domain") -> DataFrame:
    """Add ``tld``: text after the last dot, '' without one; no suffix rules."""
    return df.withColumn("tld", after_last_dot(col))


def rdap_server_rows(bootstrap: DataFrame) -> DataFrame:
    """One row per service and TLD of the bootstrap ``body``: ``tld, rdap, service_pos``.

    ``rdap`` is the service's first URL as written, NULL when it lists none.
    A TLD listed by two services gives two rows; invalid JSON gives none.
    """
    services = bootstrap.select(F.from_json("body", BOOTSTRAP_SCHEMA).alias("doc")).select(
        F.posexplode("doc.services").alias("service_pos", "service")
    )
    return services.select(
        F.explode(F.get("service", 0)).alias("tld"),
        F.get(F.get("service", 1), 0).alias("rdap"),
        F.col("service_pos"),
    )


def rdap_server_map(bootstrap: DataFrame) -> DataFrame:
    """The TLD-to-registration-server map: ``tld, rdap``."""
    return rdap_server_rows(bootstrap).select("tld", "rdap")


def with_rdap_link(df: DataFrame) -> DataFrame:
    """Add ``rdap_link``: server URL without trailing '/', '/domain/', domain."""
    link = F.concat(F.regexp_replace("rdap", "/+$", ""), F.lit("/domain/"), F.col("domain"))
    return df.withColumn("rdap_link", F.when(F.col("rdap").isNull(), F.lit("")).otherwise(link))


def join_rdap_servers(domains: DataFrame, servers: DataFrame) -> DataFrame:
    """Left join on ``tld`` (exact): NULL ``rdap`` when unmapped, one row per server."""
    return domains.join(servers, "tld", "left")


def domain_link_rows(lines: DataFrame, servers: DataFrame, materialized: bool = False) -> DataFrame:
    """The domain table with its input-order columns.

    ``lines`` are domain lines (``archive, member, line_no, domain``); ``servers``
    come from :func:`rdap_server_rows`.  ``count`` is the number of lines in
    the whole input, the same on every row.  The lines are materialised first
    (unless ``materialized`` says they already are) so that counting them does
    not unpack the archives twice.
    """
    if not materialized:
        lines = checkpoint(lines)
    total = lines.count()
    rows = join_rdap_servers(with_tld(lines), servers)
    rows = with_rdap_link(rows.withColumn("count", F.lit(total).cast("long")))
    return rows.select(*DOMAIN_TABLE_COLUMNS, *DOMAIN_ORDER)


def require_key(df: DataFrame, col: str = "domain") -> DataFrame:
    """Rows whose key is neither NULL nor blank, with the key stripped."""
    return df.withColumn(col, strip(F.col(col))).filter(F.col(col).isNotNull() & (F.col(col) != ""))


def without_invalid_bytes(text: Column) -> Column:
    """Text whose bytes that are no UTF-8 are dropped; a replacement character that the text itself holds stays.

    Spark can only turn such bytes into replacement characters, so genuine ones are set aside first.
    """
    mark = "\ue000"
    for old, new in ((mark, mark + "a"), ("\ufffd", mark + "b")):
        text = F.replace(text, F.lit(old), F.lit(new))
    text = F.make_valid_utf8(text)
    for old, new in (("\ufffd", ""), (mark + "b", "\ufffd"), (mark + "a", mark)):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def domain_list(text_lines: DataFrame, col: str = "value") -> DataFrame:
    """Domains of a plain-text list (``spark.read.text``): stripped, blanks dropped.

    Duplicates and case are kept; bytes that are no UTF-8 are dropped.
    """
    return require_key(text_lines.select(without_invalid_bytes(F.col(col)).alias("domain")), "domain")


def merge_lists(*frames: DataFrame) -> DataFrame:
    """Union of several lists or stage outputs, duplicates kept, matched by column name."""
    merged = frames[0]
    for other in frames[1:]:
        merged = merged.unionByName(other)
    return merged


def listed_names(archive_domains: DataFrame, text_domains: DataFrame) -> DataFrame:
    """One row per name of two kinds of lists, whatever its case: ``domain, tld, archive_lines, text_lines``.

    ``domain`` is the spelling that comes first in binary order.
    """
    lines = merge_lists(
        require_key(archive_domains).select("domain", F.lit(1).alias("archive"), F.lit(0).alias("text")),
        require_key(text_domains).select("domain", F.lit(0).alias("archive"), F.lit(1).alias("text")),
    )
    names = lines.groupBy(F.lower("domain").alias("_name")).agg(
        F.min("domain").alias("domain"), F.sum("archive").alias("archive_lines"), F.sum("text").alias("text_lines")
    )
    return with_tld(names).select("domain", "tld", "archive_lines", "text_lines")


def seed_urls(lines: DataFrame) -> DataFrame:
    """Start URLs per distinct domain: ``https://`` for crawls; audits keep a scheme."""
    has_scheme = F.col("domain").startswith("http://") | F.col("domain").startswith("https://")
    return (
        lines.select("domain")
        .distinct()
        .select(
            "domain",
            F.concat(F.lit("https://"), "domain").alias("crawl_url"),
            F.when(has_scheme, F.col("domain")).otherwise(F.concat(F.lit("http://"), "domain")).alias("audit_url"),
        )
    )


def priority_tier(domain: Column, tld: str = "nl", tiers: int = 3) -> Column:
    """0 for ``label.<tld>``, 1 for deeper names under ``.<tld>``, 2 otherwise (case-sensitive).

    With ``tiers=2`` every name under ``.<tld>`` is tier 0 and the rest tier 1.
    """
    if tiers == 2:
        return F.when(domain.endswith(f".{tld}"), F.lit(0)).otherwise(F.lit(1))
    return (
        F.when(domain.rlike(rf"^[^.]+\.{tld}$"), F.lit(0))
        .when(domain.endswith(f".{tld}"), F.lit(1))
        .otherwise(F.lit(2))
    )


def priority_order(lines: DataFrame, tld: str = "nl", tiers: int = 3) -> DataFrame:
    """Rank lines for fetching: tier first, list order within a tier."""
    tiered = lines.withColumn("tier", priority_tier(F.col("domain"), tld, tiers))
    order = [F.col("tier"), F.col("archive"), F.col("member"), F.col("line_no")]
    return global_rank(tiered, order).select("archive", "member", "line_no", "domain", "tier", "rank")


def line_issues(domain: Column) -> Column:
    """Array of the validation issues that apply to a domain line."""
    checks = {
        "upper_case": domain.rlike("[A-Z]"),
        "trailing_dot": domain.endswith("."),
        "no_dot": ~domain.contains("."),
        "non_ascii": domain.rlike(r"[^\x{00}-\x{7F}]"),
        "bad_character": domain.rlike(r"[\x{00}-\x{7F}&&[^a-zA-Z0-9.\-]]"),
        "too_long": F.length(domain) > MAX_NAME_LENGTH,
        "long_label": F.exists(F.split(domain, r"\."), lambda label: F.length(label) > MAX_LABEL_LENGTH),
        "empty_label": domain.contains("..") | domain.startswith("."),
    }
    flagged = F.array(*[F.when(checks[name], F.lit(name)) for name in LINE_ISSUES])
    return F.filter(flagged, lambda x: x.isNotNull())


def list_line_issues(lines: DataFrame) -> DataFrame:
    """One row per domain line and issue; clean lines give no row."""
    return lines.select(
        "archive", "member", "line_no", "domain", F.explode(line_issues(F.col("domain"))).alias("issue")
    )


def duplicate_list_entries(lines: DataFrame) -> DataFrame:
    """Domains on two or more lines: number of lines and of distinct archives."""
    return (
        lines.groupBy("domain")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("archive").alias("archives"))
        .filter(F.col("occurrences") >= 2)
    )


def first_rows(rows: DataFrame, key: str, order: list[str], ignore_case: bool = False) -> DataFrame:
    """One row per non-NULL ``key``: the first in ``order``.

    With ``ignore_case``, keys that differ only in case are one, as in a database
    whose text columns ignore case; the row keeps its own spelling.

    ``min_by`` over a struct of the columns is a partial aggregate, so a key
    repeated on a third of all rows is combined map-side before the shuffle.
    """
    group = F.collate(F.col(key), "UTF8_LCASE") if ignore_case else F.col(key)
    payload = [c for c in rows.columns if ignore_case or c != key]
    first = rows.filter(F.col(key).isNotNull()).groupBy(group.alias("_key")).agg(
        F.min_by(F.struct(*payload), F.struct(*order)).alias("_first")
    )
    return first.select("_first.*") if ignore_case else first.select(F.col("_key").alias(key), "_first.*")
