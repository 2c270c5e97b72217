"""String, URL and JSON expressions, all JVM-side built-ins.

``strip`` removes leading and trailing Unicode white space (tabs, CR, no-break
spaces and the ASCII separators U+001C..U+001F included), which is what
``str.strip`` does; Spark's ``trim`` only removes spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII file/group/record/unit separators.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

# scheme "://" authority; the authority ends at the first '/', '?' or '#'.
_AUTHORITY_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"
# Host part of the authority: user information and port removed.
_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Leading and trailing white space removed; NULL stays NULL."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def after_last_dot(c: Column | str) -> Column:
    """Text after the last '.', or '' when there is no dot (or it ends in one)."""
    c = _col(c)
    return F.when(F.instr(c, ".") > 0, F.substring_index(c, ".", -1)).otherwise(F.lit(""))


def strip_one_trailing_dot(c: Column | str) -> Column:
    """Remove a single trailing '.' (a fully qualified DNS name's root)."""
    return F.regexp_replace(_col(c), r"\.$", "")


def literal_prefix_pattern(prefix: Column) -> Column:
    """Regex that matches ``prefix`` literally, then runs to white space.

    The prefix is quoted with \\Q..\\E, escaping any \\E inside it, so dots in a
    domain only match dots.
    """
    quoted = F.concat(
        F.lit("\\Q"), F.replace(prefix, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E")
    )
    return F.concat(quoted, F.lit("[^\\s]*"))


def url_authority(c: Column | str) -> Column:
    """``host[:port]`` of an absolute URL; '' for URLs without one."""
    return F.regexp_extract(_col(c), _AUTHORITY_PATTERN, 1)


def url_host(c: Column | str) -> Column:
    """Lower-cased host of an absolute URL, without user information or port."""
    return F.lower(F.regexp_extract(_col(c), _HOST_PATTERN, 1))


def is_json(c: Column | str) -> Column:
    """True when the whole text is one valid JSON value.

    Spark's parser stops at the end of the first value, so the text is parsed
    inside a list and inside an object: what follows the value breaks one of them.
    """
    strict = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), "array<string>", strict)
    held = F.from_json(F.concat(F.lit('{"x":'), _col(c), F.lit("}")), "x string", strict)["x"]
    null = F.trim(_col(c)) == "null"
    return F.coalesce((F.size(listed) == 1) & (held.isNotNull() | null), F.lit(False))


def is_json_object(c: Column | str) -> Column:
    """True when the text is valid JSON whose top-level value is an object."""
    return is_json(c) & F.coalesce(_col(c).rlike(r"^[ \t\r\n]*\{"), F.lit(False))
