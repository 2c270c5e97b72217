"""Column expressions shared by the jobs."""

from site_census.functions.text import (
    after_last_dot,
    is_json_object,
    literal_prefix_pattern,
    strip,
    strip_one_trailing_dot,
    url_authority,
    url_host,
)

__all__ = [
    "after_last_dot",
    "is_json_object",
    "literal_prefix_pattern",
    "strip",
    "strip_one_trailing_dot",
    "url_authority",
    "url_host",
]
