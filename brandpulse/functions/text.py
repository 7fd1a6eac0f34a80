"""Case-insensitive text tests and URL cleaning, as built-in column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def regex_search(value: Column, pattern: str) -> Column:
    """True where ``pattern`` matches anywhere in ``value``, ignoring case."""
    return F.coalesce(value.rlike("(?i)" + pattern), F.lit(False))


def contains_text(value: Column, text: str) -> Column:
    """True where ``value`` contains ``text`` literally, ignoring case.

    No character of ``text`` has pattern meaning (``_`` matches only ``_``).
    """
    return F.coalesce(F.contains(F.lower(value), F.lower(F.lit(text))), F.lit(False))


def any_of(*conditions: Column) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def all_of(*conditions: Column) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def clean_url(path: Column) -> Column:
    """Catalog key of a raw page path.

    Drops a leading ``scheme://host`` (keeping from the next ``/``), cuts at
    the first ``?`` or ``#``, removes trailing slashes, lower-cases, and maps
    an empty result to ``/``. Applying it twice changes nothing.
    """
    no_host = F.regexp_replace(path, r"^[A-Za-z]+://[^/]*", "")
    no_query = F.regexp_replace(no_host, r"(?s)[?#].*$", "")
    no_slash = F.regexp_replace(no_query, r"/+$", "")
    lowered = F.lower(no_slash)
    return F.when(path.isNull(), F.lit(None)).when(lowered == "", F.lit("/")).otherwise(lowered)


def clean_url_py(path: str | None) -> str | None:
    """Plain-Python statement of :func:`clean_url`, for checks and callers."""
    if path is None:
        return None
    out = re.sub(r"^[A-Za-z]+://[^/]*", "", path)
    out = re.split(r"[?#]", out, maxsplit=1)[0]
    out = out.rstrip("/").lower()
    return out or "/"
