"""Column expressions for URL host extraction and canonicalisation that tolerate malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Skips the scheme and user info, then captures the host, port, path and query.
_URL_PATTERN = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)(?:\?([^#]*))?"
# Tracking parameters identify the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.btrim(url, F.lit("<> \t\r\n")), _URL_PATTERN, group)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without a leading `www.` or trailing dot, or null if there is no host."""
    return F.nullif(
        F.regexp_replace(F.lower(_extract_url_part(url, 1)), r"^www\.|\.$", ""),
        F.lit(""),
    )


def canonicalize_url(url: Column | str) -> Column:
    """Return a canonical form shared by URLs that web archives treat as the same page, or null if there is no host.

    Drops the scheme, user info, default port, trailing slash, fragment and tracking parameters, and sorts
    the remaining query parameters. The case of paths and parameters is preserved.
    """
    port = F.regexp_replace(_extract_url_part(url, 2), r"^:(80|443)?$", "")
    path = F.regexp_replace(_extract_url_part(url, 3), r"/$", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 4), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(extract_host(url), port, F.concat_ws("?", path, query))
