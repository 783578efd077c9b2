"""Resolve the not-modified revisit records of a web archive (WARC, ISO 28500).

When a server responds with 304 Not Modified, a crawler stores only the headers. The page is reconstructed from
the latest earlier full response for the URL, provided the cache validators match, and its headers are updated
following the HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.llm.frames import pack_row, store, unpack_row
from cyclewatch.llm.skew import SALT, max_before, salt_hot_keys, skew_join
from cyclewatch.llm.urls import canonicalize_url

HEADERS_SCHEMA = "array<struct<name: string, value: string>>"
RECORDS_SCHEMA = (
    "record_id string, warc_type string, profile string, target_uri string, warc_date timestamp, "
    f"http_status int, http_headers {HEADERS_SCHEMA}, truncated string, payload binary"
)

# Connection-specific headers, which are dropped from the merged result.
_HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# Headers that describe the stored payload, so a response without a body must not overwrite them.
_CONTENT_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
_MICROSECONDS_PER_HOUR = 3_600_000_000


def _get_header_name(header: Column) -> Column:
    return F.lower(F.trim(header["name"]))


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: _get_header_name(header) == name)["value"]


def _filter_end_to_end_headers(headers: Column) -> Column:
    """Drop unnamed and hop-by-hop headers, including those listed in `Connection`."""
    headers = F.coalesce(headers.cast(HEADERS_SCHEMA), F.array().cast(HEADERS_SCHEMA))
    connection_options = F.split(
        F.lower(F.trim(F.array_join(_get_header_values(headers, "connection"), ","))),
        r"\s*,\s*",
    )

    def drop_headers(names: Column) -> Column:
        return F.filter(
            headers, lambda header: ~F.array_contains(names, _get_header_name(header))
        )

    return F.transform(
        F.array(F.concat(connection_options, F.lit(["", *_HOP_BY_HOP_HEADERS]))),
        drop_headers,
    )[0]


def _extract_cache_validators(headers: Column) -> Column:
    """Return the ETag (without its weak `W/` prefix) and Last-Modified value, each null if missing or blank."""
    first_values = (
        F.get(_get_header_values(headers, name), 0)
        for name in ("etag", "last-modified")
    )
    etag, last_modified = (F.nullif(F.trim(value), F.lit("")) for value in first_values)
    return F.struct(
        F.regexp_replace(etag, "^W/", "").alias("tag"),
        F.lower(last_modified).alias("modified"),
    )


def _merged(stored_headers: Column, revisit_headers: Column) -> Column:
    """Append the revisit's headers, except `_CONTENT_HEADERS`, replacing stored headers of the same name."""

    def apply_updates(updates: Column) -> Column:
        unchanged = F.filter(
            stored_headers,
            lambda old: ~F.exists(
                updates, lambda new: _get_header_name(new) == _get_header_name(old)
            ),
        )
        return F.concat(unchanged, updates)

    return F.transform(
        F.array(
            F.filter(
                revisit_headers,
                lambda header: ~_get_header_name(header).isin(*_CONTENT_HEADERS),
            )
        ),
        apply_updates,
    )[0]


def _get_latest_responses(captures: DataFrame) -> DataFrame:
    """Return the time of the latest earlier response, as `original_time`, for each revisit `url` and `time`.

    Captures with the same timestamp are combined before the shuffle, and each URL's timestamps are sorted in
    hourly blocks, so a heavily polled page does not overload a single task.
    """
    capture_times = captures.groupBy("url", "time").agg(
        F.max(F.when(F.col("full"), F.col("time"))).alias("answered"),
        F.count_if(~F.col("full")).alias("revisits"),
    )
    capture_times = store(
        capture_times.withColumn("hour", F.expr(f"time DIV {_MICROSECONDS_PER_HOUR}")),
        "instants",
    )
    latest = max_before(capture_times, ["url"], ["hour"], ["time"], "answered").where(
        "revisits > 0"
    )
    return store(
        latest.select(
            "url", "time", "revisits", F.col("before").alias("original_time")
        ),
        "latest",
    )


def resolve_revisits(records: DataFrame, trust_unvalidated: bool = False) -> DataFrame:
    """Resolve each not-modified revisit in `records` (see `RECORDS_SCHEMA`) against its original response.

    A revisit qualifies if it has the profile `server-not-modified`, or no profile and status 304. Its original
    is the latest strictly earlier response with the same canonical URL (see `canonicalize_url`) that has status
    200, has a payload and is not `truncated`. Timestamp ties are broken by the greatest id, then payload.
    The result adds `canonical_url`, `original_id`, `original_date` and a `resolution`:

    - `resolved`: the ETags match or, if either is missing, the Last-Modified values do. The row gets
      status 200, the original's full payload, and the merged headers.
    - `validator_mismatch`: the validators differ, so the server confirmed a version missing from the archive.
    - `unvalidated`: neither validator is present in both records. `trust_unvalidated` resolves these too.
    - `no_original`: there is no earlier full response, or the revisit's URL or date is null.

    Unresolved rows keep their own status, headers and payload. Null headers are treated as empty.
    Duplicate revisits are preserved, and responses are deduplicated. Other columns pass through, unless an
    output column has the same name. Empty input produces an empty result.
    """
    warc_type = F.lower(F.trim("warc_type"))
    status = F.col("http_status")
    headers = F.col("http_headers")
    is_not_modified = F.coalesce(
        F.trim("profile").endswith("server-not-modified"), status == 304
    )
    is_full_response = (status == 200) & F.isnull("truncated") & F.isnotnull("payload")
    key_columns = {
        "url": canonicalize_url("target_uri"),
        "time": F.unix_micros(F.col("warc_date").cast("timestamp")),
    }

    revisits = store(
        pack_row(
            records.where((warc_type == "revisit") & is_not_modified), **key_columns
        ),
        "revisits",
    )
    responses = records.where((warc_type == "response") & is_full_response).select(
        *(column.alias(name) for name, column in key_columns.items()),
        "record_id",
        "warc_date",
        "http_headers",
        "payload",
    )
    response_times = responses.select("url", "time", F.lit(True).alias("full")).dropna()
    latest = _get_latest_responses(
        response_times.union(revisits.select("url", "time", F.lit(False)))
    )
    revisits = revisits.withColumn("own_id", F.col("row.record_id"))
    revisits = store(
        skew_join(revisits, latest, ["url", "time"], ["own_id"], "left", "revisits"),
        "dated-revisits",
    )

    join_keys = ["url", "original_time"]
    revisits, responses = salt_hot_keys(
        revisits,
        responses.withColumnRenamed("time", join_keys[1]),
        join_keys,
        ["own_id", "time"],
    )
    dedup_window = Window.partitionBy(*join_keys, SALT).orderBy(
        F.desc("record_id"), F.desc("payload"), F.desc("http_headers")
    )
    responses = responses.withColumn(
        "preference", F.row_number().over(dedup_window)
    ).where("preference = 1")
    joined = revisits.join(responses, [*join_keys, SALT], "left").withColumns(
        {
            "old": _extract_cache_validators(headers),
            "new": _extract_cache_validators(F.col("row.http_headers")),
        }
    )

    validators_match = F.coalesce(
        F.col("old.tag") == F.col("new.tag"),
        F.col("old.modified") == F.col("new.modified"),
    )
    resolution = (
        F.when(F.isnull("original_time"), "no_original")
        .when(F.coalesce(validators_match, F.lit(trust_unvalidated)), "resolved")
        .when(validators_match.isNull(), "unvalidated")
        .otherwise("validator_mismatch")
    )

    def replace_if_resolved(value: Column, name: str) -> Column:
        return F.when(F.col("resolution") == "resolved", value).otherwise(
            F.col("row")[name]
        )

    return unpack_row(
        joined.withColumn("resolution", resolution),
        http_status=replace_if_resolved(F.lit(200), "http_status"),
        http_headers=replace_if_resolved(
            _merged(
                _filter_end_to_end_headers(headers),
                _filter_end_to_end_headers(F.col("row.http_headers")),
            ),
            "http_headers",
        ),
        payload=replace_if_resolved(F.col("payload"), "payload"),
        canonical_url=F.col("url"),
        resolution=F.col("resolution"),
        original_id=F.col("record_id"),
        original_date=F.col("warc_date"),
    )
