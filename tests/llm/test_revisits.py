"""Tests for WARC revisit resolution on a synthetic crawl."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from cyclewatch.llm.revisits import RECORDS_SCHEMA, resolve_revisits
from cyclewatch.llm.urls import canonicalize_url
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)

_REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"


def _make_record(
    record_id,
    warc_type,
    url,
    minute,
    headers=(("ETag", '"1"'),),
    status=None,
    profile=None,
    truncated=None,
):
    date = (
        None
        if minute is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)
    )
    status, payload = (
        (status or 200, record_id.encode())
        if warc_type == "response"
        else (status or 304, None)
    )
    return (
        record_id,
        warc_type,
        profile and _REVISIT_PROFILE_PREFIX + profile,
        url,
        date,
        status,
        headers and list(headers),
        truncated,
        payload,
    )


def test_canonicalizes_urls(spark):
    expected = {
        "<HTTPS://user@WWW.Example.org.:443/Path/?b=2&utm_source=x&a=1#top>": "example.org/Path?a=1&b=2",
        "http://example.org": "example.org",
        "http://example.org:8080/?": "example.org:8080",
        "http://[::1]:80/a@b?c=/d": "[::1]/a@b?c=/d",
        "/no/host": None,
        "": None,
        None: None,
    }
    urls_df = table(spark, "url string", [(url,) for url in expected])
    assert dict(urls_df.select("url", canonicalize_url("url")).collect()) == expected


def test_revisit_resolves_to_latest_prior_full_response(spark):
    rng = random.Random(11)
    records = [
        _make_record(
            f"{i:04}",
            warc_type,
            f"http://{rng.choice(['hot', 'hot', i % 40])}/",
            rng.randint(-900, 900),
        )
        for i, warc_type in enumerate(
            rng.choices(["response", "revisit"], [1, 12], k=900)
        )
    ]
    responses = [record for record in records if record[1] == "response"]
    rows = collect_sorted_rows(
        resolve_revisits(table(spark, RECORDS_SCHEMA, records + responses)), "record_id"
    )
    assert len(rows) == len(records) - len(responses)
    for row in rows:
        candidates = [
            (resp[4], resp[0])
            for resp in responses
            if resp[3] == row["target_uri"] and resp[4] < row["warc_date"]
        ]
        _, original_id = max(candidates, default=(None, None))
        assert (row["original_id"], row["payload"]) == (
            original_id,
            original_id and original_id.encode(),
        )


def test_validators_header_merging_and_edge_case_records(spark):
    stored_headers = [
        ("ETag", '"1"'),
        ("Last-Modified", "Mon"),
        ("Content-Length", "9"),
        ("Link", "a"),
        ("link", "b"),
    ]
    stored_headers += [("Server", "old"), ("Transfer-Encoding", "chunked")]
    revisit_headers = [
        ("etag", ' W/"1"'),
        ("LINK", "c"),
        ("Link", "d"),
        ("content-length", "0"),
        ("Connection", "close, X-Hop"),
    ]
    revisit_headers += [("X-Hop", "1"), (None, "nameless"), None]
    records = [
        _make_record("page" * 500_000, "response", "http://a/", 1, stored_headers),
        _make_record("error", "response", "http://a/", 2, status=500),
        _make_record("cut", "response", "http://a/", 3, truncated="length"),
        _make_record(
            "1 weak tag",
            "revisit",
            "https://www.A#x",
            9,
            revisit_headers,
            profile="server-not-modified",
        ),
        _make_record("2 date", "revisit", "http://a/", 9, [("Last-Modified", "Mon")]),
        _make_record(
            "3 other tag",
            "revisit",
            "http://a/",
            9,
            [("ETag", '"2"'), ("Last-Modified", "Mon")],
        ),
        _make_record("4 nothing", "revisit", "http://a/", 9, None),
        _make_record("5 same instant", "revisit", "http://a/", 1),
        _make_record("6 no url", "revisit", None, 9),
        _make_record("7 no date", "revisit", "http://a/", None),
        _make_record("7 no date", "revisit", "http://a/", None),
        _make_record(
            "other profile",
            "revisit",
            "http://a/",
            9,
            profile="identical-payload-digest",
        ),
        (None,) * 9,
    ]
    archive_df = with_conflicting_columns(
        table(spark, RECORDS_SCHEMA, records)
    ).selectExpr("*", "1 AS resolution")
    rows = collect_sorted_rows(resolve_revisits(archive_df), "record_id")
    resolutions = [
        "resolved",
        "resolved",
        "validator_mismatch",
        "unvalidated",
        *["no_original"] * 4,
    ]
    assert [row["resolution"] for row in rows] == resolutions
    assert [(row["http_status"], len(row["payload"] or "")) for row in rows] == [
        (200, 2_000_000)
    ] * 2 + [(304, 0)] * 6
    assert [tuple(header.values()) for header in rows[0]["http_headers"]] == [
        *stored_headers[1:3],
        stored_headers[5],
        *revisit_headers[:3],
    ]
    assert_conflicting_columns_preserved(rows)
    assert (
        collect_sorted_rows(
            resolve_revisits(archive_df, trust_unvalidated=True), "record_id"
        )[3]["resolution"]
        == "resolved"
    )


def test_empty_archive_has_no_revisits(spark):
    assert resolve_revisits(table(spark, RECORDS_SCHEMA, [])).isEmpty()
