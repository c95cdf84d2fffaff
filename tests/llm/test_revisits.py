"""Tests for WARC revisit resolution. All URLs and archive records are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.llm.corpora import create_df
from topicloom.llm.http import canonicalize_url
from topicloom.llm.revisits import resolve_revisits

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
RECORDS_SCHEMA = (
    "record_id string, warc_type string, target_uri string, second bigint, profile string, truncated string, "
    "http_head string, payload string"
)


def make_response(
    name, url, timestamp, *headers, status=200, truncated=None, payload="body"
):
    return (
        name,
        "response",
        url,
        timestamp,
        None,
        truncated,
        "\r\n".join([f"HTTP/1.1 {status} X", *headers]),
        payload,
    )


def make_revisit(name, url, timestamp, *headers):
    return (
        name,
        "revisit",
        url,
        timestamp,
        REVISIT_PROFILE,
        None,
        "\r\n".join(["HTTP/1.1 304 Not Modified", *headers]),
        None,
    )


def resolve_records(spark, records):
    archive_df = create_df(spark, records, RECORDS_SCHEMA).withColumns(
        {"warc_date": timestamp_seconds("second"), "url": lit(1)}
    )
    return resolve_revisits(archive_df).collect()


def test_canonicalizes_urls(spark):
    expected = {
        " <HTTP://Example.COM.:80> ": "http://example.com/",
        "https://example.com:443/A/./b/../c?z=1&utm_source=x&a=2&#top": "https://example.com/A/c?a=2&z=1",
        "https://example.com:80/a//b/..": "https://example.com:80/a//",
        "http://example.com/%7Euser/%2f%e9/100%?q=%41%zz": "http://example.com/~user/%2F%E9/100%?q=A%zz",
        "http://example.com/../?": "http://example.com/",
        "dns:example.com": "dns:example.com",
        " ": None,
        None: None,
    }
    urls_df = create_df(spark, [(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == expected
    )


def test_cache_validators_determine_outcome(spark):
    last_modified = "Last-Modified: Sun, 06 Nov 1994 08:49:37 GMT"
    last_modified_rfc850 = "last-modified: Sunday, 06-Nov-94 08:49:37 GMT"
    cases = [
        (['ETag: "a"'], ['etag:"a" '], "validated"),
        (['ETag: "a"'], ['ETag: W/"a"'], "validated"),
        (['ETag: W/"a"'], ['ETag: "a"'], "mismatch"),
        (['ETag: "a"', last_modified], ['ETag: "b"', last_modified], "mismatch"),
        (['ETag: "a"', last_modified], [last_modified_rfc850], "validated"),
        ([last_modified], [last_modified.replace("37", "38")], "mismatch"),
        (['ETag: "a"'], [last_modified], "unverified"),
    ]
    records = []
    for i, (stored_headers, revisit_headers, _) in enumerate(cases):
        records += [
            make_response("r", f"http://x/{i}", 1, *stored_headers),
            make_revisit(str(i), f"HTTP://X/{i}#", 2, *revisit_headers),
        ]
    rows = sorted(resolve_records(spark, records))
    assert [row.outcome for row in rows] == [outcome for _, _, outcome in cases]
    assert all(
        (row.payload is None) == (row.headers is None) == (row.outcome == "mismatch")
        for row in rows
    )


def test_only_permitted_headers_are_merged(spark):
    stored_headers = [
        "Content-Length: 4",
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Old: kept",
        "X-Hop: 1",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "SET-COOKIE: c",
        "Connection: close, X-Hop",
        "X-Hop: 2",
        "X-New: folded\r\n\tline",
    ]
    large_payload = "x" * 3_000_000
    (row,) = resolve_records(
        spark,
        [
            make_response("r", "http://x/", 1, *stored_headers, payload=large_payload),
            make_revisit("v", "http://x/", 2, *revisit_headers),
        ],
    )
    assert row.payload == large_payload
    assert [": ".join(entry) for entry in row.headers] == [
        "content-length: 4",
        "content-type: text/html",
        "x-old: kept",
        "x-hop: 1",
        "set-cookie: c",
        "x-new: folded line",
    ]


def test_as_of_join_matches_brute_force_with_skewed_url_ties_and_nulls(spark):
    rng, records = random.Random(1), []
    for i in range(900):
        url = rng.choice(
            ["http://hot/", "http://hot/", f"http://x/{rng.randrange(20)}", None]
        )
        timestamp = None if i % 50 == 0 else rng.randrange(60)
        if rng.random() < (0.02 if url == "http://hot/" else 0.5):
            overrides = rng.choice(
                [
                    {},
                    {},
                    {},
                    {"status": 206},
                    {"truncated": "length"},
                    {"payload": None},
                ]
            )
            records.append(
                make_response(
                    f"{i:03}", url, timestamp, **({"payload": f"body {i}"} | overrides)
                )
            )
        else:
            records.append(
                make_revisit(None if i % 40 == 0 else f"{i:03}", url, timestamp)
            )
    records += records[:30]

    expected = Counter()
    complete_responses = [
        r
        for r in records
        if r[6].startswith("HTTP/1.1 200")
        and not r[5]
        and None not in (r[2], r[3], r[7])
    ]
    for record_id, _, url, timestamp, *_ in (
        record for record in records if record[1] == "revisit"
    ):
        candidates = [
            (r[3], r[0], r[7])
            for r in complete_responses
            if r[2] == url and timestamp is not None and r[3] < timestamp
        ]
        expected[
            (
                (record_id, "unverified", *max(candidates)[1:])
                if candidates
                else (record_id, "orphan", None, None)
            )
        ] += 1
    digest_revisit = (
        "d",
        "revisit",
        "http://hot/",
        70,
        "identical-payload-digest",
        None,
        "HTTP/1.1 200 OK",
        None,
    )
    rows = resolve_records(spark, [*records, digest_revisit, (None,) * 8])
    assert (
        Counter(
            (row.record_id, row.outcome, row.response_id, row.payload) for row in rows
        )
        == expected
    )


def test_empty_archive(spark):
    assert resolve_records(spark, []) == []
