"""Test WARC archives: lossless round trips, compatibility with an independent reader and merged index order.

The pages and the corrupt record in this module are synthetic test data.
"""

import base64
import datetime
import gzip
import hashlib
import heapq
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    prose,
    with_placeholder_columns,
)
from tests.support import create_df, table_rows
from wattledger.llm import queries
from wattledger.llm.capture_index import (
    with_capture_history,
    get_url_history,
    loser_tree_merge,
    merge_runs,
    url_key,
)
from wattledger.llm.warc import (
    parse_record,
    read_records,
    resolve_revisits,
    write_archives,
)

NOON = datetime.datetime(2025, 3, 9, 12)


def create_pages_df(spark, rows):
    row_dicts = [
        dict(zip(("page_id", "url", "html", "fetched_at"), row)) for row in rows
    ]
    return create_df(
        spark,
        "page_id bigint, url string, html string, fetched_at timestamp_ntz",
        row_dicts,
    ).repartition(3)


def scan_archive(path: Path) -> list[dict]:
    """Return the header fields of each WARC record, parsed independently of the reader under test."""
    records = []
    with gzip.open(path) as file:
        while version := file.readline():
            assert version == b"WARC/1.1\r\n"
            records.append(
                dict(
                    line[:-2].decode().split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
            )
            file.read(int(records[-1]["Content-Length"]))
            assert file.read(4) == b"\r\n\r\n"
    return records


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merge_matches_heapq_merge(runs):
    assert list(loser_tree_merge(runs)) == list(heapq.merge(*runs))


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "http://www.Example.com:80/A/?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "https://guest@example.com/a?x=1&y=2": "com,example)/a?x=1&y=2",
        "https://shop.example.com:8080": "com,example,shop:8080)/",
        "URN:page:1": "urn:page:1",
        "": "",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


def test_round_trips_edge_case_long_and_duplicate_pages(spark, tmp_path):
    warc_like_body = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    bodies = dict(
        enumerate([*EDGE_CASE_TEXTS, prose(1, 500_000), *[warc_like_body] * 3])
    )
    urls = [
        None,
        "",
        "http://example.com/a\r\nWARC-Type: forged",
        "http://example.com/ä b",
    ]
    rows = [(page_id, urls[page_id % 4], html) for page_id, html in bodies.items()]
    pages_df = with_placeholder_columns(
        create_pages_df(spark, [*rows, rows[3], (None, "", "no id")]),
        "payload",
        "file",
        "original",
    )
    runs_df = write_archives(pages_df, str(tmp_path / "a crawl"))
    records = collect_by_id(
        resolve_revisits(read_records(runs_df), ["payload"]).select(
            "page_id", "payload", "refers_to"
        )
    )
    assert {
        page_id: row.payload.decode() for page_id, row in records.items()
    } == bodies | {0: ""}
    assert {
        page_id: row.refers_to for page_id, row in records.items() if row.refers_to
    } == {0: 1, 12: 14, 13: 14}

    archives = [scan_archive(path) for path in tmp_path.glob("*/*.warc.gz")]
    assert {records[0]["WARC-Type"] for records in archives} == {"warcinfo"}
    headers_by_id = {
        record["WARC-Record-ID"]: record
        for records in archives
        for record in records[1:]
    }
    assert Counter(record["WARC-Type"] for record in headers_by_id.values()) == {
        "response": 12,
        "revisit": 3,
    }
    for revisit in (
        record for record in headers_by_id.values() if record["WARC-Type"] == "revisit"
    ):
        assert (
            headers_by_id[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == revisit["WARC-Payload-Digest"]
        )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = create_pages_df(
        spark,
        [(page_id, "", html) for page_id, html in enumerate(["ab", "ab", "aä", "aä"])],
    )
    records_df = read_records(
        write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    ).orderBy("page_id")
    assert [row.record_type for row in records_df.collect()] == [
        "response",
        "response",
        "revisit",
        "response",
    ]


def test_merges_runs_from_two_crawls_into_sorted_histories(spark, tmp_path):
    rng = random.Random(6)
    sites = rng.choices(["hot", *"abcdefgh"], [8, *[1] * 8], k=600)
    times = [NOON + datetime.timedelta(hours=rng.randrange(-20, 20)) for _ in sites]
    rows = [
        (n, f"http://{site}.example.com/", prose(n % 50, 20), times[n])
        for n, site in enumerate(sites)
    ]
    crawls = [
        write_archives(
            create_pages_df(spark, rows[start::2]), str(tmp_path), file_bytes=10_000
        )
        for start in (0, 1)
    ]
    assert len(list(tmp_path.glob("*.warc.gz"))) > 20

    index_df = with_capture_history(
        merge_runs(crawls[0].union(crawls[1]), captures_per_task=40)
    )
    expected, capture_counts = [], Counter()
    for position, (site, _, page_id) in enumerate(
        sorted(zip(sites, times, range(600))), start=1
    ):
        capture_counts[site] += 1
        expected.append((position, page_id, capture_counts[site], sites.count(site)))
    assert (
        sorted(
            index_df.select(
                "position", "page_id", "capture_number", "captures"
            ).collect()
        )
        == expected
    )
    history = [
        row.timestamp
        for row in get_url_history(index_df, "https://www.HOT.example.com").collect()
    ]
    assert history == sorted(
        f"{time.isoformat()}Z" for site, time in zip(sites, times) if site == "hot"
    )


def test_rejects_corrupt_record(spark, tmp_path):
    [capture] = write_archives(
        create_pages_df(spark, [(1, "", "sound")]), str(tmp_path)
    ).collect()
    [path] = tmp_path.glob("*.warc.gz")
    record = gzip.decompress(path.read_bytes()[capture.offset :])
    with pytest.raises(ValueError, match="doesn't match its WARC-Payload-Digest"):
        parse_record(gzip.compress(record.replace(b"sound", b"round")))


def test_empty_input_writes_no_files(spark, tmp_path):
    index_df = with_capture_history(
        merge_runs(write_archives(create_pages_df(spark, []), str(tmp_path)))
    )
    assert read_records(index_df).collect() == list(tmp_path.iterdir()) == []


def test_record_metadata_matches_sample_pages(spark, sample_dir):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in table_rows(sample_dir, "pages")
    }
    response_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    actual = collect_by_id(queries.archive_round_trip(spark, sample_dir))
    assert len(actual) == len(payloads)
    for page_id, payload in payloads.items():
        type_and_ref = (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        assert actual[page_id][1:5] == (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )
