"""Tests for WARC I/O and the capture index. Pages are synthetic, and some archives are deliberately corrupt."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime
from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm import capture_index
from leadmill.llm.capture_index import build_capture_index, loser_tree_merge, url_key
from leadmill.llm.warc import read_captures, resolve_revisits, write_archives
from leadmill.llm.warc_records import decode_records, encode_record
from leadmill.session import create_local_df
from tests.samples import collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


def march_timestamp(day: int) -> datetime:
    return datetime(2025, 3, day, tzinfo=UTC)


@given(
    st.lists(st.lists(st.text("ab", max_size=2), max_size=6).map(sorted), max_size=9)
)
@settings(deadline=None, database=None)
def test_loser_tree_merge_matches_stable_sort(runs):
    keys = [key for run in runs for key in run]
    merged = loser_tree_merge(keys, list(accumulate(map(len, runs), initial=0)))
    assert list(merged) == sorted(range(len(keys)), key=keys.__getitem__)


def test_url_key_canonicalises_equivalent_urls():
    equivalent_urls = [
        "http://www.Example.org:80/A/?y=2&x=1#top",
        "https://user@example.org/a?x=1&y=2",
    ]
    assert set(map(url_key, equivalent_urls)) == {"org,example)/a?x=1&y=2"}
    assert [url_key(url) for url in ("http://a.example.org:81", "no url")] == [
        "org,example,a:81)/",
        "no%20url",
    ]


def test_records_of_any_size_round_trip_as_gzip_and_corrupt_input_raises():
    blocks = [b"", b"\r\n\r\nWARC/1.1\r\n", b"x" * (17 << 20), b"last"]
    records = [encode_record({"WARC-Type": "resource"}, block) for block in blocks]
    assert {record[-1] for record in records} == {0}
    assert [record.block for record in decode_records(b"".join(records))] == blocks
    assert (
        gzip.decompress(records[3])
        == b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 4\r\n\r\nlast\r\n\r\n"
    )
    for corrupt_data in (
        records[3][:-3],
        b"plain text",
        gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n"),
    ):
        with pytest.raises(ValueError, match="at byte 0"):
            list(decode_records(corrupt_data))


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_pages_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, min_revisit_bytes
):
    edge_case_page = "é🙂\0\r\n\r\nWARC/1.1\r\n"
    long_page = "<p>long</p>" * 300_000
    pages = [
        (1, "http://a/1", edge_case_page),
        (9, "http://a/ 9\r\nX: y", edge_case_page),
        (None, None, edge_case_page),
        (2, None, None),
        (3, "", ""),
    ]
    pages += [(4, "http://a/4", long_page)] * 2
    pages_df = create_local_df(spark, pages, PAGES_SCHEMA).selectExpr(
        "*", "0 AS payload", "0 AS original"
    )
    write_archives(
        pages_df,
        str(tmp_path / "warc"),
        march_timestamp(1),
        min_revisit_bytes,
        records_per_file=2,
    )
    captures_df = resolve_revisits(
        read_captures(spark, str(tmp_path / "warc"), with_payloads=True)
    )

    def build_expected_fields(html: str, refers_to: int | None) -> tuple:
        payload = html.encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            len(payload),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
            b"" if refers_to else payload,
        )

    assert collect_sorted_tuples(
        captures_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ) == [
        (None, *build_expected_fields(edge_case_page, 9)),
        (1, *build_expected_fields(edge_case_page, 9)),
        (2, *build_expected_fields("", None if min_revisit_bytes else 3)),
        (3, *build_expected_fields("", None)),
        *[(4, *build_expected_fields(long_page, None))] * 2,
        (9, *build_expected_fields(edge_case_page, None)),
    ]
    capture = captures_df.filter("page_id = 9").first()
    archive = (tmp_path / "warc" / capture.archive.rpartition("/")[2]).read_bytes()
    assert b"WARC-Target-URI: http://a/%209%0D%0AX:%20y\r\n" in gzip.decompress(
        archive[capture.offset :][: capture.length]
    )


def test_crawls_merge_in_order_when_one_url_spans_multiple_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(capture_index, "CAPTURES_PER_RANGE", 20)
    rng = random.Random(1)
    for day in (3, 1, 2):
        pages = [
            (n, f"http://h.example/{rng.randrange(30) * (n % 2)}", f"{day} {n}")
            for n in range(80)
        ]
        write_archives(
            create_local_df(spark, pages, PAGES_SCHEMA),
            str(tmp_path / str(day)),
            march_timestamp(day),
            records_per_file=15,
        )
    index = (
        build_capture_index(read_captures(spark, str(tmp_path)))
        .orderBy("position")
        .collect()
    )
    sort_keys = [(capture.url_key, capture.captured_at) for capture in index]
    assert ([capture.position for capture in index], sort_keys) == (
        list(range(240)),
        sorted(sort_keys),
    )
    for _, history in groupby(index, lambda capture: capture.url_key):
        capture_numbers = [capture.capture_number for capture in history]
        assert capture_numbers == list(range(1, len(capture_numbers) + 1))


def test_preserves_page_timestamps_and_resolves_revisits_across_timestamps(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    pages = [
        (1, "http://a/", "new", march_timestamp(9)),
        (2, "http://a/", "old", march_timestamp(5)),
        (3, "http://a/", "old", march_timestamp(2)),
    ]
    pages_df = create_local_df(
        spark,
        [*pages, (4, "http://a/", "undated", None)],
        f"{PAGES_SCHEMA}, fetched_at timestamp",
    )
    write_archives(
        pages_df, str(tmp_path / "warc"), pages_df.fetched_at, records_per_file=1
    )
    history_df = resolve_revisits(
        build_capture_index(read_captures(spark, str(tmp_path / "warc")))
    )
    assert collect_sorted_tuples(
        history_df.selectExpr(
            "capture_number", "page_id", "unix_seconds(captured_at)", "refers_to"
        )
    ) == [
        (1, 4, 0, None),
        (2, 3, march_timestamp(2).timestamp(), None),
        (3, 2, march_timestamp(5).timestamp(), 3),
        (4, 1, march_timestamp(9).timestamp(), None),
    ]


def test_empty_input_returns_empty_index(spark, tmp_path):
    write_archives(
        create_local_df(spark, [], PAGES_SCHEMA),
        str(tmp_path / "warc"),
        march_timestamp(1),
    )
    assert (
        resolve_revisits(
            build_capture_index(read_captures(spark, str(tmp_path / "warc")))
        ).count()
        == 0
    )
