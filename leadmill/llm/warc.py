"""Write web pages to deduplicated WARC archives and read archives back as captures."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.llm.capture_index import index_key, url_key
from leadmill.llm.frames import (
    Batches,
    Columns,
    join_aggregate,
    map_batches,
    text_slices,
)
from leadmill.llm.warc_records import (
    Record,
    decode_records,
    encode_record,
    escape_uri,
    payload_digest,
)
from leadmill.session import run_concurrently, materialise
from leadmill.sources.storage import StoragePath

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:invalid"
_CAPTURE_SCHEMA = (
    "index_key string, url_key string, captured_at timestamp, url string, page_id long, record_id string,"
    " record_type string, original_id string, payload_digest string, stored_bytes long,"
    " archive string, offset long, length long"
)


def _format_warc_date(page: dict) -> str:
    return datetime.fromtimestamp(page["second"], UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def _record_id(page: dict, digest: str) -> str:
    """Build a deterministic record id, so task retries are idempotent and a revisit can reference its response."""
    capture_key = f"{page['page_id']} {page['second']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _encode_page(page: dict) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": _format_warc_date(page),
        "WARC-Target-URI": escape_uri(page["url"] or _NO_URL),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": escape_uri(original["url"] or _NO_URL),
            "WARC-Refers-To-Date": _format_warc_date(original),
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return encode_record(fields, http_headers.encode() + (b"" if original else payload))


def _encode_pages(batches: Batches) -> Iterator[Columns]:
    for batch in text_slices(batches, "payload"):
        yield ([_encode_page(page).removesuffix(b"\0") for page in batch.to_pylist()],)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    crawled_at: datetime | Column,
    min_revisit_bytes: int = 0,
    records_per_file: int = 2_000,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``*.warc.gz`` files in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits of it. Null ids sort lowest, and rows tied for the largest id are all
    responses. Null HTML is written as an empty payload; a null or empty URL reads back as null.

    ``crawled_at`` is either one timestamp for the whole crawl or a per-page timestamp column. It is truncated
    to seconds, and nulls are written as the Unix epoch.

    Files are committed by Spark's writer, so any file system works and failed tasks leave no partial output.
    """
    epoch_seconds = F.coalesce(
        F.unix_seconds(F.lit(crawled_at).cast("timestamp")), F.lit(0)
    ).alias("second")
    payload = F.expr("binary(coalesce(html, '')) AS payload")
    captures = pages.select(
        F.col("page_id").cast("long"), "url", epoch_seconds, payload
    )
    keyed = captures.selectExpr(
        "*", "struct(page_id, unhex(sha2(payload, 256)) AS content) AS identity"
    )
    digests = keyed.filter(F.length("payload") >= min_revisit_bytes)
    digests = materialise(
        digests.select("identity", "identity.content", "url", "second"), "page-digests"
    )
    originals = digests.groupBy("content").agg(
        F.expr("max(struct(identity.page_id, url, second)) AS original"),
        F.count("*").alias("n"),
    )
    revisits = (
        join_aggregate(digests, originals.filter("n > 1"), "content")
        .filter("NOT identity.page_id <=> original.page_id")
        .select("identity", "original")
        .distinct()
    )
    resolved = keyed.join(materialise(revisits, "revisits"), "identity", "left").drop(
        "identity"
    )
    # The text writer passes bytes through unchanged, and its line separator restores each record's trailing zero byte.
    records = map_batches(resolved, _encode_pages, "record binary")
    records.selectExpr("string(record)").write.option(
        "maxRecordsPerFile", records_per_file
    ).text(output_dir, compression="none", lineSep="\0")

    output_path = StoragePath(pages.sparkSession, output_dir)
    parts = [
        name.removesuffix(".txt")
        for name in output_path.names()
        if name.endswith(".txt")
    ]
    renames = [
        partial((output_path / f"{part}.txt").move_to, output_path / f"{part}.warc.gz")
        for part in parts
    ]
    run_concurrently(pages.sparkSession, *renames)


def _build_capture_row(archive_path: str, record: Record) -> tuple:
    fields = record.fields
    url = fields.get("warc-target-uri", _NO_URL).strip("<>")
    captured_at = datetime.fromisoformat(fields["warc-date"])
    is_response = fields["warc-type"] == "response"
    header_digest = fields.get("warc-payload-digest", "")
    digest = (
        payload_digest(record.payload)
        if is_response
        else header_digest.partition(":")[2] or None
    )
    if (
        len(header_digest) == len(f"sha1:{digest}")
        and header_digest.upper() != f"SHA1:{digest}".upper()
    ):
        raise ValueError(
            f"The payload at byte {record.offset} does not match its digest"
        )
    key = url_key(url)
    return (
        index_key(key, captured_at, archive_path, record.offset),
        key,
        captured_at,
        None if url == _NO_URL else url,
        int(fields["page-id"]) if "page-id" in fields else None,
        fields.get("warc-record-id"),
        fields["warc-type"],
        fields.get("warc-refers-to"),
        digest,
        len(record.payload),
        archive_path,
        record.offset,
        record.length,
    )


def _read_files(with_payloads: bool, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for archive_path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            try:
                captures = [
                    _build_capture_row(archive_path, record)
                    + ((record.payload,) if with_payloads else ())
                    for record in decode_records(memoryview(content.as_buffer()))
                    if record.fields.get("warc-type") in ("response", "revisit")
                ]
            except ValueError as error:
                raise ValueError(f"Cannot read {archive_path}: {error}") from error
            if captures:
                yield list(
                    zip(*sorted(captures, key=lambda capture: capture[0]), strict=True)
                )


def read_captures(
    spark: SparkSession, input_dir: str, with_payloads: bool = False
) -> DataFrame:
    """Read one row per response or revisit from the ``*.warc.gz`` files under ``input_dir``, skipping other records.

    Each file's rows are contiguous and sorted by ``index_key``. ``archive``, ``offset`` and ``length`` locate a
    record, ``stored_bytes`` (and ``payload``, if requested) describes the payload stored in the record itself,
    and ``original_id`` is the record that a revisit refers to. Digests are recomputed, and a corrupt file fails
    the job with an error naming the file. Each task holds one file in memory at a time.
    """
    files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    schema = _CAPTURE_SCHEMA + (", payload binary" if with_payloads else "")
    return map_batches(
        files.select("path", "content"), partial(_read_files, with_payloads), schema
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``payload_bytes`` (the full payload size) and, for revisits, ``refers_to`` (the response's page id).

    Both are null for a revisit with no matching response in ``captures``.
    """
    responses = captures.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS original_id",
        "stored_bytes AS payload_bytes",
        "page_id AS refers_to",
    )
    revisits = captures.filter("record_type = 'revisit'")
    revisits = join_aggregate(
        revisits, originals.dropDuplicates(["original_id"]), "original_id", "left"
    )
    return responses.selectExpr(
        "*", "stored_bytes AS payload_bytes", "bigint(NULL) AS refers_to"
    ).unionByName(revisits)
