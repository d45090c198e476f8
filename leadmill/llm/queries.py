"""Table-level queries that run each corpus operator with production settings.

Every query takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.llm.capture_index import build_capture_index
from leadmill.llm.decontamination import MatchLimits, find_contamination
from leadmill.llm.extraction import extract_main_text
from leadmill.llm.licenses import built_in_notices, fit_license_model
from leadmill.llm.minhash import MinHash
from leadmill.llm.mixing import mix_sources, compute_temperature_mixture
from leadmill.llm.near_duplicates import near_duplicate_groups
from leadmill.llm.neighbours import nearest_neighbours
from leadmill.llm.pii import find_personal_data
from leadmill.llm.pii_patterns import PATTERN_KINDS
from leadmill.llm.repeated_passages import remove_repeated_passages
from leadmill.llm.toxicity import REJECTION_THRESHOLD, fit_toxicity
from leadmill.llm.warc import read_captures, resolve_revisits, write_archives
from leadmill.session import make_scratch_path
from leadmill.sources.tables import read_table


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training labels, excluding the third of document IDs held out for evaluation."""
    return read_table(spark, folder, "labels").filter(~_is_held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, prediction at a 0.7 threshold, and holdout flag."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = fit_toxicity(documents, read_training_labels(spark, folder)).score(
        documents
    )
    predicted = (F.col("score") >= REJECTION_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_terms",
        "n_misspelled",
        "n_quoted",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram (or by an entire item, if it is shorter)."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(
        documents, read_table(spark, folder, "benchmark"), MatchLimits(words=10)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Build a training order covering every document, weighting each source by its size to the power 0.7."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(documents, compute_temperature_mixture(documents))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and kept flag, using 4-word shingles at 0.8 similarity."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), MinHash(shingle_words=4, percent=80)
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a hash of the remaining words."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")
    )
    cleaned = remove_repeated_passages(documents, window=35)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose ID is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    ).neighbours


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC as today's crawl, read them back, and return each capture with its index position."""
    archive_path = make_scratch_path(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), archive_path, datetime.now(UTC))
    captures = resolve_revisits(build_capture_index(read_captures(spark, archive_path)))
    metadata_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return captures.select(*metadata_columns, "url_key", "position", "capture_number")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document pattern match counts by kind, a hash of the matches, and all spans as ``kind:start:end``."""
    annotated = find_personal_data(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    matches = F.filter("personal_data", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(matches, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(format_spans(matches), 256).alias("base_sha256")
    return annotated.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        format_spans(F.col("personal_data")).alias("spans"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence family (or ``unknown``), the supporting evidence, and all cited families."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    confirmed_notices = F.filter("notices", lambda notice: notice.confirmed)
    supporting_notices = F.filter(
        confirmed_notices, lambda notice: notice.family == F.col("license")
    )
    return (
        fit_license_model(built_in_notices(spark))
        .scan(documents)
        .select(
            "doc_id",
            "license",
            F.array_max(supporting_notices.probability).alias("probability"),
            F.array_max(supporting_notices.similarity).alias("template_similarity"),
            F.array_join(
                F.array_sort(F.array_distinct(confirmed_notices.family)), ","
            ).alias("families"),
            F.size(confirmed_notices).alias("n_confirmed"),
            (F.size("notices") - F.size(confirmed_notices)).alias("n_unconfirmed"),
        )
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's article as plain text and count the lines shared with the page that has the nearest URL."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "partner_id",
        "n_shared",
    )
