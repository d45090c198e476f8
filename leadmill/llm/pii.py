"""Detect and mask personally identifiable information (PII).

Regular expressions and checksums detect plain email addresses, IPv4 addresses, card numbers and international
phone numbers. A semi-Markov conditional random field detects entities that depend on both token shape and
context: obfuscated email addresses, national phone formats, account and identity numbers, secrets, names,
street addresses and dates of birth. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.frames import Batches, Columns, annotate, text_slices
from leadmill.llm.pii_examples import generate_examples
from leadmill.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from leadmill.llm.semi_markov import SegmentTagger, train_tagger

Finding = tuple[int, int, str, bool]


@cache
def built_in_tagger() -> SegmentTagger:
    """Return the default tagger, trained once per process on synthetic sentences."""
    return train_tagger(list(generate_examples(6_000)), epochs=3)


def fit_tagger(
    examples: DataFrame, max_examples: int = 20_000, epochs: int = 3
) -> SegmentTagger:
    """Train a tagger on at most ``max_examples`` labelled sentences, sampled by hash.

    ``examples`` needs ``text`` and ``spans``, an array of (``start``, ``end``, ``kind``) with code point offsets.
    """
    sample = (
        examples.filter("text IS NOT NULL")
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
        .select("text", "spans")
    )
    labelled = [
        (text, [(span.start, span.end, span.kind) for span in spans or ()])
        for text, spans in sample.collect()
    ]
    return train_tagger(labelled, epochs)


def _detect_pii(tagger: SegmentTagger, texts: pa.Array) -> list[list[Finding]]:
    """Return the sorted ``(start, end, kind, by_pattern)`` findings for each text.

    Findings never cross line breaks. The tagger runs on every line; patterns only match lines with a digit or ``@``.
    """
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    text_idx = pc.list_parent_indices(lines_by_text).to_numpy()
    line_lengths = pc.utf8_length(lines).to_numpy() + 1
    offsets = line_lengths.cumsum() - line_lengths
    offsets -= offsets[lines_by_text.offsets.to_numpy()[:-1]][text_idx]
    decoded = [
        line.decode(errors="replace")
        for line in lines.cast(pa.large_binary()).to_pylist()
    ]

    findings_by_line: dict[int, list[Finding]] = {}
    pattern_coverage: dict[int, bytearray] = {}
    for line in pc.indices_nonzero(
        pc.match_substring_regex(lines, "[0-9@]")
    ).to_pylist():
        findings_by_line[line] = [
            (*span, True) for span in find_pattern_spans(decoded[line])
        ]
        pattern_coverage[line] = bytearray(len(decoded[line]))
        for start, end, _, _ in findings_by_line[line]:
            pattern_coverage[line][start:end] = b"\1" * (end - start)
    for line, (start, end, kind) in tagger.tag(decoded):
        if (
            line not in pattern_coverage
            or pattern_coverage[line].find(0, start, end) >= 0
        ):
            findings_by_line.setdefault(line, []).append((start, end, kind, False))

    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    for line, spans in sorted(findings_by_line.items()):
        offset = int(offsets[line])
        findings[text_idx[line]] += [
            (offset + start, offset + end, *rest)
            for start, end, *rest in sorted(spans, key=_finding_sort_key)
        ]
    return findings


def _finding_sort_key(finding: Finding) -> tuple[int, int, int]:
    start, end, kind, _ = finding
    return start, (*PATTERN_KINDS, kind).index(kind), end


def find_personal_data(
    documents: DataFrame, tagger: SegmentTagger | None = None
) -> DataFrame:
    """Add ``personal_data``, an array of (``start``, ``end``, ``kind``, ``by_pattern``) with code point offsets.

    Spans are half-open and sorted by start, then kind (email, ip, card, phone, others). All pattern matches are
    kept, even where two kinds overlap. A tagger span is added unless pattern matches fully cover it. Null and
    empty texts produce an empty array. Each row is processed independently, regardless of its length or id.
    """
    tagger = tagger or built_in_tagger()

    def detect(batch: pa.RecordBatch) -> Columns:
        return (_detect_pii(tagger, batch["text"]),)

    return annotate(
        documents,
        detect,
        "personal_data array<struct<start: int, end: int, kind: string, by_pattern: boolean>>",
    )


def _mask_text(text: str, findings: list[Finding]) -> str:
    parts, position = [], 0
    for start, end, kind, _ in findings:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]


def _mask_batches(tagger: SegmentTagger, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts, findings = batch["text"], _detect_pii(tagger, batch["text"])
        masked = [
            (
                _mask_text(
                    text.as_buffer().to_pybytes().decode(errors="replace"), spans
                )
                if spans
                else None
            )
            for text, spans in zip(texts, findings, strict=True)
        ]
        col_idx = batch.schema.get_field_index("text")
        yield batch.set_column(
            col_idx,
            batch.schema.field(col_idx),
            pc.coalesce(pa.array(masked, texts.type), texts),
        )


def mask_personal_data(
    documents: DataFrame, tagger: SegmentTagger | None = None
) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder with the first span's kind. No rows are dropped, and rows
    without findings are unchanged.
    """
    return documents.mapInArrow(
        partial(_mask_batches, tagger or built_in_tagger()), documents.schema
    )
