"""Remove passages that occur more than once in a corpus, using super-k-mer partitioning.

A window is ``window`` consecutive words. Its minimiser is the smallest hash of its n-grams of length
``minimiser_words``, so identical windows always share a minimiser and adjacent windows usually do.
Consecutive windows with the same minimiser form a super-k-mer, which is shuffled as a single string to
that minimiser's bucket. Sorting the bucket finds exact duplicate windows. Hashes are only used for routing.

Minimisers are counted first, which enables two optimisations that keep the result exact:

* A minimiser that occurs once has no duplicate windows, so most of the corpus skips the bucket shuffles.
* A hot minimiser that would skew its bucket is split. Its identical super-k-mers are co-located and resolved
  in the first shuffle, and the distinct ones are reshuffled as individual windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.frames import (
    SLICE_BYTES,
    WORD_SPANS,
    Batches,
    Columns,
    annotate,
    join_to_documents,
    join_aggregate,
    select_keyed_texts,
    map_batches,
    text_slices,
)
from leadmill.llm.words import (
    NON_SPACE,
    Words,
    gram_hashes,
    merge_spans,
    concat_ranges,
    find_run_starts,
    splitmix64,
    sliding_window_reduce,
    find_true_runs,
)
from leadmill.session import materialise

# Cap the windows per super-k-mer, since repetitive text can have the same minimiser throughout.
_MAX_WINDOWS = 200
_ROW_BATCH_SIZE = 10_000
_MAX_CACHE_BYTES = 16 << 20
_SUPER_KMER_SCHEMA = (
    "doc_id long, text_key long, minimiser long, start int, end int, occurrences int"
)
_SEGMENT_SCHEMA = "bucket long, doc_id long, text_key long, start int, end int, crowded boolean, packed binary"


class _Segment(NamedTuple):
    """The word range ``[start, end)`` of a document. ``packed`` is None once it is a confirmed duplicate."""

    bucket: int
    doc_id: int | None
    text_key: int
    start: int
    end: int
    crowded: bool
    packed: bytes | None

    def repeated(self, start: int, end: int) -> _Segment:
        return _Segment(
            self.text_key ^ (self.doc_id or 0),
            self.doc_id,
            self.text_key,
            start,
            end,
            False,
            None,
        )


def _hash_bucket(packed: bytes) -> int:
    return xxhash.xxh3_64_intdigest(packed) >> 1


def _find_super_kmers(
    window: int, minimiser_words: int, batches: Batches
) -> Iterator[Columns]:
    """Find all super-k-mers. ``occurrences`` is 2 if the minimiser repeats within the super-k-mer."""
    ngrams_per_window = window - minimiser_words + 1
    for part in text_slices(batches):
        words = Words(part["text"], NON_SPACE)
        starts = words.window_starts(window)
        if not len(starts):
            continue
        ngram_hashes = splitmix64(
            gram_hashes(words.hashes(lower=False), minimiser_words)
        )
        minimisers = sliding_window_reduce(ngram_hashes, ngrams_per_window, np.minimum)[
            starts
        ]
        doc_indices = words.owner[starts]
        run_starts = find_run_starts(minimisers, doc_indices)
        run_offsets = concat_ranges(
            np.zeros_like(run_starts), np.diff(run_starts, append=len(starts))
        )
        run_starts = np.flatnonzero(run_offsets % _MAX_WINDOWS == 0)
        batch_offsets = starts[run_starts]
        window_counts = np.diff(run_starts, append=len(starts))
        lengths = window_counts + ngrams_per_window - 1
        is_minimiser = ngram_hashes[concat_ranges(batch_offsets, lengths)] == np.repeat(
            minimisers[run_starts], lengths
        )
        occurrences = np.add.reduceat(
            is_minimiser, np.cumsum(lengths) - lengths, dtype=np.int64
        )
        doc_offsets = batch_offsets - words.bounds[doc_indices[run_starts]]
        yield (
            part["doc_id"].take(doc_indices[run_starts]),
            part["text_key"].take(doc_indices[run_starts]),
            minimisers[run_starts].view(np.int64),
            doc_offsets,
            doc_offsets + window_counts + window - 1,
            np.minimum(occurrences, 2),
        )


class _OccurrenceCache:
    """A size-bounded cache of occurrence counts for the strings a task has emitted.

    A bucket only needs two copies to detect a duplicate, so further copies are marked as repeated locally.
    """

    def __init__(self) -> None:
        self._copies: Counter[bytes] = Counter()
        self._size = 0

    def sift(self, segment: _Segment) -> _Segment:
        if self._copies[segment.packed] == 2:
            return segment.repeated(segment.start, segment.end)
        if self._size > _MAX_CACHE_BYTES:
            self._copies, self._size = Counter(), 0
        self._copies[segment.packed] += 1
        self._size += len(segment.packed)
        return segment


def _pack_segments(batches: Batches) -> Iterator[_Segment]:
    """Serialise the planned super-k-mers. Those with a hot minimiser are first bucketed by content hash."""
    output_cache = _OccurrenceCache()
    for part in text_slices(batches):
        texts = part["text"].cast(pa.large_binary()).to_pylist()
        for doc_id, plan, text in zip(
            part["doc_id"].to_pylist(), part["plan"].to_pylist(), texts, strict=True
        ):
            words = text.split()
            for minimiser, start, end, is_hot_key in map(
                dict.values, plan["super_kmers"]
            ):
                packed = b" ".join(words[start:end])
                bucket = _hash_bucket(packed) if is_hot_key else minimiser
                yield output_cache.sift(
                    _Segment(
                        bucket, doc_id, plan["text_key"], start, end, is_hot_key, packed
                    )
                )


def _process_buckets(window: int, batches: Batches) -> Iterator[_Segment]:
    """Process bucket-sorted segments in batches of whole buckets, splitting hot-key segments into single windows."""
    input_cache = _OccurrenceCache()
    output_cache = _OccurrenceCache()
    buffer, buffer_bytes = [], 0
    for batch in batches:
        for incoming in map(
            _Segment, *(column.to_pylist() for column in batch.columns)
        ):
            segment = input_cache.sift(incoming) if incoming.packed else incoming
            if segment.packed is None:
                yield segment
            elif segment.crowded:
                yield from map(output_cache.sift, _split_into_windows(window, segment))
            else:
                if buffer_bytes > SLICE_BYTES and segment.bucket != buffer[-1].bucket:
                    yield from _find_repeated_windows(window, buffer)
                    buffer, buffer_bytes = [], 0
                buffer.append(segment)
                buffer_bytes += len(segment.packed)
    yield from _find_repeated_windows(window, buffer)


def _split_into_windows(window: int, segment: _Segment) -> Iterator[_Segment]:
    words = segment.packed.split()
    for offset in range(len(words) - window + 1):
        packed = b" ".join(words[offset : offset + window])
        start = segment.start + offset
        yield _Segment(
            _hash_bucket(packed),
            segment.doc_id,
            segment.text_key,
            start,
            start + window,
            False,
            packed,
        )


def _find_repeated_windows(window: int, segments: list[_Segment]) -> Iterator[_Segment]:
    """Find duplicate windows in whole buckets: sort by hash, then verify hash matches by sorting on their words."""
    if not segments:
        return
    words = Words(
        pa.array([segment.packed for segment in segments], pa.large_binary()), NON_SPACE
    )
    codes = words.encode(lower=False)[0]
    starts = words.window_starts(window)
    starts = starts[_duplicate_mask(gram_hashes(splitmix64(codes), window)[starts])]
    window_keys = (
        sliding_window_view(codes, window)[starts]
        .view(f"V{window * codes.itemsize}")
        .ravel()
    )
    is_duplicate = np.zeros(len(codes), bool)
    is_duplicate[starts[_duplicate_mask(window_keys)]] = True
    for run_start, run_end in zip(*find_true_runs(is_duplicate), strict=True):
        segment = segments[words.owner[run_start]]
        start = segment.start + int(run_start - words.bounds[words.owner[run_start]])
        yield segment.repeated(start, start + int(run_end - run_start) + window - 1)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    equals_previous = sorted_values[1:] == sorted_values[:-1]
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[1:][equals_previous]] = is_duplicate[
        order[:-1][equals_previous]
    ] = True
    return is_duplicate


def _to_column_batches(segments: Iterable[_Segment]) -> Iterator[Columns]:
    return (
        list(zip(*rows, strict=True)) for rows in batched(segments, _ROW_BATCH_SIZE)
    )


def _remove_spans(part: pa.RecordBatch) -> Columns:
    words = Words(part["text"], NON_SPACE)
    spans = [
        merge_spans(tuple(span.values()) for span in doc_spans or ())
        for doc_spans in part["removed_spans"].to_pylist()
    ]
    texts = [
        words.without(doc_index, merged) if merged else None
        for doc_index, merged in enumerate(spans)
    ]
    removed_counts = [sum(end - start for start, end in merged) for merged in spans]
    return (
        pc.coalesce(pa.array(texts, part["text"].type), part["text"]),
        words.counts,
        removed_counts,
        spans,
    )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    minimiser_words: int = 10,
    bucket_limit: int = 1_000,
) -> DataFrame:
    """Remove from ``text`` every word covered by a duplicate window, including duplicates within one document.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on the
    original input, and all occurrences are removed. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (sorted
    half-open word ranges). Whitespace between the remaining words is preserved. ``minimiser_words`` and
    ``bucket_limit`` (the super-k-mer count above which a minimiser is split) only affect performance.

    Null, empty and short texts have no windows and are left unchanged. Windows in duplicate rows count as
    duplicates of each other. IDs may be null or non-unique.
    """
    if window < 2:
        raise ValueError("A window needs at least two words")
    documents = documents.drop("n_words", "n_removed", "removed_spans")
    find_super_kmers = partial(_find_super_kmers, window, min(minimiser_words, window))
    super_kmers = materialise(
        map_batches(
            select_keyed_texts(documents), find_super_kmers, _SUPER_KMER_SCHEMA
        ),
        "super-kmers",
    )
    repeated_minimisers = (
        super_kmers.groupBy("minimiser")
        .agg(F.sum("occurrences").alias("total"))
        .filter("total > 1")
    )
    plan_entries = F.collect_set(
        F.struct(
            "minimiser",
            "start",
            "end",
            (F.col("total") > bucket_limit).alias("crowded"),
        )
    )
    plans = (
        join_aggregate(super_kmers, repeated_minimisers, "minimiser")
        .groupBy("doc_id", "text_key")
        .agg(F.struct("text_key", plan_entries.alias("super_kmers")).alias("plan"))
    )

    # Both joins use the same join key and document columns, so the text is only shuffled once.
    candidate_docs = join_to_documents(documents, plans).filter("plan IS NOT NULL")
    segments = map_batches(
        candidate_docs,
        lambda batches: _to_column_batches(_pack_segments(batches)),
        _SEGMENT_SCHEMA,
    )
    for _ in ("super-k-mers", "single windows"):
        bucketed = segments.repartition("bucket").sortWithinPartitions("bucket")
        segments = map_batches(
            bucketed,
            lambda batches: _to_column_batches(_process_buckets(window, batches)),
            _SEGMENT_SCHEMA,
        )
    spans = segments.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "end")).alias("removed_spans")
    )
    return annotate(
        join_to_documents(documents, spans),
        _remove_spans,
        f"text string, n_words long, n_removed long, removed_spans {WORD_SPANS}",
    )
