"""Detect and remove benchmark contamination in training text.

Benchmark items are indexed in a generalised suffix automaton, and every document's words are
streamed through it. The corpus is never shuffled.

A benchmark too large for one automaton is sharded. A Bloom filter of all its windows then selects the few candidate
documents, and only those are scanned against each shard in turn. The result does not depend on the sharding.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.frames import WORD_SPANS, Batches, Columns, annotate, text_slices
from leadmill.llm.suffix_automaton import SuffixAutomaton
from leadmill.llm.window_screen import WindowBloomFilter
from leadmill.llm.words import ALPHANUMERIC, Words, merge_spans, find_true_runs
from leadmill.session import materialise

_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, longest_match int, hit_spans {WORD_SPANS}, item_ids array<string>"


@dataclass(frozen=True)
class MatchLimits:
    """Match thresholds and memory limits for contamination detection.

    A match counts once it reaches ``words`` words or the fraction ``item_coverage`` of the item's words.
    Each automaton is built from about ``shard_bytes`` of benchmark text, and the Bloom filter used with multiple
    shards takes at most ``screen_bytes``. Both limit how much data is collected and broadcast, and affect only cost.
    """

    words: int = 10
    item_coverage: float = 1.0
    shard_bytes: int = 2 << 20
    screen_bytes: int = 64 << 20

    def window(self, n_item_words: int) -> int:
        return max(1, min(self.words, math.ceil(self.item_coverage * n_item_words)))


@dataclass
class _Hits:
    spans: list[tuple[int, int]] = field(default_factory=list)
    items: set[str | None] = field(default_factory=set)
    longest: int = 0


class _ShardMatcher:
    """Matches text against one benchmark shard using its vocabulary and suffix automaton."""

    def __init__(self, items: Sequence[tuple[str | None, str]], limits: MatchLimits):
        words = Words(
            pa.array([text for _, text in items], pa.large_string()), ALPHANUMERIC
        )
        codes, self.vocabulary = words.encode(lower=True)
        encoded_items = [
            (item_id, codes[start : start + count].tolist(), limits.window(int(count)))
            for (item_id, _), start, count in zip(
                items, words.bounds[:-1], words.counts, strict=True
            )
            if count
        ]
        self.automaton = SuffixAutomaton(encoded_items)
        self.shortest_window = min((width for _, _, width in encoded_items), default=1)

    def scan(self, words: Words) -> dict[int, _Hits]:
        """Return the hits for each matching text, keyed by text index.

        An out-of-vocabulary word resets the automaton to its root, so the segments between such
        words are scanned independently, and those shorter than the shortest window are skipped.
        """
        codes, vocabulary = words.encode(lower=True)
        token_ids = (
            pc.index_in(vocabulary, value_set=self.vocabulary)
            .fill_null(-1)
            .to_numpy()[codes]
        )
        starts, ends = find_true_runs(token_ids >= 0)
        long_enough = ends - starts >= self.shortest_window
        hits_by_text: dict[int, _Hits] = defaultdict(_Hits)
        for start, end in zip(
            starts[long_enough].tolist(), ends[long_enough].tolist(), strict=True
        ):
            for text_idx in range(words.owner[start], words.owner[end - 1] + 1):
                text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
                offset = max(start - text_start, 0)
                segment = token_ids[text_start + offset : min(end, text_end)].tolist()
                for window_end, width, state, match_length in self.automaton.windows(
                    segment
                ):
                    hits = hits_by_text[text_idx]
                    hits.spans.append(
                        (offset + window_end - width, offset + window_end)
                    )
                    hits.items |= self.automaton.owners[state][width]
                    hits.longest = max(hits.longest, match_length)
        return hits_by_text


class _ShardedBenchmark:
    """Benchmark items, hash-partitioned into shards that each fit one automaton."""

    def __init__(self, benchmark: DataFrame, limits: MatchLimits):
        self.limits = limits
        self.items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
            "text IS NOT NULL"
        )
        self.size = self.items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
        self.shards = math.ceil(self.size / limits.shard_bytes)

    def matcher(self, shard: int) -> _ShardMatcher:
        shard_items = self.items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(self.shards)) == shard
        )
        return _ShardMatcher(shard_items.distinct().collect(), self.limits)

    def screen(self) -> WindowBloomFilter:
        return WindowBloomFilter.of_items(
            self.items, self.limits.window, min(2 * self.size, self.limits.screen_bytes)
        )

    def mark(self, documents: DataFrame) -> DataFrame:
        """Add contamination columns. Shards run sequentially, so a task holds one automaton at a time."""
        for shard in range(self.shards):
            df = materialise(documents, "contamination") if shard else documents
            documents = annotate(
                df,
                partial(_compute_contamination, self.matcher(shard), shard > 0),
                _CONTAMINATION_SCHEMA,
            )
        return documents


def _compute_contamination(
    matcher: _ShardMatcher, resumed: bool, part: pa.RecordBatch
) -> Columns:
    words = Words(part["text"], ALPHANUMERIC)
    hits_by_text = matcher.scan(words)
    row_hits = [hits_by_text[text_idx] for text_idx in range(part.num_rows)]
    if resumed:
        for hits, prev in zip(
            row_hits,
            part.select(["hit_spans", "item_ids", "longest_match"]).to_pylist(),
            strict=True,
        ):
            hits.spans += [(span["start"], span["end"]) for span in prev["hit_spans"]]
            hits.items.update(prev["item_ids"])
            hits.longest = max(hits.longest, prev["longest_match"])
    spans = [merge_spans(hits.spans) for hits in row_hits]
    return (
        words.counts,
        [sum(end - start for start, end in merged) for merged in spans],
        [hits.longest for hits in row_hits],
        spans,
        [sorted(hits.items - {None}) for hits in row_hits],
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, limits: MatchLimits = MatchLimits()
) -> DataFrame:
    """Annotate each document with the word spans that match part of a benchmark item (``item_id``, ``text``).

    Both sides are tokenised into runs of digits, letters and non-ASCII characters, with A-Z lowercased. Adds:

    * ``n_words`` and ``n_hit``, the total word count and the number of words in matches that reach ``limits``;
    * ``hit_spans``, the matched words as sorted half-open ranges, and ``longest_match`` in words (0 if none);
    * ``item_ids``, the distinct matched item IDs, sorted as strings.

    Rows are evaluated independently, regardless of ID or duplicates. Null text has no words. Items
    without words never match, and items with a null ID are matched but omitted from ``item_ids``.
    """
    sharded = _ShardedBenchmark(benchmark, limits)
    if sharded.shards == 1:
        return sharded.mark(documents)
    clean, candidates = sharded.screen().split(documents)
    return annotate(
        clean,
        partial(_compute_contamination, _ShardMatcher([], limits), False),
        _CONTAMINATION_SCHEMA,
    ).union(sharded.mark(candidates))


def _remove_matches(
    matcher: _ShardMatcher, words: Words, text_idx: int, hits: _Hits
) -> tuple[str, int]:
    """Return the cleaned text and its word count, rescanning because a removal can create a new match."""
    while hits:
        cleaned_text = words.without(text_idx, merge_spans(hits.spans))
        words = Words(pa.array([cleaned_text]), ALPHANUMERIC)
        text_idx = 0
        hits = matcher.scan(words).get(text_idx)
    return cleaned_text, int(words.counts[text_idx])


def _decontaminate_batches(
    matcher: _ShardMatcher, max_coverage: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        words = Words(part["text"], ALPHANUMERIC)
        cleaned_texts = [None] * part.num_rows
        keep_mask = [True] * part.num_rows
        for text_idx, hits in matcher.scan(words).items():
            cleaned_texts[text_idx], n_remaining = _remove_matches(
                matcher, words, text_idx, hits
            )
            keep_mask[text_idx] = bool(
                words.counts[text_idx] - n_remaining
                <= max_coverage * words.counts[text_idx]
            )
        column_idx = part.schema.get_field_index("text")
        text_column = pc.coalesce(
            pa.array(cleaned_texts, part["text"].type), part["text"]
        )
        yield part.set_column(
            column_idx, part.schema.field(column_idx), text_column
        ).filter(keep_mask)


def _remove_hit_spans(part: pa.RecordBatch) -> Columns:
    words = Words(part["text"], ALPHANUMERIC)
    return (
        [
            words.without(i, map(dict.values, spans))
            for i, spans in enumerate(part["hit_spans"].to_pylist())
        ],
    )


def _decontaminate_across_shards(
    documents: DataFrame, sharded: _ShardedBenchmark, max_coverage: float
) -> DataFrame:
    """Remove the combined matches from all shards, rescanning modified texts until no matches remain."""
    clean, candidates = sharded.screen().split(documents)
    pending = candidates.select(
        F.struct("*").alias("document"),
        "text",
        F.lit(None).cast("long").alias("words_before"),
    )
    while not pending.isEmpty():
        marked = sharded.mark(pending).withColumn(
            "words_before", F.coalesce("words_before", "n_words")
        )
        marked = materialise(
            marked.withColumn(
                "document", F.col("document").withField("text", F.col("text"))
            ),
            "cuts",
        )
        within_max_coverage = F.col("words_before") - F.col(
            "n_words"
        ) <= max_coverage * F.col("words_before")
        clean = clean.union(
            marked.filter("n_hit = 0").filter(within_max_coverage).select("document.*")
        )
        pending = annotate(marked.filter("n_hit > 0"), _remove_hit_spans, "text string")
    return clean


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: MatchLimits = MatchLimits(),
    max_coverage: float = 0.5,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text``, preserving the schema.

    Documents that lose more than ``max_coverage`` of their words are considered mostly benchmark text and dropped.
    All other rows are kept, and those without a match, including null and empty texts, are unchanged.
    """
    sharded = _ShardedBenchmark(benchmark, limits)
    if sharded.shards > 1:
        return _decontaminate_across_shards(documents, sharded, max_coverage)
    return documents.mapInArrow(
        partial(_decontaminate_batches, sharded.matcher(0), max_coverage),
        documents.schema,
    )
