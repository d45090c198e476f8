"""Extract the main text of web pages by diffing each page against the nearest URL on the same host.

Pages with adjacent paths share a template. Their lines are aligned by longest common subsequence, and shared
lines are removed as template text. Markup heuristics handle the cases that diffing cannot:

* Two articles may legitimately share a paragraph, so shared prose within a page's unique text is kept.
* Comments and rotating ads vary between pages, and a host's only page has no partner to diff against, so lines
  marked up as boilerplate or located outside the article element are removed even if they are not shared.

Duplicates cannot identify the template, so every page in a run of duplicates is paired with a page adjacent to the run.

Each page is parsed once, and its compressed lines are shuffled once into URL range partitions. A large host or run
spans many partitions, so extraction takes two passes: the first finds and broadcasts each partition's outermost run
boundaries, and the second extracts the text. This makes page pairing independent of the partitioning.
"""

from __future__ import annotations

import json
import pickle
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property, partial
from itertools import chain, pairwise
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.llm.alignment import aligned_positions
from leadmill.llm.frames import (
    SLICE_BYTES,
    Batches,
    Columns,
    constant,
    map_batches,
    get_shuffle_partitions,
    text_slices,
)
from leadmill.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    MAIN,
    UNMARKED,
    Line,
    extract_visible_lines,
)

# A neighbour containing at least this fraction of a page's text is a duplicate and cannot identify the template.
DUPLICATE_THRESHOLD = 0.95

# Similarity of two adjacent pages: neither contains the other's text, one does, or both do.
_DIFFERENT, _NESTED, _COPIES = range(3)

_PARSED_SCHEMA = "range int, lent boolean, place string, html_key long, page_id long, url string, lines binary"
_OUTER_BOUNDARIES_SCHEMA = "range int, first_run binary, first_family binary, last_run binary, last_family binary"
_EXTRACTED_SCHEMA = (
    "page_id long, url string, text string, partner_id long, n_lines int, n_shared int"
)


@dataclass
class _Page:
    lent: bool
    place: str
    page_id: int | None
    url: str | None
    packed: bytes

    @cached_property
    def lines(self) -> list[Line]:
        return list(map(Line._make, json.loads(zstandard.decompress(self.packed))))

    def forget_lines(self) -> None:
        vars(self).pop("lines", None)

    @property
    def host(self) -> str:
        return self.place.partition(" ")[0]


class _PageBoundary(NamedTuple):
    """A pair of adjacent pages. A run ends at any non-duplicate pair, and a family of runs at a ``_DIFFERENT`` pair."""

    before: _Page | None
    after: _Page | None
    likeness: int = _DIFFERENT

    @property
    def nearness(self) -> int:
        return (
            len(commonprefix([self.before.place, self.after.place]))
            if self.before and self.after
            else 0
        )

    def dump(self) -> bytes:
        return pickle.dumps(
            [page and astuple(page) for page in (self.before, self.after)]
        )


def _deserialize_boundary(payload: bytes | None) -> _PageBoundary:
    return (
        _PageBoundary(*(page and _Page(*page) for page in pickle.loads(payload)))
        if payload
        else _PageBoundary(None, None)
    )


def _page_sort_key() -> Column:
    """Build a sort key from host, path and ID. The ID lets many captures of one URL spread across partitions."""
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "")
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^#]*)"
    row_id = F.coalesce(F.col("page_id").cast("long"), F.xxhash64("url"))
    return F.concat_ws(
        " ",
        F.lower(F.regexp_extract(url, pattern, 1)),
        F.regexp_extract(url, pattern, 2),
        row_id,
    )


def _parse_pages(
    firsts: Sequence[str], lasts: Sequence[str], batches: Batches
) -> Iterator[Columns]:
    compressor = zstandard.ZstdCompressor(level=1)
    for chunk in text_slices(batches, "html"):
        rows = []
        columns = chunk.drop_columns("html").to_pydict().values()
        for sort_key, *metadata, html in zip(
            *columns, chunk["html"].cast(pa.large_binary()).to_pylist(), strict=True
        ):
            lines_json = json.dumps(
                extract_visible_lines((html or b"").decode(errors="replace")),
                ensure_ascii=False,
            )
            parsed = (sort_key, *metadata, compressor.compress(lines_json.encode()))
            partition_id = bisect_right(firsts, sort_key) - 1
            rows.append((partition_id, False, *parsed))
            if sort_key == lasts[partition_id] and partition_id + 1 < len(lasts):
                rows.append((partition_id + 1, True, *parsed))
        yield list(zip(*rows, strict=True))


def _iter_pages(batches: Batches) -> Iterator[_Page]:
    for chunk in text_slices(batches, "lines"):
        yield from map(
            _Page,
            *chunk.select(["lent", "place", "page_id", "url", "lines"])
            .to_pydict()
            .values(),
        )


def _align_page_lines(page: _Page, other: _Page) -> set[int]:
    return aligned_positions(
        [line.text for line in page.lines], [line.text for line in other.lines]
    )


def _is_duplicate_page(other: _Page, page: _Page) -> bool:
    """Return whether ``other`` contains enough of the text of ``page`` to count as a duplicate."""
    lines = page.lines
    other_texts = {line.text for line in other.lines}
    content_sizes = {
        index: len(line.text)
        for index, line in enumerate(lines)
        if line.zone != FURNITURE
    }
    min_shared_chars = DUPLICATE_THRESHOLD * sum(content_sizes.values())
    if (
        sum(
            size
            for index, size in content_sizes.items()
            if lines[index].text in other_texts
        )
        < min_shared_chars
    ):
        return False
    return (
        sum(content_sizes.get(index, 0) for index in _align_page_lines(page, other))
        >= min_shared_chars
    )


def _iter_boundaries(batches: Batches) -> Iterator[_PageBoundary]:
    """Yield the boundary before each page, skipping the ``lent`` replica of the previous partition's last page."""
    for previous, page in pairwise(chain([None], _iter_pages(batches))):
        if page.lent:
            continue
        if not (previous and page.host and previous.host == page.host):
            yield _PageBoundary(previous, page)
        elif previous.packed == page.packed:
            yield _PageBoundary(previous, page, _COPIES)
        else:
            yield _PageBoundary(
                previous,
                page,
                _is_duplicate_page(previous, page) + _is_duplicate_page(page, previous),
            )


def _peek_first_row(batches: Batches) -> tuple[dict, Batches]:
    """Return a partition's first row (an empty dict if there is none) and all its non-empty batches."""
    non_empty = (batch for batch in batches if batch.num_rows)
    head = next(non_empty, None)
    return (
        ({}, [])
        if head is None
        else (head.slice(0, 1).to_pylist()[0], chain([head], non_empty))
    )


def _find_outer_boundaries(batches: Batches) -> Iterator[Columns]:
    """Yield a partition's first and last boundaries between runs and between families."""
    row, batches = _peek_first_row(batches)
    first, last = [None, None], [None, None]
    for boundary in _iter_boundaries(batches):
        for index, min_similarity in enumerate((_COPIES, _NESTED)):
            if boundary.likeness < min_similarity:
                first[index], last[index] = first[index] or boundary, boundary
    if row:
        yield [row["range"]], *(
            [boundary and boundary.dump()] for boundary in first + last
        )


def _get_adjacent_pages(start: _PageBoundary, end: _PageBoundary) -> list[_Page | None]:
    """Return the pages on either side of a span of pages, nearest URL first."""
    return (
        [end.after, start.before]
        if end.nearness > start.nearness
        else [start.before, end.after]
    )


def _with_neighbours(batches: Batches) -> Iterator[tuple[_Page, list[_Page | None]]]:
    """Yield each page with the neighbours of its family, then those of its run, including across partitions.

    Family neighbours take priority because diffing against a shorter version of a page would misclassify its
    article as template text. The partition's portion of one family is buffered in memory, compressed.
    """
    row, batches = _peek_first_row(batches)
    run_start, family_start, last_run_end, last_family_end = (
        _deserialize_boundary(row.get(name))
        for name in ("last_run", "last_family", "first_run", "first_family")
    )
    run, family = [], []

    def flush_family(
        family_end: _PageBoundary,
    ) -> Iterator[tuple[_Page, list[_Page | None]]]:
        family_neighbours = _get_adjacent_pages(family_start, family_end)
        while family:
            pages, run_neighbours = family.pop()
            while pages:
                yield pages.pop(), family_neighbours + run_neighbours

    for boundary in _iter_boundaries(batches):
        if boundary.likeness < _COPIES:
            family.append((run, _get_adjacent_pages(run_start, boundary)))
            run, run_start = [], boundary
        if boundary.likeness < _NESTED:
            yield from flush_family(boundary)
            family, family_start = [], boundary
        else:
            boundary.before.forget_lines()
        run.append(boundary.after)
    family.append((run, _get_adjacent_pages(run_start, last_run_end)))
    yield from flush_family(last_family_end)


def _find_shared_lines(
    page: _Page, neighbours: Iterable[_Page | None]
) -> tuple[_Page | None, set[int]]:
    """Return the first non-duplicate neighbour on the same host and the indices of the page's lines aligned with it."""
    for other in neighbours:
        if (
            other
            and page.host
            and other.host == page.host
            and not _is_duplicate_page(other, page)
        ):
            return other, _align_page_lines(page, other)
    return None, set()


def _find_article_element(
    lines: Sequence[Line], unique: Sequence[int]
) -> tuple[range, int | None]:
    """Return the line range of the smallest element containing the headline and the bulk of a page's unique text.

    Also return the container of that body text, or ``None`` if it wraps the whole page.
    """
    sizes: Counter[tuple[int, int]] = Counter()
    for index in unique:
        sizes[lines[index].parent, lines[index].slot] += len(lines[index].text)
    body_id, slot = max(sizes, key=sizes.__getitem__, default=(None, None))
    body_indices = [
        index
        for index in unique
        if lines[index].slot == slot or lines[index].parent == body_id
    ]
    headline = min(
        (
            (lines[index].tag, index)
            for index in unique
            if lines[index].tag in ("h1", "h2")
        ),
        default=None,
    )
    core_indices = sorted({*body_indices, headline[1]} if headline else body_indices)
    start, stop = 0, len(lines)
    if len(core_indices) > 1:
        depth = min(
            line.joint for line in lines[core_indices[0] + 1 : core_indices[-1] + 1]
        )
        start = next(
            (
                index
                for index in range(core_indices[0], 0, -1)
                if lines[index].joint < depth
            ),
            start,
        )
        stop = next(
            (
                index
                for index in range(core_indices[-1] + 1, stop)
                if lines[index].joint < depth
            ),
            stop,
        )
    if (
        2 * sum(len(lines[index].text) for index in unique if start <= index < stop)
        < sizes.total()
    ):
        start, stop = 0, len(lines)
    return range(start, stop), (
        None if body_id in (lines[0].parent, lines[-1].parent) else body_id
    )


def extract_main_lines(lines: Sequence[Line], shared: set[int]) -> list[str]:
    """Return a page's text lines, excluding shared template lines, boilerplate and content outside the article."""
    content = [index for index, line in enumerate(lines) if line.zone != FURNITURE]
    if not content:
        return []
    zone = max(
        (lines[index].zone for index in content if not lines[index].is_link),
        default=UNMARKED,
    )
    content = [index for index in content if lines[index].zone == zone]
    unique = [
        index
        for index in content
        if index not in shared and (zone == ARTICLE or not lines[index].is_link)
    ]
    article_range, body_id = (
        (range(len(lines)), None)
        if zone == ARTICLE
        else _find_article_element(lines, unique)
    )
    if zone == MAIN:
        article_range = range(len(lines))
    first_unique = {lines[index].slot: index for index in reversed(unique)}
    last_unique = {lines[index].slot: index for index in unique}

    def is_article_line(index: int, line: Line) -> bool:
        if zone == ARTICLE or line.parent == body_id:
            return line.is_plain_prose or line.slot in first_unique
        return (
            line.slot in first_unique
            and first_unique[line.slot] <= index <= last_unique[line.slot]
        )

    return [
        lines[index].text
        for index in content
        if index in article_range and is_article_line(index, lines[index])
    ]


def _extract_partition(batches: Batches) -> Iterator[Columns]:
    rows, buffer_size = [], 0
    for page, neighbours in _with_neighbours(batches):
        partner, shared = _find_shared_lines(page, neighbours)
        text = "\n\n".join(extract_main_lines(page.lines, shared))
        rows.append(
            (
                page.page_id,
                page.url,
                text,
                partner and partner.page_id,
                len(page.lines),
                len(shared),
            )
        )
        buffer_size += len(text) + len(page.place)
        if buffer_size > SLICE_BYTES:
            yield list(zip(*rows, strict=True))
            rows, buffer_size = [], 0
    if rows:
        yield list(zip(*rows, strict=True))


def _find_adjacent_boundaries(df: DataFrame, start_keys: Sequence[str]) -> DataFrame:
    """Return the nearest boundaries in earlier and later partitions, keyed by ``range`` and its first ``place``."""
    boundaries_df = map_batches(
        df.sortWithinPartitions("place", "html_key"),
        _find_outer_boundaries,
        _OUTER_BOUNDARIES_SCHEMA,
    )
    nearest_cols = [
        F.last(f"{end}_{level}", ignorenulls=True)
        .over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
        .alias(f"{end}_{level}")
        for end, order in (("last", F.asc("range")), ("first", F.desc("range")))
        for level in ("run", "family")
    ]
    return boundaries_df.select(
        "range",
        F.get(constant(start_keys, "array<string>"), "range").alias("place"),
        *nearest_cols,
    )


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and ``text`` (the main blocks of its ``html``, joined by blank lines).

    ``partner_id`` identifies the page it was aligned with, and ``n_shared`` of its ``n_lines`` were common to both.
    Ties between equally near neighbours go to the earlier one. A page with no usable URL, or with only duplicates on
    its host, has no partner and is extracted using markup alone. Null or empty HTML produces empty text. Duplicate
    rows are preserved, and other input columns are dropped. Per shuffle partition, two URLs are collected and up to
    eight pages are broadcast.
    """
    keyed_df = pages_df.select(
        _page_sort_key().alias("place"),
        F.xxhash64("html").alias("html_key"),
        F.col("page_id").cast("long"),
        "url",
        "html",
    )
    ranges_df = keyed_df.select("place").repartitionByRange(
        get_shuffle_partitions(pages_df.sparkSession), "place"
    )
    bounds_df = ranges_df.groupBy(F.spark_partition_id()).agg(
        F.min("place").alias("low"), F.max("place").alias("high")
    )
    bounds = sorted(bounds_df.select("low", "high").collect())
    firsts = [low for low, _ in bounds]
    lasts = [high for _, high in bounds]
    parse = partial(_parse_pages, firsts, lasts)
    parsed_df = map_batches(keyed_df, parse, _PARSED_SCHEMA).repartitionById(
        max(len(bounds), 1), "range"
    )
    # Every partition except the first starts with a replica of the previous partition's last page.
    joined_df = parsed_df.join(
        F.broadcast(_find_adjacent_boundaries(parsed_df, firsts[:1] + lasts[:-1])),
        ["range", "place"],
        "left",
    )
    return map_batches(
        joined_df.sortWithinPartitions("place", "html_key"),
        _extract_partition,
        _EXTRACTED_SCHEMA,
    )
