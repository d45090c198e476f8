"""A Bloom filter over a benchmark's word windows (n-grams), used to rule out documents that contain none of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.frames import Batches, Columns, map_batches, text_slices
from leadmill.llm.words import ALPHANUMERIC, Words, gram_hashes, splitmix64
from leadmill.session import materialise

_BITS_PER_WINDOW = 6


def _cells_and_bits(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's cell index and bitmask. Its bits share one 64-bit cell, so a lookup is one memory read."""
    mixed = splitmix64(hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_PER_WINDOW):
        masks |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
    return (splitmix64(mixed) % np.uint64(cells)).astype(np.int64), masks.view(np.int64)


def _hash_item_windows(
    width_of: Callable[[int], int], cells: int, batches: Batches
) -> Iterator[Columns]:
    for batch in text_slices(batches):
        words = Words(batch["text"], ALPHANUMERIC)
        hashes = words.hashes(lower=True)
        widths = np.array([width_of(count) for count in words.counts.tolist()])
        for width in np.unique(widths).tolist():
            starts = words.window_starts(width)
            starts = starts[widths[words.owner[starts]] == width]
            yield np.full(len(starts), width), *_cells_and_bits(
                gram_hashes(hashes, width)[starts], cells
            )


@dataclass(frozen=True)
class WindowBloomFilter:
    """Flags texts that may contain a benchmark window. Saturation adds false positives but never false negatives."""

    widths: Sequence[int]
    cells: np.ndarray

    @classmethod
    def of_items(
        cls, items: DataFrame, width_of: Callable[[int], int], size_bytes: int
    ) -> WindowBloomFilter:
        """Build a filter from each ``text``'s windows of ``width_of(word_count)`` words.

        Only the filter itself is collected to the driver.
        """
        cells = np.zeros(max(1, size_bytes // 8), np.int64)
        hashed = map_batches(
            items,
            partial(_hash_item_windows, width_of, len(cells)),
            "width int, cell int, bits long",
        )
        windows = materialise(hashed, "benchmark-windows")
        cell_masks = (
            windows.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(
            [row.width for row in windows.select("width").distinct().collect()], cells
        )

    def suspects(self, texts: pa.Array) -> np.ndarray:
        words = Words(texts, ALPHANUMERIC)
        hashes = words.hashes(lower=True)
        is_candidate = np.zeros(len(texts), bool)
        for width in self.widths:
            starts = words.window_starts(width)
            cell_idx, masks = _cells_and_bits(
                gram_hashes(hashes, width)[starts], len(self.cells)
            )
            is_candidate[words.owner[starts[self.cells[cell_idx] & masks == masks]]] = (
                True
            )
        return is_candidate

    def split(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split documents into definitely clean ones (including null and empty texts) and candidate matches."""

        def filter_batches(
            keep_matches: bool, batches: Batches
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                yield batch.filter(self.suspects(batch["text"]) == keep_matches)

        clean, candidates = (
            documents.mapInArrow(
                partial(filter_batches, keep_matches), documents.schema
            )
            for keep_matches in (False, True)
        )
        return clean, materialise(candidates, "suspects")
