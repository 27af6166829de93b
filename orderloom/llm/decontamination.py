"""Detect benchmark passages in documents, even when they were reformatted or lightly edited.

Both sides are normalized to lowercase letters and digits with single spaces. Each benchmark item is
split into overlapping windows, and a document is contaminated if part of it is within the edit
budget of a window. By the q-gram lemma (Jokinen and Ukkonen 1991), a window of n characters with k
edits keeps n + 1 - q(k + 1) of its q-grams, and these lie on k + 1 adjacent diagonals. Shared
q-grams are therefore counted in overlapping diagonal bands (Rasmussen et al. 2006), and only the
bands that reach this threshold are aligned. The filter has no false negatives.

The corpus is scanned once per benchmark block, so a task holds only one block in memory.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import build_list_array, positions_within_runs, make_text_udf
from orderloom.operators.skew import lookup_join, skew_join
from orderloom.workspace import materialize

_LEAKS = "array<struct<item_id long, start long, stop long, edits long>>"
_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)
_LOW_HALF = (1 << 32) - 1
_HITS_AT_ONCE = 1 << 18
_ALIGNMENTS_AT_ONCE = 1 << 12


@dataclass(frozen=True)
class Decontaminator:
    """Detects and removes contaminated documents. Lengths are in normalized characters.

    An item no longer than ``window`` must match in full. Null items are ignored, as are items
    shorter than ``min_chars``, which would match by chance. Null and empty documents are clean, as
    is every document when the benchmark is empty. Each row is evaluated on its ``text`` alone, so
    ids may be null or duplicated. Items that share an ``item_id``, including null, count as one.

    Args:
        stride: The step between an item's windows. Any copied part of an item with at least
            ``window + stride - 1`` characters covers a full window.
        edit_rate: A window's edit budget as a fraction of its length. The budget is capped so that
            the lemma guarantees at least one shared q-gram.
        block_chars: The approximate size of each benchmark block that is indexed and broadcast.
    """

    window: int = 50
    stride: int = 5
    edit_rate: float = 0.08
    q: int = 8
    min_chars: int = 24
    block_chars: int = 4_000_000

    def __post_init__(self):
        if not (
            self.q <= self.min_chars <= self.window and 0 < self.stride <= self.window
        ):
            raise ValueError(
                "Need q <= min_chars <= window, and a stride of at most a window."
            )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, ``n_items`` matched and ``leaks`` for every row.

        ``benchmark`` has an integer ``item_id`` and a ``text``. Each leak contains that id, the
        passage's ``start`` and ``stop`` as code point offsets in the document (accurate to within
        the edit budget), and the number of ``edits`` in its best-matching window.
        """
        merged_leaks = F.sort_array(F.flatten(F.collect_set("leaks"))).alias("leaks")
        leaks_by_digest = (
            self._search(docs, benchmark).groupBy("digest").agg(merged_leaks)
        )
        joined_docs = skew_join(
            docs.select("doc_id", _text_digest()), leaks_by_digest, "digest", "left"
        )
        leaks = F.coalesce("leaks", F.array())
        num_items = F.size(F.array_distinct(leaks["item_id"])).cast("long")
        summary_cols = [
            (num_items > 0).alias("contaminated"),
            num_items.alias("n_items"),
        ]
        return joined_docs.select("doc_id", *summary_cols, leaks.alias("leaks"))

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated rows with all their columns."""
        contaminated_digests = self._search(docs, benchmark).select("digest").distinct()
        keyed_docs = docs.select(_text_digest(), F.struct("*").alias("columns"))
        return lookup_join(
            keyed_docs, contaminated_digests, "digest", "left_anti"
        ).select("columns.*")

    def _search(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the ``digest`` and ``leaks`` of contaminated texts for each benchmark block."""
        spark = docs.sparkSession
        length = F.length("text")
        items = (
            benchmark.select("item_id", "text")
            .filter(length >= self.min_chars)
            .distinct()
        )
        num_blocks = (
            items.agg(F.sum(length + self.window)).first()[0] or 0
        ) // self.block_chars + 1

        def search_block(block_id: int) -> DataFrame:
            rows = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
            ).collect()
            broadcast_index = spark.sparkContext.broadcast(BenchmarkIndex(rows, self))
            search_udf = make_text_udf(
                spark, lambda texts: broadcast_index.value.search(texts), _LEAKS
            )
            search_results = docs.select(
                _text_digest(), search_udf("text").alias("leaks")
            )
            matches = materialize(search_results.filter(F.size("leaks") > 0))
            broadcast_index.unpersist()
            return matches

        return reduce(DataFrame.union, map(search_block, range(num_blocks)))

    def edit_budget(self, length):
        """Return the maximum edit distance allowed for a window of this length."""
        return np.minimum(
            np.floor(length * self.edit_rate).astype(int), length // self.q - 1
        )


class BenchmarkIndex:
    """Benchmark item windows, with an inverted index from hashed q-grams to their positions.

    Each position is indexed once, regardless of how many windows overlap it.
    """

    def __init__(
        self, items: Sequence[tuple[int | None, str]], settings: Decontaminator
    ):
        self.q, self.window = settings.q, settings.window
        self.slack = int(settings.edit_budget(self.window))
        self.bin_bits = self.slack.bit_length()
        self.band = (1 << self.bin_bits) + 2 * self.slack
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.int64())

        normalized = _NormalizedTexts([text for _, text in items], self.window)
        self.chars = normalized.chars
        self.items, self.starts, self.lengths = _build_windows(
            *normalized.trimmed_bounds(), settings
        )
        self.last_grams = self.starts + self.lengths - self.q
        self.budgets = settings.edit_budget(self.lengths).astype(np.int32)

        first_new_grams = np.maximum(self.starts, np.r_[0, self.last_grams[:-1] + 1])
        gram_counts = self.last_grams + 1 - first_new_grams
        positions = np.repeat(first_new_grams, gram_counts) + positions_within_runs(
            gram_counts
        )
        # All windows of an item have the same length, so each position has a single hit threshold.
        self.bounds = np.zeros(len(self.chars), np.int16)
        self.bounds[positions] = np.repeat(
            self.lengths + 1 - self.q * (self.budgets + 1), gram_counts
        )

        self.cell_bits = min(len(self.chars).bit_length() + 5, 23)
        cells = self._cells(self.chars)[positions]
        counts = np.bincount(cells, minlength=1 << self.cell_bits)
        self.occupied = counts > 0
        self.first_entry = np.insert(np.cumsum(counts, dtype=np.int32), 0, 0)
        self.entries = positions[np.argsort(cells, kind="stable")].astype(np.int32)

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the benchmark leaks found in each text."""
        normalized = _NormalizedTexts(texts.to_pylist(), self.window + 2 * self.band)
        matches = [np.zeros((4, 0), np.int64)]
        cells = self._cells(normalized.chars)
        # Skip padding: its q-grams may collide with real ones and produce out-of-bounds bands.
        positions = np.flatnonzero(
            self.occupied.take(cells) & (normalized.chars[: len(cells)] != 0)
        )
        for windows, diagonals in self._filter(positions, cells[positions]):
            for offset in range(0, len(windows), _ALIGNMENTS_AT_ONCE):
                chunk = slice(offset, offset + _ALIGNMENTS_AT_ONCE)
                matches.append(
                    _merge_overlapping_matches(
                        self._align(normalized.chars, windows[chunk], diagonals[chunk])
                    )
                )
        leaks = _merge_overlapping_matches(np.hstack(matches))
        item_indices, starts, stops, edits = leaks[
            :, np.argsort(leaks[1], kind="stable")
        ]
        text_indices, starts, stops = normalized.original_spans(starts, stops)
        fields = [self.item_ids.take(item_indices), starts, stops, edits]
        rows = pa.StructArray.from_arrays(fields, ["item_id", "start", "stop", "edits"])
        return build_list_array(np.bincount(text_indices, minlength=len(texts)), rows)

    def _cells(self, chars: np.ndarray) -> np.ndarray:
        """Return the hash bucket of the q-gram at each position."""
        hashes = np.zeros(len(chars) - self.q + 1, np.uint32)
        for shift in range(self.q):
            hashes += chars[shift : shift + len(hashes)]
            hashes *= _MULTIPLIER
        return hashes >> (32 - self.cell_bits)

    def _filter(
        self, positions: np.ndarray, cells: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate windows with enough shared q-grams, and the first diagonal of each band.

        Diagonals are grouped into bins wider than the edit budget, and a band spans two bins. Input
        with too many hits to hold in memory is split in half, with enough overlap to fit any match.
        """
        entry_starts = self.first_entry.take(cells)
        counts = self.first_entry.take(cells + 1) - entry_starts
        middle = len(cells) // 2
        overlap = self.window + self.slack
        if counts.sum() > _HITS_AT_ONCE and middle > 2 * overlap:
            for half in (slice(middle + overlap), slice(middle, None)):
                yield from self._filter(positions[half], cells[half])
            return
        benchmark_positions = self.entries.take(
            np.repeat(entry_starts, counts) + positions_within_runs(counts)
        )
        bins = (np.repeat(positions, counts) - benchmark_positions) >> self.bin_bits
        hits = np.r_[
            (bins << 32) + benchmark_positions, ((bins - 1) << 32) + benchmark_positions
        ]
        hits.sort()
        candidates = self._reaching_bound(hits)
        windows = candidates & _LOW_HALF
        yield windows, (candidates >> 32 << self.bin_bits) + self.starts[
            windows
        ] - self.slack

    def _reaching_bound(self, hits: np.ndarray) -> np.ndarray:
        """Return the (band, window) pairs whose hit count reaches the q-gram lemma threshold.

        ``hits`` must be sorted, with the band in the high 32 bits and the benchmark position in the
        low 32 bits. Results use the same encoding, with a window index instead of the position.
        """
        last_hits = np.arange(len(hits)) + self.bounds.take(hits & _LOW_HALF) - 1
        is_dense = hits.take(last_hits, mode="clip") - hits <= self.window - self.q
        first_hits = np.flatnonzero(is_dense & (last_hits < len(hits)))
        bands = hits[first_hits] & ~_LOW_HALF
        starts = bands + self.last_grams.searchsorted(
            np.int32(hits[last_hits[first_hits]] - bands)
        )
        stops = bands + self.starts.searchsorted(
            np.int32(hits[first_hits] - bands), "right"
        )
        starts[1:] = np.maximum(starts[1:], stops[:-1])
        counts = np.maximum(stops - starts, 0)
        return np.repeat(starts, counts) + positions_within_runs(counts)

    def _align(
        self, chars: np.ndarray, windows: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run banded alignment and return each match's item, start, stop and edit distance."""
        lengths = self.lengths[windows]
        patterns = sliding_window_view(self.chars, self.window)[
            self.starts[windows]
        ].T.copy()
        regions = sliding_window_view(chars, self.window + self.band)[
            diagonals
        ].T.copy()
        costs = np.zeros((self.band, len(windows)), np.int16)
        final_costs = costs.copy()
        for row in range(lengths.max()):
            deletion_costs = costs[1:] + 1
            costs += regions[row : row + self.band] != patterns[row]
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for shift in (1 << power for power in range(self.bin_bits)):
                np.minimum(costs[shift:], costs[:-shift] + shift, out=costs[shift:])
            final_costs[:, lengths == row + 1] = costs[:, lengths == row + 1]
        edits = final_costs.min(axis=0)
        stops = diagonals + final_costs.argmin(axis=0) + lengths
        matches = np.stack([self.items[windows], stops - lengths, stops, edits])
        return matches[:, edits <= self.budgets[windows]]


class _NormalizedTexts:
    """Texts concatenated into one array of normalized code points, with non-matching padding."""

    def __init__(self, texts: Sequence[str], padding: int):
        self.lengths = np.array([*map(len, texts)], np.int64)
        padding_ends = np.r_[0, np.cumsum(self.lengths + padding)] + padding
        self.starts = padding_ends[:-1]
        joined = (" " * padding).join(["", *texts, ""]).encode("utf-32-le")
        chars = _build_normalization_table().take(np.frombuffer(joined, np.uint32))
        chars[padding_ends[:, None] - np.arange(1, padding + 1)] = 0
        is_space = chars == _SPACE
        self.origins = np.flatnonzero(np.r_[True, ~(is_space[1:] & is_space[:-1])])
        self.chars = chars.take(self.origins)

    def trimmed_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's start and stop in ``chars``, excluding leading and trailing spaces."""
        starts, stops = np.searchsorted(
            self.origins, [self.starts, self.starts + self.lengths]
        )
        is_space = self.chars == _SPACE
        return starts + is_space[starts], stops - is_space[stops - 1]

    def original_spans(self, starts: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
        """Map spans of ``chars`` to their text index and their offsets in the original text."""
        text_indices = (
            np.searchsorted(self.starts, self.origins[(starts + stops) // 2], "right")
            - 1
        )
        bounds = (
            np.stack([self.origins[starts], self.origins[stops - 1] + 1])
            - self.starts[text_indices]
        )
        return [text_indices, *np.clip(bounds, 0, self.lengths[text_indices])]


def _build_windows(
    starts: np.ndarray, stops: np.ndarray, settings: Decontaminator
) -> np.ndarray:
    """Return each window's item index, start and length. An item's last window is right-aligned."""
    lengths = np.minimum(stops - starts, settings.window)
    last_starts = stops - lengths
    counts = np.where(
        lengths >= settings.min_chars, 1 - (starts - last_starts) // settings.stride, 0
    )
    item_indices = np.repeat(np.arange(len(starts)), counts)
    window_starts = np.minimum(
        starts[item_indices] + settings.stride * positions_within_runs(counts),
        last_starts[item_indices],
    )
    return np.stack([item_indices, window_starts, lengths[item_indices]]).astype(
        np.int32
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that lowercases alphanumeric code points and maps others to a space."""
    all_chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalnum() else _SPACE for c in all_chars), "u4"
    )


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping matches per item. The array rows are item index, start, stop and edits."""
    if matches.size == 0:
        return matches
    item_indices, starts, stops, edits = matches[:, np.lexsort(matches[1::-1])]
    running_max_stops = np.maximum.accumulate((item_indices << 32) + stops)
    group_starts = np.flatnonzero(
        np.r_[True, ((item_indices << 32) + starts)[1:] > running_max_stops[:-1]]
    )
    aggregates = [
        np.maximum.reduceat(stops, group_starts),
        np.minimum.reduceat(edits, group_starts),
    ]
    return np.stack([item_indices[group_starts], starts[group_starts], *aggregates])
