"""Detect and collapse periodic runs: consecutive repetitions of the same word sequence.

A run has a minimal period q, meaning that words q positions apart are equal. It is at least
`min_repeats` periods and `min_words` words long, and cannot be extended in either direction.

Periods are grouped into octaves: 1, 2 to 3, 4 to 7 and so on. For each octave, a document is split
into overlapping tiles around boundaries spaced so that every run of that octave spans one. Most
tiles are pruned by a few comparisons at the boundary, or because they lie entirely inside a run of
a lower octave. The rest are repartitioned across the cluster, where two Z-functions, one on each
side of the boundary, compute in linear time how far each period extends. The resulting fragments
are shuffled by document and period, then merged. Words are compared exactly, never by hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    iter_row_chunks,
    slice_by_size,
)
from fieldwatch.llm.excisions import (
    ROW_KEY,
    get_keyed_texts,
    join_findings,
    remove_spans,
)
from fieldwatch.llm.words import split_on_whitespace
from fieldwatch.session import get_shuffle_partitions

MIN_REPEATS = 4
MIN_WORDS = 6

_N_PROBES = 6
_SYMBOLS_PER_BATCH = 1_000_000

_TILE_SCHEMA = "id_key long, row_hash long, octave long, first long, boundary long, symbols array<int>"
_FRAGMENT_SCHEMA = "id_key long, row_hash long, period long, start long, end long"


@dataclass(frozen=True)
class _Thresholds:
    min_repeats: int
    min_words: int

    def stride(self, octave: int) -> int:
        """Return the minimum number of words matching one period later in a run of this octave."""
        return max((self.min_repeats - 1) * octave, self.min_words - 2 * octave + 1)


def collapse_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return `doc_id`, `runs`, `n_words`, `n_removed` and the collapsed `text` for each row.

    Words are split on ASCII whitespace. `runs` lists `start`, `length` and `period` in words,
    sorted by start and then period; runs may overlap or nest. A word is removed if it falls after
    the first period of any run, and the remaining words are joined with single spaces. Null or
    empty text has no runs and yields ''. Rows are processed independently, including duplicate rows
    and rows with duplicate or null ids.
    """
    if min_repeats < 2:
        raise ValueError("a run has its period at least twice")
    thresholds = _Thresholds(min_repeats, min_words)
    texts = get_keyed_texts(docs)

    def generate_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            yield from _tiles(chunk, thresholds)

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_find_fragments(tiles, thresholds) for tiles in batches if len(tiles))

    tiles = texts.select(*ROW_KEY, "text").mapInArrow(generate_tiles, _TILE_SCHEMA)
    repartitioned = tiles.repartition(
        get_shuffle_partitions(docs.sparkSession), "row_hash", "boundary"
    )
    meets_min_length = F.col("length") >= F.greatest(
        F.lit(min_words), min_repeats * F.col("period")
    )
    runs = _merge_fragments(
        repartitioned.mapInArrow(extract_fragments, _FRAGMENT_SCHEMA)
    ).filter(meets_min_length)
    sorted_runs = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    texts_with_runs = join_findings(
        texts, runs.groupBy(*ROW_KEY).agg(sorted_runs.alias("runs")), "runs"
    )
    starts = F.transform("runs", lambda run: run["start"] + run["period"])
    ends = F.transform("runs", lambda run: run["start"] + run["length"])
    collapsed = texts_with_runs.select(
        "doc_id", "runs", remove_spans(starts, ends).alias("rest")
    )
    return collapsed.select("doc_id", "runs", "rest.*")


def z_function(symbols: list[int], n_shifts: int) -> list[int]:
    """Return the longest common prefix length of `symbols` and its first `n_shifts` suffixes.

    The entry for shift 0 is left at 0.
    """
    size = len(symbols)
    lengths, left, right = [0] * n_shifts, 0, 0
    for shift in range(1, min(n_shifts, size)):
        if shift < right and lengths[shift - left] < right - shift:
            lengths[shift] = lengths[shift - left]
            continue
        left, right = shift, max(right, shift)
        while right < size and symbols[right] == symbols[right - shift]:
            right += 1
        lengths[shift] = right - shift
    return lengths


def _tiles(chunk: pa.RecordBatch, thresholds: _Thresholds) -> Iterator[pa.RecordBatch]:
    """Yield the tiles that may contain a run, with words dictionary-encoded as `symbols`.

    A tile extends one stride on each side of its `boundary`, plus the longest period on the right.
    """
    words = split_on_whitespace(chunk["text"])
    symbols = words.values.dictionary_encode().indices.to_numpy()
    row_offsets = words.offsets.to_numpy()[:-1]
    lengths = np.diff(words.offsets).astype(np.int64)
    octave = 1
    while len(
        eligible_rows := np.flatnonzero(lengths >= thresholds.min_repeats * octave)
    ):
        stride = thresholds.stride(octave)
        n_tiles = (lengths[eligible_rows] - octave) // stride
        row = eligible_rows.repeat(n_tiles)
        boundary = concat_ranges(np.ones_like(n_tiles), n_tiles) * stride - 1
        candidates = _candidate_boundaries(
            symbols, row_offsets[row] + boundary, octave, stride
        )
        row, boundary = row[candidates], boundary[candidates]
        tile_start = np.maximum(boundary - stride, 0)
        sizes = np.minimum(boundary + stride + 2 * octave, lengths[row]) - tile_start
        if octave > 1:
            extents = zip((row_offsets[row] + tile_start).tolist(), sizes.tolist())
            keep_mask = [
                not _has_period_below(symbols[pos : pos + n], octave)
                for pos, n in extents
            ]
            row, boundary, tile_start, sizes = np.compress(
                keep_mask, [row, boundary, tile_start, sizes], 1
            )
        for batch_slice in slice_by_size(sizes, _SYMBOLS_PER_BATCH):
            tile_symbols = symbols[
                concat_ranges(
                    row_offsets[row[batch_slice]] + tile_start[batch_slice],
                    sizes[batch_slice],
                )
            ]
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(row[batch_slice]) for name in ROW_KEY},
                    "octave": np.full(len(row[batch_slice]), octave),
                    "first": tile_start[batch_slice],
                    "boundary": boundary[batch_slice],
                    "symbols": pa.ListArray.from_arrays(
                        lengths_to_offsets(sizes[batch_slice]), tile_symbols
                    ),
                }
            )
        octave *= 2


def _candidate_boundaries(
    symbols: np.ndarray, boundaries: np.ndarray, octave: int, stride: int
) -> np.ndarray:
    """Return the indices of the boundaries that a run may span.

    A run's period must match at the boundary and for half a stride on at least one side.
    """
    shifted = symbols.take(
        boundaries[:, None] + np.arange(octave, 2 * octave), mode="clip"
    )
    tile_idx, period = np.nonzero(shifted == symbols[boundaries, None])
    pos = boundaries[tile_idx]
    period = period + octave
    matches = np.ones((2, len(tile_idx)), bool)
    for distance in np.unique(np.linspace(0, stride // 2, _N_PROBES + 1).astype(int))[
        1:
    ]:
        for side, probe in zip(matches, (pos - distance, pos + distance)):
            side &= symbols.take(probe, mode="clip") == symbols.take(
                probe + period, mode="clip"
            )
    return np.unique(tile_idx[matches.any(axis=0)])


def _has_period_below(tile: np.ndarray, octave: int) -> bool:
    """Check whether the whole tile has a period shorter than `octave`.

    Such a tile contains no fragment of this octave's runs: a fragment is longer than both periods
    combined, so by the Fine-Wilf theorem their GCD would also be a period of the run.
    """
    tile_bytes = tile.tobytes()
    shift = tile_bytes.find(tile[: 1 - octave].tobytes(), 1)
    period = math.lcm(shift, tile.itemsize) // tile.itemsize
    return shift > 0 and period < octave and tile_bytes.startswith(tile_bytes[shift:])


def _find_fragments(tiles: pa.RecordBatch, thresholds: _Thresholds) -> pa.RecordBatch:
    """Return the fragments [`start`, `end`) in which each word equals the one a `period` later."""
    fragments = []
    tile_metadata = zip(
        *(tiles[name].to_pylist() for name in ("octave", "first", "boundary"))
    )
    for symbols, (octave, tile_start, boundary) in zip(tiles["symbols"], tile_metadata):
        period, backward, forward = _match_extents(
            symbols.values.to_numpy().tolist(), boundary - tile_start, octave
        )
        meets_min_length = backward + forward >= thresholds.stride(octave)
        fragments.append(
            np.stack([period, boundary - backward, boundary + forward])[
                :, meets_min_length
            ]
        )
    tile_idx = np.arange(len(tiles)).repeat(
        [tile_fragments.shape[1] for tile_fragments in fragments]
    )
    keys = {name: tiles[name].take(tile_idx) for name in ROW_KEY}
    return pa.record_batch(
        keys | dict(zip(("period", "start", "end"), np.hstack(fragments)))
    )


def _match_extents(
    symbols: list[int], boundary: int, octave: int
) -> tuple[np.ndarray, ...]:
    """Return the octave's periods matching at a boundary, with backward and forward match lengths.

    Multiples of a shorter period that also matches there are excluded.
    """
    suffix = symbols[boundary:]
    n_shifts = min(2 * octave, len(suffix))
    forward = np.array(z_function(suffix, n_shifts))
    periods = octave + np.flatnonzero(forward[octave:])
    min_periods = np.maximum.accumulate(np.arange(n_shifts) + forward).searchsorted(
        periods
    )
    periods = periods[(min_periods == periods) | (periods % min_periods > 0)]

    # Match the symbols before the boundary, in reverse, against those before each shifted boundary.
    reversed_symbols = [
        *symbols[:boundary][::-1],
        -1,
        *symbols[: boundary + n_shifts][::-1],
    ]
    zero_shift_idx = boundary + 1 + n_shifts
    backward = np.array(z_function(reversed_symbols, zero_shift_idx - octave + 1))
    return periods, backward[zero_shift_idx - periods], forward[periods]


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent fragments per row and period into a `start` and `length`."""
    window = Window.partitionBy(*ROW_KEY, "period").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    run_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    return (
        fragments.distinct()
        .withColumn("begins", run_start)
        .select(*ROW_KEY, "period", "end", F.max("begins").over(window).alias("start"))
        .groupBy(*ROW_KEY, "period", "start")
        .agg((F.max("end") + F.col("period") - F.col("start")).alias("length"))
    )
