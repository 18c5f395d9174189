import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldwatch.llm import periodic_runs, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    spaced_words,
)


def brute_force_periodic_runs(words, min_repeats=4, min_words=6):
    """Return the periodic runs and the words that remain after collapsing them."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    runs, removed_positions = [], set()
    for period in range(1, len(words) // min_repeats + 1):
        is_match = symbols[period:] == symbols[:-period]
        boundaries = np.flatnonzero(
            np.diff(is_match, prepend=False, append=False)
        ).reshape(-1, 2)
        for start, end in (boundaries + [0, period]).tolist():
            if end - start >= max(min_words, min_repeats * period):
                segment = words[start:end]
                if all(
                    segment[shift:] != segment[:-shift] for shift in range(1, period)
                ):
                    runs.append(
                        {"start": start, "period": period, "length": end - start}
                    )
                    removed_positions.update(range(start + period, end))
    kept_words = [word for i, word in enumerate(words) if i not in removed_positions]
    return sorted(runs, key=lambda run: (run["start"], run["period"])), kept_words


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 7)[: rng.randint(1, 6 * len(unit))]


@given(st.lists(st.integers(0, 1), max_size=40))
def test_z_function_returns_common_prefix_lengths(symbols):
    expected = [len(commonprefix([symbols, symbols[i:]])) for i in range(1, 45)]
    assert periodic_runs.z_function(symbols, 45)[1:] == expected


@pytest.mark.parametrize("min_repeats, min_words", [(4, 6), (2, 2), (3, 20)])
def test_collapse_runs_matches_brute_force(
    spark, as_on_a_cluster, min_repeats, min_words
):
    rng = random.Random(min_repeats)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_nested_repeats(rng, n % 4)) for n in range(400)),
    ]
    texts += [" ".join(rng.choices("ab", k=n)) for n in range(100)]
    for period in (1, 2, 3, 7, 8, 9, 63, 64):
        periodic_words = [f"w{i}" for i in range(period)] * 7
        for length in (4 * period - 1, 4 * period, 5, 6):
            texts += [
                " ".join([*"xyzuv"[:offset], *periodic_words[:length]])
                for offset in range(6)
            ]
    actual = collect_sorted(
        periodic_runs.collapse_runs(documents(spark, texts), min_repeats, min_words)
    )
    for row, words in zip(actual, map(spaced_words, texts), strict=True):
        runs, kept_words = brute_force_periodic_runs(words, min_repeats, min_words)
        assert (row["runs"], row["text"]) == (runs, " ".join(kept_words))
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(kept_words),
        )


def test_long_runs_are_merged_across_tiles(spark):
    unit = prose(1, 30_000)
    texts = ["start " + "la " * 100_000 + "end", f"{unit}\n" * 4]
    actual = collect_sorted(periodic_runs.collapse_runs(documents(spark, texts)))
    assert [row["text"] for row in actual] == ["start la end", unit]
    assert [row["runs"] for row in actual] == [
        [{"start": 1, "period": 1, "length": 100_000}],
        [{"start": 0, "period": 30_000, "length": 120_000}],
    ]


@pytest.mark.parametrize("period", [1, 5, 300])
def test_long_run_emits_tiles_only_for_its_period_octave(period):
    text = " ".join(f"w{i % period}" for i in range(100_000))
    batch = pa.record_batch({"id_key": [1], "row_hash": [1], "text": [text]})
    tiles = pa.Table.from_batches(
        periodic_runs._tiles(batch, periodic_runs._Thresholds(4, 6))
    )
    assert set(tiles["octave"].to_pylist()) == {1 << period.bit_length() - 1}


def test_summary_reports_earliest_longest_run(spark):
    texts = ["x " * 6 + "a b " * 4 + "a " + "y " * 9, "no loop", None]
    actual = collect_sorted(
        queries.summarize_runs(periodic_runs.collapse_runs(documents(spark, texts)))
    )
    assert [tuple(row.values())[1:6] for row in actual] == [
        (3, 6, 9, 2, 4500),
        *[(0, None, None, None, None)] * 2,
    ]
