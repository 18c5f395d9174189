import random
from hashlib import sha256
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldwatch.llm import prefix_census, queries, substrings
from fieldwatch.llm.excisions import get_keyed_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    spaced_words,
)
from tests.support import assert_same_rows, collect_rows, run_sql, read_stored_rows


def brute_force_deduplicate(texts, window_size=20):
    """Yield each text's remaining words after removing windows seen earlier in input order."""
    seen = set()
    for words in map(spaced_words, texts):
        removed_positions = set()
        for i in range(len(words) - window_size + 1):
            if (window := " ".join(words[i : i + window_size])) in seen:
                removed_positions.update(range(i, i + window_size))
            seen.add(window)
        yield [word for i, word in enumerate(words) if i not in removed_positions]


def generate_overlapping_texts(seed):
    """Generate texts by copying, editing and splicing earlier ones, many with a shared header."""
    rng = random.Random(seed)
    header = prose(0, 45).split()
    texts = [prose(n, 70).split() for n in range(1, 9)]
    for i in range(150):
        first, second = rng.choices(texts, k=2)
        words = first[rng.randrange(30) :][:80] + second[rng.randrange(60) :][:40]
        if i % 3 == 0 and words:
            words[rng.randrange(len(words))] = rng.choice(["a", "a\x01", "ab", "é"])
        texts.append(header * (i % 2) + words)
    repetitive_texts = [["la"] * 300, ["a", "b", "c"] * 30, rng.choices("ab", k=400)]
    return [
        *EDGE_CASE_TEXTS * 2,
        *(rng.choice([" ", "\n "]).join(words) for words in texts + repetitive_texts),
    ]


@given(st.lists(st.sampled_from(["a", "ab", "a\x01"]), max_size=30), st.integers(1, 4))
def test_suffix_tree_finds_longest_earlier_match_for_each_suffix(words, min_words):
    suffixes = [
        ("".join(f"{w} " for w in words[i:]).encode(), (i,)) for i in range(len(words))
    ]
    match_lengths = {
        (i,): max(
            len(commonprefix([words[i:], words[earlier:]])) for earlier in range(i)
        )
        for i in range(1, len(words))
    }
    expected = [
        (position, length)
        for position, length in match_lengths.items()
        if length >= min_words
    ]
    assert (
        sorted(substrings.find_later_occurrences(sorted(suffixes), min_words))
        == expected
    )


def test_repeated_passages_match_brute_force_and_sql(spark, sample_dir):
    docs = sorted(
        read_stored_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_words": len(spaced_words(row["text"])),
            "n_removed": len(spaced_words(row["text"])) - len(kept_words),
            "kept_sha256": sha256(" ".join(kept_words).encode()).hexdigest(),
        }
        for row, kept_words in zip(
            docs, brute_force_deduplicate(row["text"] for row in docs)
        )
    ]
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    actual = collect_rows(queries.repeated_passages(spark, sample_dir))
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_sql(sample_dir, "repeated_passages").to_pylist())


@pytest.mark.parametrize(
    "min_words, group_bytes", [(20, 2**25), (20, 1500), (9, 1500), (1, 2**25)]
)
def test_remove_repeats_matches_brute_force_with_skewed_prefixes(
    spark, as_on_a_cluster, min_words, group_bytes
):
    texts = generate_overlapping_texts(min_words)
    docs = documents(spark, texts).repartition(4)
    actual = collect_sorted(substrings.remove_repeats(docs, min_words, group_bytes))
    expected = [
        " ".join(kept_words) for kept_words in brute_force_deduplicate(texts, min_words)
    ]
    assert [row["text"] for row in actual] == expected
    for row in actual:
        assert (
            sum(span["end"] - span["start"] for span in row["spans"])
            == row["n_removed"]
        )


def test_long_duplicate_yields_few_candidate_suffixes(spark):
    long_text = prose(1, 100_000)
    docs = documents(spark, [long_text, f"new {long_text} end", prose(2, 500)])
    candidates = collect_rows(
        prefix_census.find_candidate_suffixes(get_keyed_texts(docs), 8, 20, 10**6)
    )
    assert len(candidates) == 2 and all(len(row["starts"]) < 10 for row in candidates)
    actual = collect_sorted(substrings.remove_repeats(docs))
    assert [row["spans"] for row in actual] == [[], [{"start": 1, "end": 100_001}], []]


@pytest.mark.parametrize("max_listed", [0, 1000])
def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(prefix_census, "_MAX_LISTED_BUCKETS", max_listed)
    text = prose(1, 20)
    docs = documents(spark, [text] * 5, [None, 7, -2, -2, 7])
    actual = collect_rows(substrings.remove_repeats(docs).select("doc_id", "text"))
    assert len(actual) == 5
    assert {tuple(row.values()) for row in actual} == {(-2, text), (7, ""), (None, "")}
