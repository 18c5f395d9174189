import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from fieldwatch.llm import lexical_search, queries, treaps
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, collect_rows, run_sql, read_stored_rows

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_MAP),
    )


def brute_force_rank(docs, query_rows, n_results=20):
    term_counts = [
        (row["doc_id"], counts)
        for row in docs
        if (counts := Counter(tokenize(row["text"])))
    ]
    n_docs = len(term_counts)
    n_tokens = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)
    idf = {
        t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for t, n in doc_freq.items()
    }
    length_norms = [
        75 + 25 * counts.total() * n_docs // n_tokens for _, counts in term_counts
    ]
    ranked = []
    for query in query_rows:
        terms, scored = tokenize(query["text"]), []
        for (doc_id, tf), norm in zip(term_counts, length_norms):
            matched_terms = [term for term in terms if term in tf]
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 12 * norm))
                for t in matched_terms
            )
            scored += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        for rank, (score, *_, doc_id) in enumerate(sorted(scored)[:n_results], 1):
            ranked.append(
                dict(item_id=query["item_id"], rank=rank, doc_id=doc_id, score=-score)
            )
    return ranked


def items(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def make_random_grid(seed, n_rows, n_columns, max_weight):
    rng = np.random.default_rng(seed)
    grid = rng.integers(1, max_weight + 1, (n_rows, n_columns))
    grid *= rng.random(grid.shape) < 0.1
    grid[np.arange(n_rows), rng.integers(n_columns, size=n_rows)] = max_weight
    height = treaps.tree_height(n_columns)
    levels = treaps.encode(*np.nonzero(grid), grid[grid > 0], height)
    return grid, treaps.Treap.decode(levels, height)


@pytest.mark.parametrize("shape", [(1, 1), (9, 1), (1, 70), (300, 37), (40, 1000)])
def test_treap_stores_each_point_once_in_heap_order(shape):
    grid, treap = make_random_grid(1, *shape, 10**6)
    restored = np.zeros_like(grid)
    np.add.at(restored, (treap.rows, treap.columns), treap.weights)
    assert (restored == grid).all() and len(treap.weights) == np.count_nonzero(grid) + 1
    assert (treap.weights[treap.children] <= treap.weights.repeat(4)).all()


@pytest.mark.parametrize("heaviest", [1, 3, 10**6])
def test_best_columns_matches_top_k_of_dense_product(heaviest):
    grid, treap = make_random_grid(2, 400, 900, heaviest)
    rng = np.random.default_rng(3)
    for n_rows in (0, 1, 2, 30, 400):
        rows = rng.choice(400, n_rows, replace=False)
        factors = rng.integers(0, 4, n_rows)
        scores = factors @ grid[rows]
        expected = [c for c in np.argsort(-scores, kind="stable")[:7] if scores[c]]
        columns, top_scores = treap.best_columns(rows, factors, np.zeros(7, np.int64))
        assert columns.tolist() == expected and (top_scores == scores[expected]).all()


def test_rankings_match_brute_force_and_sql(spark, sample_dir):
    docs, benchmark = (
        read_stored_rows(sample_dir, name) for name in ("documents", "benchmark")
    )
    expected = brute_force_rank(docs, benchmark)
    assert len(expected) == 20 * len(benchmark)
    actual = collect_rows(queries.benchmark_rankings(spark, sample_dir))
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_sql(sample_dir, "benchmark_rankings").to_pylist())


def test_search_matches_brute_force_with_shards_blocks_ties_and_edge_cases(
    spark, as_on_a_cluster
):
    texts = [*EDGE_CASE_TEXTS, *["a tie"] * 30, prose(0, 50_000)]
    texts += [prose(n, 30, "abc") for n in range(60)]
    ids = random.Random(1).sample(range(-50, 500), len(texts))
    docs = documents(spark, texts * 2 + ["a tie", "one"], ids * 2 + [None, None])
    query_texts = [
        *EDGE_CASE_TEXTS,
        "tie TIE a",
        "unknown",
        prose(0, 20_000),
        prose(7, 12, "abc"),
        "one",
    ]
    benchmark = items(spark, query_texts, [None, *range(len(query_texts) - 2), 3])
    conflicting_columns = {
        name: docs["doc_id"] for name in ("n", "query", "score", "rank")
    }
    wide_df = docs.withColumns(conflicting_columns).repartition(3)
    index = lexical_search.build_index(wide_df, shard_documents=16)
    result_df = lexical_search.search(index, benchmark, 5, block_bytes=1000)
    assert_same_rows(
        result_df, brute_force_rank(collect_rows(docs), collect_rows(benchmark), 5)
    )


def test_empty_tables_and_texts_without_terms_return_no_rows(spark):
    valid_df, blank_df, empty_df = (
        documents(spark, texts) for texts in (["a b", "c"], [None, "?"], [])
    )
    for docs, query_texts in ((valid_df, []), (blank_df, ["a"]), (empty_df, ["a"])):
        result_df = lexical_search.rank_documents(docs, items(spark, query_texts))
        assert (
            result_df.columns == ["item_id", "rank", "doc_id", "score"]
            and collect_rows(result_df) == []
        )
