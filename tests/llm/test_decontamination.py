import random

import pytest

from fieldwatch.llm import decontamination, queries
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted, prose
from tests.support import assert_same_rows, column, run_sql

WORDS = [f"w{i}" for i in range(30)]
BENCHMARK_ITEMS = [
    (10, " ".join(WORDS[:12])),
    (9, " ".join(WORDS[2:16])),
    (9, " ".join(WORDS[2:16])),
    (3, "Café crème?"),
    (None, "nameless item"),
    (4, None),
    (5, "?!"),
]


@pytest.fixture
def benchmark(spark):
    ids, texts = zip(*BENCHMARK_ITEMS)
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "benchmark_overlap").to_pylist()
    assert {row["contaminated"] for row in expected} == {True, False}
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)


@pytest.mark.parametrize("max_set_bytes", [decontamination.MAX_SET_BYTES, 20])
def test_single_pass_and_multi_pass_find_same_hits(spark, benchmark, max_set_bytes):
    cases = {
        " ".join(WORDS[:9]): (9, 0, []),
        " ".join(WORDS[:10]): (10, 10, ["10"]),
        "_\n".join(WORDS).upper(): (30, 16, ["10", "9"]),
        " ".join(WORDS[:5] + ["x"] + WORDS[5:10]): (11, 0, []),
        "CAFé, crème; café crème. CAFÉ crème": (6, 4, ["3"]),
        "a nameless item café crème": (5, 4, ["3"]),
        f"{prose(1, 200_000)} café crème": (200_002, 2, ["3"]),
        "": (0, 0, []),
        None: (0, 0, []),
    }
    docs = documents(spark, list(cases))
    rows = collect_sorted(
        decontamination.find_overlap(docs, benchmark, max_set_bytes=max_set_bytes)
    )
    assert [(r["n_words"], r["n_hit"], r["item_ids"]) for r in rows] == list(
        cases.values()
    )
    assert rows[5]["spans"] == [{"first_word": 1, "end_word": 5, "start": 2, "end": 26}]


@pytest.mark.parametrize("max_set_bytes", [decontamination.MAX_SET_BYTES, 50])
def test_hits_match_brute_force_ngram_search(spark, max_set_bytes):
    rng = random.Random(1)
    items = [rng.choices("abc", k=rng.randint(3, 9)) for _ in range(12)]
    texts = [rng.choices("abcd", k=n) for n in range(60)] * 2
    expected = []
    for doc_id, words in enumerate(texts):
        hit_positions, matched_ids = set(), set()
        for item_id, item in enumerate(items):
            for ngram in [
                item[start : start + 5] for start in range(max(len(item) - 4, 1))
            ]:
                for start in range(len(words)):
                    if words[start : start + len(ngram)] == ngram:
                        hit_positions.update(range(start, start + len(ngram)))
                        matched_ids.add(str(item_id))
        expected.append(
            {
                "doc_id": doc_id % 60,
                "n_hit": len(hit_positions),
                "item_ids": sorted(matched_ids),
            }
        )
    docs = documents(spark, list(map(" ".join, texts)), [*range(60)] * 2)
    benchmark_df = documents(spark, list(map(" ".join, items))).withColumnRenamed(
        "doc_id", "item_id"
    )
    overlap = decontamination.find_overlap(docs, benchmark_df, 5, max_set_bytes)
    assert_same_rows(overlap.select(*expected[0]), expected)


def test_hash_collision_is_not_counted_as_hit(spark, benchmark, monkeypatch):
    monkeypatch.setattr("fieldwatch.llm.words.xxh3_64_intdigest", len)
    docs = documents(spark, ["sameness word", "nameless item"])
    rows = collect_sorted(decontamination.find_overlap(docs, benchmark))
    assert [row["n_hit"] for row in rows] == [0, 2]


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs = documents(spark, ["😀 Un café-crème, et un Café crème", *EDGE_CASE_TEXTS])
    clean_docs = decontamination.decontaminate(docs, benchmark)
    assert column(clean_docs.sort("doc_id"), "text") == EDGE_CASE_TEXTS
    redacted_docs = decontamination.decontaminate(docs, benchmark, remove="spans")
    assert column(redacted_docs.sort("doc_id"), "text") == [
        "😀 Un , et un ",
        *EDGE_CASE_TEXTS,
    ]


def test_empty_benchmark_removes_nothing(spark, benchmark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert_same_rows(decontamination.decontaminate(docs, benchmark.limit(0)), docs)


def test_scales_to_repeated_passage_shared_by_many_items(spark):
    instruction, n = " ".join(WORDS[:12]), 5000
    items = documents(spark, [f"{instruction} question{i}" for i in range(n)])
    docs = documents(
        spark, [f"{instruction} other " * n, instruction, "other"]
    ).coalesce(1)
    overlap = decontamination.find_overlap(
        docs, items.withColumnRenamed("doc_id", "item_id")
    )
    counts = [(row["n_hit"], len(row["item_ids"])) for row in collect_sorted(overlap)]
    assert counts == [(12 * n, n), (12, n), (0, 0)]
