"""Tests for the toxicity classifier. All sentences, including the insults, are synthetic."""

import random
from statistics import fmean
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwatch.llm import batches, queries, toxicity
from fieldwatch.llm.tables import load
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted, prose
from tests.support import assert_same_rows, column, collect_rows, read_stored_rows

INSULTS = ["idiot", "moron", "fool"]


def fit_model(spark, examples, **options):
    texts = [text for text, _ in examples]
    labels = [label for _, label in examples]
    labels = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    return toxicity.fit(documents(spark, texts), labels, **options)


def test_held_out_accuracy_meets_thresholds(spark, large_sample_dir):
    scored = collect_rows(queries.toxicity_scores(spark, large_sample_dir))
    predicted = {row["doc_id"]: row["predicted"] for row in scored if row["held_out"]}
    test_rows = [
        row
        for row in read_stored_rows(large_sample_dir, "labels")
        if row["doc_id"] in predicted
    ]

    def accuracy(rows):
        return fmean(predicted[row["doc_id"]] == row["toxic"] for row in rows)

    assert 0.18 < len(predicted) / len(scored) < 0.22
    assert accuracy(test_rows) > 0.98
    assert accuracy(row for row in test_rows if not row["toxic"]) > 0.995
    # Exclude low-quality texts from recall: they can be so garbled that no insult remains.
    assert accuracy(row for row in test_rows if row["toxic"] and row["quality"]) > 0.95


def test_long_text_causes_no_false_positives_or_negatives(spark, large_sample_dir):
    docs_df, labels_df = (
        load(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit(
        docs_df, labels_df.filter(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in read_stored_rows(large_sample_dir, "documents")
    }
    non_toxic_ids = [
        row["doc_id"]
        for row in read_stored_rows(large_sample_dir, "labels")
        if not row["toxic"]
    ]
    words = " ".join(
        texts[i] for i in non_toxic_ids if crc32(b"%d" % i) % 5 == 0
    ).split()[:100_000]
    assert len(words) == 100_000 and model.probability(" ".join(words)) < 0.5
    for insult in ("idiot", "moron", "disgusting", "scum"):
        assert (
            model.probability(" ".join([*words[:77_777], insult, *words[77_777:]]))
            > 0.5
        )


def test_text_score_is_max_passage_score(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_CHARS", 50)
    features = toxicity._extract_features(prose(0, 15, "ab"))
    weights = np.random.default_rng(1).random(len(features)) / 10
    model = toxicity.ToxicityModel(features, weights, -1.0, passage_words=6)
    for words in (prose(seed, seed, "ab").split() for seed in range(1, 80)):
        passages = (
            toxicity._extract_features(" ".join(words[i : i + 6]))
            for i in range(len(words))
        )
        max_score = max(
            weights[np.isin(features, passage)].sum() for passage in passages
        )
        assert model.probability(" ".join(words)) == pytest.approx(
            1 / (1 + np.exp(1 - max_score))
        )


def test_fit_matches_dense_projected_gradient_descent(spark):
    examples = [
        (f"{a} {b}", 0) for a in ("my", "a", "the") for b in ("pal", "cat", "man")
    ]
    examples += [
        ("gay fool", 1),
        ("a fool", 1),
        ("my gay pal", 1),
        ("dolt", 1),
        ("the dolt", 1),
    ]
    terms = {"gay": ["deaf"], "deaf": ["gay"]}
    model = fit_model(spark, examples, sparsity=0.05, identity_terms=[list(terms)])

    features = toxicity._extract_features(
        " ".join(f"{t} {t.replace('gay', 'deaf')}" for t, _ in examples)
    )
    x = np.array(
        [np.isin(features, toxicity._extract_features(text)) for text, _ in examples],
        float,
    )
    y = np.array([label for _, label in examples])
    swaps = [
        swap
        for text, _ in examples
        for swap in toxicity._counterfactual_swaps(text, terms)
    ]
    swap_diffs = np.array(
        [
            1.0 * np.isin(features, removed) - np.isin(features, added)
            for removed, added in swaps
        ]
    )
    rates = [(y == k) @ x / (((y == k).sum() + 1) / (len(y) + 2)) + 5 for k in (0, 1)]
    penalties = 0.05 / np.log(rates[1] / rates[0]).clip(0.1) ** 2
    weights, bias = np.zeros(len(features)), 0.0
    for _ in range(50_000):
        errors = 1 / (1 + np.exp(-bias - x @ weights)) - y
        gradient = (
            errors @ x
            + 2 * swap_diffs.T @ (swap_diffs @ weights)
            + penalties * (1 + weights)
        )
        weights = (weights - 0.02 * gradient).clip(0)
        bias -= 0.02 * (errors.sum() + 1 / (1 + np.exp(-bias)) - 0.1)
    assert errors.std() < y.std()
    assert [model.probability(t) for t, _ in examples] == pytest.approx(
        errors + y, abs=0.01
    )


def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, sample_dir, tmp_path
):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = load(spark, sample_dir, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = (
        load(spark, sample_dir, "documents").select("doc_id", "text").repartition(3)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(queries.toxicity_scores(spark, d) for d in (str(tmp_path), sample_dir))
    )


def test_identity_term_swaps_prevent_false_positives_on_neutral_mentions(spark):
    rng = random.Random(1)
    examples = [(f"my neighbour is {prose(n, 3)}", 0) for n in range(400)]
    for n in range(400, 600):
        # Some toxic examples contain no learnable insult, so the identity term is the only signal.
        attack = rng.choice([*INSULTS, prose(-n, 1)])
        group = rng.choice(["gay", "muslim"])
        examples.append((f"my {group} neighbour {prose(n, 2)} {attack}", 1))
    baseline, debiased = (
        fit_model(spark, examples, fairness=f) for f in (0, toxicity.FAIRNESS_WEIGHT)
    )
    for group in ("gay", "muslim"):
        neutral = f"my {group} neighbour bakes bread"
        assert debiased.probability(neutral) < baseline.probability(neutral) - 0.3
        assert (
            debiased.probability(f"I am {group}")
            < 0.5
            < baseline.probability(f"my {group} friend")
        )
        counterfactual = neutral.replace(group, "local")
        assert (
            abs(debiased.probability(neutral) - debiased.probability(counterfactual))
            < 0.05
        )
    assert all(debiased.probability(f"you {insult}") > 0.5 for insult in INSULTS)


def test_detects_insult_at_end_of_long_text(spark):
    examples = [
        (f"{prose(n, 20)} {'idiot' * (n < 30)}", int(n < 30)) for n in range(150)
    ]
    long_text = prose(0, 200_000, "xyzw")
    docs_df = documents(spark, [f"{long_text} “IDIOT”", long_text, *EDGE_CASE_TEXTS])
    scores = collect_sorted(toxicity.score(docs_df, fit_model(spark, examples)))
    assert scores[0]["score"] > 0.9
    assert all(0 < row["score"] < 0.1 for row in scores[1:])


@pytest.mark.parametrize(
    "examples",
    [[], [("fine", 0), ("good", 0)], [("fine", None)], [(None, 0), ("a", 0), ("a", 1)]],
)
def test_uninformative_training_data_yields_constant_non_toxic_score(spark, examples):
    scores = column(
        toxicity.score(documents(spark, EDGE_CASE_TEXTS), fit_model(spark, examples)),
        "score",
    )
    assert len(set(scores)) == 1 and 0 < scores[0] < 0.5
