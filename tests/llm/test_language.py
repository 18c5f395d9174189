import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldwatch.llm import language, queries
from fieldwatch.llm.samples import SampleLimits, stratified_sample, text_metadata
from fieldwatch.llm.tables import load
from tests.llm.support import documents, collect_sorted, prose
from tests.support import assert_same_rows, column, collect_rows, read_stored_rows

# Synthetic languages with mostly overlapping alphabets.
ALPHABETS = {"aa": "aeioklmnrst", "bb": "aeioklmnrsü", "cc": "aeioklmnrжд"}


def make_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    langs = list(ALPHABETS) * 300
    rows = [
        (prose(n, 1 + n % 20, ALPHABETS[lang]), lang) for n, lang in enumerate(langs)
    ]
    return language.fit(
        make_corpus_df(spark, [*rows, (None, "aa"), ("123", "zz"), ("text", None)])
    )


def test_predicts_language_of_held_out_documents(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_stored_rows(large_sample_dir, "documents")
    }
    predictions = collect_rows(
        queries.language_predictions(spark, large_sample_dir).filter("held_out")
    )
    assert 0.23 < len(predictions) / len(labels) < 0.27
    accuracy = np.mean(
        [row["lang_pred"] == labels[row["doc_id"]] for row in predictions]
    )
    assert accuracy > 0.99
    assert abs(np.mean([row["score"] for row in predictions]) - accuracy) < 0.01


def test_held_out_documents_do_not_affect_training(spark, sample_dir, tmp_path):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    overrides = {
        c: F.when(held_out, "other").otherwise(F.col(c)) for c in ("text", "lang")
    }
    docs = load(spark, sample_dir, "documents").withColumns(overrides).repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    prediction_dfs = (
        queries.language_predictions(spark, path)
        for path in (str(tmp_path), sample_dir)
    )
    assert_same_rows(*(df.filter("NOT held_out") for df in prediction_dfs))


def test_sparse_ftrl_matches_dense_reference():
    rng = np.random.default_rng(1)
    x = (rng.random((12, 9)) * (rng.random((12, 9)) < 0.5) + np.eye(12, 9)).astype(
        np.float32
    )
    labels = np.arange(12) % 3
    config = language.Training(l1=0.3, batch_rows=1, min_steps=1)
    rows = [{"buckets": np.flatnonzero(row), "values": row[row > 0]} for row in x]
    vectors = language._SparseRows(pa.array(rows))
    actual = language._train_ftrl(vectors, labels, np.arange(12), config)

    z, n = np.zeros((2, 9, 3))

    def compute_weights():
        denominator = (config.beta + np.sqrt(n)) / config.alpha + config.l2
        return np.where(
            abs(z) <= config.l1, 0, (np.sign(z) * config.l1 - z) / denominator
        )

    for epoch in range(config.min_epochs):
        for row in np.random.default_rng(epoch).permutation(12):
            exp_logits = np.exp(x[row] @ compute_weights())
            gradient = np.outer(
                x[row], exp_logits / exp_logits.sum() - np.eye(3)[labels[row]]
            )
            z += (
                gradient
                - (np.sqrt(n + gradient**2) - np.sqrt(n))
                / config.alpha
                * compute_weights()
            )
            n += gradient**2
    assert 0 < np.count_nonzero(actual) < actual.size
    assert actual == pytest.approx(compute_weights(), abs=1e-3)


def test_chunked_ngram_counts_match_unchunked_counts():
    text = prose(1, 150_000, "aÄbΣж\n")
    expected = np.unique(language._hash_ngrams(f" {text.lower()} "), return_counts=True)
    assert all(map(np.array_equal, language._count_ngrams(text), expected))


def test_fit_raises_when_max_labels_is_exceeded(spark):
    corpus_df = make_corpus_df(spark, [(prose(n, 5), f"lang{n}") for n in range(3)])
    with pytest.raises(ValueError, match="max_labels"):
        language.fit(corpus_df, SampleLimits(max_labels=2))


def test_scores_are_calibrated_on_short_and_ambiguous_texts(model):
    langs = list(ALPHABETS) * 1000
    predictions = [
        model.predict(prose(n + 1000, 1 + n % 4, ALPHABETS[x]))
        for n, x in enumerate(langs)
    ]
    accuracy = np.mean(
        [predicted == lang for (predicted, _), lang in zip(predictions, langs)]
    )
    assert 0.6 < accuracy < 0.95
    assert abs(np.mean([score for _, score in predictions]) - accuracy) < 0.06


def test_stronger_l1_penalty_gives_sparser_weights(spark, sample_dir):
    docs = load(spark, sample_dir, "documents")
    dense, sparse = (
        language.fit(docs, training=language.Training(l1=l1)) for l1 in (0, 0.3)
    )
    assert 0 < np.count_nonzero(sparse.weights) < 0.2 * np.count_nonzero(dense.weights)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    long_text = prose(1, 300, ALPHABETS["aa"]) + prose(2, 200_000, ALPHABETS["cc"])
    docs = documents(spark, [long_text, "ÜÜ", None, "", " 12 ½ 😀_"])
    predictions = collect_sorted(language.predict_language(docs, model))
    assert [row["lang_pred"] for row in predictions] == [
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [row["score"] > 0 for row in predictions] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert model.languages == list(ALPHABETS)


def test_drops_texts_in_unknown_languages(spark, model):
    valid_text = prose(5, 30, ALPHABETS["bb"])
    docs = documents(
        spark,
        [
            valid_text,
            "日本語のテキストはここにありますが誰も学んでいません",
            None,
            "42",
        ],
    )
    assert column(language.drop_unidentified(docs, model), "text") == [valid_text]


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([("only one", "aa")], ("aa", 1))]
)
def test_fit_handles_empty_and_single_language_corpora(spark, rows, expected):
    fitted_model = language.fit(make_corpus_df(spark, rows))
    assert fitted_model.predict("some text") == expected
    filtered_df = language.drop_unidentified(
        documents(spark, ["some text", "42"]), fitted_model
    )
    assert column(filtered_df, "text") == ["some text"]


@pytest.mark.parametrize(
    "bound", [SampleLimits(max_rows=40), SampleLimits(max_bytes=400)]
)
def test_stratified_sample_respects_limits_and_keeps_all_rare_label_texts(spark, bound):
    rows = [(f"{n:010}", "common") for n in range(2000)]
    rows += [(f"rare {n % 3}", "rare") for n in range(900)]
    docs = make_corpus_df(spark, rows)
    metadata_df = text_metadata(docs, F.col("lang").alias("label"))
    sample = stratified_sample(docs, metadata_df, F.col("text"), bound)
    assert sorted(sample["label"].to_pylist()) == ["common"] * 20 + ["rare"] * 3
    assert set(sample["n_texts"].to_pylist()) == {2000, 3}
