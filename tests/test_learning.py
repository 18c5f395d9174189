"""Evaluate models on held-out data and check that it does not leak into their predictions."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from string import digits

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldwatch.learning import (
    categories,
    evolution,
    forecasts,
    meanings,
    queries,
    relevance,
    tagging,
)
from fieldwatch.learning.themes import discover
from fieldwatch.sources.tables import load
from fieldwatch.vocabulary import load_vocabulary
from tests import brute_force
from tests.support import (
    assert_same_rows,
    column,
    day,
    document,
    make_input_df,
    paper,
    repo,
    run_sql,
    session_settings,
    read_stored_rows,
)


def compute_cutoff(rows, column_name="ingested_at", days=90):
    return max(row[column_name] for row in rows) - timedelta(days=days)


def test_topic_scores_meet_auc_threshold_on_held_out_reviews(spark, sample_dir):
    result = queries.learned_topic_scores(spark, sample_dir).collect()
    scores = {(row.doc_id, row.topic): row.score for row in result}
    reviews = read_stored_rows(sample_dir, "doc_reviews")
    cutoff = compute_cutoff(reviews, "reviewed_at")
    labeled = [
        r
        for r in reviews
        if r["relevant"] is not None and (r["doc_id"], r["topic"]) in scores
    ]
    train_keys = {
        (r["doc_id"], r["topic"]) for r in labeled if r["reviewed_at"] <= cutoff
    }
    test_scores = defaultdict(list)
    for review in labeled:
        if (key := (review["doc_id"], review["topic"])) not in train_keys:
            test_scores[review["topic"], review["relevant"]].append(scores[key])

    for topic in ("llm_eval", "ai_safety", "agents"):
        auc = np.greater.outer(
            test_scores[topic, True], test_scores[topic, False]
        ).mean()
        assert auc >= 0.8


def test_topic_scores_cover_every_document_and_ignore_held_out_reviews(
    spark, awkward_dir
):
    documents_df = load(spark, awkward_dir, "research_docs")
    reviews = read_stored_rows(awkward_dir, "doc_reviews")
    cutoff = compute_cutoff(reviews, "reviewed_at")
    perturbed = [
        r | {"relevant": True} if r["reviewed_at"] > cutoff else r for r in reviews
    ]
    perturbed += [r | {"topic": "one-sided", "relevant": True} for r in reviews]
    scores_df = relevance.score_topics(
        documents_df, make_input_df(spark, "doc_reviews", perturbed)
    )

    assert_same_rows(scores_df, queries.learned_topic_scores(spark, awkward_dir))
    doc_ids = brute_force.words_by_document(
        read_stored_rows(awkward_dir, "research_docs")
    )
    assert Counter(column(scores_df, "doc_id")) == dict.fromkeys(doc_ids, 3)
    assert all(0 <= score <= 1 for score in column(scores_df, "score"))


def test_category_predictions_are_accurate_without_label_leakage(
    spark, tables_dir, sample_dir
):
    result = queries.predict_paper_category(spark, tables_dir).collect()
    rows = read_stored_rows(tables_dir, "raw_papers")
    cutoff = compute_cutoff(rows)
    keyed_rows = [
        (brute_force.strip_version(row["id"]), row) for row in rows if row["id"]
    ]
    train_ids = {key for key, row in keyed_rows if row["ingested_at"] <= cutoff}
    primary_categories = brute_force.union_by_key(
        (key, filter(None, row["categories"][:1])) for key, row in keyed_rows
    )
    assert sorted(row[:3] for row in result) == sorted(
        (key, min(codes, default=None), key not in train_ids)
        for key, codes in primary_categories.items()
    )
    train_labels = {row.category for row in result if not row.held_out} - {None}
    assert {row.predicted for row in result} <= train_labels
    if tables_dir == sample_dir:
        test_rows = [row for row in result if row.held_out and row.category]
        assert np.mean([row.predicted == row.category for row in test_rows]) >= 0.75

    perturbed = [
        row if key in train_ids else row | {"categories": ["leak"]}
        for key, row in keyed_rows
    ]
    perturbed += [row for row in rows if not row["id"]]
    rerun = categories.predict(make_input_df(spark, "raw_papers", perturbed)).collect()
    assert {r.paper: r.predicted for r in rerun} == {
        r.paper: r.predicted for r in result
    }


@pytest.mark.parametrize(
    ("known", "predicted"), [([], None), (["a"], "a"), (["a", "b", "b"], "b")]
)
def test_paper_without_text_falls_back_to_most_frequent_category(
    spark, known, predicted
):
    rows = [
        paper(str(n), title=code, categories=[code]) for n, code in enumerate(known)
    ]
    rows.append(paper("late", ingested_at=day(100)))
    result_df = categories.predict(make_input_df(spark, "raw_papers", rows))
    assert column(result_df.filter(F.isnull("category")), "predicted") == [predicted]


def test_suggested_tags_beat_popularity_baseline_without_leakage(
    spark, tables_dir, sample_dir
):
    result = queries.suggest_repo_tags(spark, tables_dir).collect()
    rows = read_stored_rows(tables_dir, "raw_repos")
    tags = brute_force.tags_by_repo(rows)
    cutoff = compute_cutoff(rows)
    train_ids = {
        row["id"] for row in rows if row["id"] and row["ingested_at"] <= cutoff
    }
    tag_counts = Counter(tag for repo_id in train_ids for tag in tags[repo_id])
    assert sorted(row[:3] for row in result) == sorted(
        (i, i not in train_ids, len(tags[i])) for i in tags
    )
    assert all(
        len(tag_counts.keys() & row.suggested) == len(row.suggested) == 3
        for row in result
    )

    if tables_dir == sample_dir:
        test_rows = [row for row in result if row.held_out and row.n_tags]
        top_tags = dict(tag_counts.most_common(3))
        hit_rate = np.mean(
            [not tags[row.id].isdisjoint(row.suggested) for row in test_rows]
        )
        assert (
            hit_rate
            >= np.mean([not tags[row.id].isdisjoint(top_tags) for row in test_rows])
            + 0.2
        )

    perturbed = [
        row if row["id"] in train_ids else row | {"topics": ["leak"]} for row in rows
    ]
    rerun = tagging.suggest(make_input_df(spark, "raw_repos", perturbed)).collect()
    assert {r.id: r.suggested for r in rerun} == {r.id: r.suggested for r in result}


def test_category_prediction_uses_words_from_all_paper_versions(spark):
    rows = [paper(str(n), title=f"word{n}", categories=[f"c{n}"]) for n in range(2000)]
    for paper_id, title in [
        ("7v2", "hint"),
        ("newv1", "a much longer title"),
        ("newv2", "hint"),
    ]:
        rows.append(paper(paper_id, title=title, ingested_at=day(100)))
    result = categories.predict(make_input_df(spark, "raw_papers", rows)).collect()
    assert all(row.predicted == (row.category or "c7") for row in result)


def get_suggestions_for_new_docs(spark, rows, *snapshots):
    rows = rows + [
        repo(f"other{n}", language="C", topics=["common", "a"]) for n in range(12)
    ]
    rows += [repo("new", ingested_at=day(100), **snapshot) for snapshot in snapshots]
    suggestions_df = tagging.suggest(make_input_df(spark, "raw_repos", rows))
    [suggested_tags] = column(suggestions_df.filter("held_out"), "suggested")
    return suggested_tags


def test_tag_suggestions_use_description_and_language_from_all_snapshots(spark):
    rows = [
        repo(f"q{n}", description="qubit", language="Q", topics=["quantum"])
        for n in range(4)
    ]
    rows += [repo(f"a{n}", language="Ada", topics=["avionics"]) for n in range(3)]
    snapshots = [
        {"description": "qubit", "language": "Zig"},
        {"description": "a longer one", "language": "Ada"},
    ]
    assert get_suggestions_for_new_docs(spark, rows, *snapshots) == [
        "quantum",
        "avionics",
        "a",
    ]


@pytest.mark.parametrize("n_tags", [64, 65, 3000])
def test_tag_suggestions_are_independent_of_tag_count_per_repo(spark, n_tags):
    tags = [f"tag{n:04}" for n in range(n_tags)]
    rows = [repo(str(n), description="quantum", topics=tags) for n in range(10)]
    assert (
        get_suggestions_for_new_docs(spark, rows, {"description": "quantum"})
        == tags[:3]
    )


def test_repo_with_many_words_and_tags_is_counted_without_cross_join(spark):
    rows = [
        repo(str(n), description="word0", topics=[tag]) for n, tag in enumerate("aabb")
    ]
    words = [f"word{n}" for n in range(20_000)]
    rows.append(repo("list", description=" ".join(words), topics=["b", *words]))
    assert get_suggestions_for_new_docs(spark, rows, {"description": "word0"}) == [
        "b",
        "a",
        "common",
    ]


def test_themes_cover_every_document_and_are_described_by_their_own_words(
    spark, tables_dir
):
    result = queries.discover_themes(spark, tables_dir).collect()
    words_by_doc = brute_force.words_by_document(
        read_stored_rows(tables_dir, "research_docs")
    )
    assert sorted(row.doc_id for row in result) == sorted(words_by_doc)
    words_by_theme = brute_force.union_by_key(
        (row.theme, words_by_doc[row.doc_id]) for row in result
    )
    descriptions = {(row.theme, tuple(row.theme_words)) for row in result}
    assert len(descriptions) == len(words_by_theme) and words_by_theme.keys() <= set(
        range(20)
    )
    for theme, description in descriptions:
        assert (
            len(words_by_theme[theme].intersection(description))
            == len(description)
            <= 10
        )


def test_themes_recover_paper_categories(spark, sample_dir):
    themes = {
        row.doc_id: row.theme
        for row in queries.discover_themes(spark, sample_dir).collect()
    }
    papers = [
        row
        for row in read_stored_rows(sample_dir, "research_docs")
        if row["source"] == "arxiv"
    ]
    labels = {
        row["doc_id"]: row["tags"][0]
        for row in papers
        if row["source_id"] and row["tags"]
    }
    label_counts_by_theme = defaultdict(Counter)
    for doc_id, label in labels.items():
        label_counts_by_theme[themes[doc_id]][label] += 1

    n_majority_label = sum(
        max(counts.values()) for counts in label_counts_by_theme.values()
    )
    assert n_majority_label - max(Counter(labels.values()).values()) >= 0.3 * len(
        labels
    )
    assert max(Counter(themes.values()).values()) <= len(themes) / 3


def test_themes_are_independent_of_tags_and_row_order(spark, awkward_dir):
    rows = [
        row | {"tags": None}
        for row in reversed(read_stored_rows(awkward_dir, "research_docs"))
    ]
    result_df = discover(make_input_df(spark, "research_docs", rows))
    assert_same_rows(result_df, queries.discover_themes(spark, awkward_dir))


def test_discovers_themes_when_most_documents_are_duplicates(spark):
    texts = (
        ["agent tool planner"] * 200
        + ["quantum qubit gate"] * 100
        + ["protein fold"] * 100
    )
    rows = [document(f"arxiv:{n:03}", title=text) for n, text in enumerate(texts)]
    themes = column(
        discover(make_input_df(spark, "research_docs", rows)).orderBy("doc_id"), "theme"
    )
    assert len(set(zip(texts, themes))) == len(set(themes)) == 3


def generate_subject_text(rng, *subjects, n_words=10):
    return " ".join(
        f"{rng.choice(subjects)}{n}" for n in rng.sample(range(20), n_words)
    )


@pytest.mark.parametrize("part_texts", [4000, 12])
def test_short_and_empty_texts_form_separate_themes(spark, as_on_a_cluster, part_texts):
    rng = Random(1)
    lengths = {"agent": 12, "vision": 12, "short": 4, "none": 0}
    rows = [
        document(
            f"arxiv:{subject}-{n}",
            title=generate_subject_text(rng, subject, n_words=n_words),
        )
        for subject, n_words in lengths.items()
        for n in range(60)
    ]
    for title in ("short1 short2", "a longer text that nothing else is like"):
        rows.append(document("arxiv:short-revised", title=title))
    result = discover(
        make_input_df(spark, "research_docs", rows), 4, part_texts=part_texts
    ).collect()
    pairs = {(row.doc_id[6:].split("-")[0], row.theme) for row in result}
    assert (
        len(pairs) == len({theme for _, theme in pairs}) == 4 and ("none", 3) in pairs
    )


def test_detects_theme_lifecycle_events_in_synthetic_corpus(spark):
    rng = Random(1)
    themes_by_month = {
        1: ["agent+tool", "vision", "speech", "abacus", "robot"],
        2: ["agent", "tool", "vision", "speech"],
        3: ["agent", "tool", "speech+vision", "quantum", "robot"],
    }
    rows = [
        document(
            f"arxiv:{theme}-{month}-{i}",
            body_text=generate_subject_text(rng, *theme.split("+")),
            published_at=day(30 * (month - 1)),
        )
        for month, themes in themes_by_month.items()
        for theme in themes
        for i in range(40)
    ]
    events = evolution.theme_events(
        make_input_df(spark, "research_docs", rows), F.lit(day(70))
    ).collect()
    theme_names = {
        r.theme: "+".join(sorted({w.rstrip(digits) for w in r.theme_words}))
        for r in events
    }
    assert sorted(
        (
            r.month_start.month,
            theme_names[r.theme],
            r.event,
            sorted(map(theme_names.get, r.previous_themes)),
            r.n_docs,
        )
        for r in events
        if r.month_start.month > 1 and r.event != "continued"
    ) == [
        (2, "abacus", "faded", ["abacus"], 0),
        (2, "agent", "split", ["agent+tool"], 40),
        (2, "robot", "paused", ["robot"], 0),
        (2, "tool", "split", ["agent+tool"], 40),
        (3, "quantum", "born", [], 40),
        (3, "robot", "returned", ["robot"], 40),
        (3, "speech+vision", "merged", ["speech", "vision"], 40),
    ]


def test_theme_returns_after_pause_of_any_length(spark):
    rng = Random(2)
    months_by_theme = {
        "robot": [0, 24],
        "speech": [0, 29],
        "abacus": [0, 1, 50],
        "vision": [4, 5, 6, 7],
    }
    rows = [
        document(
            f"arxiv:{theme}-{month}-{i}",
            body_text=generate_subject_text(rng, theme),
            published_at=day(30.44 * month),
        )
        for theme, months in months_by_theme.items()
        for month in months
        for i in range(40)
    ]
    events_df = evolution.theme_events(
        make_input_df(spark, "research_docs", rows), F.lit(day(2000))
    )
    events_by_theme = {theme: [] for theme in months_by_theme}
    for row in events_df.orderBy("month_start").collect():
        events_by_theme[row.theme_words[0].rstrip(digits)].append(row.event)
    assert events_by_theme == {
        "robot": ["born", "paused", "returned", "faded"],
        "speech": ["born", "paused", "returned", "faded"],
        "abacus": ["born", "continued", "paused", "returned", "faded"],
        "vision": ["born", "continued", "continued", "continued", "faded"],
    }


def test_catalog_events_match_subject_labels(spark, sample_dir):
    doc_counts = Counter(
        (row["published_at"].month, row["subject"])
        for row in read_stored_rows(sample_dir, "catalog_docs")
        if row["published_at"] and row["subject"]
    )
    active = {key for key, n in doc_counts.items() if n >= 8}
    expected = Counter()
    for month, subject in active:
        months = {m for m, s in active if s == subject}
        start_event = "new" if month == min(months) else "returned"
        expected[month, "continued" if month - 1 in months else start_event] += 1
        expected[month + 1, "paused"] += month + 1 not in months and month < max(months)

    events = (
        queries.catalog_field_evolution(spark, sample_dir)
        .filter("event != 'faded'")
        .collect()
    )
    event_mapping = dict.fromkeys(["born", "split", "merged"], "new")
    actual = Counter(
        (row.month_start.month, event_mapping.get(row.event, row.event))
        for row in events
    )
    assert (actual - expected).total() + (
        expected - actual
    ).total() <= 0.05 * expected.total()
    assert all(
        sum(row.event == event_type for row in events) >= 2
        for event_type in event_mapping
    )


def test_every_active_theme_has_an_event_in_the_next_month(spark, tables_dir):
    events = queries.track_theme_evolution(spark, tables_dir).collect()

    def month_index(row):
        return row.month_start.year * 12 + row.month_start.month

    assert len({(month_index(row), row.theme) for row in events}) == len(events) > 0
    last_month = max(map(month_index, events))
    active = {
        (month_index(row), row.theme)
        for row in events
        if row.n_docs and month_index(row) < last_month
    }
    successors = [row for row in events if row.event != "returned"]
    assert {
        (month_index(row) - 1, theme)
        for row in successors
        for theme in row.previous_themes
    } == active
    resumed = {row.previous_themes[0] for row in events if row.event == "returned"}
    ended = {row.theme for row in events if not row.n_docs}
    assert resumed & ended == {row.theme for row in events if row.event == "paused"}


def test_stable_corpus_produces_few_new_themes(spark, large_sample_dir):
    event_counts = Counter(
        column(queries.track_theme_evolution(spark, large_sample_dir), "event")
    )
    assert (
        event_counts["born"] < 25
        and event_counts["continued"] > 5 * event_counts["born"]
    )


def test_finds_synonym_that_never_cooccurs_with_keyword(spark):
    contexts_by_term = {
        "C++": "compiler linker template",
        "cpp": "compiler linker template",
        "tool use": "agent api planner",
        "toolcall": "agent api planner",
        "nebula": "star dust galaxy",
        "polymer": "resin chain solvent",
    }
    rows = [
        document(
            f"arxiv:{term}{n}", title=term, body_text=f"{context} note{term_index}x{n}"
        )
        for term_index, (term, context) in enumerate(contexts_by_term.items())
        for n in range(60)
    ]
    vocabulary = {
        "coding": ["c++", "compiler"],
        "agents": ["Tool use"],
        "dormant": ["abacus"],
    }
    result = meanings.nearest_terms(
        make_input_df(spark, "research_docs", rows), vocabulary
    ).collect()
    nearest = {row.keyword: row.term for row in result if row.place == 1}
    assert (nearest["c++"], nearest["tool use"]) == ("cpp", "toolcall")
    assert "abacus" not in nearest
    assert not [row for row in result if row.term in vocabulary[row.topic]]


def test_keyword_in_single_text_has_related_terms(spark):
    texts = [
        "rare star dust",
        "nebula star dust",
        "polymer resin chain",
        "nylon resin chain",
    ]
    rows = [document(f"arxiv:{n}", title=text) for n, text in enumerate(texts)]
    result_df = meanings.nearest_terms(
        make_input_df(spark, "research_docs", rows), {"sky": ["rare"]}, k=1
    )
    assert column(result_df, "term") == ["nebula"]


def test_texts_without_tokens_have_no_related_terms(spark):
    documents_df = make_input_df(
        spark, "research_docs", [document("arxiv:1", title="?!")]
    )
    assert meanings.nearest_terms(documents_df, {"agents": ["agent"]}).count() == 0


def test_task_aggregates_batches_into_one_row_per_term():
    terms = [f"word{n}" for n in range(20)]
    batches = [
        pa.record_batch({"terms": [terms] * 10, "slots": [list(range(20))] * 10})
    ] * 5
    contexts = pa.Table.from_batches(
        meanings._compute_context_vectors(iter(batches), np.ones(20))
    )
    assert sorted(contexts["n_texts"].to_pylist()) == [50] * 20 + [1000]
    cooccurrences = pa.Table.from_batches(
        meanings._meetings(iter(batches), pa.array(terms))
    )
    assert cooccurrences["counts"].to_pylist() == [[50] * 19] * 20


def test_cosine_similarity_is_exact_without_materializing_term_pairs(
    spark, monkeypatch
):
    rng = Random(4)
    doc_term = np.zeros((400, 120))
    for n, doc_vector in enumerate(doc_term):
        doc_vector[rng.sample(range(n % 3 * 30, n % 3 * 30 + 60), 15)] = 1
    texts = [
        " ".join(f"w{word}" for word in np.flatnonzero(doc_vector))
        for doc_vector in doc_term
    ]
    cooccur = doc_term.T @ doc_term * (1 - np.eye(120))
    weights = np.log(
        (cooccur + 10) / (np.outer(cooccur.sum(0), cooccur.sum(0)) / cooccur.sum() + 10)
    ).clip(0)
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    exact_similarity = (
        weights @ weights.T * (doc_term.sum(0) + 1) / (doc_term.sum(0) + 12)
    )

    row_counts = []
    original_materialize = meanings.materialize

    def materialize_and_count(df):
        row_counts.append((materialized_df := original_materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(meanings, "materialize", materialize_and_count)
    rows = [document(f"arxiv:{n}", title=text) for n, text in enumerate(texts)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = meanings.nearest_terms(
            make_input_df(spark, "research_docs", rows), {"t": ["w0", "w70"]}
        )

    assert result_df.count() == 20 and max(row_counts) <= len(texts)
    for row in result_df.collect():
        expected = exact_similarity[int(row.keyword[1:]), int(row.term[1:])]
        assert row.similarity == pytest.approx(expected, abs=1e-5)


def test_related_terms_recover_held_out_keywords(spark, large_sample_dir):
    held_out = {
        "retrieval": {"rag", "reranking"},
        "quantization": {"distillation", "pruning"},
        "alignment": {"oversight", "misuse", "jailbreak"},
        "benchmark": {"evaluation", "leaderboard", "hallucination"},
    }
    documents_df = load(spark, large_sample_dir, "research_docs")
    result = meanings.nearest_terms(
        documents_df, {word: [word] for word in held_out}
    ).collect()
    terms = brute_force.union_by_key((row.keyword, [row.term]) for row in result)
    assert all(
        terms[word] & expected_terms for word, expected_terms in held_out.items()
    )


def test_volume_forecasts_are_comparable_to_four_week_mean_without_leakage(
    spark, large_sample_dir
):
    mentions = run_sql(large_sample_dir, "topic_mentions").to_pylist()
    docs_by_topic_week = brute_force.union_by_key(
        ((row["topic"], row["week_start"]), [row["doc_id"]])
        for row in mentions
        if row["source_id"]
    )
    result = queries.forecast_topic_volume(spark, large_sample_dir).collect()
    vocabulary = load_vocabulary(spark, large_sample_dir)
    latest_date = compute_cutoff(
        read_stored_rows(large_sample_dir, "research_docs"), days=0
    ).date()
    weeks = [
        latest_date + timedelta(days=7 * n - latest_date.weekday())
        for n in range(-8, 4)
    ]

    def get_volume(topic, week):
        return (
            len(docs_by_topic_week.get((topic, week), [])) if week < weeks[8] else None
        )

    assert sorted(row[:3] for row in result) == [
        (t, w, get_volume(t, w)) for t in sorted(vocabulary) for w in weeks[4:]
    ]
    assert all(row.forecast >= 0 for row in result)
    test_rows = [row for row in result if row.actual is not None]
    baseline_error = sum(
        abs(r.actual - np.mean([get_volume(r.topic, week) for week in weeks[:4]]))
        for r in test_rows
    )
    assert (
        sum(abs(row.actual - row.forecast) for row in test_rows) <= 1.1 * baseline_error
    )

    is_train = F.col("published_at") < F.lit(f"{weeks[4]}T00:00:00Z").cast("timestamp")
    masked_df = load(spark, large_sample_dir, "research_docs").withColumn(
        "body_text", F.when(is_train, F.col("body_text"))
    )
    rerun = (
        forecasts.topic_volume(masked_df, vocabulary)
        .filter(F.isnotnull("actual"))
        .collect()
    )
    assert {row[:2]: row.forecast for row in rerun} == {
        row[:2]: row.forecast for row in test_rows
    }


def test_topic_volume_deduplicates_documents_across_sources(spark):
    row = document("github:1", title="agent", published_at=day(-1))
    documents_df = make_input_df(
        spark, "research_docs", [row, row | {"source": "arxiv"}]
    )
    volumes_df = forecasts.topic_volume(documents_df, {"agents": ["agent"]}).orderBy(
        "week_start"
    )
    assert column(volumes_df, "actual") == [0, 0, 0, 1, None, None, None, None]


def test_star_forecasts_cover_active_repos_and_ignore_held_out_counts(
    spark, tables_dir
):
    result_df = queries.forecast_star_gain(spark, tables_dir)
    rows = read_stored_rows(tables_dir, "raw_repos")
    cutoff = compute_cutoff(rows, days=28)
    snapshots_by_repo = brute_force.union_by_key(
        (row["id"], [(row["ingested_at"], row["stars"])])
        for row in run_sql(tables_dir, "star_readings").to_pylist()
    )
    expected = [
        {
            "id": repo_id,
            "stars_known": max(
                snapshot for snapshot in snapshots if snapshot[0] <= cutoff
            )[1],
            "target_at": max(snapshots)[0],
            "stars_actual": max(snapshots)[1],
        }
        for repo_id, snapshots in snapshots_by_repo.items()
        if min(snapshots)[0] <= cutoff < max(snapshots)[0]
    ]
    assert_same_rows(result_df.drop("stars_forecast"), expected)
    assert all(
        0 <= forecast < np.inf for forecast in column(result_df, "stars_forecast")
    )

    def perturb_held_out(row):
        is_held_out = (
            row["ingested_at"] > cutoff and row["stargazers_count"] is not None
        )
        return (
            row | {"stargazers_count": 1, "created_at_ts": day(-900)}
            if is_held_out
            else row
        )

    rerun_df = forecasts.forecast_star_counts(
        make_input_df(spark, "raw_repos", map(perturb_held_out, rows))
    )
    assert_same_rows(rerun_df.drop("stars_actual"), result_df.drop("stars_actual"))


def test_star_forecasts_train_on_sparse_old_history(spark):
    def run_forecast(historical_stars):
        snapshots = [("old", 0, 100), ("old", 30, historical_stars)]
        snapshots += [("new", 300, 100), ("new", 340, 0)]
        rows = [
            repo(
                repo_id,
                ingested_at=day(offset),
                stargazers_count=stars,
                created_at_ts=day(offset - 30),
            )
            for repo_id, offset, stars in snapshots
        ]
        return column(
            forecasts.forecast_star_counts(make_input_df(spark, "raw_repos", rows)),
            "stars_forecast",
        )

    assert [100] < run_forecast(100) < run_forecast(1000)


def test_star_forecasts_beat_naive_baseline(spark, sample_dir):
    result_df = queries.forecast_star_gain(spark, sample_dir)
    stars = result_df.select("stars_known", "stars_actual", "stars_forecast").collect()
    baseline, actual, forecast = np.log1p(stars).T
    assert np.abs(forecast - actual).mean() <= 0.7 * np.abs(baseline - actual).mean()
