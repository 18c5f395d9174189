import math
import re
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from fieldwatch.briefs import queries, similarity
from fieldwatch.briefs.evidence import weekly_evidence
from fieldwatch.briefs.postings import InvertedIndex
from fieldwatch.briefs.writing import weekly_briefs
from fieldwatch.sources.tables import load
from fieldwatch.vocabulary import load_vocabulary
from tests import brute_force
from tests.support import (
    assert_same_rows,
    column,
    day,
    document,
    make_input_df,
    collect_rows,
    run_sql,
    read_stored_rows,
)


def test_evidence_matches_reference_sql_and_quotes_are_verbatim(spark, tables_dir):
    evidence = collect_rows(queries.weekly_brief_evidence(spark, tables_dir))
    vocabulary = load_vocabulary(spark, tables_dir)
    source_texts = brute_force.union_by_key(
        (
            (row["topic"], row["week_start"], row["doc_id"], row["url"]),
            [brute_force.concat_text_fields(row)],
        )
        for row in run_sql(tables_dir, "topic_mentions").to_pylist()
    )
    for row in evidence:
        quote = row.pop("quote")
        texts = source_texts[
            row["topic"], row["week_start"], row["doc_id"], row.pop("url")
        ]
        assert len(quote) <= 300 and any(quote in text for text in texts)
        assert any(
            brute_force.has_word(quote, keyword) for keyword in vocabulary[row["topic"]]
        )
    assert_same_rows(evidence, run_sql(tables_dir, "brief_citations").to_pylist())


def test_quote_is_sentence_containing_keyword_at_any_offset(spark):
    quotes_by_body = {
        "İ🚀 reagent. " * 2000
        + "We test an Agent here. More follows.": "We test an Agent here.",
        "x" * 500 + "-agent-" + "y" * 500: "x" * 119 + "-agent-" + "y" * 174,
        "agent": "agent",
    }
    rows = [
        document(f"arxiv:{n}", body_text=body, published_at=day(0))
        for n, body in enumerate(quotes_by_body)
    ]
    evidence_df = weekly_evidence(
        make_input_df(spark, "research_docs", rows), {"agents": ["agent"]}
    )
    assert column(evidence_df.orderBy("doc_id"), "quote") == list(
        quotes_by_body.values()
    )


def test_brief_summarizes_weekly_activity(spark):
    rows = [
        document("arxiv:1", body_text="Old agent.", published_at=day(-1)),
        document(
            "arxiv:2",
            body_text="Intro. An agent\nwith planning. End.",
            published_at=day(1),
        ),
        document("github:3", title="agent-kit", published_at=day(6)),
        document("github:4", title="other", published_at=day(6)),
    ]
    briefs_df = weekly_briefs(
        make_input_df(spark, "research_docs", rows), {"agents": ["agent", "planning"]}
    )
    assert column(briefs_df.orderBy("week_start"), "brief")[1].splitlines() == [
        "1 paper and 1 repository on agents appeared in the week of 2025-01-06,"
        " after 1 the week before; start with [arxiv:2]",
        'The leading keyword was "agent", in 2 of them, such as [arxiv:2]',
        'A paper says: "An agent with planning." [arxiv:2]',
        'A repository says: "agent-kit" [github:3]',
    ]


def test_brief_quotes_one_version_per_paper(spark):
    rows = [
        document(f"arxiv:{n}", title="Agent", published_at=day(0))
        for n in ("1v1", "1v2", "2")
    ]
    [brief] = column(
        weekly_briefs(make_input_df(spark, "research_docs", rows), {"a": ["agent"]}),
        "brief",
    )
    assert re.findall(r"says: .* \[(.*)\]", brief) == ["arxiv:1v2", "arxiv:2"]


def test_every_line_cites_document_from_same_topic_and_week(spark, tables_dir):
    eligible_ids = brute_force.union_by_key(
        ((row["topic"], row["week_start"]), [row["doc_id"]])
        for row in run_sql(tables_dir, "topic_mentions").to_pylist()
        if row["source_id"] and row["published_at"]
    )
    briefs = queries.research_brief_text(spark, tables_dir).collect()
    assert sorted((row.topic, row.week_start) for row in briefs) == sorted(eligible_ids)
    for row in briefs:
        cited_ids = {
            re.search(r"\[([^\[]+)\]$", line)[1] for line in row.brief.split("\n")
        }
        assert (
            cited_ids
            == set(row.cited_doc_ids)
            <= eligible_ids[row.topic, row.week_start]
        )
        assert row.n_papers + row.n_repos == len(
            eligible_ids[row.topic, row.week_start]
        )


def brute_force_similarities(tables_dir):
    words = brute_force.words_by_document(read_stored_rows(tables_dir, "research_docs"))
    doc_freq = Counter(word for doc_words in words.values() for word in doc_words)

    def sum_squared_idf(terms):
        return math.fsum(math.log(len(words) / doc_freq[word]) ** 2 for word in terms)

    norms = {
        doc_id: math.sqrt(sum_squared_idf(doc_words)) or 1
        for doc_id, doc_words in words.items()
    }
    papers, repos = (
        [d for d in words if d.startswith(source)] for source in ("arxiv", "github")
    )
    return {
        p: {
            r: sum_squared_idf(words[p] & words[r]) / norms[p] / norms[r] for r in repos
        }
        for p in papers
    }


@pytest.mark.parametrize("per_cell", [4_000_000, 10])
def test_related_repos_match_brute_force_top_three(
    spark, tables_dir, monkeypatch, per_cell
):
    monkeypatch.setattr(similarity, "_PAIRS_PER_CELL", per_cell)
    expected = brute_force_similarities(tables_dir)
    docs_df = load(spark, tables_dir, "research_docs")
    actual = defaultdict(dict)
    matches_df = similarity.closest_repos(docs_df)
    for paper_id, repo_id, score in matches_df.collect():
        assert repo_id not in actual[paper_id] and score == pytest.approx(
            expected[paper_id][repo_id]
        )
        actual[paper_id][repo_id] = score

    assert actual
    for paper_id, scores in expected.items():
        top_scores = sorted(score for score in scores.values() if score >= 0.15)[-3:]
        assert sorted(actual[paper_id].values()) == pytest.approx(top_scores)


def test_near_duplicates_on_both_sides_do_not_cause_pair_explosion(spark):
    def make_near_duplicates(source, text):
        return [
            document(f"{source}:{text}{n}", title=f"{source}{n}", body_text=text)
            for n in range(4000)
        ]

    shared_text = " ".join(f"word{n}" for n in range(120))
    rows = (
        make_near_duplicates("arxiv", shared_text)
        + make_near_duplicates("github", shared_text)
        + make_near_duplicates("github", "unrelated")
    )
    matches_df = similarity.closest_repos(make_input_df(spark, "research_docs", rows))
    assert Counter(Counter(column(matches_df, "paper_doc_id")).values()) == {3: 4000}


def test_duplicate_bodies_with_distinct_titles_do_not_cause_pair_explosion(
    spark, monkeypatch
):
    shared_text = " ".join(f"word{n}" for n in range(120))
    rows = [
        document(
            f"{source}:{n}",
            title=f"project{n}",
            body_text=shared_text if n < 1000 else "other",
        )
        for source in ("arxiv", "github")
        for n in range(3000)
    ]
    candidate_counts = []
    original_scored = similarity._scored
    monkeypatch.setattr(
        similarity,
        "_scored",
        lambda *args: candidate_counts.append(args[0].count())
        or original_scored(*args),
    )
    matches = similarity.closest_repos(
        make_input_df(spark, "research_docs", rows)
    ).collect()

    assert sum(candidate_counts) <= 4 * 3000
    assert Counter(Counter(row.paper_doc_id for row in matches).values()) == {
        3: 1000,
        1: 2000,
    }
    exact_matches = {row[:2] for row in matches if row.similarity == pytest.approx(1)}
    assert exact_matches == {(f"arxiv:{n}", f"github:{n}") for n in range(3000)}


def test_dense_topic_yields_three_candidate_pairs_per_paper(spark, monkeypatch):
    rng = Random(1)

    def generate_title(topic):
        return " ".join(f"word{topic}x{word}" for word in rng.sample(range(30), 10))

    rows = [
        document(f"{source}:{n}", title=generate_title(n % 3))
        for source in ("arxiv", "github")
        for n in range(300)
    ]
    candidate_counts = []
    original_scored = similarity._scored
    monkeypatch.setattr(
        similarity,
        "_scored",
        lambda *args: candidate_counts.append(args[0].count())
        or original_scored(*args),
    )
    matches_df = similarity.closest_repos(make_input_df(spark, "research_docs", rows))
    assert sum(candidate_counts) == matches_df.count() == 3 * 300


def test_sharding_and_non_broadcast_words_preserve_top_matches(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(similarity, "_TERMS_PER_SHARD", 2000)
    monkeypatch.setattr(similarity, "_BROADCAST_WORDS", 50)
    docs_df = load(spark, sample_dir, "research_docs")
    actual = defaultdict(dict)
    for paper_id, repo_id, score in similarity.closest_repos(
        docs_df, 2, 0.02
    ).collect():
        actual[paper_id][repo_id] = score

    for paper_id, expected in brute_force_similarities(sample_dir).items():
        top_scores = sorted(score for score in expected.values() if score >= 0.02)[-2:]
        assert sorted(actual[paper_id].values()) == pytest.approx(top_scores)
        assert actual[paper_id] == pytest.approx(
            {repo: expected[repo] for repo in actual[paper_id]}
        )


def test_index_keeps_three_postings_per_term_shared_by_near_duplicates():
    shared_fields = {"norm": 5.0, "masses": [9.0, 8.0, 8.0]}
    repos = [
        {"doc_id": str(n), "number": n, "terms": [10 + n, 2, 1], **shared_fields}
        for n in range(500)
    ]
    index = InvertedIndex(pa.RecordBatch.from_pylist(repos), 3, 0.15)
    assert len(index.keys) == 500 + 3 + 3
