import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldwatch.functions.matching import (
    prune_redundant_substrings,
    find_first_match,
    extract_keywords,
    contains_any_keyword,
)
from fieldwatch.operators import search, subsets, topics
from fieldwatch.vocabulary import AI_KEYWORDS, FOCUS_KEYWORDS, build_vocabulary
from tests import brute_force
from tests.support import column, day, document, make_input_df, repo, collect_rows


def documents(spark, *overrides):
    return make_input_df(
        spark, "research_docs", [document("github:1", **fields) for fields in overrides]
    )


def test_subsets_match_substrings_and_topics_match_whole_words(spark):
    cases = [
        ("Training schedule", [], True, False, []),
        ("Notes", ["cs.AI"], True, False, []),
        ("Retrieval of reagents", [], False, True, []),
        ("Notes", ["tool", None, "use"], False, True, []),
        ("Red Teaming", [], False, False, ["llm_eval", "ai_safety"]),
        ("Tool-Use", [], False, False, ["agents"]),
        ("tool\nuse", [], False, False, []),
        ("my_agent", [], False, True, []),
        ("my-agent", [], False, True, ["agents"]),
        ("éagent 𝐀agent agent𝐀", [], False, True, []),
        ("benchmarks", None, False, True, []),
        (
            "AI safety benchmark for agents",
            [],
            True,
            True,
            ["llm_eval", "ai_safety", "agents"],
        ),
    ]
    tagged_df = topics.tag(
        documents(spark, *[{"title": case[0], "tags": case[1]} for case in cases])
    )
    flags = map(subsets.in_subset, [AI_KEYWORDS, FOCUS_KEYWORDS])
    assert (
        list(
            map(
                tuple, tagged_df.select("title", "tags", *flags, "topic_tags").collect()
            )
        )
        == cases
    )


def test_null_fields_keep_their_separator(spark):
    texts_df = documents(spark, {"body_text": "B"}).select(
        subsets.search_text(), topics.analysis_text()
    )
    assert tuple(texts_df.first()) == (" b ", " b github")


def test_keywords_are_literal_and_empty_keyword_matches_all_rows(spark):
    documents_df = documents(spark, {"title": "In C++"}, {"title": "ccc"})
    assert column(subsets.subset(documents_df, ["c++"]), "title") == ["In C++"]
    assert subsets.subset(documents_df, [""]).count() == 2


def test_subset_rejects_invalid_keyword_list(spark):
    with pytest.raises(ValueError, match="at least one keyword"):
        subsets.subset(documents(spark), [])
    with pytest.raises(ValueError, match="at least one keyword"):
        subsets.named_subsets(documents(spark), {})
    with pytest.raises(TypeError, match="single string"):
        subsets.subset(documents(spark), "agent")


def test_prunes_keywords_that_contain_another_keyword():
    assert prune_redundant_substrings(
        ["Agents", "agent", "multi-agent", "tool use"]
    ) == ["agent", "tool use"]


def test_topics_allow_arbitrary_names_and_are_ordered_by_term_id(spark):
    terms = [(9, "v1.0 `x`", "beta"), (2, "z", "Alpha"), (1, "v1.0 `x`", "gamma")]
    vocabulary = build_vocabulary(
        spark.createDataFrame(terms, "term_id long, topic string, keyword string")
    )
    [row] = collect_rows(
        topics.tag(documents(spark, {"title": "alpha beta"}), vocabulary)
    )
    assert row["topic_tags"] == ["v1.0 `x`", "z"]
    assert row["is_v1.0 `x`"] and row["is_z"]


def test_single_expression_handles_large_vocabulary_and_long_text(spark):
    vocabulary = {f"topic{n}": [f"term {n}-{m}" for m in range(20)] for n in range(250)}
    documents_df = documents(spark, {"body_text": "filler " * 100_000 + "Term 249-1"})
    assert documents_df.select(topics.matched_topics(vocabulary)).first()[0] == [
        "topic249"
    ]


fragments = st.lists(
    st.sampled_from(
        ["a", "b", "A", " ", "-", "_", "+", "\\E", "]", "&", "é", "𝐀", "🚀", "\n"]
    ),
    max_size=9,
)


@settings(max_examples=25, deadline=None, database=None)
@given(
    keywords=st.lists(fragments.map(lambda parts: "".join(parts[:3])), max_size=12),
    texts=st.lists(fragments.map("".join), min_size=30, max_size=60),
    whole_words=st.booleans(),
)
def test_single_scan_matches_per_keyword_search(spark, keywords, texts, whole_words):
    def contains_keyword(text, keyword):
        return (
            brute_force.has_word(text, keyword)
            if whole_words
            else keyword.lower() in text.lower()
        )

    text = F.lower("title")
    result_df = documents(spark, *[{"title": title} for title in texts]).select(
        "title",
        extract_keywords(text, keywords, whole_words=whole_words),
        contains_any_keyword(text, keywords, whole_words=whole_words),
    )
    for title, matched, any_matched in result_df.collect():
        assert sorted(matched) == sorted(
            {k.lower() for k in keywords if contains_keyword(title, k)}
        )
        assert any_matched == bool(matched)


def test_match_offsets_are_correct_when_lowercasing_expands_text(spark):
    titles = ["İİ🚀İ reagent AGENT x", "Agent", "from İzmir", "reagent"]
    span = find_first_match(
        F.col("title"), {"a": ["agent", "İzmir"], "b": ["from"]}, F.lit("a")
    )
    documents_df = documents(spark, *[{"title": title} for title in titles])
    result_df = documents_df.select(
        F.substr("title", span["start"], span["length"]).alias("found")
    )
    assert column(result_df, "found") == ["AGENT", "Agent", "İzmir", None]


def test_parses_search_query_into_term_groups():
    assert search.parse_term_groups("cat:cs.AI  all:C++ OR  OR or Agent") == [
        ["cat:cs.AI", "all:c++"],
        ["all:or", "all:agent"],
    ]


def test_latest_matches_break_ties_by_id_and_sort_null_timestamps_last(spark):
    rows = [
        repo("9", description="safety of AI", updated_at_ts=day(1)),
        repo("10", repo_name="ai", topics=["safety"], updated_at_ts=day(1)),
        repo("1", description="ai-safety"),
        repo("2", description="trail safety", updated_at_ts=day(2)),
    ]
    matches_df = search.get_latest_matches(
        make_input_df(spark, "raw_repos", rows), search.REPO_SEARCH, k=10
    )
    assert [(row.place, row.id) for row in matches_df.collect()] == [
        (1, "10"),
        (2, "9"),
        (3, "1"),
    ]
