"""Tests for physical plan properties that matter at scale but do not show in small results."""

import re

import pytest

from fieldwatch.catalog import discover_queries
from fieldwatch.history import repos
from fieldwatch.history.repos import build_profile_history
from fieldwatch.operators.adjacency import LinkLists
from fieldwatch.sources import scratch
from tests.support import assert_same_rows, column, day, make_input_df, repo

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "drop_empty_documents",
        "focus_filter",
        "tag_documents",
        "tag_custom_topics",
        "paper_search",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|Arrow", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "focus_filter",
        "topic_tags",
        "repo_search",
        "keyword_bursts",
        "vocabulary_change_impact",
    ],
)
def test_search_text_is_computed_once_for_all_keywords(plan_of, name):
    assert plan_of(name).count("lower(") == 1


def test_current_repos_uses_single_scan_and_no_join(plan_of):
    plan = plan_of("current_repos")
    assert plan.count("ReadSchema") == 1 and "Join" not in plan


def test_count_queries_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<source:string>" in plan_of("source_counts")
    assert "description" not in plan_of("trending_repos")


@pytest.mark.parametrize("name", ["topic_momentum", "paper_repo_lead_lag"])
def test_published_at_filter_is_pushed_down(plan_of, name):
    assert re.search(r"PushedFilters: .*GreaterThan\w*\(published_at", plan_of(name))


@pytest.mark.parametrize(
    "name", ["saved_search_results", "ranked_search", "top_authors_by_topic"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_repo_history_windows_are_partitioned_by_slice(plan_of):
    windows = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe",
        plan_of("repo_change_history"),
    )
    assert windows and all("slice#" in window for window in windows)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_periods_are_merged_and_numbered_across_slices(spark):
    names = "aaaa aabb bbbb caca aaaa b".replace(" ", "")
    rows = [
        repo("1", full_name=name, updated_at_ts=day(n / 4))
        for n, name in enumerate(names)
    ]
    periods_df = build_profile_history(make_input_df(spark, "raw_repos", rows))

    starts = [n for n, name in enumerate(names) if n == 0 or name != names[n - 1]]
    times = [day(n / 4) for n in starts] + [None]
    expected = [
        {
            "period_no": no,
            "full_name": names[n],
            "valid_from": times[no - 1],
            "valid_to": times[no],
        }
        for no, n in enumerate(starts, 1)
    ]
    assert_same_rows(periods_df.select(*expected[0]), expected)


def test_short_history_windows_share_one_shuffle_and_sort(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return scratch.materialize(df)

    monkeypatch.setattr(repos, "materialize", materialize_spy)
    rows = [
        repo(str(n % 50), full_name=str(n), updated_at_ts=day(n)) for n in range(100)
    ]
    assert build_profile_history(make_input_df(spark, "raw_repos", rows)).count() == 100
    [plan] = plans
    assert (
        plan.count("Exchange") == 1
        and plan.partition("Exchange")[0].count("Sort [") == 1
    )


@pytest.mark.parametrize("links_per_part", [3, 1000])
def test_adjacency_list_propagation_shuffles_only_amounts(spark, links_per_part):
    edges_df = spark.range(40).selectExpr(
        "id % 4 AS node", "id AS target", "0.5D AS share"
    )
    adjacency = LinkLists.of(edges_df, links_per_part)
    amounts_df = spark.range(2).selectExpr("id AS node", "2D AS amount")
    messages_df = adjacency.send(amounts_df)
    plan = messages_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    assert sorted(map(tuple, messages_df.collect())) == [
        (n, 1.0) for n in range(40) if n % 4 < 2
    ]
    assert_same_rows(adjacency.send_few(amounts_df), messages_df)
    assert not spark.catalog.listTables(pattern="fieldwatch_*")


@pytest.mark.parametrize("write", [scratch.scratch_table, scratch.sized_table])
def test_broadcast_eligibility_uses_uncompressed_size(spark, write):
    map_expr = "map_from_arrays(sequence(1L, 400L), array_repeat(struct(0D, 'x'), 400)) AS `a.b`"
    small, large = (
        write(spark.range(n).selectExpr("id", map_expr)) for n in (10, 3000)
    )
    assert large.folder.size_in_bytes() < scratch.MAX_BROADCAST_BYTES / 10
    assert small.is_small() and not large.is_small()
