"""Tests for historical analyses, using small inputs with hand-computed expected results."""

from datetime import date

import pytest

from fieldwatch.history import revisions, stars, survival
from fieldwatch.networks.releases import release_rates
from fieldwatch.trends.convergence import compute_topic_cooccurrence
from tests.support import day, document, make_input_df, paper, repo


def test_survival_counts_repo_as_at_risk_only_while_observed(spark):
    # Each repository's creation day, and its age in weeks at each observed update.
    histories = {
        "short-lived": (0, [0, 1]),
        "longer-lived": (0, [0, 5]),
        "young": (280, [0, 2]),
        "found late": (0, [4, 42]),
    }
    rows = [
        repo(
            name,
            created_at_ts=day(created),
            updated_at_ts=day(created + 7 * age),
            ingested_at=day(300),
        )
        for name, (created, ages) in histories.items()
        for age in ages
    ]
    curve = (
        survival.estimate_survival_curves(make_input_df(spark, "raw_repos", rows))
        .orderBy("age_weeks")
        .collect()
    )
    assert [row[1:4] for row in curve] == [(1, 3, 1), (5, 2, 1)]
    assert [row.survival for row in curve] == pytest.approx([2 / 3, 1 / 3])


def test_surge_detection_uses_per_repo_baseline(spark):
    weekly_star_counts = {
        "small": {0: 0, 4: 8, 6: 40},
        "steady": {0: 0, 4: 4000, 6: 6500},
        "new": {3: 0, 4: 0, 6: 900},
    }
    rows = [
        repo(name, ingested_at=day(7 * week), stargazers_count=count)
        for name, counts in weekly_star_counts.items()
        for week, count in counts.items()
    ]
    [surge] = stars.detect_surges(make_input_df(spark, "raw_repos", rows)).collect()
    assert tuple(surge) == ("small", day(42).date(), 40, 2, 32, 4.0)


def test_revision_is_compared_with_previous_observed_version(spark):
    rows = [
        paper("1v9", title="Draft", authors=["Ada", "Bo"]),
        paper("1v10", title="Stale", authors=["Ada"]),
        paper(
            "1v10",
            title="Draft",
            abstract="More",
            authors=["Cy", " Ada"],
            ingested_at=day(1),
        ),
        paper("2v2"),
    ]
    [change] = revisions.compute_version_changes(
        make_input_df(spark, "raw_papers", rows)
    ).collect()
    assert tuple(change) == ("1", 10, 9, None, False, True, False, ["Cy"], ["Bo"])


def test_topic_cooccurrence_uses_quarter_of_first_publication(spark):
    titles = {
        "1": "cat dog",
        "2": "cat",
        "3": "cat",
        "4": "dog",
        "5": "fish",
        "6": "fish",
    }
    rows = [
        document(f"arxiv:{n}", title=title, published_at=day(0))
        for n, title in titles.items()
    ]
    rows.append(document("arxiv:2", title="dog", published_at=day(200)))
    vocabulary = {"a": ["cat"], "b": ["dog"]}
    [pair] = compute_topic_cooccurrence(
        make_input_df(spark, "research_docs", rows), vocabulary
    ).collect()
    assert tuple(pair) == (
        date(2025, 1, 1),
        "a",
        "b",
        2,
        3,
        3,
        pytest.approx(2 * 6 / (3 * 3)),
    )


def test_code_release_date_is_creation_date_of_oldest_linked_repo(spark):
    abstracts = {
        "1v1": "http://x/a",
        "1v2": "http://x/b",
        "2v1": "",
        "3v1": "http://x/none",
    }
    papers = [
        paper(arxiv_id, abstract=text, categories=["cs"], published_ts=day(20))
        for arxiv_id, text in abstracts.items()
    ]
    repos = [
        repo("a", html_url="http://x/a", created_at_ts=day(16)),
        repo("b", html_url="http://x/b", created_at_ts=day(25)),
        repo("c", description=f"For {paper('2')['id']}.", created_at_ts=day(30)),
    ]
    tables = make_input_df(spark, "raw_papers", papers), make_input_df(
        spark, "raw_repos", repos
    )
    [rate] = release_rates(*tables).collect()
    assert tuple(rate) == ("cs", date(2025, 1, 1), 3, 2, 2 / 3, (-4 + 10) / 2)
