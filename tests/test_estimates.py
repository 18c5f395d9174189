"""Approximate results must stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from fieldwatch.trends import estimates, queries
from tests import brute_force
from tests.support import day, run_sql, read_stored_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(result_df, n_keys, groups):
    actual = {tuple(row[:n_keys]): row[n_keys:] for row in result_df.collect()}
    assert actual.keys() == groups.keys()
    for key, (n, *approx_values) in actual.items():
        values = groups[key]
        assert n == len(values)
        for quantile, approx_value in zip((0.5, 0.9, 0.99), approx_values, strict=True):
            assert approx_value in values
            assert (
                sum(value < approx_value for value in values) <= (quantile + 0.005) * n
            )
            assert (
                sum(value <= approx_value for value in values) >= (quantile - 0.005) * n
            )


def test_active_author_counts_are_within_five_percent(spark, folder):
    exact = brute_force.union_by_key(
        ((category, row["published_ts"].strftime(period)), brute_force.names(row))
        for row in read_stored_rows(folder, "raw_papers")
        if row["published_ts"] and brute_force.names(row)
        for category in filter(None, row["categories"])
        for period in ("%Y-%m", "%Y", "all")
    )
    actual = queries.approx_active_authors(spark, folder).collect()
    expected = pytest.approx(
        {key: len(names) for key, names in exact.items()}, rel=0.05, abs=2
    )
    assert {(row.category, row.period): row.n_authors for row in actual} == expected


def test_active_author_counts_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    papers_df = spark.range(400_000).select(
        F.array(F.col("id").cast("string"), F.lit("prolific")).alias("authors"),
        F.lit(["cs.AI"]).alias("categories"),
        F.lit(day(0)).alias("published_ts"),
    )
    counts = [
        row.n_authors for row in estimates.estimate_active_authors(papers_df).collect()
    ]
    assert counts == pytest.approx([400_001] * 3, rel=0.05)


def test_star_quantile_rank_error_is_within_half_a_percent(spark, folder):
    def recency_key(row):
        columns = ("updated_at_ts", "ingested_at", "stargazers_count", "language")
        return [(row[name] is not None, row[name]) for name in columns]

    rows = [
        r
        for r in read_stored_rows(folder, "raw_repos")
        if r["id"] and r["stargazers_count"] is not None
    ]
    groups = defaultdict(list)
    for row in {row["id"]: row for row in sorted(rows, key=recency_key)}.values():
        groups[(row["language"] or "",)].append(row["stargazers_count"])
    assert_quantiles(queries.approx_star_quantiles(spark, folder), 1, groups)


def test_discovery_lag_rank_error_is_within_half_a_percent(spark, folder):
    timestamps_by_doc = brute_force.union_by_key(
        ((row["source"], row["doc_id"]), [(row["ingested_at"], row["published_at"])])
        for row in read_stored_rows(folder, "research_docs")
        if row["source_id"] and row["published_at"]
    )
    groups = defaultdict(list)
    for (source, _), pairs in timestamps_by_doc.items():
        ingested, published = map(min, zip(*pairs))
        lag = (ingested - published) // timedelta(seconds=1)
        groups[source, ingested.date().replace(day=1)].append(lag)
    assert_quantiles(queries.approx_discovery_lag(spark, folder), 2, groups)


def test_frequent_terms_include_all_heavy_hitters_and_no_rare_terms(spark, folder):
    exact = defaultdict(Counter)
    for row in run_sql(folder, "phrase_occurrences").to_pylist():
        if (ts := row["published_at"]) and min(map(len, row["phrase"].split(" "))) >= 3:
            exact[row["source"], date(ts.year, (ts.month - 1) // 3 * 3 + 1, 1)][
                row["phrase"]
            ] += 1
    totals = {key: counts.total() for key, counts in exact.items()}

    actual = queries.approx_frequent_terms(spark, folder).collect()
    for source, quarter, term, n_estimate, n_total in actual:
        n_true = exact[source, quarter][term]
        assert n_total == totals[source, quarter]
        assert n_true >= max(3, 0.0005 * n_total)
        assert abs(n_estimate - n_true) <= 0.0005 * n_total
    heavy_hitters = {
        (*key, term)
        for key, counts in exact.items()
        for term, n_true in counts.items()
        if n_true >= max(3, 0.001 * totals[key])
    }
    assert heavy_hitters and heavy_hitters <= {tuple(row[:3]) for row in actual}
