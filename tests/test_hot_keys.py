"""Skew-aware queries must return the same rows when hot keys are split across partitions."""

import pytest

from fieldwatch.catalog import discover_queries
from fieldwatch.operators import lookups
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, day, run_sql, write_tables

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write edge-case tables where one repository has a third of the rows, updated on one day."""

    def add_hot_key_rows(rows, time_column, **hot_key):
        return rows + [
            row | hot_key | {time_column: day(90 + i / 1000)}
            for i, row in enumerate(rows[::2])
        ]

    tables = generate_edge_case_tables(seed=2)
    tables["raw_repos"] = add_hot_key_rows(tables["raw_repos"], "updated_at_ts", id="7")
    tables["research_docs"] = add_hot_key_rows(
        tables["research_docs"],
        "updated_at",
        source="github",
        source_id="7",
        doc_id="github:7",
    )
    return write_tables(tmp_path_factory.mktemp("skewed"), **tables)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "repo_change_history",
        "stars_around_publication",
        "suggest_keywords",
        "emerging_phrases",
        "paper_novelty",
        "tag_rank_movers",
        "tag_cooccurrence",
    ],
)
def test_query_matches_reference_sql(spark, skewed_dir, name):
    assert_same_rows(
        QUERIES[name](spark, skewed_dir), run_sql(skewed_dir, name).to_pylist()
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_document_with_many_text_versions_is_cited_once(spark, skewed_dir):
    citations_df = QUERIES["weekly_brief_evidence"](spark, skewed_dir).drop(
        "url", "quote"
    )
    assert_same_rows(citations_df, run_sql(skewed_dir, "brief_citations").to_pylist())


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skew_join_with_counts_salts_hot_key_and_scans_input_once(spark, monkeypatch):
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 20)
    skewed_df = spark.range(600).selectExpr("id", "if(id % 3 = 0, 0, id % 100) AS key")
    lookup_df = spark.range(90).selectExpr(
        "id AS key", "-id AS value", "if(id = 0, 200, 4) AS n_uses"
    )
    joined_df = lookups.skew_join_with_counts(
        skewed_df, lookup_df, "key", spread_by="id"
    )
    assert (
        joined_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("Range (0, 600")
        == 1
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key").drop("n_uses"))
    assert (
        joined_df.filter("value = 0")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )
