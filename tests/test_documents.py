import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fieldwatch.operators import documents, reports
from fieldwatch.operators.ranking import top_k_per_group
from fieldwatch.sources.tables import load, load_raw_tables
from tests.support import (
    assert_same_rows,
    column,
    day,
    document,
    make_input_df,
    paper,
    repo,
)


def test_paper_id_preserves_version_and_slashes(spark):
    rows = [
        paper("2401.7v2"),
        paper("cs/0101001v1"),
        paper("abs/1"),
        paper("", id="urn:paper:20"),
    ]
    conformed_df = documents.from_papers(make_input_df(spark, "raw_papers", rows))
    assert column(conformed_df, "doc_id") == [
        "arxiv:2401.7v2",
        "arxiv:cs/0101001v1",
        "arxiv:abs/1",
        "arxiv:",
    ]


def test_cleaning_trims_only_spaces_and_drops_only_rows_without_any_text(spark):
    rows = [
        repo("1", repo_name="  ", description="", topics=["llm"]),
        repo("2", repo_name=" x "),
        repo("2", repo_name=" x "),
        repo("3", repo_name="", description=" \t "),
    ]
    docs_df = documents.build(
        make_input_df(spark, "raw_papers", []), make_input_df(spark, "raw_repos", rows)
    )
    texts = [(row.title, row.body_text) for row in docs_df.collect()]
    assert texts == [("x", None), ("x", None), (None, "\t")]


def test_cleaning_is_idempotent(spark, awkward_dir):
    docs_df = documents.build(*load_raw_tables(spark, awkward_dir))
    assert_same_rows(documents.clean(docs_df), docs_df)


def test_union_raises_on_missing_column(spark):
    docs_df = make_input_df(spark, "research_docs", [])
    with pytest.raises(AnalysisException):
        documents.union_all(docs_df, docs_df.drop("stars"))


def test_current_ignores_late_arriving_stale_records(spark):
    rows = [
        document("github:1", title="new", updated_at=day(5), ingested_at=day(6)),
        document("github:1", title="stale", updated_at=day(1), ingested_at=day(9)),
        document("github:1", title="undated", ingested_at=day(10)),
    ]
    assert column(
        documents.current(make_input_df(spark, "research_docs", rows)), "title"
    ) == ["new"]


def test_count_by_source_returns_total_row_for_empty_table(spark):
    counts_df = reports.count_by_source(make_input_df(spark, "research_docs", []))
    assert list(map(tuple, counts_df.collect())) == [(True, "all", 0, 0)]


def test_preview_is_independent_of_row_order(spark, awkward_dir):
    docs_df = load(spark, awkward_dir, "research_docs")
    assert (
        reports.preview(docs_df).collect()
        == reports.preview(docs_df.repartition(5)).collect()
    )


@pytest.mark.parametrize("k", [0, 3, 1500])
def test_top_k_per_group_is_exact_for_any_k(spark, k):
    numbers_df = spark.range(6000).withColumn("is_small", F.col("id") < 2)
    top_k_df = top_k_per_group(numbers_df, ["is_small"], [F.desc("id")], k)
    expected = [(False, n + 1, 5999 - n) for n in range(k)] + [
        (True, 1, 1),
        (True, 2, 0),
    ][:k]
    assert sorted(map(tuple, top_k_df.collect())) == expected
