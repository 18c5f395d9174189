"""Test all operators with nulls, duplicates, column name conflicts, empty tables and task retries."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from fieldwatch.llm import (
    bpe,
    credentials,
    decontamination,
    exact,
    language,
    lexical_search,
    licenses,
    periodic_runs,
    queries,
    simhash,
    substrings,
    templates,
    toxicity,
    urls,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, column, collect_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    findings overlap OVERLAP_ id_key HASH_KEY row_hash fingerprint identity n_chars kept keep_id
    group_size component first label features text_hash score spans ids host path rule template
    _salt runs rest starts suffix row n_rows
""".split()


def as_benchmark(docs):
    return docs.withColumnRenamed("doc_id", "item_id").filter(F.length("text") != 3)


def repeat_text(docs):
    return docs.withColumn("text", F.repeat(F.concat("text", F.lit(" ")), 5))


REPORT_OPERATORS = {
    "simhash": simhash.near_copy_groups,
    "exact": exact.exact_copy_groups,
    "overlap": lambda docs: decontamination.find_overlap(docs, as_benchmark(docs)),
    "tokens": lambda docs: bpe.encode_and_decode(docs, queries.default_vocabulary()),
    "secrets": credentials.find_secrets,
    "toxicity": lambda docs: toxicity.score(docs, toxicity.fit(docs, docs)),
    "licenses": licenses.find_licenses,
    "language": lambda docs: language.predict_language(docs, language.fit(docs)),
    "articles": templates.extract_main_text,
    "urls": lambda pages: urls.classify_pages(pages, queries.URL_RULES),
    "loops": lambda docs: periodic_runs.collapse_runs(repeat_text(docs)),
    "passages": lambda docs: substrings.remove_repeats(docs, min_words=2),
}
REWRITE_OPERATORS = {
    "redact": credentials.redact,
    "cut": lambda docs: decontamination.decontaminate(
        docs, as_benchmark(docs), remove="spans"
    ),
    "encode": lambda docs: bpe.encode(docs, queries.default_vocabulary()),
    "decode": lambda docs: bpe.decode(
        REWRITE_OPERATORS["encode"](docs), queries.default_vocabulary()
    ),
}
SEARCH_OPERATORS = {
    "search": lambda docs: lexical_search.rank_documents(docs, as_benchmark(docs))
}
FILTER_OPERATORS = {
    "simhash": simhash.drop_near_copies,
    "exact": exact.drop_exact_copies,
    "overlap": lambda docs: decontamination.decontaminate(docs, as_benchmark(docs)),
    "language": lambda docs: language.drop_unidentified(docs, language.fit(docs)),
}


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Return an edge-case DataFrame usable as documents, labels or pages input."""
    ids = [*range(len(EDGE_CASE_TEXTS))] * 2 + [None] * len(EDGE_CASE_TEXTS)
    is_populated = F.col("doc_id") % 3 > 0
    return documents(spark, EDGE_CASE_TEXTS * 3, ids).withColumns(
        {
            "lang": F.when(is_populated, "en"),
            "toxic": F.when(is_populated, F.col("doc_id") % 2),
            "page_id": F.col("doc_id"),
            "url": F.when(is_populated, "http://example.org/"),
            "html": F.col("text"),
            **{name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]},
        }
    )


@pytest.mark.parametrize("name", REPORT_OPERATORS | REWRITE_OPERATORS)
def test_operator_returns_one_row_per_input_row(odd_rows, name):
    operator = (REPORT_OPERATORS | REWRITE_OPERATORS)[name]
    result_df = operator(odd_rows)
    id_counts = Counter(row[result_df.columns[0]] for row in collect_rows(result_df))
    assert id_counts == Counter(column(odd_rows, "doc_id"))
    empty_result_df = operator(odd_rows.limit(0))
    assert (
        collect_rows(empty_result_df) == []
        and empty_result_df.dtypes == result_df.dtypes
    )


@pytest.mark.parametrize("name", ["redact", "cut"])
def test_text_rewrite_preserves_other_columns(odd_rows, name):
    assert_same_rows(
        REWRITE_OPERATORS[name](odd_rows).drop("text"), odd_rows.drop("text")
    )


@pytest.mark.parametrize("name", REPORT_OPERATORS | SEARCH_OPERATORS)
def test_result_is_unchanged_when_input_tasks_are_retried(odd_rows, name):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the task is lost")

    input_df = odd_rows.drop(*CONFLICTING_COLUMNS, "a.b").repartition(2, "doc_id")
    flaky_df = input_df.mapInArrow(fail_on_first_attempt, input_df.schema)
    assert_same_rows(
        *map((REPORT_OPERATORS | SEARCH_OPERATORS)[name], (flaky_df, input_df))
    )


@pytest.mark.parametrize("name", FILTER_OPERATORS)
def test_filter_returns_unmodified_subset_of_input_rows(odd_rows, name):
    input_rows = collect_rows(odd_rows)
    filtered_df = FILTER_OPERATORS[name](odd_rows)
    assert filtered_df.dtypes == odd_rows.dtypes
    output_rows = collect_rows(filtered_df)
    assert 0 < len(output_rows) < len(input_rows) and all(
        row in input_rows for row in output_rows
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    docs = documents(spark, [""]).withColumn("text", F.lit(b"a\xffb").cast("string"))
    assert column(
        bpe.encode_and_decode(docs, queries.default_vocabulary()), "decoded"
    ) == ["a�b"]
