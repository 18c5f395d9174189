"""Generate weekly briefs per topic. Quotes are verbatim, and every line cites a document."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.briefs.evidence import (
    BRIEF_KEY,
    find_citation_candidates,
    select_citations,
)
from fieldwatch.functions.addresses import strip_version
from fieldwatch.operators.documents import union_all, with_source_from_doc_id
from fieldwatch.operators.ranking import max_row_per_key, top_k_per_group
from fieldwatch.schemas import PAPERS_SOURCE, REPOS_SOURCE
from fieldwatch.sources.scratch import materialize
from fieldwatch.vocabulary import Vocabulary

_HEADLINE, _LEADING_KEYWORD, _PAPER_QUOTES, _REPO_QUOTES = range(4)
_COUNT_COLUMNS = ("n_papers", "n_repos")


def weekly_briefs(
    documents: DataFrame,
    vocabulary: Vocabulary,
    k: int = 2,
    eligible: DataFrame | None = None,
) -> DataFrame:
    """Return a short `brief` and its cited document ids for each topic and week with new documents.

    A brief reports document counts and the top keyword, then quotes the top `k` works per source.
    To avoid recomputation, pass the materialized output of `find_citation_candidates` as
    `eligible`. It must be computed on `with_source_from_doc_id(documents)`.
    """
    documents = with_source_from_doc_id(documents)
    eligible = (
        materialize(find_citation_candidates(documents, vocabulary))
        if eligible is None
        else eligible
    )
    details = union_all(
        _build_top_keyword_statements(eligible),
        _build_quote_statements(eligible, documents, vocabulary, k),
    )
    statements = _build_headlines(_volumes(eligible)).unionByName(
        details, allowMissingColumns=True
    )
    sorted_statements = F.sort_array(
        F.collect_list(F.struct("section", "place", "line", "doc_id"))
    )
    briefs = statements.groupBy(*BRIEF_KEY).agg(
        *[F.max(count_col).alias(count_col) for count_col in _COUNT_COLUMNS],
        F.array_join(sorted_statements["line"], "\n").alias("brief"),
        F.array_distinct(sorted_statements["doc_id"]).alias("cited_doc_ids"),
    )
    return briefs.filter(F.col("topic").isNotNull())


def _build_statements(
    df: DataFrame, section: Column, sentence: Column, *extra_cols: str
) -> DataFrame:
    line = F.format_string("%s [%s]", sentence, "doc_id").alias("line")
    return df.select(
        *BRIEF_KEY, section.alias("section"), "place", line, "doc_id", *extra_cols
    )


def _volumes(eligible: DataFrame) -> DataFrame:
    """Return document counts per topic and week, and the `doc_id` with the most keywords."""
    topic_window = Window.partitionBy("topic").orderBy(F.unix_date("week_start"))
    previous_week_count = F.coalesce(
        F.sum("n_docs").over(topic_window.rangeBetween(-7, -7)), F.lit(0)
    )
    return (
        eligible.groupBy(*BRIEF_KEY)
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.col("source") == PAPERS_SOURCE).alias("n_papers"),
            F.count_if(F.col("source") == REPOS_SOURCE).alias("n_repos"),
            F.min(F.struct(-F.size("keywords"), "doc_id"))["doc_id"].alias("doc_id"),
        )
        .withColumn("n_before", previous_week_count)
    )


def _build_headlines(weekly_counts: DataFrame) -> DataFrame:
    def format_count(count_col: str, singular: str, plural: str) -> Column:
        return F.concat_ws(
            " ", count_col, F.when(F.col(count_col) == 1, singular).otherwise(plural)
        )

    sentence = F.format_string(
        "%s and %s on %s appeared in the week of %s, after %d the week before; start with",
        format_count("n_papers", "paper", "papers"),
        format_count("n_repos", "repository", "repositories"),
        "topic",
        F.col("week_start").cast("string"),
        "n_before",
    )
    return _build_statements(
        weekly_counts.withColumn("place", F.lit(1)),
        F.lit(_HEADLINE),
        sentence,
        *_COUNT_COLUMNS,
    )


def _build_top_keyword_statements(eligible: DataFrame) -> DataFrame:
    keyword_counts = (
        eligible.withColumn("keyword", F.explode("keywords"))
        .groupBy(*BRIEF_KEY, "keyword")
        .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("doc_id"))
    )
    top_keywords = top_k_per_group(
        keyword_counts, BRIEF_KEY, [F.desc("n_docs"), "keyword"], 1
    )
    template = 'The leading keyword was "%s", in %d of them, such as'
    sentence = F.format_string(template, "keyword", "n_docs")
    return _build_statements(top_keywords, F.lit(_LEADING_KEYWORD), sentence)


def _build_quote_statements(
    eligible: DataFrame, documents: DataFrame, vocabulary: Vocabulary, k: int
) -> DataFrame:
    works = eligible.withColumn("work", strip_version("doc_id"))
    deduplicated_works = max_row_per_key(works, [*BRIEF_KEY, "work"], ["doc_id"])
    is_paper = F.col("source") == PAPERS_SOURCE
    doc_type = F.when(is_paper, "paper").otherwise("repository")
    sentence = F.format_string(
        'A %s says: "%s"', doc_type, F.regexp_replace("quote", r"\s+", " ")
    )
    section = F.when(is_paper, _PAPER_QUOTES).otherwise(_REPO_QUOTES)
    return _build_statements(
        select_citations(deduplicated_works, documents, vocabulary, k),
        section,
        sentence,
    )
