"""Select the documents to cite in each topic's weekly brief and extract verbatim quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.matching import find_first_match, match_lists_by_keywords
from fieldwatch.functions.times import week_start
from fieldwatch.operators.documents import rows_with_timestamp
from fieldwatch.operators.ranking import top_k_per_group
from fieldwatch.operators.topics import matched_keywords, original_text
from fieldwatch.sources.scratch import broadcast_if_small
from fieldwatch.vocabulary import Vocabulary

QUOTE_LENGTH = 300
_QUOTE_LEAD_LENGTH = 120

BRIEF_KEY = ["topic", "week_start"]
_CITATION_KEY = [*BRIEF_KEY, "source", "doc_id"]


def weekly_evidence(
    documents: DataFrame,
    vocabulary: Vocabulary,
    k: int = 3,
    eligible: DataFrame | None = None,
) -> DataFrame:
    """Return the top `k` documents per topic, week and source, with their `url` and a `quote`.

    Documents are ranked by the number of matched topic keywords, then by stars. Pass the output of
    `find_citation_candidates` as `eligible` to avoid recomputing it.
    """
    eligible = (
        find_citation_candidates(documents, vocabulary)
        if eligible is None
        else eligible
    )
    return select_citations(eligible, documents, vocabulary, k)


def _row_hash() -> Column:
    return F.xxhash64(original_text(), "url").alias("row_hash")


def find_citation_candidates(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per topic, week and document, with its matched `keywords` and `stars`.

    `row_hash` identifies the row to quote: the document's latest ingested row matching the topic.
    """
    return (
        rows_with_timestamp(documents)
        .select("*", week_start("published_at").alias("week_start"), _row_hash())
        .withColumn("keyword", F.explode(matched_keywords(vocabulary)))
        .withColumn(
            "topic", F.explode(match_lists_by_keywords(F.array("keyword"), vocabulary))
        )
        .groupBy(*_CITATION_KEY)
        .agg(
            F.collect_set("keyword").alias("keywords"),
            F.max("stars").alias("stars"),
            F.max(F.struct("ingested_at", "row_hash"))["row_hash"].alias("row_hash"),
        )
    )


def select_citations(
    eligible: DataFrame, documents: DataFrame, vocabulary: Vocabulary, k: int
) -> DataFrame:
    """Rank candidates without their text, then join back to one row per selected document."""
    n_keywords = F.size("keywords").cast("long").alias("n_keywords")
    keyword_counts = eligible.select(*_CITATION_KEY, n_keywords, "stars", "row_hash")
    order = [F.desc("n_keywords"), F.desc_nulls_last("stars"), "doc_id"]
    top_docs = broadcast_if_small(
        top_k_per_group(keyword_counts, [*BRIEF_KEY, "source"], order, k)
    )
    citation_cols = top_docs.drop("row_hash").columns
    return (
        documents.select("doc_id", _row_hash(), "url", original_text().alias("text"))
        .join(top_docs, ["doc_id", "row_hash"])
        .drop("row_hash")
        .distinct()
        .withColumn("at", find_first_match(F.col("text"), vocabulary, F.col("topic")))
        .select(
            *citation_cols,
            "url",
            _extract_quote(F.col("text"), F.col("at")).alias("quote")
        )
    )


def _extract_quote(text: Column, span: Column) -> Column:
    """Extract a snippet around the keyword at `span`, trimmed to sentence or word boundaries."""
    lead_length = F.least(F.lit(_QUOTE_LEAD_LENGTH), QUOTE_LENGTH - span["length"])
    start = F.greatest(span["start"] - lead_length, F.lit(1))
    lead = F.substr(text, start, span["start"] - start)
    word_aligned_lead = F.when(
        start > 1, F.regexp_replace(lead, r"^\S*\s+", "")
    ).otherwise(lead)
    trimmed_lead = F.regexp_replace(word_aligned_lead, r"(?s)^(?:.*[.!?])?\s+", "")

    max_tail_length = QUOTE_LENGTH - F.length(trimmed_lead) - span["length"]
    # Exclude the source name, which is appended to the searched text but is not document content.
    remaining_length = (
        F.length(text) - F.length("source") - span["start"] - span["length"]
    )
    tail = F.substr(
        text, span["start"] + span["length"], F.least(max_tail_length, remaining_length)
    )
    word_aligned_tail = F.when(
        max_tail_length < remaining_length, F.regexp_replace(tail, r"\s+\S*\z", "")
    ).otherwise(tail)
    trimmed_tail = F.regexp_replace(word_aligned_tail, r"(?s)(?<=[.!?])\s.*|\s+\z", "")
    return F.concat(
        trimmed_lead, F.substr(text, span["start"], span["length"]), trimmed_tail
    )
