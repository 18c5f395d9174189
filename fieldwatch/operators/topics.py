"""Tag documents with topics.

Topics are stricter than subsets: a keyword must match a whole word or phrase, and tags are not
searched. Each text is scanned once regardless of the number of topics, and no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.matching import extract_keywords, match_lists_by_keywords
from fieldwatch.functions.text import join_with_spaces
from fieldwatch.functions.values import typed_literal
from fieldwatch.vocabulary import BUILT_IN_TOPICS, Vocabulary, get_distinct_keywords


def original_text() -> Column:
    """Return the title, body and source, joined by spaces. Never null."""
    return join_with_spaces("title", "body_text", "source")


def analysis_text() -> Column:
    """Return the lower-cased text used for topic keyword matching."""
    return F.lower(original_text())


def matched_keywords(vocabulary: Vocabulary) -> Column:
    """Return the distinct lower-cased vocabulary keywords found in a document."""
    return extract_keywords(
        analysis_text(), get_distinct_keywords(vocabulary), whole_words=True
    )


def matched_topics(vocabulary: Vocabulary) -> Column:
    """Return a document's topics in vocabulary order, or an empty array if none match."""
    return match_lists_by_keywords(matched_keywords(vocabulary), vocabulary)


def explode_topics(vocabulary: Vocabulary) -> Column:
    """Return a `topic` column that explodes a document into one row per matched topic."""
    return F.explode(matched_topics(vocabulary)).alias("topic")


def explode_topics_with_total(vocabulary: Vocabulary) -> Column:
    """Like `explode_topics`, but add a null topic per document to count totals in the same pass."""
    return F.explode(F.concat(matched_topics(vocabulary), F.array(F.lit(None)))).alias(
        "topic"
    )


def explode_all_topics(vocabulary: Vocabulary) -> Column:
    """Return a `topic` column with one row per vocabulary topic, to fill gaps in a report."""
    return F.explode(typed_literal(list(vocabulary), "array<string>")).alias("topic")


def _flag_column_name(topic: str) -> str:
    return f"is_{topic}"


def with_analysis_text(documents: DataFrame) -> DataFrame:
    return documents.withColumn("analysis_text", analysis_text())


def with_topic_flags(
    documents: DataFrame,
    vocabulary: Vocabulary = BUILT_IN_TOPICS,
    text: Column | None = None,
) -> DataFrame:
    """Add a boolean `is_<topic>` column per topic. Pass `text` to reuse precomputed analysis text."""
    text = analysis_text() if text is None else text
    keywords = extract_keywords(
        text, get_distinct_keywords(vocabulary), whole_words=True
    )
    topics = match_lists_by_keywords(keywords, vocabulary)
    flags = {
        _flag_column_name(topic): F.array_contains("_topics", topic)
        for topic in vocabulary
    }
    return documents.withColumn("_topics", topics).withColumns(flags).drop("_topics")


def with_topic_tags(
    flagged_df: DataFrame, vocabulary: Vocabulary = BUILT_IN_TOPICS
) -> DataFrame:
    """Add `topic_tags`, an array of the topics whose flag is true."""
    quoted_flags = {
        topic: "`" + _flag_column_name(topic).replace("`", "``") + "`"
        for topic in vocabulary
    }
    tags = F.array(
        *[F.when(F.col(flag), topic) for topic, flag in quoted_flags.items()]
    )
    return flagged_df.withColumn(
        "topic_tags", F.array_compact(tags.cast("array<string>"))
    )


def tag(documents: DataFrame, vocabulary: Vocabulary = BUILT_IN_TOPICS) -> DataFrame:
    """Add `analysis_text`, one flag per topic and `topic_tags` to every document."""
    flagged_df = with_topic_flags(
        with_analysis_text(documents), vocabulary, F.col("analysis_text")
    )
    return with_topic_tags(flagged_df, vocabulary)


def tag_with_evidence(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `topic_tags` and the sorted `matched_keywords` that produced them to every document."""
    matched_df = documents.withColumn(
        "matched_keywords", F.sort_array(matched_keywords(vocabulary))
    )
    tags = match_lists_by_keywords(F.col("matched_keywords"), vocabulary)
    return matched_df.select(
        *documents.columns, tags.alias("topic_tags"), "matched_keywords"
    )
