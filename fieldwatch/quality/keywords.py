"""Evaluate keyword lists and topic vocabularies, and suggest new keywords."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.matching import extract_keywords, match_lists_by_keywords
from fieldwatch.functions.text import words
from fieldwatch.functions.values import typed_literal
from fieldwatch.operators.documents import TEXT_COLUMNS, rows_with_source_id
from fieldwatch.operators.ranking import top_k_per_group
from fieldwatch.operators.subsets import in_subset, search_text
from fieldwatch.operators.topics import (
    analysis_text,
    explode_topics,
    matched_topics,
    with_topic_flags,
)
from fieldwatch.operators.words import title_and_body, distinct_versions
from fieldwatch.sources.scratch import broadcast_if_small
from fieldwatch.sources.tables import create_literal_df
from fieldwatch.vocabulary import (
    AI_KEYWORDS,
    FOCUS_KEYWORDS,
    Vocabulary,
    get_distinct_keywords,
)

MIN_TOPIC_DOCS = 3
# Smoothing term added to a word's document frequency, so rare words do not rank highly by chance.
SCORE_DAMPING = 10


def overlap(documents_df: DataFrame) -> DataFrame:
    """Count rows per source and combination of subset and built-in topic flags."""
    flagged_df = with_topic_flags(
        documents_df.withColumns(
            {"in_ai": in_subset(AI_KEYWORDS), "in_focus": in_subset(FOCUS_KEYWORDS)}
        )
    )
    flag_columns = [
        name for name in flagged_df.columns if name not in documents_df.columns
    ]
    return flagged_df.groupBy("source", *flag_columns).agg(F.count("*").alias("n_rows"))


def hit_counts(documents_df: DataFrame, keyword_lists: Vocabulary) -> DataFrame:
    """Count the rows that contain each keyword of each subset list as a substring.

    Of those, `n_whole_word` match it as a whole word, and `n_sole` match no other keyword in the
    same list.
    """
    normalized = {
        name: sorted({k.lower() for k in keywords})
        for name, keywords in keyword_lists.items()
    }
    matches_df = documents_df.select(
        extract_keywords(
            search_text(), get_distinct_keywords(keyword_lists), whole_words=False
        ).alias("substrings"),
        extract_keywords(
            search_text(), get_distinct_keywords(keyword_lists), whole_words=True
        ).alias("words"),
    )
    hits_by_list = F.transform_values(
        typed_literal(normalized, "map<string, array<string>>"),
        lambda _, keywords: F.array_intersect("substrings", keywords),
    )
    counts_df = (
        matches_df.select("words", F.explode(hits_by_list).alias("list_name", "hits"))
        .withColumn("keyword", F.explode("hits"))
        .groupBy("list_name", "keyword")
        .agg(
            F.count("*").alias("n_substring"),
            F.count_if(F.array_contains("words", F.col("keyword"))).alias(
                "n_whole_word"
            ),
            F.count_if(F.size("hits") == 1).alias("n_sole"),
        )
    )
    all_keywords = [
        {"list_name": name, "keyword": k}
        for name in normalized
        for k in normalized[name]
    ]
    all_keywords_df = create_literal_df(
        documents_df.sparkSession, all_keywords, "list_name string, keyword string"
    )
    return all_keywords_df.join(counts_df, ["list_name", "keyword"], "left").fillna(0)


def change_impact(
    documents_df: DataFrame, old: Vocabulary, new: Vocabulary
) -> DataFrame:
    """Return the topics that each document would gain or lose if `new` replaced `old`."""
    matched_keywords = extract_keywords(
        analysis_text(),
        get_distinct_keywords(old) + get_distinct_keywords(new),
        whole_words=True,
    )
    return (
        rows_with_source_id(documents_df)
        .select("doc_id", matched_keywords.alias("found"))
        .withColumn("old", match_lists_by_keywords(F.col("found"), old))
        .withColumn("new", match_lists_by_keywords(F.col("found"), new))
        .withColumn("topic", F.explode(F.array_union("old", "new")))
        .groupBy("doc_id", "topic")
        .agg(
            F.max(F.array_contains("old", F.col("topic"))).alias("had"),
            F.max(F.array_contains("new", F.col("topic"))).alias("has"),
        )
        .filter(F.col("had") != F.col("has"))
        .withColumn("change_kind", F.when(F.col("has"), "gained").otherwise("lost"))
        .drop("had", "has")
    )


def accuracy(
    documents_df: DataFrame, vocabulary: Vocabulary, reviews_df: DataFrame
) -> DataFrame:
    """Compute each topic's confusion matrix, precision and recall from the latest human labels."""
    latest_labels_df = (
        reviews_df.filter(F.col("relevant").isNotNull())
        .groupBy("doc_id", "topic")
        .agg(
            F.max_by("relevant", F.struct("reviewed_at", "review_id")).alias("relevant")
        )
    )
    predictions_df = (
        rows_with_source_id(documents_df)
        .select("doc_id", F.explode_outer(matched_topics(vocabulary)).alias("topic"))
        .groupBy("doc_id")
        .agg(F.collect_set("topic").alias("topics"))
    )
    is_tagged = F.array_contains("topics", F.col("topic"))
    is_relevant = F.col("relevant")
    true_positives = F.count_if(is_tagged & is_relevant)
    return (
        latest_labels_df.join(predictions_df, "doc_id")
        .groupBy("topic")
        .agg(
            true_positives.alias("n_true_pos"),
            F.count_if(is_tagged & ~is_relevant).alias("n_false_pos"),
            F.count_if(~is_tagged & is_relevant).alias("n_false_neg"),
            F.count_if(~is_tagged & ~is_relevant).alias("n_true_neg"),
            F.try_divide(true_positives, F.count_if(is_tagged)).alias("tag_precision"),
            F.try_divide(true_positives, F.count_if(is_relevant)).alias("tag_recall"),
        )
    )


def _is_topic_keyword(vocabulary: Vocabulary) -> Column:
    keywords_by_topic = {
        topic: " ".join(keywords) for topic, keywords in vocabulary.items()
    }
    topic_keywords = typed_literal(keywords_by_topic, "map<string, string>")[
        F.col("topic")
    ]
    return F.array_contains(words(topic_keywords), F.col("word"))


def _words_with_topics(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per document and distinct `word`, with `topics`, across all its versions."""
    versions_df = distinct_versions(
        rows_with_source_id(documents_df).select("doc_id", "source", *TEXT_COLUMNS),
        ["doc_id"],
    )
    word = F.explode(F.array_distinct(words(title_and_body()))).alias("word")
    unrevised_df = versions_df.filter(~F.col("is_revised")).withColumn(
        "topics", matched_topics(vocabulary)
    )

    revised_df = versions_df.filter("is_revised")
    revised_topics_df = broadcast_if_small(
        revised_df.select("doc_id", explode_topics(vocabulary))
        .groupBy("doc_id")
        .agg(F.collect_set("topic").alias("topics"))
    )
    revised_words_df = (
        revised_df.select("doc_id", word)
        .distinct()
        .join(revised_topics_df, "doc_id", "left")
    )
    return unrevised_df.select("topics", word).unionByName(
        revised_words_df.drop("doc_id")
    )


def suggestions(
    documents_df: DataFrame, vocabulary: Vocabulary, k: int = 20
) -> DataFrame:
    """Suggest `k` new keywords per topic, ranked by how concentrated they are in its documents."""
    # Every document also counts toward a null topic, so a word's maximum count is its overall
    # document frequency.
    topics_and_total = F.concat(F.coalesce("topics", F.array()), F.array(F.lit(None)))
    candidates_df = (
        _words_with_topics(documents_df, vocabulary)
        .select(F.explode(topics_and_total).alias("topic"), "word")
        .groupBy("topic", "word")
        .agg(F.count("*").alias("n_topic_docs"))
        .filter(F.col("n_topic_docs") >= MIN_TOPIC_DOCS)
        .withColumn("n_docs", F.max("n_topic_docs").over(Window.partitionBy("word")))
        .filter(F.col("topic").isNotNull() & ~_is_topic_keyword(vocabulary))
        .withColumn("score", F.col("n_topic_docs") / (F.col("n_docs") + SCORE_DAMPING))
    )
    return top_k_per_group(candidates_df, ["topic"], [F.desc("score"), "word"], k)
