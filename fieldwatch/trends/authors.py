"""Top authors and author inflow per topic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.addresses import strip_version
from fieldwatch.functions.text import clean_author_names
from fieldwatch.functions.times import month_start
from fieldwatch.operators.documents import rows_with_source_id
from fieldwatch.operators.ranking import top_k_per_group
from fieldwatch.operators.topics import explode_topics, explode_topics_with_total
from fieldwatch.schemas import PAPERS_SOURCE
from fieldwatch.vocabulary import Vocabulary


def _explode_authors() -> Column:
    return F.explode(clean_author_names("authors")).alias("author")


def get_top_authors(
    documents: DataFrame, vocabulary: Vocabulary, k: int = 10
) -> DataFrame:
    """Return the top `k` authors per topic by paper count. Versions of a paper count once."""
    paper_id = strip_version("source_id").alias("paper")
    author_stats = (
        rows_with_source_id(documents)
        .filter(F.col("source") == PAPERS_SOURCE)
        .select(explode_topics(vocabulary), paper_id, "published_at", "authors")
        .select("topic", "paper", "published_at", _explode_authors())
        .groupBy("topic", "author")
        .agg(
            F.count_distinct("paper").alias("n_papers"),
            F.max("published_at").alias("last_published"),
        )
    )
    return top_k_per_group(author_stats, ["topic"], [F.desc("n_papers"), "author"], k)


def compute_author_inflow(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count returning authors, beginners and switchers per topic and month.

    A beginner has no earlier papers; a switcher has some, but none on the topic. Each author has
    one row per topic and month before the window functions run, so prolific authors cause no skew.
    """
    month = F.col("month_start")
    is_returning = month > F.min(month).over(Window.partitionBy("author", "topic"))
    is_beginner = month == F.min(month).over(Window.partitionBy("author"))
    return (
        documents.filter(
            (F.col("source") == PAPERS_SOURCE) & F.col("published_at").isNotNull()
        )
        .withColumn("month_start", month_start("published_at"))
        .select(explode_topics_with_total(vocabulary), month, "authors")
        .select("topic", month, _explode_authors())
        .distinct()
        .withColumn("is_beginner", is_beginner)
        .filter(F.col("topic").isNotNull())
        .withColumn("is_returning", is_returning)
        .groupBy("topic", month)
        .agg(
            F.count("*").alias("n_authors"),
            F.count_if("is_returning").alias("n_returning"),
            F.count_if("is_beginner").alias("n_beginners"),
            F.count_if(~F.col("is_returning") & ~F.col("is_beginner")).alias(
                "n_switchers"
            ),
        )
    )
