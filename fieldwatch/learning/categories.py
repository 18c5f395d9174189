"""Predict a paper's primary category from its text using complement naive Bayes.

The model is a table with one row per word, so it scales to any number of words and categories.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.addresses import strip_version
from fieldwatch.functions.text import primary_category, join_with_spaces, words
from fieldwatch.learning.holdout import training_cutoff
from fieldwatch.operators.documents import raw_rows_with_id
from fieldwatch.operators.lookups import skew_join_with_counts
from fieldwatch.operators.words import is_revised, explode_distinct
from fieldwatch.sources.scratch import materialize, scratch_table, ensure_min_partitions


def predict(raw_papers: DataFrame) -> DataFrame:
    """Return each paper's actual and predicted category.

    Papers first ingested after the training cutoff are held out. A paper's features are the
    distinct words of all its titles and abstracts. Papers with no informative words fall back to
    the most frequent category.
    """
    rows = raw_rows_with_id(raw_papers).withColumn("paper", strip_version("id"))
    text = join_with_spaces("title", "abstract").alias("text")
    is_training = ~F.col("held_out") & F.col("category").isNotNull()
    papers_table = scratch_table(
        rows.groupBy("paper")
        .agg(
            F.min(primary_category("categories")).alias("category"),
            (F.min("ingested_at") > training_cutoff(raw_papers)).alias("held_out"),
            is_revised(text),
        )
        .withColumn("number", F.monotonically_increasing_id()),
        per_example=F.try_divide(F.count("*"), F.count_if(is_training)),
    )
    papers = papers_table.rows
    texts = ensure_min_partitions(
        materialize(rows.select("paper", text).distinct().join(papers, "paper"))
    )
    training_words = explode_distinct(
        texts.filter(is_training), ["number", "category"], words("text"), "word"
    )
    paper_words = explode_distinct(texts, ["number"], words("text"), "word")
    estimated_count = F.col("n_examples") * (papers_table.metrics["per_example"] or 1)
    model = _train(training_words).select(
        "word", "votes", estimated_count.alias("n_uses")
    )
    top_categories = (
        skew_join_with_counts(paper_words, model, "word", spread_by="number")
        .select("number", F.inline("votes"))
        .groupBy("number", "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("number")
        .agg(F.min(F.struct(-F.col("votes"), "category"))["category"].alias("best"))
    )
    majority_category = (
        papers.filter(is_training).agg(F.mode("category", deterministic=True)).scalar()
    )
    predicted = F.coalesce("best", majority_category).alias("predicted")
    return papers.join(top_categories, "number", "left").select(
        "paper", "category", "held_out", predicted
    )


def _train(training_words: DataFrame) -> DataFrame:
    """Return each `word` with its per-category weights in `votes`.

    A category is included only if the word is rarer in its complement than overall. Scoring by the
    complement avoids bias towards large categories and noisy estimates for very small ones.
    """
    counts = scratch_table(
        training_words.groupBy("word", "category").count(), n_all=F.sum("count")
    )
    category_share = (F.sum("count") / F.lit(counts.metrics["n_all"])).alias("share")
    smoothed_count = F.sum("count").over(Window.partitionBy("word")) + 1
    log_ratio = F.log(
        smoothed_count * (1 - F.col("share")) / (smoothed_count - F.col("count"))
    )
    return (
        counts.rows.join(
            counts.rows.groupBy("category").agg(category_share), "category"
        )
        # Integer sums are order-independent, so ties break deterministically.
        .withColumns(
            {"vote": (log_ratio * 1e9).cast("long"), "n_examples": smoothed_count - 1}
        )
        .filter("vote > 0")
        .groupBy("word", "n_examples")
        .agg(F.collect_list(F.struct("category", "vote")).alias("votes"))
    )
