"""Naive Bayes topic relevance scoring, trained on human relevance labels.

The model is a table of counts, so all topics are trained in one aggregation and scored with a
join. No part of the model has to fit on a single machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.text import distinct_labels, words
from fieldwatch.learning.holdout import training_cutoff
from fieldwatch.operators.documents import TEXT_COLUMNS, rows_with_source_id
from fieldwatch.operators.lookups import skew_join_with_counts
from fieldwatch.operators.words import (
    explode_distinct,
    title_and_body,
    distinct_versions,
)
from fieldwatch.sources.scratch import broadcast_if_small, materialize

# Present in every document, so its counts are the class counts and its weight is the prior.
_BIAS_FEATURE = ""


def _extract_features(documents: DataFrame) -> DataFrame:
    tags = F.transform(distinct_labels("tags"), lambda tag: F.concat(F.lit("#"), tag))
    features = F.concat(
        F.array(F.lit(_BIAS_FEATURE)),
        words(title_and_body()),
        F.coalesce(tags, F.array()),
    )
    texts = distinct_versions(
        rows_with_source_id(documents).select("doc_id", *TEXT_COLUMNS, "tags"),
        ["doc_id"],
    )
    return explode_distinct(texts, ["doc_id"], features, "feature")


def _train(features: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute per-feature log-odds weights for each topic with both positive and negative labels.

    `share` is the fraction of the topic's verdicts whose documents contain the feature.
    """
    label_counts = verdicts.groupBy("doc_id", "topic").agg(
        F.count_if("relevant").alias("pro"),
        F.count_if(~F.col("relevant")).alias("contra"),
    )
    feature_counts = materialize(
        features.join(label_counts, "doc_id")
        .groupBy("topic", "feature")
        .agg((F.sum("pro") + 1).alias("pro"), (F.sum("contra") + 1).alias("contra"))
    )
    topic_stats = broadcast_if_small(
        feature_counts.groupBy("topic")
        .agg(
            F.log(F.sum("pro") / F.sum("contra")).alias("balance"),
            (F.least(F.max("pro"), F.max("contra")) > 1).alias("has_both"),
            F.max(F.col("pro") + F.col("contra")).alias("n_verdicts"),
        )
        .filter("has_both")
    )
    baseline = F.when(F.col("feature") == _BIAS_FEATURE, 0.0).otherwise(
        F.col("balance")
    )
    weight = F.log(F.col("pro") / F.col("contra")) - baseline
    share = (F.col("pro") + F.col("contra")) / F.col("n_verdicts")
    model = feature_counts.join(topic_stats, "topic").withColumns(
        {"weight": weight, "share": share}
    )
    return model.select("topic", "feature", "weight", "share")


def score_topics(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Score each document and topic from 0 to 1, training on the verdicts up to the cutoff.

    Words are not independent, so a document's log-likelihood ratio is divided by the square root
    of its feature count. Otherwise every long text would saturate at exactly 0 or 1.
    """
    features = _extract_features(documents)
    is_within_cutoff = F.col("reviewed_at") <= training_cutoff(verdicts, "reviewed_at")
    training_verdicts = verdicts.filter(
        F.col("relevant").isNotNull() & is_within_cutoff
    )
    is_prior = F.col("feature") == _BIAS_FEATURE
    prior = F.sum(F.when(is_prior, F.col("weight")))
    evidence = (F.sum("weight") - prior) / F.sqrt(F.count("*"))
    weights = F.collect_list(F.struct("topic", "weight")).alias("weights")
    n_uses = (F.max("share") * documents.count()).alias("n_uses")
    model = _train(features, training_verdicts).groupBy("feature").agg(weights, n_uses)
    return (
        skew_join_with_counts(features, model, "feature", spread_by="doc_id")
        .select("doc_id", "feature", F.inline("weights"))
        .groupBy("doc_id", "topic")
        .agg(F.round(1 / (1 + F.exp(-prior - evidence)), 9).alias("score"))
    )
