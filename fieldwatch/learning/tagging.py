"""Tag suggestions for repositories, trained on those that are already tagged.

There can be millions of tags, too many for one classifier per tag. Instead, each word votes for
the tags it co-occurs with, and both training and prediction are implemented as joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.text import or_empty, join_with_spaces, words
from fieldwatch.functions.values import typed_literal
from fieldwatch.learning.holdout import training_cutoff
from fieldwatch.networks.tags import repo_tags
from fieldwatch.operators.documents import raw_rows_with_id
from fieldwatch.operators.lookups import skew_join
from fieldwatch.operators.ranking import collect_in_rank_order, top_k_per_group
from fieldwatch.operators.words import explode_distinct, distinct_versions
from fieldwatch.session import get_shuffle_partitions
from fieldwatch.sources.scratch import frees_scratch, materialize

# Minimum support of an association rule, in repositories. Must be at least two.
_MIN_EXAMPLES = 2
# Added to a feature's repository count to lower the confidence of rare features.
_CONFIDENCE_SMOOTHING = 5
# Limits a feature's rules to ten times the average tag count of its repositories.
_MIN_CONFIDENCE = 0.1
# Votes are raised to this power so that one highly predictive word outweighs many weak ones.
_SHARPENING_EXPONENT = 3
# A repository's (feature, tag) pairs are generated in chunks of roughly this size.
_PAIRS_PER_CHUNK = 1_000_000


@frees_scratch
def suggest(raw_repos: DataFrame, k: int = 3) -> DataFrame:
    """Rank the top `k` tags per repository, holding out repositories first seen after the cutoff.

    If names, descriptions and languages yield too few tags, pad with the most frequent tags.
    """
    tags = materialize(repo_tags(raw_repos))
    features = materialize(_extract_features(raw_repos))
    repos = materialize(
        raw_rows_with_id(raw_repos)
        .groupBy("id")
        .agg((F.min("ingested_at") > training_cutoff(raw_repos)).alias("held_out"))
        .join(features.groupBy("id").agg(F.count("*").alias("n_features")), "id")
        .join(tags.groupBy("id").agg(F.count("*").alias("n_tags")), "id", "left")
        .fillna({"n_tags": 0})
    )
    training_repos = repos.filter(~F.col("held_out") & (F.col("n_tags") > 0))
    labels = tags.join(training_repos, "id")
    most_frequent_tags = (
        labels.groupBy("tag").count().orderBy(F.desc("count"), "tag").take(k)
    )

    rules = _train(features.join(training_repos, "id"), labels)
    vote_totals = (
        skew_join(features, rules, "feature", spread_by="id", how="inner")
        .select("id", F.inline("votes"))
        .groupBy("id", "tag")
        .agg(F.sum("vote").alias("votes"))
    )
    predicted_tags = (
        top_k_per_group(vote_totals, ["id"], [F.desc("votes"), "tag"], k)
        .groupBy("id")
        .agg(collect_in_rank_order("tag").alias("elected"))
    )
    fallback_tags = typed_literal(
        [row.tag for row in most_frequent_tags], "array<string>"
    )
    suggested = F.slice(
        F.array_union(F.coalesce("elected", F.array()), fallback_tags), 1, k
    )
    return repos.join(predicted_tags, "id", "left").select(
        "id", "held_out", "n_tags", suggested.alias("suggested")
    )


def _extract_features(raw_repos: DataFrame) -> DataFrame:
    """Return one row per `id` and `feature`: the words and languages of all repository versions."""
    text = join_with_spaces(
        F.replace("repo_name", F.lit("_"), F.lit(" ")), "description"
    )
    language = F.concat(F.lit("language:"), or_empty("language"))
    metadata = raw_rows_with_id(raw_repos).select(
        "id", "repo_name", "description", "language"
    )
    versions = distinct_versions(metadata, ["id"])
    return explode_distinct(
        versions, ["id"], F.array_append(words(text), language), "feature"
    )


def _train(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each feature's `votes` from how often its tagged repositories have each tag.

    A rule needs two supporting repositories, so candidate generation can skip each tag's largest
    repository (by feature count) without missing a rule. That repository is only joined back to
    count its support, which avoids cross joining the features and tags of a very large repository.
    """
    largest_repo_id = F.max(F.struct("n_features", "id"))["id"].alias("wordiest")
    largest_repos = materialize(labels.groupBy("tag").agg(largest_repo_id))
    feature_counts = features.groupBy("feature").agg(F.count("*").alias("n_repos"))
    frequent_features = feature_counts.filter(F.col("n_repos") >= _MIN_EXAMPLES)
    features = materialize(
        skew_join(features, frequent_features, "feature", spread_by="id", how="inner")
    )

    n_chunks = F.ceil(F.col("n_features") * F.col("n_tags") / _PAIRS_PER_CHUNK)
    chunk_id = F.pmod(F.xxhash64("feature"), n_chunks).alias("portion")
    all_chunk_ids = F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("portion")
    candidate_labels = skew_join(labels, largest_repos, "tag", spread_by="id").filter(
        "id != wordiest"
    )
    candidate_rules = (
        features.select("id", chunk_id, "feature", "n_repos")
        .repartition(get_shuffle_partitions(labels.sparkSession), "id", "portion")
        .join(
            candidate_labels.select("id", all_chunk_ids, "tag", "wordiest"),
            ["id", "portion"],
        )
        .groupBy("feature", "n_repos", "tag", "wordiest")
        .count()
    )
    extra_support = features.select(
        F.col("id").alias("wordiest"), "feature", F.lit(1).alias("more")
    )
    support = F.col("count") + F.coalesce("more", F.lit(0))
    confidence = support / (F.col("n_repos") + _CONFIDENCE_SMOOTHING)
    # Integer sums are order-independent, which keeps tie-breaking deterministic.
    vote = (confidence**_SHARPENING_EXPONENT * 1e9).cast("long").alias("vote")
    return (
        candidate_rules.join(extra_support, ["wordiest", "feature"], "left")
        .filter((support >= _MIN_EXAMPLES) & (confidence >= _MIN_CONFIDENCE))
        .groupBy("feature")
        .agg(F.collect_list(F.struct("tag", vote)).alias("votes"))
    )
