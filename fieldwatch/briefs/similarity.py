"""Find each paper's most similar repositories by cosine similarity of IDF-weighted term vectors.

A term's mass is its squared weight, and a pair's cosine similarity is its shared mass (the dot
product) divided by the product of its norms. The search is exact: pairs are pruned by upper bounds,
never by a cap on the number of candidates.

The number of similar pairs is quadratic in corpus size, so they are never shuffled or stored.
Repositories are split into shards that fit in one task, and papers into partitions. The shard is
replicated to every partition, which emits only `k` matches per paper. Shards are processed
sequentially, so only one iteration's shuffle files are on disk at a time, and each paper's matches
so far set its similarity threshold for the next shard.
"""

import math
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.briefs.postings import InvertedIndex
from fieldwatch.functions.text import words
from fieldwatch.operators.documents import rows_with_source_id, with_source_from_doc_id
from fieldwatch.operators.lookups import skew_join_with_counts
from fieldwatch.operators.ranking import top_k_per_group
from fieldwatch.operators.words import (
    explode_distinct,
    title_and_body,
    distinct_versions,
)
from fieldwatch.schemas import PAPERS_SOURCE, REPOS_SOURCE
from fieldwatch.session import register_pickle_by_value
from fieldwatch.sources.scratch import (
    shuffle_cleanup_enabled,
    frees_scratch,
    materialize,
    scratch_table,
)

MIN_SIMILARITY = 0.15

_BROADCAST_WORDS = 200_000
_TERMS_PER_SHARD = 3_000_000
# Below this many pairs, an extra partition is not worth the cost of replicating the shard.
_PAIRS_PER_CELL = 4_000_000

_CANDIDATES_SCHEMA = "paper_doc_id string, repo_doc_id string, paper_norm double, repo_norm double, shared double"

register_pickle_by_value(__name__)


@frees_scratch
def closest_repos(
    documents: DataFrame, k: int = 3, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each paper's top `k` repositories as `(paper_doc_id, repo_doc_id, similarity)`.

    A document is represented by the distinct words in all its titles and bodies, each weighted by
    IDF: log(total documents / document frequency). Matches below `min_similarity` are excluded.
    """
    spark = documents.sparkSession
    is_paper = F.col("source") == PAPERS_SOURCE
    is_repo = F.col("source") == REPOS_SOURCE
    order = [F.desc("similarity"), "repo_doc_id"]
    with shuffle_cleanup_enabled(spark):
        vectors = scratch_table(
            _build_term_vectors(documents),
            n_pairs=F.count_if(is_paper).cast("double") * F.count_if(is_repo),
            n_terms=F.sum(F.when(is_repo, F.size("terms"))),
        )
        n_shards = math.ceil((vectors.metrics["n_terms"] or 1) / _TERMS_PER_SHARD)
        n_partitions = math.ceil(
            (vectors.metrics["n_pairs"] or 1) / n_shards / _PAIRS_PER_CELL
        )
        n_partitions = min(n_partitions, spark.sparkContext.defaultParallelism)
        top_matches = None
        for shard in range(n_shards):
            papers = _with_similarity_thresholds(
                vectors.rows.filter(is_paper),
                top_matches and top_matches.rows,
                k,
                min_similarity,
            )
            repos = vectors.rows.filter(
                is_repo & (F.pmod("number", F.lit(n_shards)) == shard)
            )
            matches = _scored(
                _find_candidate_pairs(papers, repos, n_partitions, k, min_similarity),
                min_similarity,
            )
            if top_matches:
                matches = matches.unionByName(top_matches.rows.drop("place"))
            previous_matches, top_matches = top_matches, scratch_table(
                top_k_per_group(matches, ["paper_doc_id"], order, k)
            )
            if previous_matches:
                previous_matches.drop()
    return top_matches.rows.drop("place")


def _build_term_vectors(documents: DataFrame) -> DataFrame:
    """Return each document's `norm` and its `terms` that occur in both sources, by descending mass.

    `masses` is populated only for repositories. `number` is a hash of the id used as a sort key,
    because ids with a common prefix are slow to sort.
    """
    source = F.col("source")
    text = title_and_body().alias("text")
    texts = with_source_from_doc_id(rows_with_source_id(documents)).select(
        "source", "doc_id", text
    )
    postings = explode_distinct(
        distinct_versions(texts, ["doc_id"]),
        ["source", "doc_id"],
        words("text"),
        "word",
    )
    mass = F.log(texts.select("doc_id").distinct().count() / F.count("*")) ** 2
    is_shared_term = (
        F.bool_or(source == PAPERS_SOURCE)
        & F.bool_or(source == REPOS_SOURCE)
        & (mass > 0)
    )
    lexicon = postings.groupBy("word").agg(
        mass.alias("mass"),
        F.when(is_shared_term, F.xxhash64("word")).alias("term"),
        F.count("*").alias("n_uses"),
    )

    doc_key = ["number", "doc_id", "source"]
    norm = F.sqrt(F.aggregate("words.mass", F.lit(0.0), lambda acc, x: acc + x))
    shared_terms = F.reverse(F.filter("words", lambda word: word["term"].isNotNull()))
    masses = F.when(source == REPOS_SOURCE, F.col("shareable.mass")).alias("masses")
    return (
        _join_lexicon(postings, lexicon)
        .withColumn("number", F.xxhash64("doc_id"))
        .groupBy(*doc_key)
        .agg(F.sort_array(F.collect_list(F.struct("mass", "term"))).alias("words"))
        .filter(F.array_max("words.term").isNotNull())
        .select(*doc_key, norm.alias("norm"), shared_terms.alias("shareable"))
        .select(*doc_key, "norm", F.col("shareable.term").alias("terms"), masses)
    )


def _join_lexicon(postings: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Join postings to the lexicon, broadcasting frequent words so only rare ones are shuffled."""
    lexicon_table = scratch_table(lexicon)
    if lexicon_table.n_rows <= _BROADCAST_WORDS:
        return skew_join_with_counts(
            postings, lexicon_table.rows, "word", spread_by="doc_id"
        )
    hashed_key = {"word": F.xxhash64("word")}
    postings = postings.withColumns(hashed_key)
    hashed_lexicon = lexicon_table.rows.withColumns(hashed_key)
    frequent_words = (
        hashed_lexicon.orderBy(F.desc("n_uses")).limit(_BROADCAST_WORDS).drop("n_uses")
    )
    broadcast_lexicon = F.broadcast(materialize(frequent_words))
    rare_postings = postings.join(broadcast_lexicon, "word", "left_anti")
    rare_joined = skew_join_with_counts(
        rare_postings, hashed_lexicon, "word", spread_by="doc_id"
    )
    return postings.join(broadcast_lexicon, "word").unionByName(rare_joined)


def _with_similarity_thresholds(
    papers: DataFrame, top_matches: DataFrame | None, k: int, min_similarity: float
) -> DataFrame:
    """Add `bar`, the minimum similarity a repository needs to enter the paper's top `k`."""
    default_threshold = F.lit(float(min_similarity))
    if top_matches is None:
        return papers.withColumn("bar", default_threshold)
    kth_matches = top_matches.filter(F.col("place") == k).selectExpr(
        "paper_doc_id AS doc_id", "similarity AS bar"
    )
    return papers.join(kth_matches, "doc_id", "left").withColumn(
        "bar", F.coalesce("bar", default_threshold)
    )


def _find_candidate_pairs(
    papers: DataFrame,
    repos: DataFrame,
    n_partitions: int,
    k: int,
    min_similarity: float,
) -> DataFrame:
    """Return each paper's top `k` matches in one shard of `repos`, with their `shared` mass."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repo_batches = []
        for batch in batches:
            n_repos = batch["bar"].null_count
            repo_batches.append(batch.slice(0, n_repos))
            if n_repos < len(batch) and len(repo_batches[0]):
                index = InvertedIndex(
                    pa.concat_batches(repo_batches), k, min_similarity
                )
                repo_batches.clear()
                yield from map(index.leaders, chain([batch.slice(n_repos)], batches))

    partition_id = F.pmod("number", F.lit(n_partitions)).cast("int")
    all_partition_ids = F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
    # Repositories have a null `bar` and sort first, so papers can be streamed against their index.
    return (
        papers.withColumn("cell", partition_id)
        .unionByName(
            repos.withColumn("cell", all_partition_ids), allowMissingColumns=True
        )
        .repartitionById(n_partitions, "cell")
        .sortWithinPartitions(F.col("bar").isNotNull())
        .drop("source", "cell")
        .mapInArrow(search_partition, _CANDIDATES_SCHEMA)
    )


def _scored(candidates: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ids and exact cosine `similarity` of candidates that meet `min_similarity`."""
    similarity = F.col("shared") / F.col("repo_norm") / F.col("paper_norm")
    matches = candidates.filter(similarity >= min_similarity)
    return matches.select("paper_doc_id", "repo_doc_id", similarity.alias("similarity"))
