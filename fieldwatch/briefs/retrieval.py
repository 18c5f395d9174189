"""BM25 document ranking for free-text queries."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.matching import match_lists_by_keywords
from fieldwatch.functions.text import words
from fieldwatch.functions.values import typed_literal
from fieldwatch.operators.documents import rows_with_source_id
from fieldwatch.operators.ranking import max_row_per_key, top_k_per_group
from fieldwatch.operators.words import title_and_body
from fieldwatch.sources.scratch import ScratchTable, scratch_table
from fieldwatch.sources.tables import collect_config_rows

# k1 controls term frequency saturation; b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

# Compare scores at this precision so that floating-point summation order cannot change a ranking.
_SCORE_PRECISION = 1e-6

# Maps each query term that occurs in the corpus to its inverse document frequency (IDF).
QueryWeights = Mapping[str, float]


def retrieve_top_documents(
    searches: DataFrame, documents: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` documents per saved search, scoring each one's latest ingested text.

    Nearly every document shares a stop word like "in" with every query, so this uses MaxScore-style
    pruning. The first pass scores documents containing the query's rarest term to set a score
    threshold. The second scores only documents containing an essential term, since no others can
    reach that threshold.
    """
    query_term = F.explode(F.array_distinct(words("question"))).alias("word")
    query_terms = collect_config_rows(
        searches.select(F.col("search_id").cast("string"), query_term)
    )
    corpus = _build_search_corpus(documents, {row.word for row in query_terms})

    idf = _compute_idf(corpus)
    queries: dict[str, dict[str, float]] = defaultdict(dict)
    for search_id, term in query_terms:
        if term in idf:
            queries[search_id][term] = idf[term]

    rarest_terms = {
        search_id: [max(weights, key=weights.get)]
        for search_id, weights in queries.items()
    }
    kth_results = _rank_documents(corpus, queries, rarest_terms, k).filter(
        F.col("place") == k
    )
    thresholds = dict(kth_results.select("search_id", "score").collect())
    essential_terms = {
        key: _select_essential_terms(weights, thresholds.get(key, 0.0))
        for key, weights in queries.items()
    }
    ranking = _rank_documents(corpus, queries, essential_terms, k)
    return ranking.withColumn("search_id", F.col("search_id").cast("long"))


def _build_search_corpus(documents: DataFrame, query_terms: set[str]) -> ScratchTable:
    """Materialize each document's word count (`length`) and query term occurrences (`hits`)."""
    texts = rows_with_source_id(documents).select(
        "doc_id", "ingested_at", title_and_body().alias("text")
    )
    return scratch_table(
        max_row_per_key(texts, ["doc_id"], ["ingested_at"])
        .withColumn("words", words("text"))
        .select(
            "doc_id",
            F.size("words").alias("length"),
            F.filter("words", lambda word: word.isin(query_terms)).alias("hits"),
        ),
        mean_length=F.avg("length"),
    )


def _compute_idf(corpus: ScratchTable) -> dict[str, float]:
    doc_freq = F.count("*")
    idf = F.log1p((corpus.n_rows - doc_freq + 0.5) / (doc_freq + 0.5))
    postings = corpus.rows.select(F.explode(F.array_distinct("hits")).alias("word"))
    return dict(postings.groupBy("word").agg(idf).collect())


def _select_essential_terms(weights: QueryWeights, threshold: float) -> list[str]:
    """Return all terms except the most common ones, whose combined score cannot reach `threshold`."""
    terms_by_idf = sorted(weights, key=weights.get)
    upper_bounds = accumulate((BM25_K1 + 1) * weights[term] for term in terms_by_idf)
    return [
        term
        for term, bound in zip(terms_by_idf, upper_bounds)
        if bound >= threshold - _SCORE_PRECISION
    ]


def _rank_documents(
    corpus: ScratchTable,
    queries: Mapping[str, QueryWeights],
    filter_terms: Mapping[str, Sequence[str]],
    k: int,
) -> DataFrame:
    """Return each query's top `k` documents among those containing any of its `filter_terms`."""
    relative_length = F.col("length") / F.lit(corpus.metrics["mean_length"])
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)

    def add_term_score(acc: Column, term: Column) -> Column:
        term_freq = F.size("hits") - F.size(F.array_remove("hits", term["key"]))
        return acc + term["value"] * (BM25_K1 + 1) * (
            1 - length_norm / (term_freq + length_norm)
        )

    weights = typed_literal(queries, "map<string, map<string, double>>")[
        F.col("search_id")
    ]
    score = F.aggregate(F.map_entries(weights), F.lit(0.0), add_term_score).alias(
        "score"
    )
    matched_search_id = F.explode(
        match_lists_by_keywords(F.array_distinct("hits"), filter_terms)
    )
    scores = corpus.rows.withColumn("search_id", matched_search_id).select(
        "search_id", "doc_id", score
    )
    order = [F.rint(F.col("score") / _SCORE_PRECISION).desc(), "doc_id"]
    return top_k_per_group(scores, ["search_id"], order, k)
