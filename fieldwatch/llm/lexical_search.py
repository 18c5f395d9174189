"""Batch BM25 retrieval using K2-treaps over the term-document matrix.

Each task indexes its own documents in size-bounded shards, so postings are never shuffled and
frequent terms cause no skew. A shard's matrix has one row per term, by descending document
frequency, and one column per document. Each entry holds the term's impact score for the document;
IDF is applied at query time. Queries run against all shards in size-bounded blocks, and only each
shard's top documents are shuffled.

Terms are normalised words. Scores are integers, so they do not depend on summation order. Given N
non-empty documents, L terms in total and n terms in the document, a query term contributes

    floor(1000 * ln((2N + 2) / (2 df + 1))) * (10^9 tf // (1000 tf + 12 * (75 + 25 n N // L)))

per occurrence in the query. This is BM25 with k1 = 1.2 and b = 0.25.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.llm import treaps
from fieldwatch.llm.batches import (
    lengths_to_offsets,
    map_text_chunks,
    iter_row_chunks,
    sanitize_text,
)
from fieldwatch.llm.words import normalized_word_lists, normalized_words
from fieldwatch.sources.scratch import frees_scratch, materialize

N_RESULTS = 20
SHARD_DOCUMENTS = 4096
SHARD_BYTES = 6 * 1024**2
BLOCK_BYTES = 1024**2

_BM25_K1_TENTHS = 12
_BM25_B_PERCENT = 25
# Bytes each query adds to a block on top of its text.
_QUERY_OVERHEAD_BYTES = 64

_SHARD_SCHEMA = f"doc_ids array<long>, terms array<string>, df array<int>, levels {treaps.LEVELS_TYPE}"


@dataclass(frozen=True)
class ShardedIndex:
    """A search index with one row per shard, plus the count of documents with at least one term."""

    shards: DataFrame
    n_documents: int


@frees_scratch
def rank_documents(
    docs: DataFrame, queries: DataFrame, n_results: int = N_RESULTS
) -> DataFrame:
    """Build a temporary index over `docs`, run one `search` and drop the index."""
    return search(build_index(docs), queries, n_results)


def build_index(
    docs: DataFrame,
    shard_documents: int = SHARD_DOCUMENTS,
    shard_bytes: int = SHARD_BYTES,
) -> ShardedIndex:
    """Index all terms in `docs` and materialise the shards on shared storage.

    Duplicate rows count as separate documents. Rows without terms, such as those with null text,
    are excluded from the corpus statistics and never match.
    """
    n_terms = map_text_chunks(
        lambda texts: pc.list_value_length(normalized_word_lists(texts)), "int"
    )
    doc_lengths = docs.select(n_terms.alias("n"))
    n_documents, total_length = doc_lengths.agg(
        F.count_if(F.col("n") > 0), F.sum("n")
    ).first()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, shard_bytes, shard_documents):
            yield from _build_shard(chunk.sort_by("doc_id"), n_documents, total_length)

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    return ShardedIndex(
        materialize(texts.mapInArrow(index_partition, _SHARD_SCHEMA)), n_documents
    )


def search(
    index: ShardedIndex,
    queries: DataFrame,
    n_results: int = N_RESULTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `item_id`, `rank`, `doc_id` and `score` of the top documents for each query.

    `queries` has `item_id` and `text` columns. Only positive scores are returned, so a null or
    empty query yields no rows. Ties are broken by ascending `doc_id`, nulls last. Queries with a
    duplicate or null `item_id` are ranked independently. Each broadcast holds about `block_bytes`
    of queries.
    """
    if n_results < 1:
        raise ValueError("a search returns at least one document")
    query_id = F.monotonically_increasing_id().alias("query")
    queries_with_id = materialize(queries.select("item_id", sanitize_text(), query_id))
    block_results = [
        _search_block(index, block, n_results)
        for block in _iter_query_blocks(queries_with_id, block_bytes)
    ]
    results_df = reduce(DataFrame.union, block_results).join(queries_with_id, "query")
    return results_df.select("item_id", "rank", "doc_id", "score")


def _build_shard(
    chunk: pa.RecordBatch, n_documents: int, total_length: int
) -> Iterator[pa.RecordBatch]:
    words = normalized_word_lists(chunk["text"])
    doc_lengths = np.diff(words.offsets)
    words = words.values.dictionary_encode()
    if not len(words):
        return
    height = treaps.tree_height(len(chunk))
    postings = words.indices.to_numpy().astype(np.int64) << height
    postings, tf = np.unique(
        postings | np.arange(len(chunk)).repeat(doc_lengths), return_counts=True
    )
    term_ids = postings >> height
    doc_indices = postings & (1 << height) - 1
    scaled_lengths = [
        _BM25_B_PERCENT * n * n_documents // total_length for n in doc_lengths.tolist()
    ]
    length_norms = _BM25_K1_TENTHS * (100 - _BM25_B_PERCENT + np.array(scaled_lengths))
    impacts = 10**9 * tf // (1000 * tf + length_norms[doc_indices])

    doc_freqs = np.bincount(term_ids).astype(np.int32)
    term_order = np.argsort(-doc_freqs, kind="stable")
    shard_arrays = {
        "doc_ids": chunk["doc_id"],
        "terms": words.dictionary.take(term_order).cast(pa.string()),
        "df": pa.array(doc_freqs[term_order]),
        "levels": treaps.encode(
            np.argsort(term_order)[term_ids], doc_indices, impacts, height
        ),
    }
    yield pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(items)], items)
            for name, items in shard_arrays.items()
        }
    )


def _iter_query_blocks(
    queries_with_id: DataFrame, max_bytes: int
) -> Iterator[dict[int, Counter]]:
    """Yield blocks of term counts keyed by query ID, or one empty block if there are no queries."""
    block, size = {}, 0
    for query_id, text in queries_with_id.select(
        "query", F.encode("text", "utf-8")
    ).toLocalIterator():
        if block and size + len(text) > max_bytes:
            yield block
            block, size = {}, 0
        block[query_id] = Counter(normalized_words(bytes(text)))
        size += len(text) + _QUERY_OVERHEAD_BYTES
    yield block


def _search_block(
    index: ShardedIndex, block: dict[int, Counter], n_results: int
) -> DataFrame:
    """Return `query`, `doc_id`, `score` and `rank` for a block, with its terms in a flat array."""
    sc = index.shards.sparkSession.sparkContext
    broadcast_terms = sc.broadcast(
        pa.array([t for counts in block.values() for t in counts], pa.string())
    )
    query_tf = np.array(
        [n for counts in block.values() for n in counts.values()], np.int64
    )
    offsets = lengths_to_offsets([len(counts) for counts in block.values()])
    broadcast_queries = sc.broadcast(
        (list(block), offsets, query_tf * _compute_idf(index, broadcast_terms))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, offsets, weights = broadcast_queries.value
        # A query's top scores from the task's earlier shards set the pruning threshold for the next.
        top_scores = np.zeros((len(query_ids), n_results), np.int64)
        for shard in _iter_shards(batches):
            height = treaps.tree_height(len(shard["doc_ids"]))
            treap = treaps.Treap.decode(shard["levels"], height)
            rows = _lookup_term_rows(broadcast_terms.value, shard)
            hits = [np.empty((3, 0), np.int64)]
            for i, query_id in enumerate(query_ids):
                matched = offsets[i] + np.flatnonzero(
                    rows[offsets[i] : offsets[i + 1]] >= 0
                )
                columns, scores = treap.best_columns(
                    rows[matched], weights[matched], top_scores[i]
                )
                top_scores[i] = np.sort(np.concatenate([top_scores[i], scores]))[
                    -n_results:
                ]
                hits.append(np.stack([np.full(len(scores), query_id), columns, scores]))
            hit_query_ids, columns, scores = np.hstack(hits)
            doc_ids = shard["doc_ids"].take(columns)
            yield pa.record_batch(
                {"query": hit_query_ids, "doc_id": doc_ids, "score": scores}
            )

    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    hits_df = index.shards.drop("df").mapInArrow(
        search_partition, "query long, doc_id long, score long"
    )
    ranked_df = hits_df.withColumn("rank", F.row_number().over(rank_window))
    ranked_df = materialize(ranked_df.filter(F.col("rank") <= n_results))
    broadcast_terms.destroy()
    broadcast_queries.destroy()
    return ranked_df


def _compute_idf(index: ShardedIndex, broadcast_terms: Broadcast) -> np.ndarray:
    """Compute each term's IDF weight from its document frequency across all shards."""

    def lookup_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            rows = _lookup_term_rows(broadcast_terms.value, shard)
            matched = np.flatnonzero(rows >= 0)
            yield pa.record_batch(
                {"term": matched, "df": shard["df"].take(rows[matched])}
            )

    partial_counts = index.shards.select("terms", "df").mapInArrow(
        lookup_doc_freqs, "term long, df int"
    )
    totals = (
        partial_counts.groupBy("term")
        .agg(F.sum("df").alias("df"))
        .toArrow()
        .to_pydict()
    )
    weights = np.zeros(len(broadcast_terms.value), np.int64)
    for term, doc_freq in zip(totals["term"], totals["df"]):
        weights[term] = math.floor(
            1000 * math.log((2 * index.n_documents + 2) / (2 * doc_freq + 1))
        )
    return weights


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch[name][i].values for name in batch.column_names}


def _lookup_term_rows(terms: pa.Array, shard: dict[str, pa.Array]) -> np.ndarray:
    """Return each term's row index in the shard's term-document matrix, or -1 if absent."""
    return pc.index_in(terms, shard["terms"].cast(terms.type)).fill_null(-1).to_numpy()
