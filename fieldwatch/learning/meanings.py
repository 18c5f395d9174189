"""Learn word embeddings from co-occurrence using random indexing (Sahlgren, 2005).

Each term gets a fixed random index vector from the bits of its hashes, scaled down for frequent
terms. Its context vector in a text is the sum of the other terms' index vectors, and its embedding
is the deviation of its mean context from the global mean. This is a per-term sum, so the model is a
table and no part of it has to fit on one machine.

The embeddings are approximate, so they only generate candidates for each keyword. Candidates are
reranked by the cosine similarity of their exact co-occurrence counts, weighted by positive pointwise
mutual information (PPMI). Tasks pre-aggregate their own texts and shuffle one row per context, from
which that context's full contribution to the similarities is computed.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.addresses import strip_urls
from fieldwatch.functions.matching import build_alternation
from fieldwatch.functions.ragged import iter_range_chunks
from fieldwatch.functions.text import WORD_CHARACTER
from fieldwatch.operators.ranking import top_k_per_group
from fieldwatch.operators.words import (
    count_hash_buckets,
    hash_to_buckets,
    title_and_body,
)
from fieldwatch.session import register_pickle_by_value
from fieldwatch.sources.scratch import frees_scratch, materialize, ensure_min_partitions
from fieldwatch.sources.tables import collect_config_rows
from fieldwatch.vocabulary import Vocabulary, get_distinct_keywords

# Document frequency at which a term's similarities are shrunk by half.
FREQUENCY_SMOOTHING = 10

_DIMENSIONS = 512
# Added to a term's document frequency so that the rarest contexts do not dominate.
_CONTEXT_SMOOTHING = 50
# Added to both the observed and the expected co-occurrence counts.
_COOCCURRENCE_SMOOTHING = 10
_CANDIDATES_PER_RESULT = 5
# A task pre-aggregates about this many texts or term occurrences before emitting a row per term.
_TEXTS_PER_LOT, _USES_PER_LOT = 50_000, 2_000_000
_TERMS_PER_BATCH = 4096
# Sized to fit in a CPU core's cache.
_MAX_FLOATS_PER_CHUNK = 2**17
# Sentinel term that holds the totals over all terms.
_TOTAL_KEY = ""

_CONTEXTS_SCHEMA = "term string, n_texts long, n_others double, contexts binary"
_COOCCURRENCES_SCHEMA = (
    "context string, n_others double, terms array<int>, counts array<long>"
)
_NEIGHBOURS_SCHEMA = (
    "topic string, keyword string, term string, similarity double, n_texts long"
)

register_pickle_by_value(__name__)


@frees_scratch
def nearest_terms(
    documents: DataFrame, vocabulary: Vocabulary, k: int = 10
) -> DataFrame:
    """Return the `k` most similar terms to each keyword in use, excluding its topic's keywords.

    Terms with similar contexts are close even if they never co-occur. Texts are deduplicated so
    that repeated documents do not bias the embeddings. There is no minimum term frequency, but
    `similarity` is shrunk towards zero for rare terms.
    """
    keywords = get_distinct_keywords(vocabulary)
    distinct_texts = documents.select(title_and_body().alias("text")).distinct()
    texts = ensure_min_partitions(
        materialize(distinct_texts.select(_extract_terms(keywords).alias("terms")))
    )
    texts = texts.withColumn("slots", hash_to_buckets("terms"))
    bucket_scales = 1 / np.sqrt(count_hash_buckets(texts) + _CONTEXT_SMOOTHING)
    context_vectors = materialize(
        texts.mapInArrow(
            lambda batches: _compute_context_vectors(batches, bucket_scales),
            _CONTEXTS_SCHEMA,
        )
        .repartition("term")
        .sortWithinPartitions("term")
        .mapInArrow(
            lambda batches: _reduce_sorted_batches(batches, _sum_contexts),
            _CONTEXTS_SCHEMA,
        )
    )
    ranking = ["topic", "keyword"], [F.desc("similarity"), "term"]
    neighbours = _find_nearest_terms_per_batch(
        context_vectors, vocabulary, _CANDIDATES_PER_RESULT * k
    )
    candidates = materialize(
        top_k_per_group(neighbours, *ranking, _CANDIDATES_PER_RESULT * k)
    )
    products = materialize(_compute_inner_products(texts, context_vectors, candidates))
    return top_k_per_group(_rescore_candidates(candidates, products), *ranking, k)


def _extract_terms(keywords: list[str]) -> Column:
    """Tokenize a text into distinct terms, keeping keywords such as `tool use` or `c++` intact."""
    compound = build_alternation(
        keyword for keyword in keywords if keyword and not keyword.isalnum()
    )
    pattern = f"{compound}(?!{WORD_CHARACTER})|{WORD_CHARACTER}+"
    return F.array_distinct(
        F.regexp_extract_all(F.lower(strip_urls("text")), F.lit(pattern), 0)
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine batches of texts into larger ones, so that fewer rows are shuffled per term."""
    buffer, n_occurrences = [], 0
    for batch in batches:
        buffer.append(batch)
        n_occurrences += len(batch["terms"].flatten())
        if n_occurrences >= _USES_PER_LOT or sum(map(len, buffer)) >= _TEXTS_PER_LOT:
            combined = pa.concat_batches(buffer)
            buffer = []
            n_occurrences = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_term_occurrences(
    texts: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, each occurrence's term and text index, and term counts per text."""
    encoded = texts["terms"].flatten().dictionary_encode()
    sizes = texts["terms"].value_lengths().to_numpy()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.repeat(np.arange(len(sizes)), sizes),
        sizes,
    )


def _sum_rows_by_segment(
    rows: np.ndarray, indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Split `indices` into segments of the given `sizes` and sum the `rows` that each selects."""
    sums = np.zeros((len(sizes), rows.shape[1]), np.float32)
    starts = np.cumsum(sizes) - sizes
    rows_per_chunk = _MAX_FLOATS_PER_CHUNK // rows.shape[1]
    size_order = np.argsort(sizes, kind="stable")
    unique_sizes, group_starts = np.unique(sizes[size_order], return_index=True)
    for size, segments in zip(
        unique_sizes.tolist(), np.split(size_order, group_starts[1:])
    ):
        segments_per_chunk = rows_per_chunk // (size + 1) + 1
        offset_chunks = np.split(
            np.arange(size)[:, None], range(rows_per_chunk, size, rows_per_chunk)
        )
        for start in range(0, len(segments), segments_per_chunk):
            chunk = segments[start : start + segments_per_chunk]
            partial_sums = [
                rows.take(indices[starts[chunk] + offsets], 0).sum(0)
                for offsets in offset_chunks
            ]
            sums[chunk] = sum(partial_sums[1:], partial_sums[0])
    return sums


def _iter_index_vectors(
    terms: pa.Array, length: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the terms' random index vectors, scaled by `length`, 32 dimensions at a time."""
    hashes = pd.util.hash_array(terms.to_numpy(zero_copy_only=False))
    for offset in range(0, _DIMENSIONS, 32):
        hashes = pd.util.hash_array(hashes + offset)
        bits = np.unpackbits(hashes.astype("<u4").view(np.uint8), bitorder="little")
        yield slice(offset, offset + 32), (2 * bits.view(np.int8) - 1).reshape(
            -1, 32
        ) * length[:, None]
        hashes >>= 31


def _to_context_batch(
    terms: pa.Array, n_texts: np.ndarray, n_others: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    """Build a batch with `contexts` packed as binary, which Spark copies in bulk, not per float."""
    contexts = pa.array(map(bytes, sums.astype("<f4", copy=False)), pa.binary())
    counts = {"n_texts": n_texts, "n_others": n_others}
    return pa.record_batch({"term": terms, **counts, "contexts": contexts})


def _unpack_contexts(contexts: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(contexts), "<f4").reshape(-1, _DIMENSIONS)


def _compute_context_vectors(
    batches: Iterator[pa.RecordBatch], bucket_scales: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each `term`'s co-occurrence count and summed context vector per coalesced batch."""
    for texts in _coalesce_batches(batches):
        terms, term_ids, text_ids, sizes = _encode_term_occurrences(texts)
        if not len(terms):
            continue
        term_scales = np.empty(len(terms), np.float32)
        term_scales[term_ids] = bucket_scales[texts["slots"].flatten().to_numpy()]
        n_texts = np.bincount(term_ids)
        n_others = np.bincount(term_ids, sizes[text_ids] - 1)

        text_vectors = np.empty((len(sizes), _DIMENSIONS), np.float32)
        total_vector = np.empty(_DIMENSIONS)
        for dimensions, index_vectors in _iter_index_vectors(terms, term_scales):
            text_vectors[:, dimensions] = _sum_rows_by_segment(
                index_vectors, term_ids, sizes
            )
            total_vector[dimensions] = n_others @ index_vectors
        totals = (
            n_texts.sum(keepdims=True),
            n_others.sum(keepdims=True),
            total_vector[None],
        )
        yield _to_context_batch(pa.array([_TOTAL_KEY], terms.type), *totals)

        text_ids_by_term = text_ids[np.argsort(term_ids, kind="stable")]
        starts = np.cumsum(n_texts) - n_texts
        for start in range(0, len(terms), _TERMS_PER_BATCH):
            chunk = slice(start, start + _TERMS_PER_BATCH)
            sums = _sum_rows_by_segment(
                text_vectors, text_ids_by_term[starts[start] :], n_texts[chunk]
            )
            for dimensions, self_contribution in _iter_index_vectors(
                terms[chunk], term_scales[chunk] * n_texts[chunk]
            ):
                sums[:, dimensions] -= self_contribution
            yield _to_context_batch(terms[chunk], n_texts[chunk], n_others[chunk], sums)


def _reduce_sorted_batches(
    batches: Iterator[pa.RecordBatch],
    merge: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce key-sorted rows to one per key, carrying each batch's last key over to the next.

    The key is the first column. `merge` receives the rows and the start offset of each key.
    """
    carryover = []
    for batch in batches:
        rows = pa.concat_batches(
            [*(previous.cast(batch.schema) for previous in carryover), batch]
        )
        run_ends = pc.run_end_encode(rows.column(0)).run_ends.to_numpy()
        merged = merge(rows, np.append(0, run_ends[:-1]))
        yield merged.slice(0, len(merged) - 1)
        carryover = [merged.slice(len(merged) - 1)]
    yield from carryover


def _sum_contexts(rows: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    counts = (
        np.add.reduceat(rows[name].to_numpy(), starts)
        for name in ("n_texts", "n_others")
    )
    contexts = _unpack_contexts(rows["contexts"].to_numpy(zero_copy_only=False))
    sums = _sum_rows_by_segment(
        contexts, np.arange(len(rows)), np.diff(starts, append=len(rows))
    )
    return _to_context_batch(rows["term"].take(starts), *counts, sums)


def _shrinkage_factor[T: (Column, pd.Series)](n_texts: T) -> T:
    return (n_texts + 1) / (n_texts + FREQUENCY_SMOOTHING + 2)


def _find_nearest_terms_per_batch(
    context_vectors: DataFrame, vocabulary: Vocabulary, k: int
) -> DataFrame:
    """Score all terms against the keywords and keep the top `k` per keyword and batch, with ties."""
    terms_with_context = context_vectors.where("n_others > 0")
    is_keyword_or_total = F.col("term").isin(
        _TOTAL_KEY, *get_distinct_keywords(vocabulary)
    )
    keyword_rows = collect_config_rows(terms_with_context.where(is_keyword_or_total))
    sums = _unpack_contexts(row.contexts for row in keyword_rows).astype(float)
    means = {
        row.term: context_sum / row.n_others
        for row, context_sum in zip(keyword_rows, sums)
    }
    global_mean = means.pop(_TOTAL_KEY, 0)
    keywords_by_topic = {
        topic: {keyword.lower() for keyword in keywords}
        for topic, keywords in vocabulary.items()
    }

    def embed(mean_context: np.ndarray) -> np.ndarray:
        deviation = mean_context - global_mean
        return deviation / np.linalg.norm(deviation, axis=-1, keepdims=True).clip(1e-9)

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for terms in batches:
            contexts = _unpack_contexts(terms.pop("contexts"))
            n_others = terms.pop("n_others").to_numpy()
            embeddings = embed(contexts / n_others[:, None])
            shrinkage = _shrinkage_factor(terms["n_texts"])
            for topic, keywords in keywords_by_topic.items():
                is_new = ~terms["term"].isin(keywords)
                for keyword in keywords & means.keys():
                    similarity = (
                        shrinkage * (embeddings @ embed(means[keyword]))
                    ).round(5)
                    scored = terms.assign(similarity=similarity)[is_new]
                    nearest = scored.nlargest(k, "similarity", keep="all")
                    yield nearest.assign(topic=topic, keyword=keyword)

    return terms_with_context.where(F.col("term") != _TOTAL_KEY).mapInPandas(
        score_batches, _NEIGHBOURS_SCHEMA
    )


def _to_cooccurrence_batch(
    contexts: pa.Array, n_others: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Build a batch from sorted `keys`: context row in the high 32 bits, target term in the low."""
    offsets = np.searchsorted(keys, np.arange(len(contexts) + 1) << 32)
    list_columns = {"terms": keys.astype(np.int32), "counts": counts}
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in list_columns.items()
    }
    return pa.record_batch({"context": contexts, "n_others": n_others, **list_columns})


def _meetings(
    batches: Iterator[pa.RecordBatch], target_terms: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield partial co-occurrence counts for each `context`, in total and per target term."""
    for texts in _coalesce_batches(batches):
        terms, term_ids, text_ids, sizes = _encode_term_occurrences(texts)
        target_ids = pc.index_in(terms, target_terms).fill_null(-1).to_numpy()
        is_target = target_ids[term_ids] >= 0
        target_occurrences = target_ids[term_ids[is_target]]
        n_targets = np.bincount(text_ids[is_target], minlength=len(sizes))
        order = np.argsort(term_ids, kind="stable")
        context_ids = term_ids[order].astype(np.int64)
        text_ids = text_ids[order]
        for chunk, context_idx, target_idx in iter_range_chunks(
            (np.cumsum(n_targets) - n_targets)[text_ids], n_targets[text_ids]
        ):
            keys, counts = np.unique(
                context_ids[context_idx] << 32 | target_occurrences[target_idx],
                return_counts=True,
            )
            is_not_self = target_ids[keys >> 32] != keys.astype(np.int32)
            first_id = context_ids[chunk.start]
            n_others = np.bincount(
                context_ids[chunk] - first_id, sizes[text_ids[chunk]] - 1
            )
            contexts = terms.slice(first_id, len(n_others))
            yield _to_cooccurrence_batch(
                contexts,
                n_others,
                keys[is_not_self] - (first_id << 32),
                counts[is_not_self],
            )


def _pack_cooccurrence_keys(
    cooccurrences: pa.RecordBatch, rows: np.ndarray
) -> np.ndarray:
    terms = cooccurrences["terms"]
    return (
        np.repeat(rows << 32, terms.value_lengths().to_numpy())
        | terms.flatten().to_numpy()
    )


def _sum_cooccurrences(rows: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    keys = _pack_cooccurrence_keys(
        rows, np.searchsorted(starts, np.arange(len(rows)), "right") - 1
    )
    order = np.argsort(keys, kind="stable")
    key_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    counts = np.add.reduceat(rows["counts"].flatten().to_numpy()[order], key_starts)
    n_others = np.add.reduceat(rows["n_others"].to_numpy(), starts)
    return _to_cooccurrence_batch(
        rows["context"].take(starts), n_others, keys[order[key_starts]], counts
    )


def _compute_context_weights(
    cooccurrences: pa.RecordBatch, target_counts: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and smoothed PMI weights of the (context, target) pairs with positive PMI."""
    keys = _pack_cooccurrence_keys(cooccurrences, np.arange(len(cooccurrences)))
    n_target, n_all = (
        target_counts[name].to_numpy()[keys & 0xFFFFFFFF]
        for name in ("n_others", "n_all")
    )
    expected = n_target * cooccurrences["n_others"].to_numpy()[keys >> 32] / n_all
    observed = cooccurrences["counts"].flatten().to_numpy()
    weights = np.log(
        (observed + _COOCCURRENCE_SMOOTHING) / (expected + _COOCCURRENCE_SMOOTHING)
    )
    return keys[weights > 0], weights[weights > 0]


def _compute_inner_products(
    texts: DataFrame, context_vectors: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the inner `product` of PPMI vectors for each `term` and `keyword`, and each with itself.

    The candidates are sent to every task; their number depends on the vocabulary, not the corpus.
    """
    targets = candidates.select(F.explode(F.array("keyword", "term")).alias("term"))
    marginal_counts = context_vectors.select("term", "n_others")
    n_all = (
        marginal_counts.where(F.col("term") == _TOTAL_KEY)
        .select("n_others")
        .scalar()
        .alias("n_all")
    )
    target_counts = (
        marginal_counts.join(targets, "term", "left_semi").select("*", n_all).toArrow()
    )
    pairs = candidates.select("term", "keyword").union(targets.select("term", "term"))
    pairs = pairs.distinct().toArrow()
    target_terms = target_counts["term"].combine_chunks()

    def accumulate_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pair_terms, pair_keywords = (
            pc.index_in(column, target_terms).to_numpy() for column in pairs.columns
        )
        pair_order = np.argsort(pair_terms)
        n_pairs = np.bincount(pair_terms)
        starts = np.cumsum(n_pairs) - n_pairs
        products = np.zeros(len(pairs))
        for cooccurrences in _reduce_sorted_batches(batches, _sum_cooccurrences):
            keys, weights = _compute_context_weights(cooccurrences, target_counts)
            term_ids = keys.astype(np.int32)
            for _, term_idx, pair_idx in iter_range_chunks(
                starts[term_ids], n_pairs[term_ids]
            ):
                lookup_keys = (
                    keys[term_idx]
                    - term_ids[term_idx]
                    + pair_keywords[pair_order[pair_idx]]
                )
                keyword_idx = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
                product = (
                    weights[term_idx]
                    * weights[keyword_idx]
                    * (keys[keyword_idx] == lookup_keys)
                )
                products += np.bincount(pair_order[pair_idx], product, len(pairs))
        yield from pairs.append_column("product", [products]).to_batches()

    return (
        texts.select("terms")
        .mapInArrow(
            lambda batches: _meetings(batches, target_terms), _COOCCURRENCES_SCHEMA
        )
        .repartition("context")
        .sortWithinPartitions("context")
        .mapInArrow(accumulate_products, "term string, keyword string, product double")
        .where("product > 0")
        .groupBy("term", "keyword")
        .agg(F.sum("product").alias("product"))
    )


def _rescore_candidates(candidates: DataFrame, products: DataFrame) -> DataFrame:
    norms = products.where("term = keyword").select(
        "term", F.sqrt("product").alias("norm")
    )
    cosine = F.col("product") / F.col("norm") / F.col("of_keyword")
    similarity = F.round(_shrinkage_factor(F.col("n_texts")) * cosine, 5).alias(
        "similarity"
    )
    return (
        candidates.join(products, ["term", "keyword"])
        .join(norms, "term")
        .join(norms.toDF("keyword", "of_keyword"), "keyword")
        .select("topic", "keyword", "term", similarity, "n_texts")
    )
