"""Language identification by sparse multinomial logistic regression.

Each text is represented as a TF-IDF vector of hashed character n-grams. Document frequencies are
computed over all labelled documents. The weights are fitted on a bounded sample by
follow-the-regularised-leader with L1 and L2 penalties (FTRL-Proximal; McMahan et al., 2013), which
leaves most of them at zero. A fifth of the sample is held out for temperature scaling.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fieldwatch.llm.batches import (
    PIECE_CHARS,
    map_text_chunks,
    flatten_with_doc_id,
    pieces_of,
    concat_ranges,
    iter_text_chunks,
    sanitize_text,
)
from fieldwatch.llm.samples import SampleLimits, stratified_sample, text_metadata
from fieldwatch.llm.words import HASH_MULTIPLIER, code_points

UNDETERMINED = "und"
MIN_SCORE = 0.5
SAMPLE_BOUND = SampleLimits(max_bytes=8 * 1024**2)

_BUCKET_BITS = 18
_MAX_NGRAM_LENGTH = 3
# Word counts of the excerpts that augment each training text, since short texts are hardest.
_EXCERPT_WORDS = (2, 5, 15)
_CALIBRATION_STRIDE = 5
# Safe split points for long texts. Sigma is the only letter with context-dependent lowercasing.
_SIGMA_SAFE_SPLIT_PATTERN = re.compile("(?<!Σ)[^Σ]")
_VECTORS_TYPE = "array<struct<buckets: array<int>, values: array<float>>>"


@dataclass(frozen=True)
class Training:
    """FTRL hyperparameters: learning rate, smoothing, elastic net, batch size and duration."""

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.001
    batch_rows: int = 16
    min_epochs: int = 2
    min_steps: int = 300


@dataclass(frozen=True)
class LanguageModel:
    """`weights` has one column per language; `rows` maps buckets to its rows. Row 0 is zeros."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        buckets, values = _tfidf_vector(text, self.idf)
        probs = _softmax(
            values @ self.weights.take(self.rows[buckets], 0) / self.temperature
        )
        return self.languages[probs.argmax()], float(probs.max())


def fit(
    docs: DataFrame,
    sample_limits: SampleLimits = SAMPLE_BOUND,
    training: Training = Training(),
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and at least one letter in `text`."""
    labelled_df = docs.select(
        sanitize_text(), F.col("lang").cast("string").alias("label")
    )
    labelled_df = labelled_df.filter(F.col("label").isNotNull() & _has_letter())
    idf = _compute_idf(labelled_df)

    def featurize(texts: pa.Array) -> list:
        return [
            [_tfidf_vector(part, idf) for part in _augment_with_excerpts(t)]
            for t in texts.to_pylist()
        ]

    metadata = text_metadata(labelled_df, "label")
    sample = stratified_sample(
        labelled_df, metadata, map_text_chunks(featurize, _VECTORS_TYPE), sample_limits
    )
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    doc_features = sample["features"].combine_chunks()
    vectors = _SparseRows(doc_features.flatten())
    doc_indices = doc_features.value_parent_indices()
    labels, is_holdout = (
        labels[doc_indices],
        _select_calibration_rows(labels)[doc_indices],
    )

    weights = _train_ftrl(vectors, labels, np.flatnonzero(~is_holdout), training)
    temperature = _fit_temperature(vectors, labels, np.flatnonzero(is_holdout), weights)
    nonzero_rows = np.flatnonzero(weights.any(axis=1))
    bucket_to_row = np.zeros(len(idf), np.int32)
    bucket_to_row[vectors.buckets[nonzero_rows]] = np.arange(1, len(nonzero_rows) + 1)
    weights = np.pad(weights[nonzero_rows], [(1, 0), (0, 0)])
    return LanguageModel(languages.tolist(), idf, bucket_to_row, weights, temperature)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and the calibrated probability `score` for each full text.

    Texts that are null or contain no letters get `und` and 0, as do all texts if the model has no
    languages. Ties resolve to the language that sorts first.
    """
    return flatten_with_doc_id(docs, _prediction_column(model))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text contains a letter and whose language scores at least `min_score`.

    If the model has no languages, the threshold is skipped and only the letter check applies.
    """
    candidate_df = docs.filter(_has_letter())
    return (
        candidate_df.filter(_prediction_column(model)["score"] >= min_score)
        if model.languages
        else candidate_df
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _prediction_column(model: LanguageModel) -> Column:
    return_type = "lang_pred string, score double"
    return map_text_chunks(
        lambda texts: list(map(model.predict, texts.to_pylist())), return_type
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of a text's character n-grams and their counts."""
    if len(text) <= PIECE_CHARS:
        return np.unique(_hash_ngrams(f" {text.lower()} "), return_counts=True)
    counts = np.zeros(2**_BUCKET_BITS, np.int64)
    overlap = ""
    for piece in chain(" ", pieces_of(text, _SIGMA_SAFE_SPLIT_PATTERN), " "):
        window = overlap + piece.lower()
        counts += np.bincount(_hash_ngrams(window), minlength=len(counts))
        counts -= np.bincount(_hash_ngrams(overlap), minlength=len(counts))
        overlap = window[1 - _MAX_NGRAM_LENGTH :]
    return np.flatnonzero(counts).astype(np.int32), counts[counts > 0]


def _hash_ngrams(text: str) -> np.ndarray:
    char_codes = code_points(text.replace("\n", " "))
    hashes = np.zeros(len(char_codes) + 1, np.uint64)
    buckets = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + char_codes[offset:]) * HASH_MULTIPLIER
        buckets.append((hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32))
    return np.concatenate(buckets)


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = _count_ngrams(text)
    values = np.sqrt(counts, dtype=np.float32) * idf[buckets]
    return buckets, values / np.sqrt(values @ values)


def _augment_with_excerpts(text: str) -> Iterator[str]:
    yield text
    char_offset = xxh3_64_intdigest(text.encode()) % max(len(text) - PIECE_CHARS, 1)
    words = text[char_offset : char_offset + PIECE_CHARS].split()
    for length in _EXCERPT_WORDS:
        if len(words) > length:
            start = xxh3_64_intdigest(text.encode(), length) % (len(words) - length + 1)
            yield " ".join(words[start : start + length])


def _compute_idf(labelled_df: DataFrame) -> np.ndarray:
    """Compute IDF per bucket from fixed-size partial counts; the last slot counts documents."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**_BUCKET_BITS + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for texts in iter_text_chunks(batch["text"]):
                for text in texts.to_pylist():
                    counts[_count_ngrams(text)[0]] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = labelled_df.select("text").mapInArrow(
        count_doc_freqs, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2**_BUCKET_BITS + 1)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


class _SparseRows:
    """A sparse row matrix with the observed `buckets` remapped to contiguous column indices."""

    def __init__(self, vectors: pa.StructArray) -> None:
        buckets = vectors.field("buckets").flatten().to_numpy()
        is_present = np.zeros(2**_BUCKET_BITS, bool)
        is_present[buckets] = True
        self.buckets = np.flatnonzero(is_present)
        self._columns = (np.cumsum(is_present, dtype=np.int32) - 1)[buckets]
        self._values = vectors.field("values").flatten().to_numpy()
        self._lengths = vectors.field("values").value_lengths().to_numpy()
        self._starts = np.cumsum(self._lengths) - self._lengths

    def dense(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the columns used by a small batch of rows and its dense matrix over them."""
        entries = concat_ranges(self._starts[rows], self._lengths[rows])
        columns, local_columns = np.unique(self._columns[entries], return_inverse=True)
        matrix = np.zeros((len(rows), len(columns)), np.float32)
        matrix[np.arange(len(rows)).repeat(self._lengths[rows]), local_columns] = (
            self._values[entries]
        )
        return columns, matrix


def _select_calibration_rows(labels: np.ndarray) -> np.ndarray:
    """Hold out every fifth document per language, so rare languages always keep training data."""
    is_holdout = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    return is_holdout


def _train_ftrl(
    vectors: _SparseRows, labels: np.ndarray, rows: np.ndarray, training: Training
) -> np.ndarray:
    shape = len(vectors.buckets), labels.max(initial=-1) + 1
    z = np.zeros(shape, np.float32)
    grad_sq_sum = np.zeros(shape, np.float32)

    def compute_weights(z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-training.l1, training.l1)
        return -soft_thresholded / (
            (training.beta + np.sqrt(grad_sq_sum)) / training.alpha + training.l2
        )

    n_batches = -(-len(rows) // training.batch_rows)
    n_epochs = (
        max(training.min_epochs, -(-training.min_steps // n_batches))
        if n_batches
        else 0
    )
    for epoch in range(n_epochs):
        for batch in np.array_split(
            np.random.default_rng(epoch).permutation(rows), n_batches
        ):
            columns, matrix = vectors.dense(batch)
            old_sq_sum = grad_sq_sum[columns]
            weights = compute_weights(z[columns], old_sq_sum)
            errors = _softmax(matrix @ weights)
            errors[np.arange(len(batch)), labels[batch]] -= 1
            gradient = matrix.T @ errors
            grad_sq_sum[columns] = new_sq_sum = old_sq_sum + gradient**2
            sigma = (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / training.alpha
            z[columns] += gradient - sigma * weights
    return compute_weights(z, grad_sq_sum)


def _fit_temperature(
    vectors: _SparseRows, labels: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> float:
    """Return the temperature that minimises log loss on `rows`, or 1 if there are none.

    Label smoothing, equivalent to one extra row with a uniform label distribution, prevents a
    perfectly classified sample from driving the temperature to zero.
    """
    if not len(rows):
        return 1.0
    batches = map(vectors.dense, np.array_split(rows, -(-len(rows) // 64)))
    logits = np.concatenate([matrix @ weights[columns] for columns, matrix in batches])
    smoothing = 1 / (len(rows) + 1)
    target_logit = (1 - smoothing) * logits[
        np.arange(len(rows)), labels[rows]
    ].mean() + smoothing * logits.mean()
    low, high = 0.05, 20.0
    for _ in range(30):
        mid = (low * high) ** 0.5
        is_overconfident = (_softmax(logits / mid) * logits).sum(
            axis=1
        ).mean() > target_logit
        low, high = (mid, high) if is_overconfident else (low, mid)
    return mid


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
