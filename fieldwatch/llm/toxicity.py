"""A toxicity classifier trained to be insensitive to mentions of identity groups.

The model is a logistic regression on the unigrams, stems and bigrams of a passage. A text's score
is the maximum over its passages. Weights are sparse and non-negative, so benign text can neither
dilute an insult nor accumulate into one. Insults tend to co-occur and would then share one weight,
so a short excerpt around each high-confidence feature is added as a separate toxic example.

Labelled data often mentions a group only in attacks on it, so an unconstrained model learns to
treat the mention itself as toxic. To prevent that, each labelled sentence with an identity term is
paired with copies in which the term is swapped, and the squared difference in log-odds is added to
the loss (counterfactual logit pairing; Garg et al., 2019).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.llm.batches import lengths_to_offsets, map_text_chunks, pieces_of
from fieldwatch.llm.samples import SampleLimits, stratified_sample, text_metadata
from fieldwatch.llm.words import window_hashes, word_hashes

# Identity terms, grouped into sets of interchangeable words.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "indian",
    ),
    (
        "asians",
        "africans",
        "arabs",
        "latinos",
        "mexicans",
        "indians",
        "immigrants",
        "refugees",
    ),
    ("gay", "lesbian", "bisexual", "queer", "transgender", "nonbinary", "heterosexual"),
    ("blind", "deaf", "disabled", "autistic", "elderly"),
    ("women", "men", "girls", "boys", "gays", "lesbians"),
    ("woman", "man", "girl", "boy"),
)
FAIRNESS_WEIGHT = 1.0
SPARSITY_WEIGHT = 0.5
PASSAGE_WORDS = 256

_WORD = re.compile(r"[^\W_]+")
_WORD_SEPARATOR = re.compile(r"[\W_]")
# Prefixes of these byte lengths are features too, so rare word forms share weights with common ones.
_STEM_BYTES = (4, 5, 6, 7)
_EXAMPLE_SCHEMA = """
    features array<long>, swaps array<struct<removed: array<long>, added: array<long>>>, text string
"""
# The odds a feature must give on its own to be high-confidence, and its excerpt length in words.
_HIGH_CONFIDENCE_ODDS = 9
_EXCERPT_WORDS = 8
# Additive smoothing for a feature's log-odds ratio, as a pseudo-count of average documents.
_DOUBT = 5
_MAX_PASSES = 20
_SWEEPS_PER_PASS = 15
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the sorted keys of features with non-zero weight, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    passage_words: int = PASSAGE_WORDS

    def probability(self, text: str) -> float:
        """Return the maximum toxicity probability over all sliding windows of `passage_words` words."""
        max_score, words = 0.0, []
        for chunk in pieces_of(text, _WORD_SEPARATOR):
            words = words[-self.passage_words :] + _words(chunk)
            max_score = max(max_score, self._worst_passage(words))
        return float(_sigmoid(self.bias + max_score))

    def _worst_passage(self, words: list[str]) -> float:
        """Return the maximum sum of weights over all passages, counting a feature once per passage."""
        if not len(self.features):
            return 0.0
        keys = _positional_feature_keys(words)
        indices = self.features.searchsorted(keys)
        hits = np.flatnonzero(self.features.take(indices, mode="clip") == keys)
        if not len(hits):
            return 0.0
        feature_ids, positions = np.divmod(
            np.unique(indices[hits] * len(words) + hits % len(words)), len(words)
        )
        # A hit counts only in passages that contain it but not the previous hit of the same feature.
        prev_positions = np.where(
            np.diff(feature_ids, prepend=-1) == 0, np.roll(positions, 1), -1
        )
        starts = np.maximum(prev_positions, positions - self.passage_words) + 1
        weights = self.weights[feature_ids]
        return (
            np.bincount(np.r_[starts, positions + 1], np.r_[weights, -weights])
            .cumsum()
            .max()
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    fairness: float = FAIRNESS_WEIGHT,
    sparsity: float = SPARSITY_WEIGHT,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on a sample, capped by `limits`, of the `docs` found in `labels` (`doc_id`, `toxic`).

    `fairness` is the weight of each counterfactual pair relative to one document's log loss; 0
    gives an unconstrained classifier. `sparsity` is the regularisation strength. Null ids and labels
    are skipped, and a text with conflicting labels counts in both classes. If there are no toxic
    examples, all texts get the same score, below 0.5.
    """
    substitutes = {
        term: sorted({*group} - {term}) or [""]
        for group in identity_terms
        for term in group
    }

    def featurize(texts: pa.Array) -> list:
        return [
            (_extract_features(t), list(_counterfactual_swaps(t, substitutes)), t)
            for t in texts.to_pylist()
        ]

    label = (F.col("toxic").cast("int") != 0).cast("int").alias("label")
    metadata = text_metadata(docs, "doc_id").join(
        labels.select("doc_id", label).distinct(), "doc_id"
    )
    sample = stratified_sample(
        docs, metadata, map_text_chunks(featurize, _EXAMPLE_SCHEMA), limits
    )
    objective = _Objective(sample, fairness, sparsity)
    toxic_texts = pc.struct_field(sample["features"], "text").filter(
        pc.equal(sample["label"], 1)
    )
    objective.add_toxic(
        [
            f
            for t in toxic_texts
            for f in _excerpt_features(t.as_py(), objective.unmistakable)
        ]
    )
    return objective.minimize()


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the toxicity probability of its most toxic passage.

    Null and empty texts get the minimum score, the same as a text with no weighted features.
    """
    scores = map_text_chunks(
        lambda texts: list(map(model.probability, texts.to_pylist())), "double"
    )
    return docs.select("doc_id", scores.alias("score"))


def _words(text: str) -> list[str]:
    return _WORD.findall(text.casefold())


def _positional_feature_keys(words: list[str]) -> np.ndarray:
    """Return the feature keys of all unigrams, then their stems by length, then all bigrams."""
    encoded = " ".join(words).encode().split()
    hashes = word_hashes(encoded)
    prefixes = np.array(encoded, "S8").view("<u8")
    stems = [prefixes & np.uint64(256**length - 1) for length in _STEM_BYTES]
    return np.concatenate([hashes, *stems, window_hashes(hashes, 2)]).view(np.int64)


def _extract_features(text: str) -> np.ndarray:
    """Return the sorted, distinct feature keys of a text."""
    keys, words = np.zeros(0, np.int64), []
    for chunk in pieces_of(text, _WORD_SEPARATOR):
        words = words[-1:] + _words(chunk)
        keys = _sorted_unique(np.concatenate([keys, _positional_feature_keys(words)]))
    return keys


def _excerpt_features(text: str, target_keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the features of each short excerpt of a longer text that contains any of `target_keys`."""
    for chunk in pieces_of(text, _WORD_SEPARATOR):
        if len(target_keys) and len(words := _words(chunk)) > _EXCERPT_WORDS:
            keys = _positional_feature_keys(words)
            hits = np.flatnonzero(
                target_keys.take(target_keys.searchsorted(keys), mode="clip") == keys
            )
            for start in (
                np.unique(hits % len(words) // _EXCERPT_WORDS) * _EXCERPT_WORDS
            ):
                yield _sorted_unique(
                    _positional_feature_keys(words[start : start + _EXCERPT_WORDS + 1])
                )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort `values` in place and return the distinct values."""
    values.sort()
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _counterfactual_swaps(
    text: str, substitutes: dict[str, Sequence[str]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each sentence's (removed, added) features for swapping and for masking its identity terms."""
    for sentence in dict.fromkeys(re.split(r"[.!?\n]+", text)):
        words = _words(sentence)
        if substitutes.keys().isdisjoint(words):
            continue
        rng = Random(sentence)
        swapped = [
            rng.choice(substitutes[word]) if word in substitutes else word
            for word in words
        ]
        original_keys = _extract_features(sentence)
        swapped_keys = _extract_features(" ".join(swapped))
        removed = np.setdiff1d(original_keys, swapped_keys, assume_unique=True)
        yield removed, np.setdiff1d(swapped_keys, original_keys, assume_unique=True)
        yield removed, removed[:0]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class _Objective:
    """The training objective: document log loss, squared logit gaps of the swaps, and regularisation.

    Documents and swaps are rows of one sparse matrix, stored column-wise by feature, so `margins`
    holds the log-odds of the documents followed by the logit gaps of the swaps.
    """

    def __init__(self, sample: pa.Table, fairness: float, sparsity: float) -> None:
        self.labels = sample["label"].to_numpy()
        self.fairness = fairness
        # Weight by inverse sampling rate so that scores are calibrated for the whole population.
        inverse_rates = (
            sample["n_texts"].to_numpy() / np.bincount(self.labels)[self.labels]
        )
        self.importance = inverse_rates * len(sample) / max(inverse_rates.sum(), 1)

        examples = sample["features"].combine_chunks()
        swaps = examples.field("swaps").flatten()
        key_lists = [
            examples.field("features"),
            swaps.field("removed"),
            swaps.field("added"),
        ]
        row_offsets = [0, len(sample), len(sample)]
        rows = [
            np.arange(offset, offset + len(keys), dtype=np.int32).repeat(
                pc.list_value_length(keys)
            )
            for offset, keys in zip(row_offsets, key_lists)
        ]
        signs = np.array([1, 1, -1], np.int8).repeat([len(row_ids) for row_ids in rows])
        hashes = np.concatenate([keys.flatten().to_numpy() for keys in key_lists])
        order = np.argsort(hashes)
        self.rows = np.concatenate(rows)[order]
        self.signs = signs[order]
        del order, rows
        self.features = _sorted_unique(hashes)
        self.offsets = np.append(hashes.searchsorted(self.features), len(hashes))
        self.weights = np.zeros(len(self.features))
        self.margins = np.zeros(len(sample) + len(swaps))
        self.bias = 0.0
        log_ratios = self._log_odds_ratios()
        self.penalties = sparsity / log_ratios.clip(0.1) ** 2
        prior_odds = (self.importance @ self.labels + 1) / (
            self.importance @ (1 - self.labels) + 1
        )
        is_high_confidence = prior_odds * np.exp(log_ratios) >= _HIGH_CONFIDENCE_ODDS
        self.unmistakable = np.setdiff1d(
            self.features[is_high_confidence], key_lists[1].flatten()
        )

    def add_toxic(self, examples: list[np.ndarray]) -> None:
        """Add toxic examples, weighted like the existing ones. All their features must be known."""
        if not examples:
            return
        n_docs, n_new = len(self.labels), len(examples)
        feature_ids = self.features.searchsorted(np.concatenate(examples))
        rows = np.arange(n_docs, n_docs + n_new).repeat(list(map(len, examples)))
        self.rows[self.rows >= n_docs] += n_new
        self.rows = np.insert(self.rows, self.offsets[feature_ids], rows)
        self.signs = np.insert(self.signs, self.offsets[feature_ids], 1)
        self.offsets += lengths_to_offsets(
            np.bincount(feature_ids, minlength=len(self.features))
        )
        self.importance = np.append(
            self.importance, [self.importance[self.labels.argmax()]] * n_new
        )
        self.labels = np.append(self.labels, [1] * n_new)
        self.margins = np.zeros(len(self.margins) + n_new)

    def minimize(self) -> ToxicityModel:
        """Run coordinate descent on an active set, adding the features with the largest gain each pass."""
        for _ in range(_SWEEPS_PER_PASS):
            self._step_bias()
        for _ in range(_MAX_PASSES if len(self.features) else 0):
            gradients, _ = self._derivatives(np.arange(len(self.margins)))
            entry_gradients = gradients.astype(np.float32)[self.rows] * self.signs
            gains = (
                -np.add.reduceat(entry_gradients, self.offsets[:-1]) - self.penalties
            )
            active = np.flatnonzero(self.weights)
            gains[active] = 0
            candidates = np.flatnonzero(gains > _TOLERANCE)
            entering = candidates[
                np.argsort(-gains[candidates], kind="stable")[: 50 + len(active)]
            ]
            for _ in range(_SWEEPS_PER_PASS):
                max_delta = max(
                    [*map(self._step, [*active, *entering]), self._step_bias()]
                )
                if max_delta < _TOLERANCE:
                    break
            if not len(entering) and max_delta < _TOLERANCE:
                break
        active = np.flatnonzero(self.weights)
        return ToxicityModel(self.features[active], self.weights[active], self.bias)

    def _log_odds_ratios(self) -> np.ndarray:
        """Return the smoothed univariate log-odds ratio of each feature.

        The elastic net penalty is lower for predictive features, so every insult keeps a weight,
        even one that only occurs alongside others.
        """
        counts = []
        for label in (0, 1):
            row_weights = np.zeros(len(self.margins), np.float32)
            row_weights[: len(self.labels)] = self.importance * (self.labels == label)
            class_prior = (row_weights.sum() + 1) / (len(self.labels) + 2)
            counts.append(
                np.add.reduceat(row_weights[self.rows], self.offsets[:-1]) / class_prior
                + _DOUBT
            )
        return np.log(counts[1] / counts[0])

    def _derivatives(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second derivatives of each row's loss with respect to its margin."""
        gradients = 2 * self.fairness * self.margins[rows]
        hessians = np.full(len(rows), 2.0 * self.fairness)
        is_document = rows < len(self.labels)
        doc_rows = rows[is_document]
        probs = _sigmoid(self.bias + self.margins[doc_rows])
        gradients[is_document] = self.importance[doc_rows] * (
            probs - self.labels[doc_rows]
        )
        hessians[is_document] = self.importance[doc_rows] * probs * (1 - probs)
        return gradients, hessians

    def _step(self, feature_id: int) -> float:
        entries = slice(self.offsets[feature_id], self.offsets[feature_id + 1])
        rows = self.rows[entries]
        signs = self.signs[entries]
        gradients, hessians = self._derivatives(rows)
        penalty = self.penalties[feature_id]
        weight = self.weights[feature_id]
        newton_step = -(gradients @ signs + penalty * (1 + weight)) / (
            hessians.sum() + penalty
        )
        delta = max(min(newton_step, 1.0), -min(weight, 1.0))
        self.weights[feature_id] += delta
        self.margins[rows] += delta * signs
        return abs(delta)

    def _step_bias(self) -> float:
        """Update the bias. An empty, non-toxic pseudo-document keeps it finite and pulls it down."""
        gradients, hessians = self._derivatives(np.arange(len(self.labels)))
        base_prob = float(_sigmoid(self.bias))
        newton_step = -(gradients.sum() + base_prob - 0.1) / (
            hessians.sum() + base_prob * (1 - base_prob)
        )
        delta = max(min(newton_step, 1.0), -1.0)
        self.bias += delta
        return abs(delta)
