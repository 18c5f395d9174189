"""Test that a 20-million-character text is fully processed in chunks with bounded memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fieldwatch.llm import language, queries, toxicity
from tests.llm.support import prose

MAX_EXTRA_BYTES = 200 * 1024**2


@pytest.fixture(scope="module")
def long_text():
    return (f"{prose(1, 20_000, ['ab', 'ca', 'é', 'der', 'ot'])}. " * 120)[
        :20_000_000
    ] + " ж"


def run_with_memory_check(func):
    tracemalloc.start()
    try:
        result = func()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < MAX_EXTRA_BYTES
    return result


def test_tokenizer_round_trip_uses_bounded_memory(long_text):
    vocabulary = queries.default_vocabulary()
    texts = pa.array([long_text])
    assert len(long_text) > 20_000_000
    assert run_with_memory_check(
        lambda: vocabulary.decode(vocabulary.encode(texts))
    ) == [long_text]


def test_toxicity_scoring_uses_bounded_memory(long_text):
    features = toxicity._extract_features("ж")
    model = toxicity.ToxicityModel(features, np.ones(len(features)), -1.0)
    assert run_with_memory_check(lambda: model.probability(long_text)) > 0.5


def test_language_ngram_counting_uses_bounded_memory(long_text):
    _, counts = run_with_memory_check(lambda: language._count_ngrams(long_text))
    assert counts.sum() == 3 * (len(long_text) + 1)
