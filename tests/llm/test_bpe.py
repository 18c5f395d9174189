import json
import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldwatch.llm import batches, bpe, queries
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted, prose
from tests.support import assert_same_rows, read_stored_rows

FRAGMENTS = [
    *"' strevmld\n\t\xa0é9²!",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "😀",
    "aaa",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def vocabulary():
    return queries.default_vocabulary()


def encode_token_ids(tokenizer, texts):
    return [
        e.ids
        for e in tokenizer.encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]


def test_query_matches_tokenizers_library(spark, sample_dir, library):
    rows = read_stored_rows(sample_dir, "documents")
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            "decoded_sha256": sha256(library.decode(ids, False).encode()).hexdigest(),
        }
        for row, ids in zip(
            rows, encode_token_ids(library, [row["text"] for row in rows])
        )
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_edge_case_and_long_texts_round_trip(spark, library, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 250_000),
        "a" * 100_001,
        prose(2, 2000).replace(" ", ""),
    ]
    encoded = bpe.encode(documents(spark, texts), vocabulary)
    assert [row["ids"] for row in collect_sorted(encoded)] == encode_token_ids(
        library, texts
    )
    decoded = collect_sorted(bpe.decode(encoded, vocabulary))
    assert [row["text"] for row in decoded] == [text or "" for text in texts]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_arbitrary_batches_matches_library(library, vocabulary, texts):
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == encode_token_ids(library, texts)
    assert vocabulary.decode(encoded) == texts


@pytest.mark.parametrize(
    "pieces",
    [
        "abcdefghijklmnopqrstuvwxyz",
        "ACGT",
        "0001",
        "日本語のテキスト",
        ["-" * 70, "=" * 200, "." * 33, "_" * 500, "-", "*", "="],
        ["a" * 301, "ÃÂ" * 40, "e" * 130, "o" * 700, "the", "re", "at", "b"],
    ],
)
def test_encoding_very_long_words_matches_library(library, vocabulary, pieces):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(pieces, k=n))[:20_000] for n in (1, 40, 129, 400, 20_000)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_token_ids(
        library, texts
    )


def test_long_word_does_not_require_one_pass_per_merge(
    library, vocabulary, monkeypatch
):
    passes, original = [], bpe._without_overlaps
    monkeypatch.setattr(
        bpe, "_without_overlaps", lambda *args: passes.append(1) or original(*args)
    )
    tokens = sorted(token for token in library.get_vocab() if token.encode().isalpha())
    texts = ["".join(random.Random(1).sample(tokens, len(tokens)))]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_token_ids(
        library, texts
    )
    assert len(passes) < len(tokens) / 10


def test_character_classes_match_library(library, vocabulary):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        "".join(f"{chr(p)}'s.{chr(p)}" for p in code_points[i::64]) for i in range(64)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_token_ids(
        library, texts
    )


def test_decoding_arbitrary_ids_matches_library(spark, library, vocabulary):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(90, 260), 50256, 60000], k=n % 9) for n in range(2000)
    ]
    table = pa.table({"doc_id": range(2002), "ids": [*id_lists, None, [None, -1, 64]]})
    decoded_df = bpe.decode(spark.createDataFrame(table), vocabulary)
    decoded = [row["text"] for row in collect_sorted(decoded_df)]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizer(tokenizer_file, tmp_path):
    spec = json.loads(tokenizer_file.read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(tmp_path / "other.json")


def test_chunking_does_not_change_tokens(library, vocabulary, monkeypatch):
    for module, name in (
        (batches, "PIECE_CHARS"),
        (bpe, "CHUNK_BYTES"),
        (bpe, "_IDS_AT_ONCE"),
    ):
        monkeypatch.setattr(module, name, 7)
    texts = ["".join(random.Random(n).choices(FRAGMENTS, k=n)) for n in range(150)]
    encoded = vocabulary.encode(pa.array(texts))
    assert (
        encoded.to_pylist() == encode_token_ids(library, texts)
        and vocabulary.decode(encoded) == texts
    )
