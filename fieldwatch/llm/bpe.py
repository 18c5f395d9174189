"""Vectorized byte-level BPE: encode documents to token ids and decode them back to text.

Each chunk of texts is pre-tokenized into words, and the bytes of the distinct words are stored in
one flat symbol array. Each pass looks up the rank of adjacent symbols by binary search over the
sorted pair keys, merges the lowest-ranked pair of every word at once, and removes finished words.

A text without spaces is a single word and would need a pass for nearly every merge in the
vocabulary. However, a merge cannot affect symbols further away than the longest token, so a pair is
also merged as soon as it has the lowest rank within that radius. The resulting tokens are the same.
Very long texts are split where whitespace begins, which is always a word boundary, and are encoded
chunk by chunk.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.text import WHITESPACE
from fieldwatch.llm.batches import (
    CHUNK_BYTES,
    lengths_to_offsets,
    map_text_chunks,
    flatten_with_doc_id,
    pieces_of,
    concat_ranges,
    slice_by_size,
)
from fieldwatch.llm.words import code_points

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# English contraction suffixes. Each forms one word with its preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_IDS_AT_ONCE = CHUNK_BYTES // 4
_NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merge rules of a byte-level BPE tokenizer, stored as arrays."""

    token_bytes: np.ndarray
    token_offsets: np.ndarray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special_ids: dict[str, int]
    character_kinds: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a `tokenizers` JSON file, ignoring its truncation and padding settings."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if any(
            merge_ranks.get(part, -1) >= rank
            for rank, pair in enumerate(merges)
            for part in pair
        ):
            raise ValueError("each merge must follow the merges that make its parts")

        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, t))
            for t, i in vocab.items()
            if t not in special_ids
        }
        id_to_bytes |= {i: token.encode() for token, i in special_ids.items()}
        tokens = [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        # The last key is a sentinel that matches no pair, so binary search needs no bounds check.
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges] + [2**63 - 1]
        )
        return cls(
            token_bytes=np.frombuffer(b"".join(tokens), np.uint8),
            token_offsets=lengths_to_offsets([len(token) for token in tokens]),
            byte_ids=np.array([vocab[character] for character in alphabet], np.int32),
            pair_keys=np.sort(keys),
            pair_ranks=np.argsort(keys).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            special_ids=special_ids,
            character_kinds=_build_char_class_table(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Special tokens are recognized but never added."""
        # Never split a text inside a special token.
        special_bigrams = {
            t[i - 1 : i + 1] for t in self.special_ids for i in range(1, len(t))
        }
        lookbehinds = "".join(
            f"(?<!{re.escape(bigram)})"
            for bigram in special_bigrams
            if bigram[1] in " \n"
        )
        split_pattern = re.compile(rf"(?<=\S)[ \n]{lookbehinds}")
        pieces_by_text = [
            list(pieces_of(text, split_pattern)) for text in texts.to_pylist()
        ]
        pieces = [piece for text_pieces in pieces_by_text for piece in text_pieces]
        ids = [np.zeros(0, np.int32)]
        counts = [np.zeros(0, np.int64)]
        for chunk in slice_by_size(
            np.array([len(piece) for piece in pieces]), CHUNK_BYTES
        ):
            words, piece_offsets = self._words(pieces[chunk])
            dict_encoded = words.dictionary_encode()
            tokens, offsets = self._merge(*self._symbols(dict_encoded.dictionary))
            word_indices = dict_encoded.indices.to_numpy()
            lengths = np.diff(offsets)[word_indices]
            ids.append(tokens[concat_ranges(offsets[word_indices], lengths)])
            counts.append(np.diff(lengths_to_offsets(lengths)[piece_offsets]))
        text_offsets = lengths_to_offsets(np.concatenate(counts))[
            lengths_to_offsets(list(map(len, pieces_by_text)))
        ]
        return pa.ListArray.from_arrays(
            text_offsets.astype(np.int32), np.concatenate(ids)
        )

    def decode(self, encoded: pa.ListArray) -> list[str]:
        """Decode each id list, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        all_ids = encoded.flatten().fill_null(-1).to_numpy()
        id_offsets = lengths_to_offsets(
            pc.list_value_length(encoded).fill_null(0).to_numpy()
        )
        data, byte_offsets = bytearray(), np.zeros(len(id_offsets), np.int64)
        for chunk_start in range(0, len(all_ids), _IDS_AT_ONCE):
            ids = all_ids[chunk_start : chunk_start + _IDS_AT_ONCE]
            is_known = (ids >= 0) & (ids < len(self.token_offsets) - 1)
            ids = ids * is_known
            lengths = np.diff(self.token_offsets)[ids] * is_known
            data += self.token_bytes[
                concat_ranges(self.token_offsets[ids], lengths)
            ].tobytes()
            byte_offsets += lengths_to_offsets(lengths)[
                (id_offsets - chunk_start).clip(0, len(ids))
            ]
        view = memoryview(data)
        return [
            str(view[start:end], "utf-8", "replace")
            for start, end in pairwise(byte_offsets.tolist())
        ]

    def _words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize the texts, returning all words in order and each text's offset into them."""
        special_pattern = "|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        pieces_by_text = [
            re.split(f"({special_pattern})", text) if special_pattern else [text]
            for text in texts
        ]
        pieces = [piece for text_pieces in pieces_by_text for piece in text_pieces]
        piece_starts = lengths_to_offsets([len(piece) for piece in pieces])
        joined = "".join(texts)
        codepoints = code_points(joined)
        is_word_start = _find_word_starts(
            codepoints, self.character_kinds[codepoints], piece_starts
        )
        for piece, start in zip(pieces, piece_starts):
            if piece in self.special_ids:
                is_word_start[start + 1 : start + len(piece)] = False

        data = joined.encode()
        character_starts = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        starts = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(character_starts[starts]), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
        return words, starts.searchsorted(
            lengths_to_offsets([len(text) for text in texts])
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols (one per byte or special token) and their count per word."""
        special_tokens = pa.array(
            [token.encode() for token in self.special_ids], words.type
        )
        special_indices = pc.index_in(words, special_tokens)
        is_special = special_indices.is_valid()
        words = pc.if_else(is_special, pa.scalar(b" ", words.type), words)
        lengths = pc.binary_length(words).to_numpy()
        symbols = self.byte_ids[
            np.frombuffer(words.buffers()[2] or b"", np.uint8, lengths.sum())
        ]
        special_ids = np.array([*self.special_ids.values()], np.int32)
        starts = lengths_to_offsets(lengths)[:-1][
            is_special.to_numpy(zero_copy_only=False)
        ]
        symbols[starts] = special_ids[special_indices.drop_null().to_numpy()]
        return symbols, lengths

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the BPE merges, returning a flat token array and each word's offset into it."""
        n_words = len(lengths)
        word_indices = np.repeat(np.arange(n_words, dtype=np.int32), lengths)
        ranks = self._ranks(symbols, word_indices, np.arange(len(symbols)))
        finished_symbols = [symbols[:0]]
        finished_words = [word_indices[:0]]
        max_token_length = np.diff(self.token_offsets).max()
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            lengths = np.diff(starts, append=len(word_indices))
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(lengths)
            is_active = min_ranks != _NO_RANK
            finished_symbols.append(symbols[~is_active])
            finished_words.append(word_indices[~is_active])

            if lengths.max() > max_token_length:
                min_ranks = np.maximum(
                    min_ranks, _sliding_min_rank(ranks, max_token_length)
                )
            positions = _without_overlaps(
                np.flatnonzero((ranks == min_ranks) & (ranks != _NO_RANK)), ranks
            )
            symbols[positions] = self.merged_ids[ranks[positions]]
            ranks[positions] = ranks[positions[positions > 0] - 1] = -1
            is_active[positions + 1] = False
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            word_indices = word_indices[remaining]
            ranks = ranks[remaining]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks(symbols, word_indices, changed)

        word_indices = np.concatenate(finished_words)
        tokens = np.concatenate(finished_symbols)[
            np.argsort(word_indices, kind="stable")
        ]
        return tokens, lengths_to_offsets(np.bincount(word_indices, minlength=n_words))

    def _ranks(
        self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of each symbol indexed by `at` and its successor in the word."""
        next_positions = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at].astype(np.int64) << 32 | symbols[next_positions]
        key_indices = self.pair_keys.searchsorted(keys)
        can_merge = (
            (self.pair_keys[key_indices] == keys)
            & (word[at] == word[next_positions])
            & (at < next_positions)
        )
        return np.where(can_merge, self.pair_ranks[key_indices], _NO_RANK)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and token `ids` for each row. A null or empty text has no tokens."""
    return docs.select(
        "doc_id", map_text_chunks(vocabulary.encode, "array<int>").alias("ids")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the `text` decoded from `ids`, keeping special tokens. Null gives ''."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in slice_by_size(
                pc.list_value_length(ids).fill_null(0).to_numpy(), _IDS_AT_ONCE
            ):
                yield pa.array(vocabulary.decode(ids[chunk]), pa.string())

    text = F.arrow_udf(decode_batches, "string")(F.col("ids").cast("array<int>"))
    return encoded.select("doc_id", text.alias("text"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Round-trip each text in one pass, returning `doc_id`, `n_tokens`, `packed_ids` and `decoded`.

    `packed_ids` holds little-endian unsigned 32-bit integers, the format that training jobs read.
    """

    def round_trip(texts: pa.Array) -> pa.StructArray:
        encoded = vocabulary.encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.asarray(encoded.values, "<i4")
        buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
        columns = {
            "n_tokens": np.diff(offsets).astype(np.int64),
            "packed_ids": pa.Array.from_buffers(pa.binary(), len(texts), buffers),
            "decoded": pa.array(vocabulary.decode(encoded), pa.string()),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = "n_tokens long, packed_ids binary, decoded string"
    return flatten_with_doc_id(docs, map_text_chunks(round_trip, schema))


def _find_word_starts(
    codepoints: np.ndarray, char_classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts, with one entry per code point plus one for the end.

    A word is a contraction, a run of one character class with its leading space, or whitespace.
    Words never cross `boundaries`.
    """
    is_boundary = np.zeros(len(codepoints) + 3, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary[:-2].copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    last_spaces = np.flatnonzero(
        (char_classes == _SPACE) & is_start[1:] & ~is_boundary[1:-2]
    )
    is_start[last_spaces] = True
    is_start[last_spaces[codepoints[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[codepoints[positions + offset] == ord(letter)]
        is_start[positions + 1] = False
        is_start[positions + 1 + len(suffix)] = True
    return is_start


def _sliding_min_rank(ranks: np.ndarray, radius: int) -> np.ndarray:
    """Return the minimum rank in a window of at least `radius` on either side of each position."""
    block_mins = np.minimum.reduceat(ranks, np.arange(0, len(ranks), radius))
    padded = np.r_[_NO_RANK, block_mins, _NO_RANK]
    return np.minimum.reduce([padded[:-2], block_mins, padded[2:]]).repeat(radius)[
        : len(ranks)
    ]


def _without_overlaps(at: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Select every second pair from the left in each run of overlapping pairs, as in `aaaa`.

    A run is skipped entirely if its first pair is not yet a merge candidate.
    """
    index = np.arange(len(at))
    run_start = np.maximum.accumulate(index * (np.diff(at, prepend=-2) != 1))
    includes_first_pair = ranks[at[run_start] - 1] != ranks[at]
    return at[includes_first_pair & ((index - run_start) % 2 == 0)]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its character in the tokenizer file: itself if visible, else U+0100 up."""
    invisible_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table that classifies code points as letter, number, whitespace or other."""
    codepoints = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    utf8_widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], codepoints, side="right")
    data = codepoints.tobytes().decode("utf-32-le").encode()
    buffers = [None, pa.py_buffer(lengths_to_offsets(utf8_widths)), pa.py_buffer(data)]
    characters = pa.Array.from_buffers(pa.large_string(), len(codepoints), buffers)
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
    ):
        char_classes[
            codepoints[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    char_classes[code_points(WHITESPACE)] = _SPACE
    return char_classes


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or spec.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
