"""Detect licence notices and SPDX tags, and score how much they restrict reuse.

An Aho-Corasick automaton matches all notice phrases and `SPDX-License-Identifier` tags in a single
pass over a text's normalised words, ignoring case, punctuation and line breaks within a phrase.
Surrounding words can negate a phrase or add conditions. The expression after a tag is parsed and
evaluated. No shuffle is required.
"""

import re
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldwatch.llm.batches import to_bytes_list, map_text_chunks, flatten_with_doc_id
from fieldwatch.llm.license_expressions import LicenseTerms, evaluate, to_postfix
from fieldwatch.llm.words import normalized_words, word_bounds

# Common notice phrases, mapped to their licence labels.
NOTICE_LABELS = {
    "under the mit license": "mit",
    "mit license": "mit",
    "mit licensed": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "mozilla public license version 2": "mpl-2",
    "mozilla public license v 2": "mpl-2",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "under cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc0 1 0": "cc0",
    "into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# Patterns for the Creative Commons conditions after "Attribution" or "BY", in label suffix order.
CC_CONDITION_PATTERNS = {
    "nc": r"nc|non ?commercial",
    "nd": r"nd|no ?deriv[a-z]*(?: works)?",
    "sa": r"sa|share ?alike",
}

# Restriction score per licence family, from 0 (unrestricted) to 1 (no rights granted).
RESTRICTION_SCORES = {
    **dict.fromkeys(["public-domain", "cc0", "unlicense", "0bsd"], 0.05),
    **dict.fromkeys(["mit", "bsd", "isc", "zlib", "bsl", "apache", "cc-by"], 0.2),
    **dict.fromkeys(["mpl", "epl", "lgpl", "cddl"], 0.4),
    **dict.fromkeys(["gpl", "gfdl", "cc-by-sa"], 0.6),
    **dict.fromkeys(["agpl", "sspl"], 0.7),
    **dict.fromkeys(["cc-by-nc", "cc-by-nd"], 0.9),
    "all-rights-reserved": 1.0,
}
UNKNOWN_RESTRICTION_SCORE = 0.8

_SPDX_TAG = "spdx license identifier"
_RIGHTS_RESERVED_LABEL = "all-rights-reserved"
_CC_BY_LABEL = "cc-by"
_CONDITION_ALTERNATION = "|".join(
    f"(?P<{name}>{pattern})" for name, pattern in CC_CONDITION_PATTERNS.items()
)
_CONDITIONS_PATTERN = re.compile(rf"(?:(?:{_CONDITION_ALTERNATION}|[0-9]|and) )*")
# Wide enough for all conditions in their longest form, plus a version number.
_CONDITION_WINDOW_WORDS = 12
# Negation scope spans a few words, but ends at a clause boundary or a word such as "except".
_NEGATION_WINDOW_WORDS = 7
_NEGATION_TOKENS = frozenset([b"not", b"never", b"nor", b"longer", b"t"])
_NEGATION_PATTERN = re.compile(
    r"(?:\b(?:not|never|nor|no\s+longer)|n['’]t)(?:\s+(?!but|except|unless|only)\w+)*\s+\Z",
    re.IGNORECASE,
)
_FINDINGS_SCHEMA = """
    n_words long,
    notices array<struct<word: long, end_word: long, phrase: string, label: string>>,
    expressions array<string>, labels array<string>, binding array<string>, score double
"""


class _Notice(NamedTuple):
    word: int
    end_word: int
    phrase: str
    label: str


def find_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICE_LABELS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `notices`, `expressions`, `labels`, `binding` and `score` per row.

    `notices` lists every phrase match with its word offsets, and `expressions` holds the SPDX tag
    values in postfix order. `labels` lists all referenced licences, including any trailing
    `CC_CONDITION_PATTERNS` matches. Overlapping phrases resolve to the more specific one, and
    negated phrases ("not released into the public domain") are excluded. `binding` lists the
    licences that apply after choosing the less restrictive side of each OR, and `score` is their
    maximum restriction. "All rights reserved" applies only if no licence is granted. Texts with no
    matches, including null and empty ones, score 0.
    """

    def scan_texts(texts: pa.Array) -> list:
        automaton = _build_automaton(notices)
        return [_scan_text(text, automaton) for text in to_bytes_list(texts)]

    return flatten_with_doc_id(docs, map_text_chunks(scan_texts, _FINDINGS_SCHEMA))


def spdx_to_label(identifier: str) -> str:
    """Convert a lowercase SPDX identifier to a label, e.g. `gpl-3.0-or-later` to `gpl-3`."""
    base_id = re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier)
    return re.sub(r"^(cc.*?)-[0-9.]+$", r"\1", base_id)


def restriction_of(label: str) -> float:
    """Return the restriction score of a label or identifier by longest family prefix match."""
    return RESTRICTION_SCORES.get(_get_license_family(label), UNKNOWN_RESTRICTION_SCORE)


def _get_license_family(label: str) -> str:
    families = (
        name for name in RESTRICTION_SCORES if f"{label}-".startswith(f"{name}-")
    )
    return max(families, key=len, default="")


def _build_automaton(notices: Mapping[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    british_variants = {
        re.sub(r"license\b", "licence", phrase): label
        for phrase, label in notices.items()
    }
    for phrase, label in {**british_variants, **notices, _SPDX_TAG: ""}.items():
        words = normalized_words(phrase.encode())
        automaton.add_word(
            f" {b' '.join(words).decode()} ", (len(words), phrase, label)
        )
    automaton.make_automaton()
    return automaton


def _scan_text(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    words = normalized_words(text)
    matches = sorted(_find_notices(words, automaton))
    notices = [match for match in matches if match.phrase != _SPDX_TAG]
    tags = [match for match in matches if match.phrase == _SPDX_TAG]
    expressions, expression_offsets = [], set()
    for tag, tag_value in _iter_spdx_tag_values(tags, text):
        if postfix := to_postfix(
            tag_value, lambda name: bool(_get_license_family(name))
        ):
            expressions.append(postfix)
            n_words = len(normalized_words(" ".join(postfix).encode()))
            expression_offsets.update(range(tag.end_word, tag.end_word + n_words))

    all_terms = [evaluate(postfix, restriction_of) for postfix in expressions]
    prose_notices = _resolve_overlaps(
        [notice for notice in notices if notice.word not in expression_offsets]
    )
    for label in {
        _build_cc_label(notice, words)
        for notice in _drop_negated_notices(prose_notices, words, text)
    }:
        all_terms.append(LicenseTerms(restriction_of(label), {label}, {label}))
    binding_terms = [
        terms for terms in all_terms if _RIGHTS_RESERVED_LABEL not in terms.chosen
    ] or all_terms
    return (
        len(words),
        notices,
        [" ".join(postfix) for postfix in expressions],
        sorted({spdx_to_label(name) for terms in all_terms for name in terms.named}),
        sorted(
            {spdx_to_label(name) for terms in binding_terms for name in terms.chosen}
        ),
        max((terms.restriction for terms in binding_terms), default=0.0),
    )


def _find_notices(
    words: list[bytes], automaton: ahocorasick.Automaton
) -> Iterator[_Notice]:
    padded_text = f" {b' '.join(words).decode()} "
    prev_match_end, end_word = 0, 0
    for match_end, (n_words, phrase, label) in automaton.iter(padded_text):
        end_word += padded_text.count(" ", prev_match_end, match_end)
        prev_match_end = match_end
        yield _Notice(end_word - n_words, end_word, phrase, label)


def _resolve_overlaps(notices: list[_Notice]) -> list[_Notice]:
    """Keep the notice that ends last in each overlapping group. The input must be sorted."""
    resolved: list[_Notice] = []
    for notice in notices:
        if not resolved or notice.word >= resolved[-1].end_word:
            resolved.append(notice)
        elif notice.end_word > resolved[-1].end_word:
            resolved[-1] = notice
    return resolved


def _drop_negated_notices(
    notices: list[_Notice], words: list[bytes], text: bytes
) -> Iterator[_Notice]:
    get_starts_and_text = cache(lambda: (word_bounds(text)[:, 0], text.decode()))
    for notice in notices:
        window_start = max(notice.word - _NEGATION_WINDOW_WORDS, 0)
        suffixes = {
            word.split("’".encode())[-1] for word in words[window_start : notice.word]
        }
        if notice.label != _RIGHTS_RESERVED_LABEL and suffixes & _NEGATION_TOKENS:
            word_starts, decoded_text = get_starts_and_text()
            if _NEGATION_PATTERN.search(
                decoded_text, word_starts[window_start], word_starts[notice.word]
            ):
                continue
        yield notice


def _build_cc_label(notice: _Notice, words: list[bytes]) -> str:
    if not notice.label.startswith(_CC_BY_LABEL):
        return notice.label
    trailing_text = b" ".join(
        words[notice.end_word : notice.end_word + _CONDITION_WINDOW_WORDS]
    ).decode()
    match = _CONDITIONS_PATTERN.match(f"{trailing_text} ")
    conditions = [
        name
        for name in CC_CONDITION_PATTERNS
        if match[name] or name in notice.label.split("-")
    ]
    return "-".join([_CC_BY_LABEL, *conditions])


def _iter_spdx_tag_values(
    tags: list[_Notice], text: bytes
) -> Iterator[tuple[_Notice, str]]:
    """Yield each tag with the text after its colon, up to the end of the line or the next tag."""
    if not tags:
        return
    bounds = word_bounds(text)
    decoded_text = text.decode()
    for tag, next_tag in pairwise([*tags, None]):
        end = bounds[next_tag.word, 0] if next_tag else len(decoded_text)
        if match := re.match(
            r"[ \t]*:([^\r\n]*)", decoded_text[bounds[tag.end_word - 1, 1] : end]
        ):
            yield tag, match[1]
