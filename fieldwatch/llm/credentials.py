"""Detect leaked credentials, including those only recognizable from a combination of parts.

Strong matches are always reported. Weak matches, such as a username, a URL, a short password or a
high-entropy string, are harmless on their own. They are paired by an interval join and reported
only if a complementary match is nearby and in the same scope. A secret pairs with an identifier or
an endpoint, and vice versa. Scopes end at blank lines and `[section]` headers. All matching happens
within a document, so no shuffle is needed.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.llm.batches import map_text_chunks, flatten_with_doc_id

MAX_PAIR_DISTANCE = 200

STRONG_KINDS = ("assign", "access", "hex")
KINDS = (*STRONG_KINDS, "identifier", "secret", "endpoint")

_SECRET_KINDS = frozenset({"assign", "hex", "secret"})

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")
_MIN_ASSIGNED_LENGTH = 6

# Config key suffixes, grouped by the kind of credential part that the value may hold.
_KEY_NAME_PATTERN = re.compile(
    r"(?:(?<![a-z])|(?-i:(?<=[a-z])(?=[A-Z])))"
    r"(?:(?P<identifier>user(?:_?name|_?id)?|login|uid|account(?:_?name|_?s?id)?"
    r"|(?:client|app|key|tenant)_?id)"
    r"|(?P<secret>pass(?:word|wd|phrase)?|pwd|pin|secret|token|credentials?"
    r"|(?:api|secret|access|private|account|auth)_?key)"
    r"|(?P<endpoint>host(?:_?name)?|server|endpoint|dsn))"
    r"""["']?\Z""",
    re.ASCII | re.IGNORECASE,
)
# Upper bound on the length of the suffixes above, including the closing quote.
_MAX_KEY_NAME_LENGTH = 16
_SEPARATOR_PATTERN = re.compile(r"""[:=](?<=[A-Za-z"' ].)""")
_VALUE_PATTERN = re.compile(r""" *["']?([^\s"',;&<>]+)""")
_URL_PATTERN = re.compile(
    r"://(?:(?P<identifier>[^\s:/@]+):(?P<secret>[^\s/@]+)@)?(?P<endpoint>[\w.:-]*\w)"
)
_LONG_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_TEMPORARY_ACCESS_KEY_PATTERN = re.compile(r"ASIA[A-Z0-9]{16,}")
_MIN_ENTROPY_BITS = 3.8


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_secrets(docs: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Return `doc_id` and the credential `spans` of each row.

    Each span has a `kind`, a `start` and an exclusive `end`, measured in code points. Spans are
    sorted by start, then in `KINDS` order, and spans of different kinds may overlap. A null or
    empty text has no spans. Matches are paired if they are at most `reach` code points apart.
    """

    def scan_texts(texts: pa.Array) -> list:
        return [(find_credential_spans(text, reach),) for text in texts.to_pylist()]

    schema = "spans array<struct<kind: string, start: long, end: long>>"
    return flatten_with_doc_id(docs, map_text_chunks(scan_texts, schema))


def redact(
    docs: DataFrame, mask: str = "[REDACTED]", reach: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Replace each contiguous range of credential spans with `mask`. Null texts stay null."""

    def redact_text(text: str) -> str:
        segments, position = [], 0
        for _, start, end in find_credential_spans(text, reach):
            if start > position or not segments:
                segments.append(text[position:start])
            position = max(position, end)
        return mask.join([*segments, text[position:]])

    redacted = map_text_chunks(
        lambda texts: list(map(redact_text, texts.to_pylist())), "string"
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def find_credential_spans(text: str, reach: int = MAX_PAIR_DISTANCE) -> list[Span]:
    """Return all strong matches, plus the weak matches confirmed by a complementary match."""
    tokens = list(_LONG_TOKEN_PATTERN.finditer(text))
    strong_spans = sorted(_find_strong_matches(text, tokens), key=_span_sort_key)
    weak_spans = list(
        _filter_uncovered_spans({*_find_weak_matches(text, tokens)}, strong_spans)
    )
    if not weak_spans:
        return strong_spans
    scope_ends = [
        match.end() for match in re.finditer(r"\n(?=[ \t\r]*\n|\[[\w .-]+\])", text)
    ]
    candidates = sorted(strong_spans + weak_spans, key=_span_sort_key)
    reported = set(strong_spans)
    for _, scope_spans in groupby(
        candidates, lambda span: bisect_right(scope_ends, span.start)
    ):
        secrets, non_secrets = [], []
        for span in scope_spans:
            (secrets if span.kind in _SECRET_KINDS else non_secrets).append(span)
        reported.update(
            _filter_nearby_spans(secrets, non_secrets, reach),
            _filter_nearby_spans(non_secrets, secrets, reach),
        )
    return sorted(reported, key=_span_sort_key)


def _span_sort_key(span: Span) -> tuple[int, int, int]:
    return span.start, KINDS.index(span.kind), span.end


def _find_strong_matches(text: str, tokens: list[re.Match]) -> Iterator[Span]:
    if ":" in text or "=" in text:
        for match in _ASSIGNMENT_PATTERN.finditer(text):
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
                yield Span("assign", *match.span())
    for token in tokens:
        for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
            for match in pattern.finditer(text, *token.span()):
                yield Span(kind, *match.span())


def _find_weak_matches(text: str, tokens: list[re.Match]) -> Iterator[Span]:
    position = 0
    while separator := _SEPARATOR_PATTERN.search(text, position):
        key_end = position + len(text[position : separator.start()].rstrip(" "))
        key = _KEY_NAME_PATTERN.search(
            text, max(key_end - _MAX_KEY_NAME_LENGTH, 0), key_end
        )
        position = separator.end()
        if key and (value := _VALUE_PATTERN.match(text, position)):
            yield Span(key.lastgroup, *value.span(1))
            position = value.end()
    for url in _URL_PATTERN.finditer(text):
        yield from (
            Span(kind, *url.span(kind))
            for kind, part in url.groupdict().items()
            if part
        )
    for token in tokens:
        if _TEMPORARY_ACCESS_KEY_PATTERN.fullmatch(token[0]):
            yield Span("identifier", *token.span())
        elif _looks_random(token[0]):
            yield Span("secret", *token.span())


def _looks_random(token: str) -> bool:
    """Check for mixed case, digits and high entropy, excluding word-heavy names and paths."""
    if not all(re.search(pattern, token) for pattern in ("[0-9]", "[A-Z]", "[a-z]")):
        return False
    n_word_chars = sum(map(len, re.findall("[a-z]{4,}", token)))
    probabilities = [count / len(token) for count in Counter(token).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_ENTROPY_BITS and n_word_chars < 0.4 * len(token)


def _filter_nearby_spans(
    spans: list[Span], other_spans: list[Span], reach: int
) -> Iterator[Span]:
    """Yield the `spans` within `reach` of any of the sorted `other_spans` (interval semi-join)."""
    starts = [other.start for other in other_spans]
    max_ends = list(accumulate((other.end for other in other_spans), max))
    for span in spans:
        n_candidates = bisect_right(starts, span.end + reach)
        if n_candidates and max_ends[n_candidates - 1] >= span.start - reach:
            yield span


def _filter_uncovered_spans(
    spans: set[Span], strong_spans: list[Span]
) -> Iterator[Span]:
    """Yield the `spans` that are not contained in any of the sorted `strong_spans`."""
    starts = [span.start for span in strong_spans]
    max_ends = [0, *accumulate((span.end for span in strong_spans), max)]
    return (
        span for span in spans if max_ends[bisect_right(starts, span.start)] < span.end
    )
