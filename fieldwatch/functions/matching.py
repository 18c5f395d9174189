"""Single-pass matching of many literal keywords against lowercased text.

Keywords are compiled into one trie-style regex that factors out common prefixes, so the text is
evaluated and scanned once and the cost grows much more slowly than the number of keywords.

With `whole_words`, a match must not be adjacent to a letter, number or underscore. Otherwise a
keyword also matches as a substring of a longer word. Keywords are always lowercased first.
"""

import os
import re
from collections.abc import Iterable, Mapping
from itertools import groupby
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldwatch.functions.text import NON_WORD_CHARACTER, WORD_CHARACTER
from fieldwatch.functions.values import any_of, evaluate_once, typed_literal

_NEVER_MATCH_PATTERN = "(?!)"
_PREFILTER_CHARS = 3
# Up to this many substrings, individual `contains` checks are faster than a regex.
_SMALL_SUBSTRING_SET_SIZE = 24
_KEYS_PER_BUCKET = 8


def build_alternation(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the literals, preferring the longest."""
    choices = sorted(set(literals))
    if not choices:
        return _NEVER_MATCH_PATTERN
    if len(choices) == 1:
        return re.escape(choices[0])
    prefix = os.path.commonprefix(choices)
    suffixes = [choice[len(prefix) :] for choice in reversed(choices)]
    branches = [
        build_alternation(group)
        for _, group in groupby(suffixes, lambda suffix: suffix[:1])
    ]
    return f"{re.escape(prefix)}(?:{'|'.join(branches)})"


def _build_prefiltered_alternation(keywords: set[str]) -> str:
    """Prefix `build_alternation` with a lookahead that cheaply rejects most positions."""
    chars_by_position = list(zip(*keywords))[:_PREFILTER_CHARS]
    prefilter = "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in chars_by_position
    )
    return f"(?={prefilter}){build_alternation(keywords)}"


def _build_keyword_pattern(keywords: set[str], whole_words: bool) -> str:
    """Build a regex for `_prepare_search_text` output; group 1 is each position's longest match."""
    alternation = _build_prefiltered_alternation(keywords)
    if not whole_words:
        return f"(?=({alternation}))"
    # Consume the boundary character because Java's lookbehind mishandles non-BMP letters.
    return f"{NON_WORD_CHARACTER}(?=({alternation})(?!{WORD_CHARACTER}))"


def _prepare_search_text(text: Column, whole_words: bool) -> Column:
    return F.concat(F.lit(" "), text) if whole_words else text


def _build_regex_args(
    text: Column, keywords: set[str], whole_words: bool
) -> tuple[Column, Column]:
    return _prepare_search_text(text, whole_words), F.lit(
        _build_keyword_pattern(keywords, whole_words)
    )


def _lowercase_keywords(keywords: Iterable[str]) -> set[str]:
    if isinstance(keywords, str):
        raise TypeError(
            f"expected a list of keywords, not the single string {keywords!r}"
        )
    return {keyword.lower() for keyword in keywords}


def _get_prefix_keywords(
    keyword: str, keywords: set[str], whole_words: bool
) -> list[str]:
    """Return the keywords that match as a prefix of `keyword`, including `keyword` itself."""
    return [
        keyword[:end]
        for end in range(len(keyword) + 1)
        if keyword[:end] in keywords
        and not (whole_words and re.match(r"\w", keyword[end:]))
    ]


def _lookup_all(keys: Column, mapping: Mapping[str, list], element_type: str) -> Column:
    # Spark map lookups are linear scans, so hash the mapping into many small buckets.
    buckets: list[dict] = [{} for _ in range(len(mapping) // _KEYS_PER_BUCKET + 1)]
    for key, value in mapping.items():
        buckets[crc32(key.encode()) % len(buckets)][key] = value
    lookup = typed_literal(buckets, f"array<map<string, array<{element_type}>>>")

    def get_values(key: Column) -> Column:
        return F.coalesce(
            lookup[(F.crc32(key) % len(buckets)).cast("int")][key], F.array()
        )

    values = F.transform(keys, get_values)
    return F.array_distinct(F.flatten(values))


def prune_redundant_substrings(substrings: Iterable[str]) -> list[str]:
    """Lowercase the substrings and drop any that contain another; the same texts still match."""
    terms = sorted(_lowercase_keywords(substrings))
    return [
        term
        for term in terms
        if not any(other != term and other in term for other in terms)
    ]


def contains_any_keyword(
    text: Column, keywords: Iterable[str], *, whole_words: bool
) -> Column:
    """Whether at least one keyword occurs. The scan stops at the first."""
    keyword_set = _lowercase_keywords(keywords)
    if not whole_words and 0 < len(keyword_set) <= _SMALL_SUBSTRING_SET_SIZE:
        return evaluate_once(
            text,
            lambda value: any_of(
                map(value.contains, prune_redundant_substrings(keyword_set))
            ),
        )
    return F.regexp_like(*_build_regex_args(text, keyword_set, whole_words))


def extract_keywords(
    text: Column, keywords: Iterable[str], *, whole_words: bool
) -> Column:
    """Extract the distinct matching keywords, lowercased and unordered, including overlaps."""
    keyword_set = _lowercase_keywords(keywords)
    longest_matches = F.array_distinct(
        F.regexp_extract_all(*_build_regex_args(text, keyword_set, whole_words), 1)
    )
    prefixes_by_keyword = {
        keyword: _get_prefix_keywords(keyword, keyword_set, whole_words)
        for keyword in sorted(keyword_set)
    }
    if all(len(prefixes) == 1 for prefixes in prefixes_by_keyword.values()):
        return longest_matches
    return _lookup_all(longest_matches, prefixes_by_keyword, "string")


def match_lists_by_keywords(
    matched_keywords: Column, keyword_lists: Mapping[str, Iterable[str]]
) -> Column:
    """Return the names of the lists that contain any of `matched_keywords`, in input order."""
    list_indices: dict[str, list[int]] = {}
    for list_index, keywords in enumerate(keyword_lists.values()):
        for keyword in sorted(_lowercase_keywords(keywords)):
            list_indices.setdefault(keyword, []).append(list_index)
    list_names = typed_literal(list(keyword_lists), "array<string>")
    return F.transform(
        F.sort_array(_lookup_all(matched_keywords, list_indices, "int")),
        lambda i: list_names[i],
    )


def match_lists_in_text(
    text: Column, keyword_lists: Mapping[str, Iterable[str]], *, whole_words: bool
) -> Column:
    """Return the names of the lists with at least one keyword in the text, in input order."""
    keywords = set().union(*map(_lowercase_keywords, keyword_lists.values()))
    return match_lists_by_keywords(
        extract_keywords(text, keywords, whole_words=whole_words), keyword_lists
    )


def find_first_match(
    original_text: Column, keyword_lists: Mapping[str, Iterable[str]], list_name: Column
) -> Column:
    """Locate the first case-insensitive, whole-word match of a keyword from the named list.

    Returns a struct of `start` (1-based) and `length`, or null if nothing matches. The dotted
    capital I (U+0130) is the only character that grows when lowercased, so padding each occurrence
    lets offsets in the lowercased text be mapped back to the original.
    """
    patterns = {
        name: _build_keyword_pattern(_lowercase_keywords(keywords), whole_words=True)
        for name, keywords in keyword_lists.items()
    }
    pattern = typed_literal(patterns, "map<string, string>")[list_name]
    search_text = _prepare_search_text(F.lower(original_text), whole_words=True)
    padded_text = F.replace(original_text, F.lit("İ"), F.lit("İİ"))

    def to_original_offset(lowercase_offset: Column) -> Column:
        return F.length(
            F.replace(F.left(padded_text, lowercase_offset), F.lit("İİ"), F.lit("İ"))
        )

    lowercase_start = F.length(F.split(search_text, pattern, 2)[0])
    lowercase_end = lowercase_start + F.length(
        F.get(F.regexp_extract_all(search_text, pattern, 1), 0)
    )
    start = to_original_offset(lowercase_start)
    end = to_original_offset(lowercase_end)
    span = F.struct((start + 1).alias("start"), (end - start).alias("length"))
    return F.when(F.regexp_like(search_text, pattern), span)
