"""Column expressions for concatenating, trimming and tokenizing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldwatch.functions.values import ColumnOrName, evaluate_once

# Words consist of Unicode letters, numbers and underscores. Regex engines differ on `\w` and `\b`.
WORD_CHARACTER = r"[\p{L}\p{N}_]"
NON_WORD_CHARACTER = r"[^\p{L}\p{N}_]"

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def join_with_spaces(*parts: ColumnOrName) -> Column:
    """Concatenate with single spaces. A null part is treated as '' and keeps its separator."""
    return F.concat_ws(" ", *map(or_empty, parts))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace, unlike `trim`, which removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether text is null, empty or only spaces. Tabs and line breaks count as content."""
    return or_empty(F.trim(text)) == ""


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, preserving order. Null yields an empty array."""
    return F.regexp_extract_all(F.lower(or_empty(text)), F.lit(f"{WORD_CHARACTER}+"), 0)


def word_bigrams(text: ColumnOrName) -> Column:
    """Return each pair of consecutive words as a space-separated string."""

    def build_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        return F.transform(
            next_tokens, lambda token, i: F.concat_ws(" ", F.get(tokens, i), token)
        )

    return evaluate_once(words(text), build_bigrams)


def distinct_labels(labels: ColumnOrName) -> Column:
    """Deduplicate an array of tags or categories, dropping nulls and empty strings."""
    return F.array_except(labels, F.array(F.lit(""), F.lit(None)))


def clean_author_names(authors: ColumnOrName) -> Column:
    """Trim and deduplicate author names, dropping null and empty ones."""
    return distinct_labels(F.transform(authors, lambda name: F.trim(name)))


def primary_category(categories: ColumnOrName) -> Column:
    """Return a paper's first category, or null if it is missing or empty."""
    return F.nullif(F.get(categories, 0), F.lit(""))
