"""Column expressions for parsing paper numbers, version suffixes and URLs in text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldwatch.functions.values import ColumnOrName

URL_SCHEME_PATTERN = "https?://"

# Characters that can follow a URL in prose but are not part of it.
_TRAILING_PUNCTUATION = ".,)/"


def extract_paper_number(entry_url: ColumnOrName) -> Column:
    """Extract everything after the first `abs/`, including version and slashes; '' if absent."""
    return F.regexp_extract(entry_url, r"(?s)abs/(.*)", 1)


def strip_version(paper_ref: ColumnOrName) -> Column:
    """Remove the trailing version suffix (`v` and digits) from a paper number or URL."""
    return F.regexp_replace(paper_ref, r"v[0-9]+\z", "")


def without_punctuation(link: ColumnOrName) -> Column:
    return F.rtrim(link, F.lit(_TRAILING_PUNCTUATION))


def strip_urls(text: ColumnOrName) -> Column:
    """Remove URLs from text. Most texts have none, so a cheap substring check guards the regex."""
    stripped = F.regexp_replace(text, rf"(?i)\b{URL_SCHEME_PATTERN}\S+", "")
    return F.coalesce(F.when(F.contains(text, F.lit("://")), stripped), text)


def pieces(text: ColumnOrName, prefix_pattern: str = "") -> Column:
    """Extract the distinct URL candidates from text, or null if the text is null.

    Candidates are lowercased, whitespace-delimited tokens with trailing punctuation removed.
    `prefix_pattern` is a regex that must match at the start of a token.
    """
    pattern = rf"\p{{IsWhite_Space}}(?={prefix_pattern})(\P{{IsWhite_Space}}+)"
    tokens = F.regexp_extract_all(
        F.concat(F.lit(" "), F.lower(text)), F.lit(pattern), 1
    )
    return F.array_except(F.transform(tokens, without_punctuation), F.array(F.lit("")))
