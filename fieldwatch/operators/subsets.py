"""Filter documents by keyword.

Subsets deliberately favour recall: keywords match as substrings, and tags are searched too.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.matching import match_lists_in_text, contains_any_keyword
from fieldwatch.functions.text import join_with_spaces
from fieldwatch.vocabulary import FOCUS_KEYWORDS, Vocabulary


def search_text() -> Column:
    """Return the title, body and tags, joined by spaces and lower-cased. Never null."""
    return F.lower(join_with_spaces("title", "body_text", F.array_join("tags", " ")))


def in_subset(keywords: Sequence[str]) -> Column:
    """Return whether a document's search text contains any of the keywords."""
    if not keywords:
        raise ValueError("a subset needs at least one keyword")
    return contains_any_keyword(search_text(), keywords, whole_words=False)


def subset(documents: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Filter documents to those that contain any of the keywords."""
    return documents.filter(in_subset(keywords))


def named_subsets(documents: DataFrame, keyword_lists: Vocabulary) -> DataFrame:
    """Return one row per document and matching keyword list, with the list name first as `subset`."""
    if not keyword_lists or not all(keyword_lists.values()):
        raise ValueError("a subset needs at least one keyword")
    subset_names = match_lists_in_text(search_text(), keyword_lists, whole_words=False)
    return documents.select(F.explode(subset_names).alias("subset"), "*")


def focus_counts(documents: DataFrame) -> DataFrame:
    """Count, per source, all documents and those about evaluation, safety or agents."""
    flagged_df = documents.select("source", in_subset(FOCUS_KEYWORDS).alias("in_focus"))
    return flagged_df.groupBy("source").agg(
        F.count("*").alias("n_clean"), F.count_if("in_focus").alias("n_focus")
    )
