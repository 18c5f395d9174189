"""Run boolean searches over the raw tables and retrieve the latest matches.

A query consists of term groups separated by ` OR `, and a row matches if it satisfies every term in
at least one group. `cat:X` requires an exact match on paper category X. Any other term, with or
without an `all:` prefix, must occur as a whole word in one of the searched fields, ignoring case.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fieldwatch.functions.matching import extract_keywords
from fieldwatch.functions.values import evaluate_once, typed_literal
from fieldwatch.operators.documents import union_all, raw_rows_with_id
from fieldwatch.operators.ranking import max_row_per_key, top_k, top_k_per_group
from fieldwatch.schemas import PAPERS_SOURCE, REPOS_SOURCE
from fieldwatch.sources.tables import collect_config_rows

_CATEGORY_PREFIX = "cat:"
_ANY_FIELD_PREFIX = "all:"


@dataclass(frozen=True)
class SearchTarget:
    """Search configuration for one raw table: its columns, default query and default limit."""

    source: str
    fields: tuple[str, ...]
    categories: str | None
    name: str
    time: str
    default_query: str
    default_hits: int


PAPER_SEARCH = SearchTarget(
    source=PAPERS_SOURCE,
    fields=("title", "abstract", "authors", "categories"),
    categories="categories",
    name="title",
    time="published_ts",
    default_query="cat:cs.AI OR cat:cs.LG OR all:safety OR all:evaluation OR all:agent",
    default_hits=25,
)
REPO_SEARCH = SearchTarget(
    source=REPOS_SOURCE,
    fields=("repo_name", "description", "topics"),
    categories=None,
    name="full_name",
    time="updated_at_ts",
    default_query="llm evaluation OR ai safety OR ai agents",
    default_hits=30,
)
TARGETS = {target.source: target for target in (PAPER_SEARCH, REPO_SEARCH)}


def parse_term_groups(query: str) -> list[list[str]]:
    """Parse a query into non-empty term groups, normalising keywords to lower-case `all:<word>`."""

    def normalize_term(term: str) -> str:
        if term.startswith(_CATEGORY_PREFIX):
            return term
        return _ANY_FIELD_PREFIX + term.removeprefix(_ANY_FIELD_PREFIX).lower()

    groups = [
        filter(None, group.split(" "))
        for group in query.split(" OR ")
        if group.strip(" ")
    ]
    return [[normalize_term(term) for term in group] for group in groups]


def _matched_terms(target: SearchTarget, groups: Iterable[Sequence[str]]) -> Column:
    """Return the terms a row matches. Terms contain no spaces, so none can span two fields."""
    terms = {term for group in groups for term in group}
    keywords = [
        term.removeprefix(_ANY_FIELD_PREFIX)
        for term in terms
        if term.startswith(_ANY_FIELD_PREFIX)
    ]
    matches = extract_keywords(
        F.lower(F.concat_ws(" ", *target.fields)), keywords, whole_words=True
    )
    keyword_terms = F.transform(
        matches, lambda word: F.concat(F.lit(_ANY_FIELD_PREFIX), word)
    )
    if target.categories is None:
        return keyword_terms
    category_terms = F.transform(
        target.categories, lambda code: F.concat(F.lit(_CATEGORY_PREFIX), code)
    )
    return F.concat(
        keyword_terms, F.coalesce(F.array_compact(category_terms), F.array())
    )


def _matches_any_group(terms: Column, groups: Column) -> Column:
    return F.exists(
        groups, lambda group: F.forall(group, lambda t: F.array_contains(terms, t))
    )


def matching_rows(
    raw_df: DataFrame, target: SearchTarget, query: str | None = None
) -> DataFrame:
    """Filter a raw table to the rows that match a query, without deduplicating."""
    groups = parse_term_groups(target.default_query if query is None else query)
    groups_lit = typed_literal(groups, "array<array<string>>")
    terms = _matched_terms(target, groups)
    return raw_df.filter(
        evaluate_once(terms, lambda matched: _matches_any_group(matched, groups_lit))
    )


def get_latest_matches(
    raw_df: DataFrame,
    target: SearchTarget,
    query: str | None = None,
    k: int | None = None,
    *,
    whole_rows: bool = False,
) -> DataFrame:
    """Return the `k` latest matches, deduplicated by id. Ties are broken by ascending id."""
    columns = raw_df.columns if whole_rows else ["id", target.name, target.time]
    matches_df = matching_rows(raw_rows_with_id(raw_df), target, query).select(*columns)
    newest_first = [F.desc_nulls_last(target.time), "id"]
    deduplicated_df = max_row_per_key(matches_df, ["id"], [target.time, target.name])
    return top_k(deduplicated_df, newest_first, target.default_hits if k is None else k)


def run_saved_searches(
    searches: DataFrame, papers: DataFrame, repos: DataFrame
) -> DataFrame:
    """Return the latest matches for every saved search, scanning each raw table once."""
    search_rows = collect_config_rows(searches)
    return union_all(
        _run_searches_for_target(search_rows, papers, PAPER_SEARCH),
        _run_searches_for_target(search_rows, repos, REPO_SEARCH),
    )


def _run_searches_for_target(
    search_rows: Sequence[Row], raw_df: DataFrame, target: SearchTarget
) -> DataFrame:
    searches = [
        {
            "search_id": row.search_id,
            "max_results": (
                target.default_hits if row.max_results is None else row.max_results
            ),
            "groups": parse_term_groups(row.search_query),
        }
        for row in search_rows
        if row.source == target.source
    ]
    searches_lit = typed_literal(
        searches,
        "array<struct<search_id: long, max_results: long, groups: array<array<string>>>>",
    )
    terms = _matched_terms(
        target, [group for search in searches for group in search["groups"]]
    )
    matched_searches = F.filter(
        searches_lit,
        lambda search: _matches_any_group(F.col("terms"), search["groups"]),
    )
    # Rows with the same id usually have the same terms, so group first to evaluate the searches once.
    matches_df = (
        raw_rows_with_id(raw_df)
        .groupBy("id", terms.alias("terms"))
        .agg(F.max(target.time).alias("sort_time"))
        .select("id", "sort_time", F.inline(matched_searches))
        .groupBy("search_id", "max_results", "id")
        .agg(F.max("sort_time").alias("sort_time"))
    )
    max_limit = max((search["max_results"] for search in searches), default=0)
    ranked_df = top_k_per_group(
        matches_df, ["search_id"], [F.desc_nulls_last("sort_time"), "id"], max_limit
    )
    return ranked_df.filter(F.col("place") <= F.col("max_results")).drop("max_results")
