"""Keyword diffusion through the co-author network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.text import clean_author_names
from fieldwatch.functions.values import digest
from fieldwatch.operators.documents import rows_with_timestamp
from fieldwatch.operators.lookups import skew_join
from fieldwatch.operators.topics import matched_keywords
from fieldwatch.schemas import PAPERS_SOURCE
from fieldwatch.sources.scratch import frees_scratch, materialize, scratch_table
from fieldwatch.vocabulary import Vocabulary


@frees_scratch
def adoption_chains(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return when each author first published on each keyword, and through which co-author.

    A contact is someone who adopted the keyword strictly earlier and co-wrote any paper with the
    author between the two adoptions. `via_author` is the earliest contact, with ties broken by
    name. Following it for `hops` steps leads to the `origin`, an author with no contact.
    `n_reached` counts the keyword's authors with that origin.
    """
    papers = rows_with_timestamp(documents).filter(F.col("source") == PAPERS_SOURCE)
    author_names = F.sort_array(clean_author_names("authors")).alias("names")
    adoptions = materialize(
        papers.withColumn("keyword", F.explode(matched_keywords(vocabulary)))
        .select(
            "keyword",
            F.explode(clean_author_names("authors")).alias("author"),
            "published_at",
        )
        .groupBy("keyword", "author")
        .agg(F.min("published_at").alias("adopted_at"))
    )
    contacts = _earliest_contacts(
        papers.select(author_names, "published_at").distinct(), adoptions
    )
    chains = _resolve_origins(adoptions.join(contacts, ["keyword", "author"], "left"))
    origin_counts = chains.groupBy("ancestor").agg(F.count("*").alias("n_reached"))
    return skew_join(chains, origin_counts, "ancestor", spread_by="author").select(
        *adoptions.columns,
        "via_author",
        F.col("ancestor.author").alias("origin"),
        "hops",
        "n_reached",
    )


def _earliest_contacts(papers: DataFrame, adoptions: DataFrame) -> DataFrame:
    """Return the earliest contact for each keyword and author.

    Only a paper's earliest adopter can be an earliest contact, so no author pairs are generated.
    """
    coauthored = papers.filter(F.size("names") > 1).withColumn(
        "paper", digest("names", "published_at")
    )
    author_adoptions = F.collect_list(F.struct("keyword", "adopted_at")).alias(
        "adoptions"
    )
    authorships = skew_join(
        coauthored.select("paper", "published_at", F.explode("names").alias("author")),
        adoptions.groupBy("author").agg(author_adoptions),
        "author",
        spread_by="paper",
        how="inner",
    )
    authorships = authorships.select(
        "paper", "published_at", "author", F.inline("adoptions")
    )
    authorships = authorships.withColumn("occasion", F.struct("paper", "keyword")).drop(
        "paper"
    )
    authorships = materialize(authorships)
    later_adopters = authorships.filter("adopted_at >= published_at")
    earliest_adopters = (
        authorships.filter("adopted_at <= published_at")
        .groupBy("occasion")
        .agg(F.min(F.struct("adopted_at", "author")).alias("contact"))
    )
    return (
        skew_join(later_adopters, earliest_adopters, "occasion", spread_by="author")
        .filter("contact.adopted_at < adopted_at")
        .groupBy("keyword", "author")
        .agg(F.min("contact")["author"].alias("via_author"))
    )


def _resolve_origins(adopters: DataFrame) -> DataFrame:
    """Add the root `ancestor` and its `hops` by pointer jumping, doubling the span each pass."""
    has_contact = F.col("via_author").isNotNull()
    pointer_cols = {
        "ancestor": F.struct(
            "keyword", F.coalesce("via_author", "author").alias("author")
        ),
        "hops": has_contact.cast("int"),
        "is_open": has_contact,
    }
    state = scratch_table(
        adopters.withColumns(pointer_cols), n_open=F.count_if("is_open")
    )
    while state.metrics["n_open"]:
        next_pointers = state.rows.select(
            F.struct("keyword", "author"), F.struct(*pointer_cols)
        )
        next_pointers = scratch_table(next_pointers.toDF("ancestor", "next"))
        updated = skew_join(
            state.rows, next_pointers, "ancestor", spread_by="author"
        ).select(
            *adopters.columns,
            "next.ancestor",
            (F.col("hops") + F.col("next.hops")).alias("hops"),
            "next.is_open",
        )
        previous_state = state
        state = scratch_table(updated, n_open=F.count_if("is_open"))
        previous_state.drop()
        next_pointers.drop()
    return state.rows
