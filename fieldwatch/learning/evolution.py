"""Track theme lifecycle events (born, split, merged, paused, faded) from month to month.

Each month's documents are clustered independently into micro-clusters, and similar micro-clusters
are merged into themes. Themes in consecutive months are linked if their full word vectors are
similar and one is the other's nearest neighbour. A theme with no parent is compared with all earlier
months to distinguish a returning theme from a new one. Clustering also groups texts that share a
word by chance, so a cluster counts as a theme only if it is coherent or linked to another month.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.times import month_start
from fieldwatch.functions.values import typed_literal
from fieldwatch.learning.clustering import Clusters, cluster, is_coherent
from fieldwatch.learning.themes import describe, get_distinct_texts, hash_word_features
from fieldwatch.session import register_pickle_by_value
from fieldwatch.sources.scratch import frees_scratch, materialize, scratch_table

N_MICRO_CLUSTERS = 48
MIN_DOCS = 5
MIN_THEME_SIMILARITY = 0.5

_MONTHS_PER_BLOCK = 6
_THEME_WORDS = 8
_THEMES_PER_MONTH = 1000

register_pickle_by_value(__name__)


@frees_scratch
def theme_events(
    documents: DataFrame,
    now: Column,
    n_strands: int = N_MICRO_CLUSTERS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Return one row per month and theme of at least `min_docs` documents, up to the month of `now`.

    `documents` has `doc_id`, `title`, `body_text` and `published_at`. `n_strands` is the maximum
    number of micro-clusters per month. A `theme` ID is the year, the month and a three-digit cluster
    number. Its `event` is `born`, `continued`, `split`, `merged` or, after a gap of any length,
    `returned`; `previous_themes` lists its parents. A theme with no successor gets a final row in
    the following month: `paused` if it returns later, otherwise `faded`.
    """
    if n_strands > _THEMES_PER_MONTH:
        raise ValueError(f"a month can have at most {_THEMES_PER_MONTH} strands")
    first_month = month_start(F.min("published_at")).alias("month_start")
    month_has_started = F.col("month_start") <= month_start(now)
    doc_months = documents.groupBy("doc_id").agg(first_month).filter(month_has_started)
    year_month = (F.year("month_start") * 100 + F.month("month_start")).alias("group")
    texts = get_distinct_texts(documents)
    doc_groups = doc_months.select("doc_id", year_month)
    features = scratch_table(hash_word_features(texts).join(doc_groups, "doc_id"))
    clusters, assignments = cluster(
        features,
        n_strands,
        lambda micro_clusters: micro_clusters.merged_while_alike(MIN_THEME_SIMILARITY),
    )

    theme = (F.col("group").cast("long") * _THEMES_PER_MONTH + F.col("cluster")).alias(
        "theme"
    )
    month = F.make_date(F.floor(F.col("group") / 100), F.pmod("group", 100), F.lit(1))
    themes = materialize(
        describe(
            texts,
            assignments.select("doc_id", theme).dropna(),
            features.n_rows,
            _THEME_WORDS,
        )
        .filter(F.col("n_docs") >= min_docs)
        .join(clusters.withColumns({"theme": theme, "month_start": month}), "theme")
    )
    lineage = materialize(_build_lineage(themes))
    linked_themes = lineage.select(F.explode(F.array("theme", "parent")).alias("theme"))
    valid_themes = themes.filter(is_coherent()).select("theme").union(linked_themes)
    return _classify_events(
        themes.join(valid_themes, "theme", "left_semi"), lineage
    ).filter(month_has_started)


def _build_lineage(themes: DataFrame) -> DataFrame:
    """Return (`theme`, `parent`, `age` in months) links to the latest earlier month with a match.

    Each task compares two blocks of months, so its size does not grow with the history.
    """
    month = (12 * F.year("month_start") + F.month("month_start")).alias("month")
    block = F.floor(month / _MONTHS_PER_BLOCK)
    all_blocks = typed_literal(
        themes.agg(F.collect_set(block)).first()[0], "array<long>"
    )
    replicated = themes.withColumn("other", F.explode(all_blocks)).select(
        F.greatest(block, "other").alias("later"),
        F.least(block, "other").alias("earlier"),
        *("theme", month, "total", "weight", "squares"),
    )
    block_pairs = replicated.groupBy("later", "earlier")
    links = block_pairs.applyInArrow(_find_parents, "theme long, parent long, age int")
    min_age = F.min("age").over(Window.partitionBy("theme"))
    return links.withColumn("least", min_age).filter("age = least").drop("least")


def _find_parents(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("theme")
    theme = rows["theme"].to_numpy()
    month = rows["month"].to_numpy()
    block_masks = [
        month // _MONTHS_PER_BLOCK == rows[name][0].as_py()
        for name in ("later", "earlier")
    ]
    age = month[:, None] - month
    similarity = (
        Clusters.from_rows(rows).likeness() * np.outer(*block_masks) * (age > 0)
    )
    similarity[similarity < MIN_THEME_SIMILARITY] = 0
    prev_month_scores = similarity * (age == 1)
    is_nearest = (prev_month_scores == prev_month_scores.max(axis=0)) | (
        prev_month_scores == prev_month_scores.max(axis=1, keepdims=True)
    )
    is_linked = (prev_month_scores > 0) & is_nearest
    for orphan in np.flatnonzero(similarity.any(axis=1) & ~is_linked.any(axis=1)):
        last_seen = month[similarity[orphan] > 0].max()
        is_linked[orphan, (similarity[orphan] * (month == last_seen)).argmax()] = True
    child, parent = np.nonzero(is_linked)
    return pa.table(
        {"theme": theme[child], "parent": theme[parent], "age": age[child, parent]}
    )


def _classify_events(themes: DataFrame, lineage: DataFrame) -> DataFrame:
    successor_counts = lineage.groupBy("parent").agg(
        F.count_if(F.col("age") == 1).alias("n_next")
    )
    transitions = (
        lineage.join(successor_counts, "parent")
        .groupBy("theme")
        .agg(
            F.sort_array(F.collect_list("parent")).alias("previous_themes"),
            F.when(F.max("age") > 1, "returned")
            .when(F.count("*") > 1, "merged")
            .when(F.max("n_next") > 1, "split")
            .otherwise("continued")
            .alias("event"),
        )
    )
    active = themes.join(transitions, "theme", "left").select(
        "month_start",
        "theme",
        F.coalesce("event", F.lit("born")).alias("event"),
        "n_docs",
        F.coalesce("previous_themes", F.array()).alias("previous_themes"),
        "theme_words",
    )
    ended = (
        themes.join(
            successor_counts.withColumnRenamed("parent", "theme"), "theme", "left"
        )
        .filter(F.coalesce("n_next", F.lit(0)) == 0)
        .select(
            F.add_months("month_start", 1),
            "theme",
            F.when(F.isnull("n_next"), "faded").otherwise("paused"),
            F.lit(0),
            F.array("theme"),
            "theme_words",
        )
    )
    return active.union(ended)
