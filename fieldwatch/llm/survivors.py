"""Filter documents according to deduplication decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.values import digest
from fieldwatch.llm.batches import unique_column_name
from fieldwatch.sources.scratch import scratch_table


def row_hash() -> Column:
    """Return a hash that distinguishes rows with the same (or a null) `doc_id` but different text."""
    return F.xxhash64("doc_id", "text")


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked `kept`, given one decision per row by `doc_id` and `row_hash`.

    Among rows with the same id and text, the one with the smallest digest of all columns is kept,
    regardless of their order. Only the keys of dropped rows and of such duplicates are joined, so
    no other text is shuffled as long as those keys are few enough to broadcast.
    """
    join_keys = [
        unique_column_name(docs, "id_key"),
        unique_column_name(docs, "hash_key"),
    ]
    id_key = F.coalesce("doc_id", F.lit(0))
    flagged = scratch_table(
        decisions.groupBy(
            id_key.alias(join_keys[0]), F.col("row_hash").alias(join_keys[1])
        )
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
        .drop("n_rows"),
        n_repeated=F.count_if("kept"),
    )
    flagged_keys = F.broadcast(flagged.rows) if flagged.is_small() else flagged.rows
    keyed_docs = docs.withColumns(dict(zip(join_keys, [id_key, row_hash()])))
    unique_docs = keyed_docs.join(flagged_keys, join_keys, "left_anti").drop(*join_keys)
    if not flagged.metrics["n_repeated"]:
        return unique_docs
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns]
    duplicate_groups = keyed_docs.join(
        flagged_keys.filter("kept"), join_keys, "left_semi"
    ).groupBy(*join_keys)
    deduplicated = duplicate_groups.agg(
        F.min_by(F.struct(*columns), digest(*columns)).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
