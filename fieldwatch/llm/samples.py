"""Size-limited stratified samples of labelled documents for training classifiers."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.values import typed_literal
from fieldwatch.llm.batches import sanitize_text
from fieldwatch.session import get_shuffle_partitions
from fieldwatch.sources.scratch import scratch_table


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of rows, text bytes and labels in a sample.

    The row and byte budgets are split equally across labels, so rare labels are included in full.
    Texts are never truncated, so a label's last text may exceed its byte budget. Exceeding
    `max_labels` raises an error.
    """

    max_rows: int = 50_000
    max_bytes: int = 16 * 1024**2
    max_labels: int = 1000


def text_metadata(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` with the `text_hash` and `n_bytes` that represent a text during sampling."""
    text = sanitize_text()
    metadata_cols = F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias(
        "n_bytes"
    )
    return docs.select(*metadata_cols, *columns)


def stratified_sample(
    docs: DataFrame, metadata: DataFrame, features: Column, limits: SampleLimits
) -> pa.Table:
    """Sample labelled `text_metadata` rows and return `label`, `features` and per-label `n_texts`.

    Unlabelled rows are dropped, and texts are deduplicated per label. The texts with the smallest
    hashes are selected, so the sample is independent of row order. Only the selected hashes are
    broadcast, and only the selected texts are shuffled.
    """
    population = scratch_table(
        metadata.select("text_hash", "n_bytes", "label").dropna().distinct()
    )
    selected = docs.sparkSession.createDataFrame(
        _select_sample(population.rows, limits)
    )
    population.drop()
    sample = (
        text_metadata(docs, sanitize_text())
        .join(F.broadcast(selected.drop("n_bytes")), "text_hash")
        .distinct()
        .repartition(get_shuffle_partitions(docs.sparkSession), "text_hash")
        .select("text_hash", "label", "n_texts", features.alias("features"))
        .toArrow()
    )
    sample = sample.sort_by([("text_hash", "ascending"), ("label", "ascending")])
    pa.default_memory_pool().release_unused()
    return sample


def _select_sample(population: DataFrame, limits: SampleLimits) -> pa.Table:
    label_counts = dict(population.groupBy("label").count().take(limits.max_labels + 1))
    if len(label_counts) > limits.max_labels:
        raise ValueError(
            f"there are over {limits.max_labels} labels; raise the bound's max_labels"
        )
    n_labels = max(len(label_counts), 1)
    row_budget = max(limits.max_rows // n_labels, 1)
    byte_budget = max(limits.max_bytes // n_labels, 1)

    # Hashes are uniformly distributed, so this threshold keeps about twice each label's row budget.
    n_texts = typed_literal(label_counts, "map<string, long>")[
        F.col("label").cast("string")
    ]
    is_candidate = F.col("text_hash") / 2.0**64 + 0.5 <= (2 * row_budget + 50) / n_texts
    candidates = population.where(is_candidate).withColumn("n_texts", n_texts).toArrow()
    candidates = candidates.sort_by("text_hash")
    by_label = candidates.to_pandas().groupby("label")["n_bytes"]
    bytes_before = by_label.cumsum() - candidates["n_bytes"].to_numpy()
    return candidates.filter(
        ((by_label.cumcount() < row_budget) & (bytes_before < byte_budget)).to_numpy()
    )
