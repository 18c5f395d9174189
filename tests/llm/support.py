"""Test helpers for building small document and page DataFrames."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import Rows, collect_rows

# Synthetic texts covering edge cases in word, letter and whitespace classification.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "one",
    "Two Words",
    "ÉCOLE École école İstanbul ſ K",
    "no\xa0break em\x1cseparator\x85next\x00null",
    "日本語のテキスト 😀 emoji 𝒜stral",
    "1234 5678 !!! ???",
    "it's we'LL 'tis ''s don't\n\n  x",
]


def documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    texts = pa.array(texts, pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def pages(spark: SparkSession, rows: list[tuple[str | None, str | None]]) -> DataFrame:
    url, html = (pa.array([row[i] for row in rows], pa.string()) for i in range(2))
    page_id = pa.array(range(len(rows)), pa.int64())
    return spark.createDataFrame(
        pa.table({"page_id": page_id, "url": url, "html": html})
    )


def prose(seed: int, n_words: int, letters: str = "aeioubdklmnrst") -> str:
    """Generate a text of random words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_sorted(df: DataFrame) -> Rows:
    """Collect the rows and sort them by the first column, which holds the ID."""
    return sorted(collect_rows(df), key=lambda row: row[df.columns[0]])
