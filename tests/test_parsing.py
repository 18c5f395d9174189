"""Tests for parsing responses into raw rows. The malformed payloads are synthetic."""

import json
from datetime import UTC, datetime
from random import Random
from xml.sax.saxutils import escape

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldwatch.functions.times import parse_timestamp
from tests.support import column

ENTRY_XML = "<entry><id>1</id></entry>"


texts = st.text(
    st.characters(exclude_categories=["Cs", "Cc", "Cn"])
    | st.sampled_from("\n\t<&\"'\\")
)


def test_parse_timestamp_accepts_iso_8601_and_defaults_to_utc(spark):
    expected = {
        "2024-03-01T23:30:00-05:00": datetime(2024, 3, 2, 4, 30, tzinfo=UTC),
        "2024-03-01T23:30+0100": datetime(2024, 3, 1, 22, 30, tzinfo=UTC),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        "20240301T233005Z": datetime(2024, 3, 1, 23, 30, 5, tzinfo=UTC),
        "\n2024-03-01 01:02:03.25Z ": datetime(
            2024, 3, 1, 1, 2, 3, 250_000, tzinfo=UTC
        ),
        "2024-03-01": datetime(2024, 3, 1, tzinfo=UTC),
    } | dict.fromkeys(
        ["2025-02-30T08:15:00Z", "2024-03-01T25:00:00Z", "10:30", "now", "", None]
    )
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    timestamps = column(input_df.withColumn("at", parse_timestamp(F.col("text"))), "at")
    assert dict(zip(expected, timestamps)) == expected
