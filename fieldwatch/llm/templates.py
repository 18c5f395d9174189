"""Infer each host's page template and use it to extract the main content.

The method follows ExAlg (Arasu and Garcia-Molina, 2003):

1. A token's occurrence vector holds its count on each page of a host. Frequent tokens with equal
   vectors form an equivalence class: they come from the same part of the template.
2. A class is valid if its tokens appear in a consistent order and it nests with the other classes.
3. The nested valid classes form the template. Its static text is boilerplate, and the content
   between its tokens fills the slots.
4. Slot statistics averaged over the host's pages determine which slots hold the article.

Occurrence vectors are never materialized. Each is represented by a random projection, the sum of
the page hash over all occurrences, which is partially aggregated before the shuffle. Every page
therefore contributes without a host's pages being collected into one task. Each page is parsed
once, into a table that all steps read.
"""

from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fieldwatch.llm import slots
from fieldwatch.llm.articles import extract_article_text
from fieldwatch.llm.batches import map_text_chunks
from fieldwatch.llm.host_tables import map_pages
from fieldwatch.llm.markup import parse
from fieldwatch.llm.stored_pages import STORED_PAGE_SCHEMA, deserialize_page, stored
from fieldwatch.llm.urls import extract_host
from fieldwatch.operators.lookups import skew_join
from fieldwatch.session import default_settings
from fieldwatch.sources.scratch import ScratchTable, materialize, sized_table

MIN_PAGES = 2
MIN_SHARE = 0.3

# Minimum fraction of a class's pages on which it is ordered and nested. Others may be truncated.
_MIN_VALID_SHARE = 0.9
# Parsed pages contain the full text, which the default codec compresses poorly.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

_SLOT_FIELDS_DDL = ", ".join(f"{name}: long" for name in slots.SlotStats._fields)
_OCCURRENCES_TYPE = (
    f"array<struct<key: long, support: long, order: long, {_SLOT_FIELDS_DDL}>>"
)


class _EquivalenceClass(NamedTuple):
    support: int
    vector: int


def extract_main_text(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` per row, with one line per block.

    Character references are decoded and whitespace is collapsed. Null or empty HTML yields ''. A
    page with no host, or the only page of its host, is scored using only its own text.
    """

    def extract_text(page: dict, template: dict[int, slots.SlotStats]) -> str:
        return extract_article_text(*deserialize_page(page), template)

    with default_settings(pages.sparkSession, _COMPRESSION_CONF):
        parsed_pages = materialize(parse_pages(pages))
    templates = infer_templates(parsed_pages, min_pages, min_share)
    texts = map_pages(parsed_pages, templates, slots.SlotStats, extract_text, "string")
    return texts.select("page_id", "url", F.col("result").alias("text"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `host` and the parsed `page` per row."""

    def parse_chunk(chunk: pa.Array) -> list[tuple]:
        return [stored(parse(html)) for html in chunk.to_pylist()]

    html_df = pages.select("page_id", "url", F.col("html").alias("text"))
    page = map_text_chunks(parse_chunk, STORED_PAGE_SCHEMA).alias("page")
    return html_df.select("page_id", "url", extract_host("url").alias("host"), page)


def infer_templates(
    parsed_pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> ScratchTable:
    """Infer one template per `host`: a map from its `tokens` to their average `SlotStats`.

    A token is frequent if it appears on at least `min_pages` pages and `min_share` of its host's
    pages, so a template is never larger than the host's average page divided by `min_share`.
    """
    outline = F.struct(*(f"page.{name}" for name in slots.Outline._fields)).alias(
        "page"
    )
    outlines = parsed_pages.filter("host != ''").select("page_id", "host", outline)
    classes = sized_table(equivalence_classes(outlines, min_pages, min_share))
    means = [F.avg(name).cast("float").alias(name) for name in slots.SlotStats._fields]
    valid_tokens = (
        map_pages(
            outlines, classes, _EquivalenceClass, _valid_occurrences, _OCCURRENCES_TYPE
        )
        .select("host", F.inline("result"))
        .groupBy("host", "key", "support", "order")
        .agg(F.count("*").alias("n_sound"), F.struct(*means).alias("slot"))
        .filter(F.col("n_sound") >= _MIN_VALID_SHARE * F.col("support"))
    )
    tokens = F.map_from_entries(F.collect_list(F.struct("key", "slot"))).alias("tokens")
    templates = sized_table(valid_tokens.groupBy("host").agg(tokens))
    classes.drop()
    return templates


def equivalence_classes(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return, per host, a map from its frequent `tokens` to their class (`support`, `vector`).

    Classes without a tag are dropped: they are frequently repeated text, not part of the template.
    """
    page_hash = F.hash("page_id", "page.keys").alias("page_hash")
    tokens = F.inline(F.arrays_zip("keys", "kinds", "is_first"))
    is_tag = (F.col("kinds") <= slots.END).alias("is_tag")
    vectors = (
        outlines.select("host", page_hash, "page.keys", "page.kinds", "page.is_first")
        .select("host", "page_hash", tokens)
        .groupBy("host", F.col("keys").alias("key"), is_tag)
        .agg(
            F.count_if("is_first").alias("support"), F.sum("page_hash").alias("vector")
        )
        .filter(F.col("support") >= min_pages)
    )
    page_counts = outlines.groupBy("host").agg(F.count("*").alias("n_pages"))
    member = F.struct("key", F.struct("support", "vector"))
    return (
        skew_join(vectors, page_counts, "host", spread_by="key")
        .filter(F.col("support") >= min_share * F.col("n_pages"))
        .groupBy("host", "support", "vector")
        .agg(F.collect_list(member).alias("members"), F.max("is_tag").alias("has_tag"))
        .filter("has_tag")
        .groupBy("host")
        .agg(F.map_from_entries(F.flatten(F.collect_list("members"))).alias("tokens"))
    )


def _valid_occurrences(
    outline: dict, class_of: dict[int, _EquivalenceClass]
) -> list[tuple[int, ...]]:
    """Return slot statistics for the tokens of each class that is ordered and nested on the page."""
    keys = outline["keys"]
    sequences = defaultdict(list)
    for key in filter(class_of.__contains__, keys):
        sequences[class_of[key]].append(key)
    orders = {}
    for eq_class, sequence in sequences.items():
        order = list(dict.fromkeys(sequence))
        if sequence == order * (len(sequence) // len(order)):
            orders[eq_class] = order
    _drop_crossing_classes(
        [(key, class_of[key]) for key in keys if key in class_of], orders
    )

    template_keys = {key for order in orders.values() for key in order}
    slot_stats = slots.compute_slot_stats(slots.Outline(**outline), template_keys)
    occurrences = []
    for eq_class, order in orders.items():
        order_hash = xxh3_64_intdigest(repr(order).encode()) >> 1
        occurrences += [
            (k, eq_class.support, order_hash, *slot_stats.get(k, slots.EMPTY_SLOT))
            for k in order
        ]
    return occurrences


def _drop_crossing_classes(
    tokens: list[tuple[int, tuple]], orders: dict[tuple, list[int]]
) -> None:
    """Remove from `orders` each class that starts in a slot of another class but does not end there."""
    open_classes: list[tuple] = []
    for key, eq_class in tokens:
        if eq_class in orders:
            if key == orders[eq_class][0]:
                open_classes.append(eq_class)
            while open_classes[-1] != eq_class:
                del orders[open_classes.pop()]
            if key == orders[eq_class][-1]:
                open_classes.pop()
