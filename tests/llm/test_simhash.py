import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fieldwatch.llm import queries, simhash
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted, prose
from tests.support import assert_same_rows, column, collect_rows, read_stored_rows


def plain_simhash(text, width=3):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_component_labels(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_near_pairs(fingerprints, max_distance=3):
    ids = list(fingerprints)
    values = np.array(list(fingerprints.values()), np.uint64)
    is_near = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return [(ids[a], ids[b]) for a, b in zip(*np.nonzero(is_near))]


def test_groups_match_brute_force(spark, sample_dir, tmp_path):
    texts = [row["text"] for row in read_stored_rows(sample_dir, "documents")]
    texts += [f"{text} and more" for text in texts[:100]]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    labels = reference_component_labels(
        fingerprints, brute_force_near_pairs(fingerprints)
    )
    expected = [
        {
            "doc_id": i,
            "fingerprint": f"{fingerprints[i]:016x}",
            "component_id": labels[i],
        }
        for i in fingerprints
    ]
    assert (
        len(set(labels.values())) < len(set(fingerprints.values())) < len(fingerprints)
    )
    assert_same_rows(
        queries.simhash_groups(spark, str(tmp_path)).select(*expected[0]), expected
    )


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a a a a b",
        prose(1, 60_002),
        prose(2, 60_003),
    ]
    actual = collect_sorted(
        documents(spark, texts).withColumn("f", simhash.fingerprint(width))
    )
    assert [row["f"] % 2**64 for row in actual] == [
        plain_simhash(text, width) for text in texts
    ]


def test_shingle_hash_matches_spark_xxhash64(spark):
    is_equal = simhash.fingerprint() == F.xxhash64("text")
    assert column(
        documents(spark, ["trois petits é"]).select(is_equal.alias("same")), "same"
    ) == [True]


@pytest.mark.parametrize(
    "max_distance, tile_size", [(1, 2048), (3, 2048), (3, 16), (5, 64), (7, 64)]
)
def test_connected_components_match_brute_force(
    spark, as_on_a_cluster, max_distance, tile_size
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, bits, max_flips):
        return value ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips))
        )

    centers = [rng.getrandbits(64) for _ in range(150)]
    values = {
        flip_random_bits(c, range(64), max_distance + 2)
        for c in centers
        for _ in range(4)
    }
    hot_bucket = [flip_random_bits(centers[0], range(24, 64), 16) for _ in range(300)]
    values |= {flip_random_bits(member, range(24, 64), 3) for member in hot_bucket * 2}
    fingerprints = {int(np.uint64(value).view(np.int64)): value for value in values}

    df = spark.createDataFrame(pa.table({"fingerprint": list(fingerprints)}))
    edges = [
        (r["a"], r["b"])
        for r in collect_rows(simhash.near_duplicate_edges(df, max_distance, tile_size))
    ]
    expected = reference_component_labels(
        fingerprints, brute_force_near_pairs(fingerprints, max_distance)
    )
    assert reference_component_labels(fingerprints, edges) == expected


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    edges_df = simhash.near_duplicate_edges(spark.range(4096).toDF("fingerprint"))
    edges = [(row["a"], row["b"]) for row in collect_rows(edges_df)]
    assert len(edges) <= 8 * 4096
    assert set(reference_component_labels(range(4096), edges).values()) == {0}


def test_edge_count_scales_linearly_for_templated_documents(spark):
    words = prose(1, 60).split()
    words[20], words[40] = "name%1$s", "code%1$s"
    docs = spark.range(20_000).withColumn(
        "text", F.format_string(" ".join(words), "id")
    )
    fingerprints = (
        docs.select("id", simhash.fingerprint().alias("fingerprint"))
        .toArrow()
        .sort_by("id")
    )
    edge_counts = []
    for size in (10_000, 20_000):
        values = np.unique(fingerprints["fingerprint"][:size])
        edges_df = simhash.near_duplicate_edges(
            spark.createDataFrame(pa.table({"fingerprint": values}))
        )
        edges = [(row["a"], row["b"]) for row in collect_rows(edges_df)]
        edge_counts.append(len(edges))
    assert edge_counts[1] <= min(2.2 * edge_counts[0], 8 * len(values))

    bits = values.view(np.uint64)
    nodes = values.tolist()
    pairs = (
        (node, neighbor)
        for i, node in enumerate(nodes)
        for neighbor in values[:i][np.bitwise_count(bits[:i] ^ bits[i]) <= 3].tolist()
    )
    assert reference_component_labels(nodes, edges) == reference_component_labels(
        nodes, pairs
    )


def test_deduplication_avoids_shuffling_text_with_few_duplicates(spark, capsys):
    simhash.drop_near_copies(documents(spark, ["same", "same", "other"])).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_tie_break_for_same_id_and_text_is_order_independent(spark):
    rows = [(1, "same", source) for source in "abcdef"]
    columns = ["doc_id", "text", "source"]
    dfs = (
        spark.createDataFrame(data, columns).coalesce(1) for data in (rows, rows[::-1])
    )
    forward_result, reversed_result = (
        collect_rows(simhash.drop_near_copies(df)) for df in dfs
    )
    assert forward_result == reversed_result and len(forward_result) == 1


def test_null_ids_and_duplicates_yield_one_row_per_group(spark, as_on_a_cluster):
    long_text = prose(1, 3000)
    short_text = prose(2, 50)
    texts = [
        long_text,
        long_text,
        f"{long_text} more",
        long_text,
        short_text,
        short_text,
        None,
        " ",
    ]
    docs = documents(spark, texts, [7, 7, 9, None, None, None, -3, 4])
    groups = collect_rows(
        simhash.near_copy_groups(docs).select("component_id", "group_size").distinct()
    )
    assert {tuple(row.values()) for row in groups} == {(7, 4), (None, 2), (-3, 2)}
    expected = documents(spark, [long_text, short_text, None], [7, None, -3])
    assert_same_rows(simhash.drop_near_copies(docs), expected)


def test_rejects_max_distance_too_large_to_guarantee_a_shared_byte(spark):
    with pytest.raises(ValueError):
        simhash.near_duplicate_edges(spark.range(1).toDF("fingerprint"), 8)
