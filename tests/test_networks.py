from collections import Counter
from functools import partial
from itertools import combinations, permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldwatch.networks import communities, queries, spread
from fieldwatch.operators import components, paths
from fieldwatch.operators.companions import companions
from fieldwatch.operators.openings import Openings
from fieldwatch.sources.scratch import materialize, scratch_table, sized_table
from fieldwatch.sources.tables import load
from tests import brute_force
from tests.support import (
    assert_same_rows,
    column,
    day,
    document,
    make_input_df,
    paper,
    repo,
    collect_rows,
    session_settings,
    read_stored_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write author and tag graphs with large overlapping groups, a hub, a chain and isolated nodes."""
    rng = Random(3)
    people = [f"p{i}" for i in range(300)]
    groups = [
        people[:120],
        people[80:160],
        people[80:160],
        people[100:140] + ["link 0"],
    ]
    groups += [["hub", f"fan {i}"] for i in range(150)]
    groups += [[f"link {i}", f"link {i + 1}"] for i in range(8)]
    groups += [rng.sample(people, rng.randint(0, 3)) for _ in range(150)]
    papers = [paper("", authors=names) for names in groups]
    papers.append(paper("", authors=["link 8"], abstract="On AI safety."))
    repos = [repo(str(i), topics=names) for i, names in enumerate(groups)]
    return write_tables(
        tmp_path_factory.mktemp("tangled"), raw_papers=papers, raw_repos=repos
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "tangled_dir"])
def network_dir(request):
    return request.getfixturevalue(request.param)


def read_author_lists(tables_dir):
    return [
        brute_force.names(row) for row in read_stored_rows(tables_dir, "raw_papers")
    ]


def coauthors(tables_dir):
    author_lists = read_author_lists(tables_dir)
    return brute_force.union_by_key(
        (name, names - {name}) for names in author_lists for name in names
    )


def test_coauthor_groups_match_connected_components(spark, network_dir):
    expected = [
        {"author": author, "group_name": min(group), "group_size": len(group)}
        for group in brute_force.connected_components(read_author_lists(network_dir))
        for author in group
    ]
    assert_same_rows(queries.coauthor_groups(spark, network_dir), expected)


def test_connected_components_converge_quickly_on_partitioned_chain_and_hub(
    spark, monkeypatch
):
    node_id = F.col("id")
    chain_df = spark.range(2000).select(node_id.alias("a"), (node_id + 1).alias("b"))
    hub_df = spark.range(5000, 7000).select(F.lit(4999), node_id)
    edges_df = (
        chain_df.union(hub_df)
        .select(*[F.col(endpoint).cast("string") for endpoint in "ab"])
        .repartition(8)
    )

    write_calls = []
    original_write = components.scratch_table
    monkeypatch.setattr(
        components,
        "scratch_table",
        lambda *a, **k: write_calls.append(1) or original_write(*a, **k),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        labels = collect_rows(components.connected_components(edges_df))
    actual = brute_force.union_by_key(
        (row["component"], [int(row["node"])]) for row in labels
    )
    assert sorted(actual.values(), key=min) == [
        set(range(2001)),
        set(range(4999, 7000)),
    ]
    assert len(labels) == 4002 and len(write_calls) < 25


def test_shared_group_counts_are_exact(spark):
    rng = Random(5)
    groups = [rng.sample("abcdefghijklmnop", rng.randint(1, 9)) for _ in range(14)]
    rows = [
        (group_id, member)
        for group_id, members in enumerate(groups)
        for member in members
    ]
    network = companions(
        spark.createDataFrame(rows, "group int, member string"), small_group=5
    )
    pair_counts = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    for min_shared in (1, 3):
        actual = {
            (row.member, row.other): row.n_shared
            for row in network.sharing(min_shared).collect()
        }
        assert actual == {pair: n for pair, n in pair_counts.items() if n >= min_shared}


def test_leading_partners_include_top_scoring_neighbor_for_any_ranking(spark):
    rng = Random(6)
    groups = [rng.sample(range(40), rng.randint(2, 20)) for _ in range(8)]
    rows = [
        (group_id, member)
        for group_id, members in enumerate(groups)
        for member in members
    ]
    network = companions(
        spark.createDataFrame(rows, "group int, member int"), small_group=5
    )
    ranks = {member: rng.random() for member in range(40)}
    pair_counts = Counter(
        pair for members in groups for pair in permutations(members, 2)
    )

    def get_top_neighbors(edges):
        scores_by_member = brute_force.union_by_key(
            (a, [(n - 3 * ranks[b], b)]) for a, b, n in edges
        )
        return {member: max(scores) for member, scores in scores_by_member.items()}

    result_df = network.leading_partners(
        spark.createDataFrame(ranks.items(), ["member", "rank"])
    )
    assert get_top_neighbors(result_df.collect()) == get_top_neighbors(
        (*pair, n) for pair, n in pair_counts.items()
    )


def test_large_group_produces_one_cohort_and_no_pairs(spark):
    members_df = spark.range(100_000).select(
        F.lit(1).alias("group"), F.col("id").alias("member")
    )
    network = companions(materialize(members_df))
    assert network.cohorts.select("cohort").distinct().count() == 1
    assert network.pairs.count() == 0


def get_totals_by_member(network):
    totals_df = network.sum_over_met(network.cohorts.withColumn("value", F.lit(1)))
    return dict(
        network.cohorts.join(totals_df, "cohort").select("member", "total").collect()
    )


def test_group_spanning_many_cohorts_produces_no_pairs(spark):
    members_df = spark.range(50_000).toDF("member")
    global_group_df = members_df.withColumn("group", F.lit(-1))
    subgroups_df = members_df.withColumn("group", F.col("member") % 1000)
    network = companions(materialize(global_group_df.union(subgroups_df)))
    assert network.pairs.count() == 0
    assert set(get_totals_by_member(network).values()) == {50_000}


def test_rows_written_scale_linearly_with_members_of_overlapping_groups(
    spark, monkeypatch
):
    rows_written = Counter()
    for n in (2000, 4000):
        is_member = np.random.default_rng(1).random((20, n)) < 0.3
        table = pa.table(
            dict(zip(["group", "member"], map(np.array, np.nonzero(is_member))))
        )

        def materialize_and_count(df, n=n):
            rows_written[n] += (materialized := scratch_table(df)).n_rows
            return materialized.rows

        monkeypatch.setattr(
            "fieldwatch.operators.companions.materialize", materialize_and_count
        )
        neighborhood_sizes = (is_member.T.astype(np.float32) @ is_member > 0).sum(
            axis=1
        )
        expected = {
            member: total for member, total in enumerate(neighborhood_sizes) if total
        }
        assert (
            get_totals_by_member(companions(spark.createDataFrame(table))) == expected
        )
    assert rows_written[4000] < 2.1 * rows_written[2000]


def test_storage_for_low_overlap_large_groups_is_bounded_by_neighbor_count(
    spark, monkeypatch
):
    rng = Random(7)
    large_groups = [set(rng.sample(range(6000), 40)) for _ in range(300)]
    small_groups = [rng.sample(sorted(members), 2) + [6000] for members in large_groups]
    small_groups += [rng.sample(range(6000), 2) for _ in range(300)]
    rows = [
        (group_id, member)
        for group_id, members in enumerate(large_groups + small_groups)
        for member in members
    ]
    network = companions(spark.createDataFrame(rows, "group int, member int"))
    bytes_written = []

    def materialize_and_record_size(df):
        bytes_written.append((materialized := sized_table(df)).metrics["n_bytes"])
        return materialized.rows

    monkeypatch.setattr(
        "fieldwatch.operators.companions.materialize", materialize_and_record_size
    )
    assert {
        (row.member, row.other): row.n_large for row in network.pairs.collect()
    } == {
        pair: sum(members.issuperset(pair) for members in large_groups)
        for small_group in small_groups
        for pair in permutations(small_group, 2)
    }
    adjacency = brute_force.union_by_key(
        (member, members) for members in large_groups for member in members
    )
    assert get_totals_by_member(network) == {
        member: len(neighbors) for member, neighbors in adjacency.items()
    }
    assert sum(bytes_written) < 4 * sum(map(len, adjacency.values()))


@pytest.mark.parametrize(("length", "width"), [(3000, 2), (300, 3)])
def test_nearest_seeds_converges_quickly_on_chain_seeded_at_both_ends(
    spark, monkeypatch, length, width
):
    names = [f"{i:04}" for i in range(length + 1)]
    rows = [(i, name) for i in range(length) for name in names[i : i + width]] + [
        (-1, "alone")
    ]
    memberships_df = spark.createDataFrame(rows, "group int, member string")
    seeds_df = spark.createDataFrame([names[:1], names[-1:]], "member string")
    bypass_calls, original_bypass = [], paths._bypass
    monkeypatch.setattr(
        paths, "_bypass", lambda *a: bypass_calls.append(1) or original_bypass(*a)
    )

    def count_hops(distance):
        return -(-distance // (width - 1))

    result = paths.nearest_seeds(materialize(memberships_df), seeds_df, 2).collect()
    assert sorted(map(tuple, result)) == [
        (name, *min((count_hops(i), names[0]), (count_hops(length - i), names[-1])))
        for i, name in enumerate(names)
    ]
    assert len(bypass_calls) < 30


def test_influence_matches_exact_pagerank_within_tolerance(spark, network_dir):
    adjacency = coauthors(network_dir)
    index = {name: i for i, name in enumerate(adjacency)}
    n = len(index)
    transition = np.zeros((n, n))
    for name, neighbors in adjacency.items():
        transition[
            [index[neighbor] for neighbor in neighbors or index], index[name]
        ] = 1 / len(neighbors or index)
    exact_pagerank = np.linalg.solve(
        np.eye(n) - 0.85 * transition, np.full(n, 0.15 / n)
    )

    result = queries.author_influence(spark, network_dir).collect()
    assert sorted((row.author, row.n_coauthors) for row in result) == sorted(
        (name, len(neighbors)) for name, neighbors in adjacency.items()
    )
    assert {row.author: row.influence for row in result} == pytest.approx(
        dict(zip(index, exact_pagerank)), rel=1e-3
    )
    assert sum(row.influence for row in result) == pytest.approx(1, abs=1e-9)


def test_hub_pagerank_is_correct_when_its_edges_are_split(
    spark, tmp_path, as_on_a_cluster
):
    papers = [paper("", authors=["hub", f"fan {i}"]) for i in range(9)]
    result = queries.author_influence(
        spark, write_tables(tmp_path, raw_papers=papers)
    ).collect()
    hub_pagerank = (1 + 0.85 * 9) / (1 + 0.85) / 10
    expected = [(1 - hub_pagerank) / 9] * 9 + [hub_pagerank]
    assert sorted(row.influence for row in result) == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize("plain_steps", [0, paths.MAX_BFS_STEPS])
def test_distances_match_breadth_first_search(
    spark, network_dir, monkeypatch, plain_steps
):
    search = partial(paths.nearest_seeds, plain_steps=plain_steps)
    monkeypatch.setattr("fieldwatch.networks.coauthors.nearest_seeds", search)
    adjacency = coauthors(network_dir)
    frontier = {
        name: name
        for row in read_stored_rows(network_dir, "raw_papers")
        if any(
            brute_force.has_word(row[field], "ai safety")
            for field in ("title", "abstract")
        )
        for name in brute_force.names(row)
    }
    visited, hops = {}, 0
    while frontier:
        visited |= {name: (hops, seed) for name, seed in frontier.items()}
        candidates = [
            (neighbor, [seed])
            for name, seed in frontier.items()
            for neighbor in adjacency[name]
        ]
        frontier = {
            n: min(seeds)
            for n, seeds in brute_force.union_by_key(candidates).items()
            if n not in visited
        }
        hops += 1

    result = queries.collaboration_distance(spark, network_dir).collect()
    assert sorted(map(tuple, result)) == sorted(
        (n, *visited.get(n, (None, None))) for n in adjacency
    )


def extract_normalized_urls(row):
    tokens = (row["body_text"] or "").lower().split()
    urls = [token for token in tokens if token.startswith(("http://", "https://"))]
    stripped_urls = {
        url.rstrip(".,)/") for url in [*urls, (row["url"] or "").lower()]
    } - {""}
    return {
        brute_force.strip_version(url) if "/abs/" in url else url
        for url in stripped_urls
    }


def test_project_families_are_connected_by_shared_urls(spark, tables_dir):
    rows = [
        row for row in read_stored_rows(tables_dir, "research_docs") if row["source_id"]
    ]
    sources = brute_force.union_by_key((row["doc_id"], [row["source"]]) for row in rows)
    expected = []
    for component in brute_force.connected_components(
        {(row["doc_id"],)} | extract_normalized_urls(row) for row in rows
    ):
        doc_ids = [node[0] for node in component if isinstance(node, tuple)]
        source_counts = Counter(
            source for doc_id in doc_ids for source in sources[doc_id]
        )
        family = {
            "family_id": min(doc_ids),
            "n_papers": source_counts["arxiv"],
            "n_repos": source_counts["github"],
        }
        expected += [{"doc_id": doc_id, **family} for doc_id in doc_ids]
    assert_same_rows(queries.project_families(spark, tables_dir), expected)


def test_prefix_filter_keeps_all_urls_and_drops_most_other_tokens(spark):
    urls = [f"{prefix}{n}" for prefix in ("", "é", "]", "\\", "😀") for n in range(200)]
    prefix_filter = Openings.of(
        spark.createDataFrame([[url] for url in urls], "url string"), "url"
    )
    text = " ".join([*urls, *map(str, range(1000, 6000))])
    candidates = spark.range(1).select(prefix_filter.pieces_of(F.lit(text))).first()[0]
    assert set(urls) <= set(candidates) and len(candidates) < len(urls) + 150


def reference_keyword_spread(tables_dir):
    keywords = {
        row["keyword"].lower() for row in read_stored_rows(tables_dir, "topic_terms")
    }
    papers = [
        (
            row["published_at"],
            brute_force.names(row),
            f"{row['title'] or ''} {row['body_text'] or ''} arxiv",
        )
        for row in read_stored_rows(tables_dir, "research_docs")
        if row["source"] == "arxiv"
        and row["source_id"]
        and row["published_at"]
        and row["authors"]
    ]
    for keyword in keywords:
        mentions = [
            paper[:2] for paper in papers if brute_force.has_word(paper[2], keyword)
        ]
        mention_times = brute_force.union_by_key(
            (name, [ts]) for ts, names in mentions for name in names
        )
        adopted_at, chains = {
            name: min(times) for name, times in mention_times.items()
        }, {}
        for author in sorted(adopted_at, key=adopted_at.get):
            prior_adopters = [
                (adopted_at[coauthor], coauthor)
                for ts, names, _ in papers
                if author in names
                for coauthor in names & adopted_at.keys()
                if adopted_at[coauthor] <= ts <= adopted_at[author]
                and adopted_at[coauthor] < adopted_at[author]
            ]
            parent = min(prior_adopters, default=(None, None))[1]
            chains[author] = (
                (parent, chains[parent][1], chains[parent][2] + 1)
                if parent
                else (None, author, 0)
            )
        reach_by_origin = Counter(origin for _, origin, _ in chains.values())
        for author, chain in chains.items():
            yield keyword, author, adopted_at[author], *chain, reach_by_origin[chain[1]]


def test_keyword_spread_matches_brute_force_reference(spark, tables_dir):
    expected = sorted(reference_keyword_spread(tables_dir))
    assert any(row[3] for row in expected)
    result = collect_rows(queries.keyword_spread(spark, tables_dir))
    assert sorted(tuple(row.values()) for row in result) == expected


def test_adoption_chains_handle_long_chain_and_large_author_list(
    spark, as_on_a_cluster
):
    author_lists = [["a0"], *([f"a{n}", f"a{n + 1}"] for n in range(100))]
    author_lists.append(["a100", *(f"crowd{n}" for n in range(20_000))])
    rows = [
        document(f"arxiv:{n}", title="Agent", authors=names, published_at=day(n))
        for n, names in enumerate(author_lists)
    ]
    result_df = spread.adoption_chains(
        make_input_df(spark, "research_docs", rows), {"agents": ["agent"]}
    )
    assert Counter(column(result_df, "hops")) == dict.fromkeys(range(101), 1) | {
        101: 20_000
    }
    assert result_df.select("origin", "n_reached").distinct().collect() == [
        ("a0", 20_101)
    ]


def read_tag_sets(tables_dir):
    return list(
        filter(
            None,
            brute_force.tags_by_repo(
                read_stored_rows(tables_dir, "raw_repos")
            ).values(),
        )
    )


def test_frequent_tag_sets_match_apriori_reference(spark, tables_dir):
    baskets = read_tag_sets(tables_dir)
    expected, frequent_itemsets = [], [()]
    while frequent_itemsets:
        counts = Counter(
            (*prefix, tag)
            for prefix in frequent_itemsets
            for basket in baskets
            if basket.issuperset(prefix)
            for tag in basket
            if not prefix or tag > prefix[-1]
        )
        frequent_itemsets = [
            tags for tags, n in counts.items() if n >= 3 and n >= len(baskets) / 200
        ]
        expected += [
            {
                "tags": list(tags),
                "n_repos": counts[tags],
                "support": counts[tags] / len(baskets),
            }
            for tags in frequent_itemsets
            if len(tags) > 1
        ]
    assert any(len(row["tags"]) > 2 for row in expected)
    assert_same_rows(queries.frequent_tag_sets(spark, tables_dir), expected)


class TagGraph:
    def __init__(self, baskets):
        self.weights = Counter(
            pair for basket in baskets for pair in permutations(basket, 2)
        )

    def shares(self, labels):
        """Return the fraction of total edge weight per community pair and per community."""
        pair_weights = Counter()
        volumes = Counter()
        total_weight = self.weights.total()
        for (a, b), weight in self.weights.items():
            pair_weights[labels[a], labels[b]] += weight / total_weight
            volumes[labels[a]] += weight / total_weight
        return pair_weights, volumes

    def modularity(self, labels):
        pair_weights, volumes = self.shares(labels)
        return sum(
            pair_weights[community, community] - volume**2
            for community, volume in volumes.items()
        )

    def best_merge(self, labels):
        pair_weights, volumes = self.shares(labels)
        gains = [
            2 * (w - volumes[a] * volumes[b])
            for (a, b), w in pair_weights.items()
            if a != b
        ]
        return max(gains, default=0)

    def heaviest_join_labels(self):
        edges_by_tag = brute_force.union_by_key(
            (a, [(-w, b)]) for (a, b), w in self.weights.items()
        )
        clusters = brute_force.connected_components(
            {tag, min(edges)[1]} for tag, edges in edges_by_tag.items()
        )
        return {tag: min(cluster) for cluster in clusters for tag in cluster}


def test_community_modularity_beats_heaviest_edge_baseline_and_merges_converge(
    spark, network_dir
):
    baskets = read_tag_sets(network_dir)
    result = queries.tag_communities(spark, network_dir).collect()
    tag_counts = Counter(tag for basket in baskets for tag in basket)
    assert sorted((row.tag, row.n_repos) for row in result) == sorted(
        tag_counts.items()
    )
    tags_by_community = brute_force.union_by_key(
        (row.community, [row.tag]) for row in result
    )
    assert all(community == min(tags) for community, tags in tags_by_community.items())

    graph = TagGraph(baskets)
    labels = {row.tag: row.community for row in result}
    assert (
        graph.modularity(labels)
        >= graph.modularity(graph.heaviest_join_labels()) - 1e-12
    )
    assert graph.best_merge(labels) <= 0.01


def test_communities_are_independent_of_small_group_threshold(spark, sample_dir):
    repos_df = load(spark, sample_dir, "raw_repos")
    assert_same_rows(
        *(communities.research_areas(repos_df, threshold) for threshold in (2, 32))
    )


def test_single_tag_repos_do_not_change_community_assignments(spark, sample_dir):
    repos_df = load(spark, sample_dir, "raw_repos")
    single_tag_df = repos_df.withColumn("tag", F.explode("topics")).withColumns(
        {"id": F.concat("id", F.lit("-"), "tag"), "topics": F.array("tag")}
    )
    input_dfs = repos_df, repos_df.unionByName(single_tag_df.drop("tag"))
    assert_same_rows(
        *(communities.research_areas(df).drop("n_repos") for df in input_dfs)
    )


def test_merges_communities_when_single_tag_moves_reach_local_optimum(spark):
    strong_pairs = [
        [f"{area}{pair}", f"{area}{pair + 1}"] for area in "abcd" for pair in (0, 2)
    ] * 5
    weak_cliques = [[f"{area}{n}" for n in range(4)] for area in "abcd"]
    repos = [
        repo(str(n), topics=tags)
        for n, tags in enumerate(strong_pairs + weak_cliques + [["alone"]])
    ]
    result = communities.research_areas(
        make_input_df(spark, "raw_repos", repos)
    ).collect()
    assert Counter(row.community for row in result) == {
        "a0": 4,
        "b0": 4,
        "c0": 4,
        "d0": 4,
        "alone": 1,
    }
