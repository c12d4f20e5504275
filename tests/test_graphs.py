"""Tests for graph and similarity algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corkboard.analytics import tags
from corkboard.operators import communities, pagerank, similarity
from corkboard.operators.components import connected_components
from corkboard.operators.cooccurrence import STRIP_WIDTH, count_cooccurrences
from corkboard.plans.inputs import RECORDS, SERVED
from corkboard.plans.media import repost_clusters
from corkboard.plans.tags import related_pins, tag_communities, tag_rank
from corkboard.schemas import EXPORTED_PIN_SCHEMA
from tests.support import (
    assert_rows_equal,
    make_df,
    normalize_key,
    load,
    served,
    parse_tag_set,
)


def make_pins_with_tags(tag_sets):
    return [
        served(n, tag_list=",".join(map(str, tag_set)))
        for n, tag_set in enumerate(tag_sets)
    ]


def count_tag_pairs(pins):
    tag_lists = (sorted(parse_tag_set(row["tag_list"])) for row in pins)
    return Counter(pair for tag_list in tag_lists for pair in combinations(tag_list, 2))


def reference_components(nodes, edges):
    """Return each node with the minimum node ID and size of its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def test_cooccurrence_counts_span_strip_boundaries(spark):
    sizes = [
        0,
        1,
        2,
        2,
        STRIP_WIDTH,
        STRIP_WIDTH + 1,
        STRIP_WIDTH + 2,
        3 * STRIP_WIDTH + 5,
    ]
    tag_sets = [[str(n) for n in range(size)] for size in sizes]
    counts_df = count_cooccurrences(
        make_df(spark, {"s": "array<string>"}, zip(tag_sets)), F.col("s")
    )
    assert_rows_equal(
        counts_df,
        [
            (*pair, n)
            for pair, n in count_tag_pairs(make_pins_with_tags(tag_sets)).items()
        ],
    )


def test_connected_components_on_ordered_and_shuffled_chains(spark):
    shuffled_nodes = random.Random(5).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled_nodes),
        *combinations(range(500, 505), 2),
    ]
    components_df = connected_components(
        make_df(spark, {"a": "int", "b": "int"}, edges)
    )
    assert_rows_equal(
        components_df,
        reference_components({node for edge in edges for node in edge}, edges),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_connected_components_with_hub_nodes(spark):
    edges = [(50, n) for n in range(100) if n != 50] + [
        (999, n) for n in range(99, 160)
    ]
    components_df = connected_components(
        make_df(spark, {"a": "int", "b": "int"}, edges)
    )
    assert_rows_equal(components_df, [(node, 0, 161) for node in [*range(160), 999]])


def test_repost_clusters(spark, awkward_dir):
    pin_ids = set()
    pin_ids_by_content = defaultdict(list)
    for row in load(RECORDS, awkward_dir):
        if key := normalize_key(row["unique_id"]):
            pin_ids.add(key)
            if (row["image_src"] or "").startswith("https"):
                pin_ids_by_content[row["image_src"]].append(key)
            if row["title"] and row["description"]:
                pin_ids_by_content[row["title"], row["description"]].append(key)
    edges = [edge for group in pin_ids_by_content.values() for edge in pairwise(group)]
    assert_rows_equal(
        repost_clusters(spark, str(awkward_dir)), reference_components(pin_ids, edges)
    )


def assert_pagerank(rows, pins):
    weights = count_tag_pairs(pins)
    tag_index = {
        tag: n for n, tag in enumerate({tag for pair in weights for tag in pair})
    }
    adjacency = np.zeros((len(tag_index), len(tag_index)))
    for (a, b), weight in weights.items():
        adjacency[tag_index[a], tag_index[b]] = adjacency[
            tag_index[b], tag_index[a]
        ] = weight
    coefficients = np.eye(len(tag_index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(tag_index), 0.15 / len(tag_index))
    )

    assert sorted(row.tag for row in rows) == sorted(tag_index)
    for row in rows:
        assert row.n_neighbours == np.count_nonzero(adjacency[tag_index[row.tag]])
        assert row.score == pytest.approx(scores[tag_index[row.tag]], rel=1e-7)


def test_tag_rank_solves_pagerank_equations(spark, awkward_dir):
    assert_pagerank(
        tag_rank(spark, str(awkward_dir)).collect(), load(SERVED, awkward_dir)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_tag_rank_handles_hub_node_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "MAX_BROADCAST_NODES", 0)
    pins = make_pins_with_tags(
        [*(("hub", n) for n in range(40)), ("x", "y"), ("alone",)]
    )
    assert_pagerank(
        tags.compute_tag_pagerank(make_df(spark, EXPORTED_PIN_SCHEMA, pins)).collect(),
        pins,
    )


def modularity(weights, community_by_tag):
    total_weight = sum(weights.values())
    volumes = Counter()
    for pair, weight in weights.items():
        for tag in pair:
            volumes[community_by_tag[tag]] += weight
    internal_weight = sum(
        weight
        for (a, b), weight in weights.items()
        if community_by_tag[a] == community_by_tag[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def test_communities_are_connected_with_higher_modularity_than_categories(
    spark, data_root
):
    pins = load(SERVED, data_root / "sf0.01")
    weights = {
        pair: weight for pair, weight in count_tag_pairs(pins).items() if weight >= 3
    }
    result_df = tag_communities(spark, str(data_root / "sf0.01"))
    community_by_tag = {row.tag: row.community for row in result_df.collect()}
    internal_edges = [
        (a, b) for a, b in weights if community_by_tag[a] == community_by_tag[b]
    ]
    assert_rows_equal(
        result_df,
        reference_components({tag for pair in weights for tag in pair}, internal_edges),
    )

    category_counts = defaultdict(Counter)
    for row in pins:
        for tag in parse_tag_set(row["tag_list"]):
            category_counts[tag][row["category"]] += 1
    top_category_by_tag = {
        tag: counts.most_common(1)[0][0] for tag, counts in category_counts.items()
    }
    assert modularity(weights, community_by_tag) > modularity(
        weights, top_category_by_tag
    )


def test_bridged_cliques_and_isolated_pairs_form_separate_communities(spark):
    cliques = ["abcd", "wxyz", "mn", "pq"]
    pins_df = make_df(
        spark,
        EXPORTED_PIN_SCHEMA,
        make_pins_with_tags([*cliques, "dw"] * 3 + ["ax"] * 2),
    )
    expected = [(tag, clique[0], len(clique)) for clique in cliques for tag in clique]
    assert_rows_equal(tags.detect_tag_communities(pins_df), expected)


def test_community_detection_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(communities, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        tags.detect_tag_communities(
            make_df(
                spark, EXPORTED_PIN_SCHEMA, make_pins_with_tags(["abcd", "wxyz"] * 3)
            )
        )


def check_related_and_get_recall(rows, pins):
    """Check rows against exact Jaccard similarities and return recall, with up to five matches per pin."""
    tag_sets = {row["unique_id"]: parse_tag_set(row["tag_list"]) for row in pins}
    expected_scores = {
        (a, b): len(tag_sets[a] & tag_sets[b]) / len(tag_sets[a] | tag_sets[b])
        for a, b in permutations(
            [key for key in tag_sets if len(tag_sets[key]) >= 3], 2
        )
        if 3 * len(tag_sets[a] & tag_sets[b]) >= len(tag_sets[a]) + len(tag_sets[b])
    }
    assert len(set(rows)) == len(rows)
    assert all(
        expected_scores[row.unique_id, row.related_id] == row.similarity for row in rows
    )
    assert max(Counter(row.unique_id for row in rows).values()) <= 5
    return len(rows) / sum(
        min(n, 5) for n in Counter(a for a, _ in expected_scores).values()
    )


def test_related_pins_full_recall_on_sample(spark, data_root):
    rows = related_pins(spark, str(data_root / "sf0.01")).collect()
    assert check_related_and_get_recall(rows, load(SERVED, data_root / "sf0.01")) == 1


@pytest.mark.usefixtures("as_if_huge")
def test_full_recall_for_short_duplicate_and_near_duplicate_tag_lists(spark):
    rng = random.Random(9)
    short_lists = [rng.sample(range(26), rng.randint(1, 12)) for _ in range(150)]
    duplicates = [("a", "b", "c")] * 60
    near_duplicates = [[*range(100, 130), f"own{n}"] for n in range(60)]
    pins = make_pins_with_tags(short_lists + duplicates + near_duplicates)
    rows = tags.find_pins_with_similar_tags(
        make_df(spark, EXPORTED_PIN_SCHEMA, pins)
    ).collect()
    assert check_related_and_get_recall(rows, pins) == 1


def test_long_tag_lists_match_at_exact_similarity_threshold(spark):
    tag_lists = []
    for pair_id in range(100):
        all_tags = [f"{pair_id}-{n}" for n in range(2 * (7 + pair_id % 40))]
        tag_lists += [all_tags, all_tags[: len(all_tags) // 2]]
    rows = tags.find_pins_with_similar_tags(
        make_df(spark, EXPORTED_PIN_SCHEMA, make_pins_with_tags(tag_lists))
    ).collect()
    assert check_related_and_get_recall(rows, make_pins_with_tags(tag_lists)) == 1


@pytest.mark.parametrize(("n_own", "n_partners"), [(5, 0), (4, 5)])
def test_candidate_count_scales_linearly_near_similarity_threshold(
    spark, monkeypatch, n_own, n_partners
):
    original_checked = similarity._checked
    candidate_counts = Counter()

    def count_and_check(candidates, sets, n_rows):
        candidate_counts[n_rows] += candidates.count()
        return original_checked(candidates, sets, n_rows)

    monkeypatch.setattr(similarity, "_checked", count_and_check)
    for n_pins in 2000, 8000:
        tag_lists = [
            [*range(9), *(f"{pin}-{n}" for n in range(n_own))] for pin in range(n_pins)
        ]
        related_df = tags.find_pins_with_similar_tags(
            make_df(spark, EXPORTED_PIN_SCHEMA, make_pins_with_tags(tag_lists))
        )
        assert related_df.count() == n_partners * n_pins
        assert candidate_counts[n_pins] <= 6 * n_partners * n_pins


def make_pins_with_common_tags(n_pins, n_tags, tags_per_pin):
    """Generate pins that often share two tags but rarely reach the similarity threshold."""
    rng = random.Random(3)
    return make_pins_with_tags(
        rng.sample(range(n_tags), tags_per_pin) for _ in range(n_pins)
    )


def test_repeated_matches_are_deduplicated(spark):
    pins = make_pins_with_common_tags(2000, 40, 6)
    rows = tags.find_pins_with_similar_tags(
        make_df(spark, EXPORTED_PIN_SCHEMA, pins)
    ).collect()
    assert check_related_and_get_recall(rows, pins) == 1


def get_shuffle_write_bytes(spark):
    """Return the cumulative shuffle bytes written by the session's tasks."""
    metrics_system = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    executor_source = metrics_system.getSourcesByName("executor").head()
    return executor_source.metricRegistry().counter("shuffleBytesWritten").getCount()


def test_dissimilar_candidates_do_not_inflate_shuffle_writes(spark):
    pins = make_pins_with_common_tags(6000, 60, 9)
    bytes_before = get_shuffle_write_bytes(spark)
    assert tags.find_pins_with_similar_tags(
        make_df(spark, EXPORTED_PIN_SCHEMA, pins)
    ).collect()
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 5000 * len(pins)


def test_full_recall_across_partitions_and_tag_list_lengths(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ROWS_PER_PART", 100)
    rng = random.Random(4)
    max_size = 2 * similarity.MAX_CARRIED_ITEMS + 2
    tag_lists = []
    for group_id in range(25):
        all_tags = [f"{group_id}-{n}" for n in range(max_size)]
        for size in rng.sample(range(3, max_size + 1), 5):
            tag_lists += [all_tags[:size]] * rng.choice([1, 1, 1, 1, 2, 5, 6])
    rows = tags.find_pins_with_similar_tags(
        make_df(spark, EXPORTED_PIN_SCHEMA, make_pins_with_tags(tag_lists))
    ).collect()
    assert check_related_and_get_recall(rows, make_pins_with_tags(tag_lists)) == 1
