import random
from collections import defaultdict
from fractions import Fraction
from itertools import permutations, product

import numpy as np
import pytest

from corkboard.llm import near_duplicates
from corkboard.llm.near_duplicates import (
    INITIAL_DEPTH,
    drop_near_duplicates,
    find_near_duplicate_groups,
    count_required_trees,
)
from corkboard.llm.shingles import Shingling
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    brute_force_components,
    make_documents_df,
    random_text,
    shingle_set,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows_equal, make_df


def assert_groups(spark, texts, threshold, **options):
    labels = brute_force_components(texts, threshold)
    expected = [
        (n, len(shingle_set(t)), labels[n], labels[n] == n) for n, t in enumerate(texts)
    ]
    assert_rows_equal(
        find_near_duplicate_groups(
            make_documents_df(spark, texts), threshold, **options
        ),
        expected,
    )


def test_sketch_collision_rate_follows_jaccard_similarity():
    words = random_words(1, 104)
    shingling = Shingling(5, Fraction(4, 5))
    full_hashes, subset_hashes = (
        shingling.sketch(" ".join(w).encode(), 5000, 3)[2] for w in (words, words[:84])
    )
    assert np.mean(full_hashes == subset_hashes) == pytest.approx(0.8**3, abs=0.03)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1])
def test_tree_count_meets_target_recall(threshold):
    assert (1 - threshold**INITIAL_DEPTH) ** count_required_trees(
        threshold, 0.999
    ) <= 0.001


@pytest.mark.parametrize(
    "threshold", [Fraction(7, 10), Fraction(4, 5), Fraction(17, 20)]
)
def test_similar_texts_near_hub_share_an_indexed_blocking_key(threshold):
    rng = random.Random(3)
    shingling = Shingling(1, threshold)
    hub = frozenset(range(60))
    sets = [hub]
    while len(sets) < 400:
        edited = rng.choice(sets) ^ set(rng.sample(range(90), rng.randint(1, 5)))
        if Fraction(len(edited & hub), len(edited | hub)) >= threshold**3:
            sets.append(edited)
    texts = [" ".join(map(str, words)).encode() for words in sets]
    results = [
        shingling.pass_hub(text, texts[0], [], with_twigs=True) for text in texts
    ]

    n_pairs = 0
    for probe, candidate in permutations(range(len(sets)), 2):
        (is_linked, probe_keys, _), (_, candidate_keys, n_indexed) = (
            results[probe],
            results[candidate],
        )
        intersection_size = len(sets[probe] & sets[candidate])
        union_size = len(sets[probe] | sets[candidate])
        if not is_linked and intersection_size >= threshold * union_size:
            assert set(probe_keys) & set(candidate_keys[:n_indexed])
            n_pairs += 1
    assert n_pairs > 200


@pytest.mark.parametrize("n_shared", [0, 10, 30])
def test_similar_texts_far_from_hub_share_an_indexed_blocking_key(n_shared):
    rng = random.Random(4)
    shingling = Shingling(1, Fraction(4, 5))
    distant_set = frozenset(range(60 - n_shared, 120 - n_shared))
    sets = [
        distant_set ^ set(rng.sample(range(130), rng.randint(1, 9))) for _ in range(60)
    ]
    hub, *texts = (" ".join(map(str, words)).encode() for words in (range(60), *sets))
    results = [shingling.pass_hub(text, hub, [], with_twigs=True) for text in texts]

    n_pairs = 0
    for probe, candidate in permutations(range(len(sets)), 2):
        (_, probe_keys, _), (_, candidate_keys, n_indexed) = (
            results[probe],
            results[candidate],
        )
        if len(sets[probe] & sets[candidate]) >= shingling.threshold * len(
            sets[probe] | sets[candidate]
        ):
            assert set(probe_keys) & set(candidate_keys[:n_indexed])
            n_pairs += 1
    assert n_pairs > 200


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    texts = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\t\vWORDS",
        "two words É",
        "two words é",
    ]
    texts += ["two\xa0words", "a b " * 9, "b a " * 30]
    for seed in range(20):
        words = random_words(seed, 104)
        texts += [" ".join(words), " ".join(words[: 89 - seed % 2])]
    chain_words = random_words(50, 400)
    long_doc_words = random_words(51, 60_000)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(120, 0, -5)]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[:55_000]),
        " ".join(long_doc_words[:30_000]),
    ]
    assert_groups(spark, texts, 0.85)


def test_clusters_exceeding_max_node_size_lose_no_matches(spark):
    rng = random.Random(2)
    original = random_words(0, 150)
    footer = random_text(1, 60)

    def replace_random_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"x{rng.random()}" if n in positions else word
            for n, word in enumerate(words)
        ]

    variants = [
        replace_random_words(original, rng.randint(1, 3)) for _ in range(90)
    ] + [original] * 40
    for _ in range(10):
        outlier = replace_random_words(original, 7)
        variants += [outlier, replace_random_words(outlier, 1)]
    texts = [
        *map(" ".join, variants),
        *(f"{random_text(n // 2, 25)} {footer} {n}" for n in range(10, 70)),
    ]
    assert_groups(spark, texts, 0.8, max_node=8)


def test_finds_pairs_within_cluster_just_below_threshold(spark):
    template = random_text(0, 185)
    texts = [
        f"{template} {random_text(n // 2, 4)} {random_text(-n - 1000, 15)}"
        for n in range(2, 302)
    ]
    assert len(set(brute_force_components(texts, 0.85))) == 150
    assert_groups(spark, texts, 0.85, max_node=64)


def test_variant_far_from_hub_is_linked_through_intermediate_variant(spark):
    original = random_words(0, 4004)
    variants = [original, *([*original, f"visitor{n}"] for n in range(30))]
    for start in range(100, 3400, 620):
        large_deletion, small_deletion = slice(start, start + 600), slice(
            start + 300, start + 320
        )
        variants += [
            original[: span.start] + original[span.stop :]
            for span in (large_deletion, small_deletion)
        ]
        suffix = random_words(start, 710)
        variants += [original + suffix, original + suffix[:5]]
    texts = [" ".join(words) for words in variants]
    assert brute_force_components([texts[0], texts[-4], texts[-2]], 0.85) == [0, 1, 2]
    assert set(brute_force_components([texts[0], *texts[-4:]], 0.85)) == {0}
    assert_groups(spark, texts, 0.85, max_node=16)


def test_distant_variant_is_linked_when_many_variants_share_a_footer(spark):
    original = random_words(0, 4004)
    footer = random_words(4, 12)
    variants = [original, *([*original, f"visitor{n}"] for n in range(40))]
    variants += [[*original, *footer, f"visitor{n}", "left"] for n in range(12)]
    for start in range(100, 3400, 620):
        for span in slice(start, start + 600), slice(start + 300, start + 310):
            variants.append(original[: span.start] + original[span.stop :] + footer)
    texts = [" ".join(words) for words in variants]
    assert brute_force_components([texts[0], texts[41], texts[-2]], 0.85) == [0, 0, 2]
    assert brute_force_components([texts[0], *texts[-2:]], 0.85) == [0, 0, 0]
    assert_groups(spark, texts, 0.85, max_node=16)


def test_block_pairs_cover_all_cross_group_candidates_with_bounded_size(
    spark, as_if_huge
):
    members_df = spark.range(240).selectExpr(
        "0L AS bundle",
        "id",
        "if(id < 160, id DIV 80, id) AS known_group",
        "id % 3 != 0 AS is_host",
        "id % 3 != 1 AS is_stray",
        "1L AS seats",
    )
    ids_by_bucket = defaultdict(list)
    for bucket, member_id in near_duplicates._assign_block_pairs(
        members_df, max_node=8
    ).collect():
        ids_by_bucket[bucket].append(member_id)
    candidate_pairs = {
        pair for ids in ids_by_bucket.values() for pair in permutations(ids, 2)
    }
    for probe, candidate in product(members_df.collect(), repeat=2):
        if (
            probe.is_stray
            and candidate.is_host
            and probe.known_group != candidate.known_group
        ):
            assert (probe.id, candidate.id) in candidate_pairs
    assert max(map(len, ids_by_bucket.values())) <= 32
    assert not any(
        {member_id // 80 for member_id in ids} in ({0}, {1})
        for ids in ids_by_bucket.values()
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    first = random_text(1, 50)
    second = random_text(2, 50)
    rows = [
        (3, first),
        (3, first),
        (4, f"{first} more"),
        (5, second),
        (5, None),
        (6, second),
    ]
    rows += [(None, first), (7, None), (8, None)]
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    ).collect()
    expected = [(3, first), (5, second), (7, None), (8, None), (None, first)]
    assert sorted((row[:2] for row in deduplicated_rows), key=repr) == expected
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_preserves_columns_when_duplicates_exceed_broadcast_limit(spark, as_if_huge):
    first = random_text(1, 50)
    second = random_text(2, 50)
    rows = [
        (first, 1),
        (first, 1),
        (first, 2),
        (second, 3),
        (second, None),
        (second, None),
    ]
    docs = make_df(spark, {"body": "string", "page": "bigint"}, rows)
    deduplicated_df = drop_near_duplicates(docs, id_column="page", text_column="body")
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df, [(first, 1), (second, 3), (second, None), (second, None)]
    )
