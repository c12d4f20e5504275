import math

import numpy as np
import pytest

from corkboard.llm import neighbours
from corkboard.llm.neighbours import InvertedIndex, PermutationIndex
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(1)


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(1)
    query, *permutations = (rng.permutation(30)[:6].tolist() for _ in range(8))

    def rank(permutation, pivot):
        return permutation.index(pivot) if pivot in permutation else 6

    expected = [
        sum(abs(rank(query, p) - rank(row, p)) for p in range(30))
        for row in permutations
    ]
    assert (
        InvertedIndex(np.array(permutations)).footrule(np.array(query)).tolist()
        == expected
    )


def test_meets_target_recall_across_shards_with_varying_norms_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 800)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 250)
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 32)) * rng.lognormal(sigma=0.2, size=(3000, 1))
    matrix[2000:] = matrix[2000]
    vectors = make_embeddings_df(spark, enumerate(matrix.tolist()))
    index = PermutationIndex.build(vectors)
    queries = vectors.filter("vec_id % 5 = 0")
    rerank_share = index.share_for_recall(queries, k=10)
    rows = index.search(queries, k=10, rerank_share=rerank_share).collect()

    dot_products = matrix @ matrix.T
    np.fill_diagonal(dot_products, -np.inf)
    tenth_best_scores = np.sort(dot_products, axis=1)[:, -10]
    assert (
        index.entries.count() == 3000 and len(rows) == 600 * 10 and rerank_share < 0.7
    )
    assert all(
        row.score == pytest.approx(dot_products[row.query_id, row.vec_id])
        for row in rows
    )
    assert (
        np.mean([row.score >= tenth_best_scores[row.query_id] - 1e-9 for row in rows])
        >= 0.9
    )


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (9, [1.0, 1.0]),
        (8, [2.0, 0.0]),
        (8, [2.0, 0.0]),
        (7, [2.0]),
        (6, [-1e-200, 0.0]),
    ]
    rows = [*enumerate(invalid_vectors), (None, [5.0, 5.0]), *valid_rows]
    vectors = with_conflicting_columns(make_embeddings_df(spark, rows))
    result = PermutationIndex.build(vectors).search(
        vectors.filter("vec_id NOT IN (6, 7, 8)"), k=20
    )
    assert_rows_equal(result, [(9, 1, 7, 2.0), (9, 2, 8, 2.0), (9, 3, 6, -1e-200)])
