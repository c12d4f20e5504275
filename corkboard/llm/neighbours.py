"""Approximate maximum inner product search using a permutation index.

Each vector is represented by its nearest pivots in order (Amato and Savino, 2008), so similar
vectors have similar permutations. The index is hash-partitioned by id into evenly sized shards, so
duplicate vectors do not cause skew. Within each shard, a query scans the posting lists of its
pivots to compute Spearman's footrule distance, and the closest fraction of the shard is reranked
by exact inner product. That fraction is calibrated by measuring recall against brute-force search.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.llm.workers import apply_batch_udf
from corkboard.operators.ranking import first, top_n_per_group
from corkboard.scratch import materialize, materialize_with_metrics

# Each task holds one shard and one block of queries in memory.
SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 1024

_NO_POSTINGS = np.empty((2, 0), np.int64)


@dataclass(frozen=True)
class PermutationIndex:
    """Pivots and materialized ``entries`` with ``shard``, ``id``, ``vector`` and ``permutation``.

    Rows with a null id, and vectors that are null, zero or contain a null or non-finite component,
    are excluded from both the index and the queries. Rows are deduplicated by id, keeping the
    vector that sorts first. Shorter vectors are zero-padded.
    """

    entries: DataFrame
    n_shards: int
    pivots: np.ndarray
    prefix: int
    id_column: str
    vector_column: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = 1024,
        prefix: int = 64,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "PermutationIndex":
        """Sample ``n_pivots`` rows as pivots and index each row by its ``prefix`` nearest ones."""
        valid_df, metrics = materialize_with_metrics(
            _usable(vectors, id_column, vector_column),
            n_rows=F.count("*"),
            width=F.max(F.size("vector")),
        )
        sample = (
            _sample_by_hash(valid_df, n_pivots).toArrow()["vector"].combine_chunks()
        )
        pivots = _normalize_vectors(_to_matrix(sample, metrics["width"] or 1))
        n_shards = math.ceil(metrics["n_rows"] / SHARD_ROWS) or 1
        entries = _with_permutation(valid_df, pivots, prefix).withColumn(
            "shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")
        )
        return cls(
            materialize(entries), n_shards, pivots, prefix, id_column, vector_column
        )

    def search(
        self, queries: DataFrame, k: int, rerank_share: float | None = None
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, the neighbour's id and its exact ``score``.

        Each query gets its top ``k`` candidates, excluding the row with its own id. Ties go to the
        smaller id. If ``rerank_share`` is omitted, it is estimated with :meth:`share_for_recall`.
        """
        share = (
            self.share_for_recall(queries, k) if rerank_share is None else rerank_share
        )
        matches = self._visit_shards(
            self._usable(queries), partial(_search_shard, k=k, share=share)
        )
        ranked = top_n_per_group(
            matches, ["query_id"], [F.desc("score"), "id"], k, place="rank"
        )
        return ranked.select(
            "query_id", "rank", F.col("id").alias(self.id_column), "score"
        )

    def share_for_recall(
        self, queries: DataFrame, k: int, recall: float = 0.97, n_trials: int = 200
    ) -> float:
        """Estimate the fraction of each shard to rerank to reach the target ``recall``.

        Ground truth comes from a brute-force search of the index for ``n_trials`` sampled queries.
        """
        sample_queries = _sample_by_hash(self._usable(queries), n_trials)
        matches = self._visit_shards(
            sample_queries, partial(_search_shard, k=k, share=1.0)
        )
        ground_truth = top_n_per_group(
            matches, ["query_id"], [F.desc("score"), "id"], k
        )
        return ground_truth.agg(F.percentile("share_needed", recall)).first()[0] or 1.0

    def _usable(self, queries: DataFrame) -> DataFrame:
        return _usable(queries, self.id_column, self.vector_column)

    def _visit_shards(
        self, queries: DataFrame, search_fn: Callable[..., pa.Table]
    ) -> DataFrame:
        """Apply ``search_fn`` to every (query block, shard) pair."""
        queries, metrics = materialize_with_metrics(
            _with_permutation(queries, self.pivots, self.prefix), n_rows=F.count("*")
        )
        n_blocks = math.ceil(metrics["n_rows"] / QUERY_BLOCK_ROWS) or 1
        blocks = queries.selectExpr(
            "*",
            f"int(pmod(xxhash64(id), {n_blocks})) AS block",
            f"explode(sequence(0, {self.n_shards - 1})) AS shard",
        )
        shards = self.entries.selectExpr(
            "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
        )
        query_id_type, id_type = (
            df.schema["id"].dataType.simpleString() for df in (blocks, shards)
        )
        schema = (
            f"query_id {query_id_type}, id {id_type}, score double, share_needed double"
        )
        cogrouped = blocks.groupBy("shard", "block").cogroup(
            shards.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda block, shard: search_fn(block, shard), schema
        )


class InvertedIndex:
    """Maps each pivot to a posting list of the rows that contain it and its rank in each."""

    def __init__(self, permutations: np.ndarray):
        self._n_rows, self._prefix = permutations.shape
        order = permutations.argsort(axis=None, kind="stable")
        pivots, starts = np.unique(permutations.ravel()[order], return_index=True)
        postings = np.split(
            np.array(np.divmod(order, self._prefix)), starts[1:], axis=1
        )
        self._files = dict(zip(pivots.tolist(), postings, strict=True))

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance, ranking missing pivots just past the prefix."""
        postings = [
            self._files.get(pivot, _NO_POSTINGS) for pivot in permutation.tolist()
        ]
        rows, ranks = np.concatenate(postings, axis=1)
        query_ranks = np.repeat(
            np.arange(self._prefix), [entries.shape[1] for entries in postings]
        )
        overlap = np.bincount(
            rows, self._prefix - np.maximum(ranks, query_ranks), self._n_rows
        )
        return self._prefix * (self._prefix + 1) - 2 * overlap


def _search_shard(queries: pa.Table, shard: pa.Table, k: int, share: float) -> pa.Table:
    """Return each query's top ``k`` rows in a shard, with the minimum rerank share to find each."""
    shard = shard.sort_by("id")
    matches = [np.empty((4, 0)), *_iter_top_k_rows(queries, shard, k, share)]
    query_indices, row_indices, scores, shares = np.concatenate(matches, axis=1)
    return pa.table(
        {
            "query_id": queries["id"].take(query_indices.astype(np.int64)),
            "id": shard["id"].take(row_indices.astype(np.int64)),
            "score": scores,
            "share_needed": shares,
        }
    )


def _iter_top_k_rows(
    queries: pa.Table, shard: pa.Table, k: int, share: float
) -> Iterator[np.ndarray]:
    if not len(queries) or not len(shard):
        return
    permutations, query_permutations = (
        np.stack(table["permutation"].to_numpy()) for table in (shard, queries)
    )
    width = pc.max(pc.list_value_length(shard["vector"])).as_py()
    vectors, query_vectors = (
        _to_matrix(table["vector"].combine_chunks(), width)
        for table in (shard, queries)
    )
    self_indices = (
        pc.index_in(queries["id"], shard["id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    inverted_index = InvertedIndex(permutations)
    cutoff = min(max(math.ceil(share * len(shard)), k + 1), len(shard)) - 1

    for query_idx, self_idx in enumerate(self_indices):
        distances = inverted_index.footrule(query_permutations[query_idx])
        candidates = np.flatnonzero(
            distances <= np.partition(distances, cutoff)[cutoff]
        )
        sorted_distances = np.sort(distances[candidates])
        candidates = candidates[candidates != self_idx]
        scores = (vectors[candidates] * query_vectors[query_idx]).sum(axis=1)
        top_k = np.argsort(-scores, kind="stable")[:k]
        shares = (
            sorted_distances.searchsorted(distances[candidates[top_k]]) + 1
        ) / len(shard)
        yield np.array(
            [np.full(len(top_k), query_idx), candidates[top_k], scores[top_k], shares]
        )


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    df = vectors.select(id_column, vector_column).toDF("id", "vector")
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    valid_df = df.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return first(valid_df, ["id"], ["vector"])


def _sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    return df.orderBy(F.xxhash64("id"), "id").limit(size)


def _with_permutation(df: DataFrame, pivots: np.ndarray, prefix: int) -> DataFrame:
    def rank_pivots(vectors: pa.ListArray) -> pa.ListArray:
        unit_vectors = _normalize_vectors(_to_matrix(vectors, pivots.shape[1]))
        nearest = (
            np.argsort(-(pivots @ row))[:prefix].astype(np.int32)
            for row in unit_vectors
        )
        return pa.array(nearest, pa.list_(pa.int32()))

    return df.withColumn(
        "permutation", apply_batch_udf(rank_pivots, "array<int>", F.col("vector"))
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``width``."""
    fixed_size = pc.list_slice(vectors, 0, width, return_fixed_size_list=True)
    return (
        fixed_size.flatten()
        .cast(pa.float64())
        .fill_null(0)
        .to_numpy()
        .reshape(-1, width)
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, scaling them first to avoid overflow or underflow when squaring."""
    tiny = np.finfo(np.float64).tiny
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=tiny)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(tiny)).astype(
        np.float32
    )
