"""Set similarity self-join: find up to N matches per set with Jaccard similarity >= 0.5.

The threshold is equivalent to ``3 * shared >= size_a + size_b``. The search is exact and uses
prefix filtering for sets of any size (based on Xiao et al., "Efficient Similarity Joins", 2008):

* Identical sets are deduplicated, and items are sorted by ascending frequency.
* Sets are joined on their first two shared items. The position of the second gives an upper bound
  on their overlap, so only pairs of rare items from the prefix are needed as signatures.
* Sets are grouped by signature, size and overlap bound. The bound prunes whole groups before any
  candidate pairs are generated.
* Each set probes a few members of each remaining group, expanding the search eightfold only while
  it needs more matches. Dense clusters therefore finish early, and no group is ever truncated.

Candidates far outnumber matches. Sets and items are therefore encoded as integers, and each row
includes the data needed to verify a pair within the join task, before anything is written.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.operators.barrier import with_columns_once
from corkboard.operators.ranking import top_n_per_group
from corkboard.operators.skew import HotKeys, skew_join
from corkboard.scratch import (
    materialize,
    materialize_with_metrics,
    ensure_parallelism,
    release_materialized,
    short_lived_scratch,
)

# Groups are probed in slices of about this many members.
SLICE_SIZE = 16
WIDENING = 8
# Slices probed in the same round are packed into rows of at most this many slices.
SLICES_PER_BLOCK = WIDENING**2

# Larger sets have too many signatures to copy their items to each, so items are joined on demand.
MAX_CARRIED_ITEMS = 24

# Signatures far outnumber sets, so for large tables they are shuffled one batch at a time.
ROWS_PER_PART = 250_000
MAX_PARTS = 4

_GROUP = ("signature", "other_size", "other_reach")


def find_similar_sets(df: DataFrame, max_matches: int, min_size: int = 3) -> DataFrame:
    """Return up to ``max_matches`` matches per ID as ``id``, ``partner`` and exact ``similarity``.

    ``df`` must have a unique ``id`` and an array of distinct ``items``. Sets with fewer than
    ``min_size`` items are excluded.
    """
    if min_size < 3:
        raise ValueError(
            "min_size must be at least 3, so that similar sets share two items"
        )
    with short_lived_scratch() as retain:
        sorted_sets = with_columns_once(df, own=F.sort_array("items")).selectExpr(
            "id", "own AS items"
        )
        eligible_sets = materialize(sorted_sets.filter(F.size("items") >= min_size))
        n_rows = eligible_sets.count()
        distinct_sets = (
            top_n_per_group(eligible_sets, ["items"], ["id"], max_matches + 1)
            .groupBy("items")
            .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        )
        sets = _assign_ordered_ids(distinct_sets, "number", F.get("ids", 0))
        frequent_sets = sets.filter(F.size("ids") > max_matches)
        duplicates = skew_join(
            eligible_sets, frequent_sets, ["items"], ["id"], at_most=n_rows
        )
        duplicate_pairs = retain(
            _select_top_candidates(
                duplicates, _build_candidate_array("ids", "1D"), max_matches
            )
        )
        release_materialized(eligible_sets)
        id_lookup = retain(sets.drop("items"))
        encoded_sets = _coded(sets, n_rows)
        release_materialized(sets)
        matches = retain(_find_matches(encoded_sets, max_matches, n_rows))

    other_id_lookup = id_lookup.withColumnRenamed("number", "other")
    candidates = (
        skew_join(matches, other_id_lookup, ["other"], ["number"], at_most=n_rows)
        .groupBy("number")
        .agg(
            F.flatten(
                F.collect_list(_build_candidate_array("ids", "similarity"))
            ).alias("offers")
        )
    )
    rare_sets = id_lookup.filter(F.size("ids") <= max_matches).join(
        candidates, "number", "left"
    )
    all_candidates = F.concat(
        _build_candidate_array("ids", "1D"), F.coalesce("offers", F.array())
    )
    pairs = _select_top_candidates(
        rare_sets.withColumn("id", F.explode("ids")), all_candidates, max_matches
    )
    return pairs.union(duplicate_pairs)


def _build_candidate_array(ids_sql: str, similarity_sql: str) -> Column:
    """Convert an array of IDs to candidate structs that sort by descending similarity."""
    return F.expr(
        f"transform({ids_sql}, one -> struct(-{similarity_sql} AS inverse, one AS partner))"
    )


def _select_top_candidates(
    df: DataFrame, candidates: Column, max_matches: int
) -> DataFrame:
    """Explode the top ``candidates`` for each ``id`` into rows, excluding self-matches."""
    others = F.filter(
        F.array_distinct(candidates),
        lambda candidate: candidate["partner"] != F.col("id"),
    )
    top_matches = F.slice(F.sort_array(others), 1, max_matches)
    return df.select("id", F.inline(top_matches)).selectExpr(
        "id", "partner", "-inverse AS similarity"
    )


def _assign_ordered_ids(df: DataFrame, name: str, *order_by: Column | str) -> DataFrame:
    """Materialize ``df`` with a unique ID column ``name`` that increases with ``order_by``."""
    return materialize(
        df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())
    )


def _coded(sets: DataFrame, n_rows: int) -> DataFrame:
    """Encode items as integer ``codes``, rarest first, and drop sets that cannot have a match.

    Items that occur in only one set are not encoded. Each code sets one bit of ``mask``.
    """
    set_items = sets.select("number", F.explode("items").alias("item"))
    shared_items = set_items.groupBy("item").count().filter("count > 1")
    codes = _assign_ordered_ids(shared_items, "code", "count", F.xxhash64("item"))
    set_metadata = sets.selectExpr(
        "number",
        "size(items) AS size",
        "size(ids) AS n_ids",
        "xxhash64(get(ids, 0)) AS draw",
    )
    return materialize(
        skew_join(set_items, codes, ["item"], ["number"], at_most=n_rows)
        .repartition("number")
        .groupBy("number")
        .agg(
            F.expr("sort_array(collect_list(code)) AS codes"),
            F.expr("bit_or(shiftleft(1L, pmod(hash(code), 64))) AS mask"),
        )
        .join(set_metadata, "number")
        .filter("size(codes) >= 2 AND 2 * size(codes) >= size")
    )


def _find_matches(sets: DataFrame, max_matches: int, n_rows: int) -> DataFrame:
    """Find matches (``number``, ``other``, ``similarity``), stopping once a set has enough."""
    hot_keys = HotKeys.of(_generate_signatures(sets), ["signature"], at_most=n_rows)
    n_batches = min(n_rows // ROWS_PER_PART + 1, MAX_PARTS)
    batches = []
    for batch_index in range(n_batches):
        in_batch = F.pmod("signature", F.lit(n_batches)) == batch_index
        blocks, metrics = materialize_with_metrics(
            _build_blocks(_generate_signatures(sets).filter(in_batch), hot_keys),
            last=F.zeroifnull(F.max("start")),
        )
        batches.append((in_batch, blocks, metrics["last"]))

    pending_sets, final_matches, partial_matches, start, end = sets, [], [], 0, 1
    while True:
        with short_lived_scratch() as retain:
            matches = list(partial_matches)
            for in_batch, blocks, _ in batches:
                probes = _generate_signatures(pending_sets).filter(
                    in_batch & (F.col("n_ids") <= max_matches)
                )
                active_blocks = blocks.filter(F.col("start").between(start, end - 1))
                matches.append(
                    _checked(
                        _generate_candidate_pairs(probes, active_blocks, hot_keys),
                        sets,
                        n_rows,
                    )
                )
            top_matches = retain(_aggregate_top_matches(_union(matches), max_matches))
        final_matches.append(top_matches.filter("has_enough").drop("has_enough"))
        partial_matches = [top_matches.filter("NOT has_enough").drop("has_enough")]
        start, end = end, WIDENING * end
        batches = [
            (in_batch, blocks, max_start)
            for in_batch, blocks, max_start in batches
            if max_start >= start
        ]
        if (
            not batches
            or (
                pending_sets := materialize(
                    pending_sets.join(final_matches[-1], "number", "anti")
                )
            ).isEmpty()
        ):
            return _union(final_matches + partial_matches).select(
                "number", "other", "similarity"
            )


def _generate_signatures(sets: DataFrame) -> DataFrame:
    """Generate a ``signature`` for each item pair that could be the first shared with a match.

    ``reach`` is the maximum overlap if this signature is the first shared pair. It must be at
    least half of the set's ``size``. ``codes`` is set to null for large sets.
    """
    return (
        ensure_parallelism(sets, "number")
        .withColumn(
            "second", F.expr("explode(sequence(1, size(codes) + 1 - (size + 1) DIV 2))")
        )
        .withColumn("reach", F.expr("int(size(codes) + 1 - second)"))
        # The other set has at least three items.
        .filter("3 * reach >= size + 3")
        .withColumn("first", F.expr("explode(sequence(0, second - 1))"))
        .withColumn("signature", F.expr("xxhash64(codes[first], codes[second])"))
        .withColumn("codes", F.when(F.col("size") <= MAX_CARRIED_ITEMS, F.col("codes")))
        .drop("first", "second")
    )


def _build_blocks(signatures: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Collect each group's ``members`` into blocks of slices, starting at slice ``start``."""
    others = signatures.withColumnsRenamed(
        {"size": "other_size", "reach": "other_reach"}
    )
    regular_signatures, hot_signatures = hot_keys.split(others)
    counted_dfs = [
        regular_signatures.withColumn(
            "count", F.count("*").over(Window.partitionBy(*_GROUP))
        )
    ]
    if hot_keys:
        counts = hot_signatures.groupBy(*_GROUP).count().hint("merge")
        counted_dfs.append(skew_join(hot_signatures, counts, _GROUP, ["number"]))
    start = F.expr(
        f"CASE WHEN slice < {WIDENING} THEN least(slice, 1)"
        f" WHEN slice < {SLICES_PER_BLOCK} THEN {WIDENING}"
        f" ELSE slice - slice % {SLICES_PER_BLOCK} END AS start"
    )
    member_sql = (
        "struct(number other, n_ids n_other_ids, mask other_mask, codes other_codes)"
    )
    return _union(
        members.withColumn("slice", F.expr(f"pmod(draw, ceil(count / {SLICE_SIZE}))"))
        .groupBy(*_GROUP, start)
        .agg(F.expr(f"collect_list({member_sql}) AS members"))
        for members in counted_dfs
    )


def _generate_candidate_pairs(
    probes: DataFrame, blocks: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join probes to group members on ``signature``, pruning groups by their overlap bound."""
    overlap_filter = "3 * least(reach, other_reach) >= size + other_size"
    (regular_probes, hot_probes), (regular_blocks, hot_blocks) = hot_keys.split(
        probes
    ), hot_keys.split(blocks)
    # Force a sort-merge join: the planner underestimates exploded signatures and may broadcast them.
    joined_dfs = [
        regular_probes.hint("merge")
        .join(regular_blocks, "signature")
        .filter(overlap_filter)
    ]
    if hot_keys:
        groups = hot_blocks.select(*_GROUP).distinct()
        probe_groups = hot_keys.join(
            hot_keys.salted(hot_probes, ["number"]).hint("merge"), groups
        ).filter(overlap_filter)
        joined_dfs.append(
            skew_join(materialize(probe_groups), hot_blocks, _GROUP, ["number"])
        )
    passthrough_columns = "number", "n_ids", "size", "mask", "codes", "other_size"
    pairs = _union(
        df.select(*passthrough_columns, F.inline("members")) for df in joined_dfs
    )
    return pairs.filter("number != other")


def _checked(candidates: DataFrame, sets: DataFrame, n_rows: int) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold, with their ``similarity``."""
    pair_columns = "number", "n_ids", "other", "n_other_ids"
    # Each differing mask bit implies an item that is in only one of the two sets.
    max_overlap = "(size + other_size - bit_count(mask ^ other_mask)) DIV 2"
    scored_pairs = _with_similarity(
        candidates.filter(f"3 * ({max_overlap}) >= size + other_size")
    )
    remaining_pairs = materialize(
        scored_pairs.filter("similarity IS NULL OR similarity >= 0.5").select(
            *pair_columns, "similarity"
        )
    )

    large_sets = sets.filter(2 * F.col("size") > MAX_CARRIED_ITEMS).select(
        "number", "size", "codes"
    )
    other_sets = large_sets.toDF("other", "other_size", "other_codes")
    unscored_pairs = (
        remaining_pairs.filter("similarity IS NULL").select(*pair_columns).distinct()
    )
    pairs_with_codes = skew_join(
        unscored_pairs, other_sets, ["other"], ["number"], at_most=n_rows
    ).join(large_sets, "number")
    return remaining_pairs.union(
        _with_similarity(pairs_with_codes).select(*pair_columns, "similarity")
    ).filter("similarity >= 0.5")


def _with_similarity(pairs: DataFrame) -> DataFrame:
    """Add the Jaccard ``similarity``, which is null if either set's codes are null."""
    with_overlap = with_columns_once(
        pairs, shared=F.array_size(F.array_intersect("codes", "other_codes"))
    )
    return with_overlap.withColumn(
        "similarity", F.expr("shared / (size + other_size - shared)")
    )


def _aggregate_top_matches(pairs: DataFrame, max_matches: int) -> DataFrame:
    """Return each set's distinct top matches, flagging sets whose IDs reach ``max_matches``."""
    window = Window.partitionBy("number")
    rank = F.dense_rank().over(window.orderBy(F.desc("similarity"), "other"))
    top_matches = (
        pairs.withColumn("place", rank)
        .filter(F.col("place") <= max_matches)
        .drop("place")
    )
    n_ids = F.col("n_ids") + F.sum("n_other_ids").over(window)
    return top_matches.distinct().withColumn("has_enough", n_ids > max_matches)


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
