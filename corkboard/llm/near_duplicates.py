"""Group near-duplicates with a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each distinct shingle set descends several independent trees. At each node it branches on its
MinHash under a node-specific hash function, so two sets take the same branch with probability
equal to their Jaccard similarity. Small nodes are compared exhaustively using the full sets.

A node that stays oversized holds many similar texts, which further branching would barely split.
Its members are instead compared with a hub, the most central member; those that do not match it
are unmatched (``is_stray``). Each of a text's first differences from the hub then keys a child
node, or prefix bucket (``with_twigs``). As in prefix filtering, the prefix is long enough that an
unmatched text always shares a bucket with every similar text. The similar text is a host of that
bucket (``is_host``), meaning that the key comes early among its differences. A bucket is pruned if
it has no host or if all its members are already connected.

A prefix bucket can also be oversized. Further hub comparisons and random sampling connect most of
it in linear time. Its unmatched members are then compared, in blocks, with all its hosts that are
not yet in the same connected component. Similar texts that share a tree node therefore always end
up in one group. Only this last step can be quadratic in the node size, when many texts share
differences from the hub but remain unconnected.
"""

import math
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.llm.columns import unique_column_name, utf8_bytes
from corkboard.llm.shingles import Shingling
from corkboard.llm.workers import apply_row_udf
from corkboard.operators.components import contract_to_stars
from corkboard.operators.narrowing import broadcast_if_small, filter_by_keys
from corkboard.operators.ranking import top_n_per_group
from corkboard.scratch import materialize, short_lived_scratch

# Shallower nodes are never small, so descend to this depth without computing node sizes.
INITIAL_DEPTH = 5

# A member's weight in the node size (``seats``) is 1, plus 1 for every this many shingles.
SHINGLES_PER_SIZE_UNIT = 2048

# Never reached in practice: each level divides an oversized node by roughly its text length.
MAX_LEVELS = 64


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    n_words: int = 5,
    recall: float = 0.99999,
    max_node: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and a ``kept`` flag for deduplication.

    Text is tokenized on ASCII whitespace, and A-Z are lowercased. Two documents match if the
    Jaccard similarity of their ``n_words``-word shingle sets is at least ``threshold``. Each group
    is a connected component of matches, labeled by its minimum id, which is the document kept.
    There are no false positives. Enough trees are used for a pair exactly at the threshold to share
    a node with probability ``recall``; the probability is higher for more similar pairs. Nodes with
    more than ``max_node`` members are split further.

    A text shorter than ``n_words`` is a single shingle. Rows with no words or a null id match
    nothing and are kept. Rows that share an id count as one document, which can match on any of
    their texts.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    shingling = Shingling(n_words, Fraction(threshold).limit_denominator(10**6))
    compute_sketch = partial(
        shingling.sketch,
        n_trees=count_required_trees(threshold, recall),
        depth=INITIAL_DEPTH,
    )
    texts = docs.select(
        F.col(id_column).alias("id"), utf8_bytes(text_column).alias("text")
    )
    sketch_expr = apply_row_udf(
        compute_sketch,
        "n_shingles long, digest binary, nodes array<long>",
        F.col("text"),
    )

    with short_lived_scratch() as materialize_result:
        sketches = materialize(
            texts.select("id", sketch_expr.alias("set")).select("id", "set.*")
        )
        valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
        distinct_sets = materialize(
            valid_sketches.groupBy("digest", "n_shingles", "nodes").agg(
                F.min("id").alias("id"), F.count("*").alias("n_copies")
            )
        )
        canonical_ids = distinct_sets.filter("n_copies > 1").select(
            "digest", F.col("id").alias("original")
        )
        exact_edges = valid_sketches.join(canonical_ids, "digest").select(
            "id", "original"
        )
        components = contract_to_stars(
            exact_edges.union(
                _find_similarity_edges(distinct_sets, texts, shingling, max_node)
            )
        )
        return materialize_result(
            sketches.join(components, F.col("id") == F.col("node"), "left").select(
                F.col("id").alias(id_column),
                "n_shingles",
                F.coalesce("component", "id").alias("component_id"),
                F.col("component").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep one full row per group from :func:`find_near_duplicate_groups`, passing it ``options``.

    The row with the minimum id is kept, with ties broken by descending text. Rows with a null id
    are always kept. If the ids to drop are few enough to broadcast, only rows with duplicate ids
    are shuffled.
    """
    groups = find_near_duplicate_groups(docs, id_column=id_column, **options).dropna(
        subset=[id_column]
    )
    id_counts = groups.groupBy(id_column, "kept").count()
    duplicate_ids = materialize(id_counts.filter("count > 1 OR NOT kept"))
    temp_column = unique_column_name(docs, "_key")

    def join_on_ids(ids: DataFrame, how: str) -> DataFrame:
        join_keys = broadcast_if_small(
            ids.select(F.col(id_column).alias(temp_column)), ids.count()
        )
        return docs.join(join_keys, F.col(id_column) == F.col(temp_column), how)

    order_by = [F.desc(options.get("text_column", "text"))]
    deduplicated = top_n_per_group(
        join_on_ids(duplicate_ids.filter("kept"), "semi"),
        [id_column],
        order_by,
        1,
        temp_column,
    ).drop(temp_column)
    return join_on_ids(duplicate_ids, "anti").unionByName(deduplicated)


def count_required_trees(threshold: float, recall: float) -> int:
    """Return the tree count for a pair at ``threshold`` to collide with probability ``recall``."""
    miss_probability = 1 - threshold**INITIAL_DEPTH
    return (
        math.ceil(math.log(1 - recall) / math.log(miss_probability))
        if miss_probability
        else 1
    )


def _find_similarity_edges(
    distinct_sets: DataFrame, texts: DataFrame, shingling: Shingling, max_node: int
) -> DataFrame:
    """Return a sparse edge list with the same connected components as the verified matches."""
    members = distinct_sets.selectExpr(
        "explode(nodes) AS node",
        "id",
        "id AS known_group",
        "true AS is_host",
        f"1 + n_shingles DIV {SHINGLES_PER_SIZE_UNIT} AS seats",
    )
    members = _get_active_node_members(members, max_node)
    member_texts = _fetch_texts(members, texts)
    leaves = [
        member_texts.selectExpr(
            "0 AS level", "explode(leaf_bundles) AS bundle", "id", "text"
        )
    ]
    texts = member_texts.filter("is_crowded").select("id", "text")

    hub_edges, oversized_buckets = [], None
    for level in range(1, MAX_LEVELS + 1):
        oversized_nodes = members.filter("n_hands > 1")
        if oversized_nodes.isEmpty():
            leaf_edges = _compare_exhaustively(
                reduce(DataFrame.unionByName, leaves), shingling
            )
            edges = reduce(DataFrame.union, hub_edges, leaf_edges)
            if oversized_buckets is None:
                return edges
            return _add_missing_edges(
                edges, oversized_buckets, texts, shingling, max_node
            )
        if level == 2:
            oversized_buckets = oversized_nodes
        hub_results = _compare_with_hubs(
            oversized_nodes, texts, shingling, with_twigs=level == 1
        )
        hub_edges.append(hub_results.select("id", "known_group"))
        children = hub_results.selectExpr(
            "*", "posexplode(children) AS (place, node)"
        ).selectExpr(
            "node", "id", "known_group", "place < n_hosted AS is_host", "seats"
        )
        members = _get_active_node_members(
            children.distinct() if level == 1 else children, max_node
        )
        leaf_members = members.filter("n_hands = 1").selectExpr(
            f"{level} AS level", "bundle", "id"
        )
        leaves.append(leaf_members.distinct().join(texts, "id"))
    raise RuntimeError(f"Some nodes are still large after {MAX_LEVELS} levels")


def _add_missing_edges(
    edges: DataFrame,
    buckets: DataFrame,
    texts: DataFrame,
    shingling: Shingling,
    max_node: int,
) -> DataFrame:
    """Contract ``edges`` and connect each prefix bucket's unmatched members to similar hosts."""
    components = contract_to_stars(edges).toDF("id", "component")
    relabeled_members = (
        buckets.selectExpr(
            "node", "id", "seats", "is_host", "known_group = id AS is_stray"
        )
        .join(components, "id", "left")
        .withColumn("known_group", F.coalesce("component", "id"))
    )
    members = _get_active_node_members(relabeled_members, max_node)
    if members.isEmpty():
        return components
    leaves = (
        _assign_block_pairs(members, max_node)
        .withColumn("level", F.lit(0))
        .join(texts, "id")
    )
    return components.union(_compare_exhaustively(leaves, shingling))


def _assign_block_pairs(members: DataFrame, max_node: int) -> DataFrame:
    """Return ``bundle`` and ``id``, with one bundle per unmatched/host block pair to compare.

    Each input bundle's unmatched members and hosts form two pools, which are hash-partitioned into
    blocks with a total weight of about ``max_node``. A large known component gets its own two
    pools, which need not be compared with each other.
    """
    members_by_side = members.selectExpr(
        "*", "stack(2, 'host', is_host, 'stray', is_stray) AS (side, is_on)"
    )
    group_keys = ["bundle", "known_group"]
    members_by_side = materialize(
        members_by_side.filter("is_on")
        .groupBy(*group_keys, "side", "id")
        .agg(F.max("seats").alias("seats"))
    )
    large_groups = materialize(
        members_by_side.groupBy(*group_keys)
        .agg(F.sum("seats").alias("seats"))
        .filter(F.col("seats") > max_node)
        .selectExpr(*group_keys, "known_group AS large_group")
    )
    pool_members = members_by_side.join(
        broadcast_if_small(large_groups, large_groups.count()), group_keys, "left"
    ).withColumn("pool", F.xxhash64("bundle", "side", "large_group"))
    pools = pool_members.groupBy("bundle", "side", "large_group", "pool").agg(
        F.ceil(F.sum("seats") / max_node).alias("n_blocks")
    )
    pool_pairs = materialize(
        pools.join(pools.selectExpr("bundle", "struct(*) AS other"), "bundle")
        .filter("side != other.side AND (large_group = other.large_group) IS NOT TRUE")
        .selectExpr(
            "pool", "n_blocks", "other.pool AS other_pool", "other.n_blocks AS n_others"
        )
    )
    return (
        pool_members.join(broadcast_if_small(pool_pairs, pool_pairs.count()), "pool")
        .withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks"))
        .withColumn("other_block", F.expr("explode(sequence(0, n_others - 1))"))
        .selectExpr(
            "xxhash64(pool, block) ^ xxhash64(other_pool, other_block) AS bundle", "id"
        )
    )


def _fetch_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each member's ``text``, ``leaf_bundles`` and ``is_crowded`` (in any oversized node).

    Uses an aggregation instead of a join, so duplicate rows are combined before the shuffle.
    """
    has_words = F.col("text").cast("string").rlike(r"\S")
    member_texts = filter_by_keys(texts.filter(has_words), members.select("id"))
    return materialize(
        member_texts.unionByName(members, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.collect_set("text").alias("text"),
            F.expr("collect_set(bundle) FILTER (WHERE n_hands = 1) AS leaf_bundles"),
            F.expr("any(n_hands > 1) AS is_crowded"),
        )
        .withColumn("text", F.explode("text"))
    )


def _get_active_node_members(members: DataFrame, max_node: int) -> DataFrame:
    """Return members of nodes that can still produce an edge, adding ``bundle`` and ``n_hands``.

    Different trees mostly group the same documents, so nodes with the same minimum id are combined
    into a bundle, and each text is sent once per bundle. A bundle has no more nodes than its
    minimum-id member has branches. ``n_hands`` is the number of tasks a node needs.
    """
    nodes = members.groupBy("node").agg(
        F.min("id").alias("bundle"),
        F.ceil(F.sum("seats") / max_node).alias("n_hands"),
        F.expr("any(is_host) AND min(known_group) != max(known_group) AS is_open"),
    )
    nodes = materialize(nodes.filter("is_open").drop("is_open"))
    return materialize(members.join(broadcast_if_small(nodes, nodes.count()), "node"))


def _compare_exhaustively(leaves: DataFrame, shingling: Shingling) -> DataFrame:
    """Pair each member of a leaf bundle with the first member of its connected component."""
    bundles = _collect_members(leaves, "level", "bundle")
    root_indices = apply_row_udf(shingling.leaders, "array<int>", F.col("members.text"))
    return bundles.select(
        F.col("members.id").alias("ids"), root_indices.alias("leaders")
    ).selectExpr(
        "inline(transform(leaders, (leader, member) -> struct(ids[member], ids[leader])))"
    )


def _compare_with_hubs(
    oversized_nodes: DataFrame, texts: DataFrame, shingling: Shingling, with_twigs: bool
) -> DataFrame:
    """Compare members of oversized nodes with their bundle's hub and assign their ``children``."""
    members = oversized_nodes.groupBy("bundle", "id").agg(
        F.collect_set("node").alias("nodes"),
        F.min("known_group").alias("known_group"),
        F.max("seats").alias("seats"),
        F.pmod(F.xxhash64("id"), F.max("n_hands")).alias("hand"),
    )
    members = materialize(members.join(texts, "id"))

    hub_candidate = apply_row_udf(
        shingling.most_central, "slack double, place int", F.col("members.text")
    )
    hubs = (
        _collect_members(members, "bundle", "hand")
        .withColumn("best", hub_candidate)
        .groupBy("bundle")
        .agg(
            F.expr("max(struct(best.slack, members[best.place] AS hub)).hub AS hub"),
            F.expr("sequence(0, max(hand)) AS hands"),
        )
        .selectExpr("bundle", "hub", "explode(hands) AS hand")
    )
    input_columns = map(F.col, ["text", "hub.text", "nodes"])
    compare_with_hub = partial(shingling.pass_hub, with_twigs=with_twigs)
    comparison = apply_row_udf(
        compare_with_hub,
        "is_linked boolean, children array<long>, n_hosted int",
        *input_columns,
    )
    return materialize(
        members.join(hubs, ["bundle", "hand"])
        .withColumn("outcome", comparison)
        .selectExpr(
            "id",
            "if(outcome.is_linked, hub.id, known_group) AS known_group",
            "seats",
            "outcome.children",
            "outcome.n_hosted",
        )
    )


def _collect_members(members: DataFrame, *group_keys: str) -> DataFrame:
    sorted_members = F.sort_array(F.collect_list(F.struct("id", "text")))
    return members.groupBy(*group_keys).agg(sorted_members.alias("members"))
