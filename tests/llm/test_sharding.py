import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from corkboard.llm.sharding import (
    SlotMap,
    assign_shards,
    rebalance_shards,
    write_shards,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(n, "é" + random_text(n % 1500, 1 + n % 1500 % 40)) for n in range(2000)]
    rows += [
        (None, None),
        (None, ""),
        (-1, None),
        (-2, "long " * 3000),
        *rng.sample(rows, 30),
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


@pytest.fixture(scope="module")
def slot_map(docs):
    return rebalance_shards(docs, SlotMap.blank(), 8)


def assert_balanced_shards(rows, n_shards):
    sizes = Counter()
    positions_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += len((row.text or "").encode()) + 1
        positions_by_shard[row.shard].append(row.position)
    assert sorted(sizes) == list(range(n_shards))
    assert max(sizes.values()) <= 1.01 * sizes.total() / n_shards
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_are_balanced_with_contiguous_positions_and_colocated_duplicates(
    docs, slot_map
):
    rows = assign_shards(with_conflicting_columns(docs), slot_map).collect()
    assert len(rows) == docs.count()
    assert_balanced_shards(rows, 8)
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert_conflicting_columns_preserved(rows)


def test_shard_assignment_is_independent_of_input_partitioning(docs, slot_map):
    single_partition_rows, multi_partition_rows = (
        assign_shards(docs.repartition(n), slot_map).collect() for n in (1, 5)
    )
    assert set(single_partition_rows) == set(multi_partition_rows)


@pytest.mark.parametrize(("n_shards", "most_moved"), [(8, 0), (9, 0.13), (7, 0.14)])
def test_rebalancing_keeps_data_movement_near_minimum(
    docs, slot_map, n_shards, most_moved
):
    rebalanced_map = rebalance_shards(docs, slot_map, n_shards)
    rows = assign_shards(docs, rebalanced_map).collect()
    assert rebalanced_map.version == slot_map.version + 1
    assert_balanced_shards(rows, n_shards)
    moved_rows = (row for row in rows if row.shard != slot_map.shards[row.virtual_slot])
    moved_chars, total_chars = (
        sum(len(row.text or "") for row in subset) for subset in (moved_rows, rows)
    )
    assert moved_chars <= most_moved * total_chars


def test_oversized_duplicate_group_is_split_across_shards(spark):
    skewed_df = make_documents_df(
        spark, [random_text(n * (n % 3), 10) for n in range(3000)]
    )
    rebalanced_map = rebalance_shards(skewed_df, SlotMap.blank(), 8)
    assert rebalanced_map.spread
    assert_balanced_shards(assign_shards(skewed_df, rebalanced_map).collect(), 8)


def test_slot_map_versions_are_stored_separately_and_never_overwritten(spark, tmp_path):
    first = SlotMap(1, 2, (0, 1, 1))
    second = SlotMap(2, 3, (0, 1, 2), frozenset({2}))
    for version in first, second:
        version.save(spark, str(tmp_path))
    assert [SlotMap.load(spark, str(tmp_path), version) for version in (1, None)] == [
        first,
        second,
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        first.save(spark, str(tmp_path))
    with pytest.raises(LookupError):
        SlotMap.load(spark, str(tmp_path), 3)


def test_write_shards_partitions_output_by_shard(spark, docs, slot_map, tmp_path):
    write_shards(docs, slot_map, str(tmp_path / "shards"))
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 8
    assert_balanced_shards(spark.read.parquet(str(tmp_path / "shards")).collect(), 8)
