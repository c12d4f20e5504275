"""Partition documents into shards of similar byte size using a fixed number of virtual slots.

Documents are hashed to slots by text, so identical texts are co-located. A small, versioned map
assigns each slot to a shard. Rebalancing updates that map and moves slots only when necessary. Rows
are processed entirely with column expressions; the driver collects only one number per slot.
"""

import heapq
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corkboard.files import join_path
from corkboard.llm.columns import text_or_empty

UNASSIGNED_SHARD = -1


@dataclass(frozen=True)
class SlotMap:
    """A slot-to-shard mapping. Rows in ``spread`` slots are salted by id across all slots."""

    version: int
    n_shards: int
    shards: tuple[int, ...]
    spread: frozenset[int] = frozenset()

    @classmethod
    def blank(cls, n_slots: int = 4096) -> "SlotMap":
        """Create an unassigned map. The slot count cannot change, so allow about 50 per shard."""
        return cls(0, 0, (UNASSIGNED_SHARD,) * n_slots)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap":
        """Load a saved version of the map, defaulting to the latest."""
        versions_df = spark.read.parquet(folder)
        selected_df = (
            versions_df
            if version is None
            else versions_df.filter(F.col("version") == version)
        )
        if (row := selected_df.orderBy(F.desc("version")).first()) is None:
            raise LookupError(f"{folder} has no version {version}")
        return cls(row.version, row.n_shards, tuple(row.shards), frozenset(row.spread))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version as a new partition. Existing versions are never overwritten."""
        spark.range(1, numPartitions=1).select(
            F.lit(self.n_shards).alias("n_shards"),
            _array_literal(self.shards).alias("shards"),
            _array_literal(sorted(self.spread)).alias("spread"),
        ).write.parquet(join_path(folder, f"version={self.version}"))

    def slot(self, id_column: str, text_column: str) -> Column:
        """Return a column expression for each row's virtual slot."""
        n_slots = F.lit(len(self.shards))
        unsalted = F.pmod(F.xxhash64(text_column), n_slots)
        salted = F.pmod(F.xxhash64(text_column, id_column), n_slots)
        return (
            F.when(unsalted.isin(sorted(self.spread)), salted)
            .otherwise(unsalted)
            .cast("int")
        )


def record_size(text_column: str) -> Column:
    """Return the text's UTF-8 byte length (0 for null), plus one for the record delimiter."""
    return F.octet_length(text_or_empty(text_column)).cast("long") + 1


def rebalance_shards(
    docs: DataFrame,
    current: SlotMap,
    n_shards: int,
    tolerance: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SlotMap:
    """Return the next map version, balancing ``docs`` by byte size across ``n_shards`` shards.

    No slots move if every shard is within ``tolerance`` of the target size. Slots too skewed by
    duplicate texts to balance are salted. Only rows with the same id and text cannot be separated.
    """
    if not 1 <= n_shards <= len(current.shards):
        raise ValueError(
            f"n_shards must lie between 1 and the {len(current.shards)} slots"
        )

    def build_map(salted_slots: frozenset[int]) -> tuple[SlotMap, list[int], int]:
        slot = replace(current, spread=salted_slots).slot(id_column, text_column)
        sizes = _sum_by_index(docs, slot, record_size(text_column), len(current.shards))
        shards = _balance_slots(sizes, current.shards, n_shards, tolerance)
        new_map = SlotMap(current.version + 1, n_shards, shards, salted_slots)
        return new_map, sizes, max(_compute_shard_loads(sizes, shards, n_shards))

    base_map, sizes, max_load = build_map(current.spread)
    target_load = sum(sizes) / n_shards
    if max_load <= (1 + tolerance) * target_load:
        return base_map
    skew_threshold = max(tolerance * target_load, 2 * sum(sizes) / len(sizes))
    skewed_slots = {slot for slot, size in enumerate(sizes) if size > skew_threshold}
    salted_map, _, salted_max_load = build_map(current.spread | skewed_slots)
    return (
        salted_map if salted_max_load < max_load - tolerance * target_load else base_map
    )


def assign_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and a contiguous, 0-based ``position`` within the shard.

    Rows in a shard have a deterministic pseudorandom order. Null ids and texts are hashed like any
    other value, and duplicate rows get distinct positions. Positions are computed in buckets the
    size of an average slot, so no single task has to process a whole shard.
    """
    slot = slot_map.slot(id_column, text_column)
    assigned_df = docs.withColumn("virtual_slot", slot).withColumn(
        "shard", _array_literal(slot_map.shards)[F.col("virtual_slot")].cast("int")
    )
    buckets_per_shard = len(slot_map.shards) // slot_map.n_shards
    hashed_df = assigned_df.withColumn("position", F.xxhash64(id_column, text_column))
    bucket = (
        F.col("shard") * buckets_per_shard
        + F.pmod("position", F.lit(buckets_per_shard))
    ).cast("int")
    counts = _sum_by_index(
        hashed_df, bucket, F.lit(1), slot_map.n_shards * buckets_per_shard
    )
    offsets = (
        offset
        for start in range(0, len(counts), buckets_per_shard)
        for offset in accumulate(
            counts[start : start + buckets_per_shard - 1], initial=0
        )
    )
    bucket_position = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("position", id_column))
        - 1
    )
    return hashed_df.withColumn(
        "position", _array_literal(offsets)[bucket] + bucket_position
    )


def write_shards(
    docs: DataFrame, slot_map: SlotMap, folder: str, **columns: str
) -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by shard."""
    assign_shards(docs, slot_map, **columns).write.partitionBy("shard").parquet(folder)


def _balance_slots(
    sizes: Sequence[int], current: Sequence[int], n_shards: int, tolerance: float
) -> tuple[int, ...]:
    """Keep assignments that fit, and move other slots to the least-loaded shard, largest first."""
    target_load = sum(sizes) / n_shards
    deviations = (
        abs(load - target_load)
        for load in _compute_shard_loads(sizes, current, n_shards)
    )
    if max(deviations) <= tolerance * target_load and all(
        0 <= shard < n_shards for shard in current
    ):
        return tuple(current)

    shards = list(current)
    loads = [0] * n_shards
    slots_to_move = []
    for slot in sorted(range(len(sizes)), key=lambda slot: -sizes[slot]):
        shard = current[slot]
        if 0 <= shard < n_shards and (
            not loads[shard] or loads[shard] + sizes[slot] <= target_load
        ):
            loads[shard] += sizes[slot]
        else:
            slots_to_move.append(slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in slots_to_move:
        load, shard = load_heap[0]
        # Assign empty slots round-robin so that future rows do not all land in one shard.
        shards[slot] = shard if sizes[slot] else slot % n_shards
        heapq.heapreplace(load_heap, (load + sizes[slot], shard))
    return tuple(shards)


def _compute_shard_loads(
    sizes: Sequence[int], shards: Sequence[int], n_shards: int
) -> list[int]:
    loads = [0] * n_shards
    for size, shard in zip(sizes, shards, strict=True):
        if 0 <= shard < n_shards:
            loads[shard] += size
    return loads


def _sum_by_index(
    df: DataFrame, index: Column, value: Column, n_indices: int
) -> list[int]:
    """Return the sum of ``value`` for each ``index``, which must be less than ``n_indices``."""
    projected_df = df.select(index.alias("number"), value.alias("value"))
    sums = dict(projected_df.groupBy("number").sum("value").collect())
    return [sums.get(i, 0) for i in range(n_indices)]


def _array_literal(values: Iterable[int]) -> Column:
    """Build an array expression that the optimizer constant-folds into a single literal."""
    return F.from_json(F.lit(str(list(values))), "array<long>")
