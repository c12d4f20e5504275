"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
so it does not help when rows are joined to their own aggregate. Salting works for any plan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.operators.narrowing import broadcast_if_small
from corkboard.scratch import materialize, release_materialized

# Keys above this row threshold are hot, and are split into salt buckets a quarter of that size.
HOT_KEY_SETTING = "spark.corkboard.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_HASH = "_hot_hash"
_PIECES = "_n_pieces"
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the join key ``on``, with no limit on their number.

    ``pieces`` is a materialized table of each hot key's hash and salt bucket count, or None if
    there are no hot keys.
    """

    on: Sequence[str]
    pieces: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, on: Sequence[str], at_most: int | None = None
    ) -> "HotKeys":
        """Detect hot keys. Skip the scan if the per-key row bound ``at_most`` rules them out."""
        threshold = int(
            df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        if at_most is not None and at_most <= threshold:
            return cls(on, None)
        counts = (
            df.groupBy(F.xxhash64(*on).alias(_HASH))
            .count()
            .filter(F.col("count") > threshold)
        )
        bucket_counts = materialize(
            counts.selectExpr(_HASH, f"4 * count DIV {threshold} AS {_PIECES}")
        )
        if n_hot_keys := bucket_counts.count():
            return cls(on, broadcast_if_small(bucket_counts, n_hot_keys))
        release_materialized(bucket_counts)
        return cls(on, None)

    def __bool__(self) -> bool:
        return self.pieces is not None

    @property
    def join_columns(self) -> list[str]:
        """The columns used to join :meth:`salted` rows to :meth:`copied` rows."""
        return [*self.on, _SALT] if self else list(self.on)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys, in that order."""
        if not self:
            return df, df.filter("false")
        is_hot = F.xxhash64(*self.on) == F.col(_HASH)
        return df.join(self.pieces, is_hot, "anti"), df.join(
            self.pieces, is_hot, "semi"
        )

    def salted(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is a hash of the ``spread_by`` columns, which should vary within a key.
        Unlike a random salt, it is deterministic across task retries.
        """
        if not self:
            return df
        salt = F.pmod(F.xxhash64(*spread_by), F.col(_PIECES))
        return self._with_n_pieces(df).withColumn(_SALT, salt).drop(_PIECES)

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        if not self:
            return df
        all_salts = F.explode(F.sequence(F.lit(0), F.col(_PIECES) - 1))
        return self._with_n_pieces(df).withColumn(_SALT, all_salts).drop(_PIECES)

    def join(
        self, salted: DataFrame, other: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted rows to ``other``. Only inner and left joins are supported."""
        return salted.join(self.copied(other), self.join_columns, how).drop(_SALT)

    def _with_n_pieces(self, df: DataFrame) -> DataFrame:
        joined = df.join(self.pieces, F.xxhash64(*self.on) == F.col(_HASH), "left")
        return joined.withColumn(_PIECES, F.coalesce(_PIECES, F.lit(1))).drop(_HASH)


def skew_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Run ``df.join(other, on, how)``, salting the hot keys of ``df`` to spread them across tasks.

    Hot key detection adds a scan of ``df``, so it should be materialized or cheap to recompute.
    """
    hot_keys = HotKeys.of(df, on, at_most)
    return hot_keys.join(hot_keys.salted(df, spread_by), other, how)
