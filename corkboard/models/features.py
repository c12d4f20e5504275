"""Encode pin fields as model feature vectors.

Features are low-cardinality categorical fields, such as the category. Pins with identical feature
values are aggregated into one weighted row; fitting on those rows equals fitting on all pins.
"""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each training task sends an aggregate as large as the model, so avoid running one task per file.
MAX_TRAINING_TASKS = 2_048

# Categorical values are hashed into this many features, which keeps the model size fixed.
NUM_HASHED_FEATURES = 2**17


def normalize_category() -> Column:
    """Return the trimmed, lowercased category, or null if it is empty."""
    return F.nullif(F.lower(F.trim("category")), F.lit(""))


def with_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add ``features``, a hashed one-hot encoding of ``feature_cols``. Null is its own category."""
    tokens = F.array(*(F.concat_ws("=", F.lit(name), name) for name in feature_cols))
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return hasher.transform(df.withColumn("tokens", tokens))


def prepare_training_examples(
    aggregated_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Coalesce the aggregated rows to limit the number of training tasks, and add ``features``."""
    return with_features(aggregated_df.coalesce(MAX_TRAINING_TASKS), feature_cols)
