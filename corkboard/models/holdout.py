"""Train/test splitting and holdout evaluation shared by the models."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# IDs are random, so splitting on the first hex digit gives a deterministic 3/16 holdout.
TEST_ID_PREFIXES = ("0", "1", "2")

_log = logging.getLogger(__name__)


class Predictions(NamedTuple):
    """Per-pin predictions with a metric name and test score (None if the test set is empty)."""

    rows: DataFrame
    metric: str
    score: float | None


def with_split(pins: DataFrame, is_labelled: Column) -> DataFrame:
    """Add a ``split`` column marking each pin as unlabelled, test or train."""
    is_test = F.substring("unique_id", 1, 1).isin(*TEST_ID_PREFIXES)
    split = F.when(~is_labelled, "unlabelled").when(is_test, "test").otherwise("train")
    return pins.withColumn("split", split)


def filter_training_pins(pins: DataFrame) -> DataFrame:
    """Return the pins in the training split."""
    return pins.filter(F.col("split") == "train")


def round_prediction(prediction: Column) -> Column:
    """Round a prediction to remove floating-point noise caused by task completion order."""
    return F.bround(prediction, 6)


def held_out_mean(value: Column) -> Column:
    """Return the mean of a numeric or boolean column over the test split."""
    return F.avg(F.when(F.col("split") == "test", value.cast("double")))


def report_predictions(
    predictions: DataFrame, metric: str, score: float | None
) -> Predictions:
    """Log a model's test score and return it with the predictions."""
    _log.info("%s on the test pins: %s", metric, score)
    return Predictions(predictions, metric, score)
