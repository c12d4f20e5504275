"""Predict a pin's category from its text and tags.

The naive Bayes model is stored as a table with one weight per co-occurring token and label. It is
joined to the pins and never collected to the driver, so neither tokens nor labels need a cap.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.text import tag_set, words
from corkboard.models.features import normalize_category
from corkboard.models.holdout import (
    Predictions,
    held_out_mean,
    report_predictions,
    filter_training_pins,
    with_split,
)
from corkboard.operators.skew import skew_join
from corkboard.scratch import materialize, materialize_with_metrics, ensure_parallelism

# Weight of a token's overall frequency in P(token | label) (Jelinek-Mercer smoothing).
SMOOTHING = 0.5

# Approximate upper limit on the number of label weights packed into one row for a token.
LABELS_PER_ROW = 1_000


def predict_categories(served: DataFrame) -> Predictions:
    """Return each pin's ``label``, ``split`` and ``predicted`` category, plus the test accuracy.

    Predicts the most likely label among those sharing a token with the pin, falling back to the
    most frequent label.
    """
    tags = F.transform(
        tag_set(F.col("tag_list")), lambda tag: F.concat(F.lit("#"), tag)
    )
    pins = served.select(
        "unique_id",
        normalize_category().alias("label"),
        F.array_union(words("title", "description"), tags).alias("tokens"),
    )
    pins = materialize(with_split(pins, F.isnotnull("label")))
    label_counts, train_stats = materialize_with_metrics(
        filter_training_pins(pins)
        .groupBy("label")
        .agg(F.count("*").alias("n_pins"), F.sum(F.size("tokens")).alias("n_uses")),
        n_labels=F.count("*"),
        n_uses=F.zeroifnull(F.sum("n_uses")),
        commonest=F.min_by("label", F.struct(-F.col("n_pins"), "label")),
    )
    weights = _compute_token_weights(
        filter_training_pins(pins),
        label_counts,
        train_stats["n_labels"],
        train_stats["n_uses"],
    )

    pin_tokens = ensure_parallelism(pins, "unique_id").selectExpr(
        "unique_id", "explode(tokens) AS token"
    )
    best_labels = (
        skew_join(pin_tokens, weights, ["token"], ["unique_id"], at_most=pins.count())
        # Explode the weights after repartitioning so that only one row per token is shuffled.
        .repartition("unique_id")
        .select("unique_id", F.inline("weights"))
        .groupBy("unique_id", "label", "prior")
        .agg((-F.col("prior") - F.sum("evidence")).alias("surprise"))
        .groupBy("unique_id")
        .agg(F.min_by("label", F.struct("surprise", "label")).alias("likeliest"))
    )
    predicted = F.coalesce("likeliest", F.lit(train_stats["commonest"])).alias(
        "predicted"
    )
    predictions, metrics = materialize_with_metrics(
        pins.join(best_labels, "unique_id", "left").select(
            "unique_id", "label", "split", predicted
        ),
        accuracy=held_out_mean(F.col("predicted") == F.col("label")),
    )
    return report_predictions(predictions, "accuracy", metrics["accuracy"])


def _compute_token_weights(
    train_df: DataFrame, label_counts: DataFrame, n_labels: int, total_tokens: int
) -> DataFrame:
    """Compute each ``token``'s ``weights``: structs of ``label``, ``prior`` and ``evidence``.

    Prior and evidence are logarithms scaled by 1e6 and cast to integers, which makes their sums
    independent of aggregation order.
    """
    label_tokens = train_df.select("label", F.explode("tokens").alias("token"))
    counts = materialize(label_tokens.groupBy("token", "label").count())
    token_totals = counts.groupBy("token").agg(F.sum("count").alias("n_token"))
    counts = skew_join(counts, label_counts, ["label"], ["token"], at_most=total_tokens)
    counts = skew_join(counts, token_totals, ["token"], ["label"], at_most=n_labels)

    lift = F.col("count") / F.col("n_uses") * total_tokens / F.col("n_token")
    log_weights = {
        "prior": F.log("n_pins"),
        "evidence": F.log1p((1 / SMOOTHING - 1) * lift),
    }
    scaled = (
        (1e6 * value).cast("bigint").alias(name) for name, value in log_weights.items()
    )
    label_bucket = F.pmod(
        F.xxhash64("label"), F.lit(math.ceil(n_labels / LABELS_PER_ROW) or 1)
    )
    packed = F.collect_list(F.struct("label", *scaled)).alias("weights")
    return materialize(
        counts.groupBy("token", label_bucket).agg(packed).select("token", "weights")
    )
