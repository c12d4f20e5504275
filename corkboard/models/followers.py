"""Estimate missing or unparseable follower counts."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.text import link_host
from corkboard.models.features import (
    prepare_training_examples,
    normalize_category,
    with_features,
)
from corkboard.models.holdout import (
    Predictions,
    held_out_mean,
    report_predictions,
    round_prediction,
    filter_training_pins,
    with_split,
)
from corkboard.scratch import materialize_with_metrics

# Regularization roughly halves the coefficient of a feature value seen in this many pins.
SHRINKAGE_PINS = 20


def estimate_followers(served: DataFrame) -> Predictions:
    """Return each pin's ``actual_log``, ``split`` and ``predicted_log``, plus the test RMSE.

    Fits a ridge regression on category, folder, media label and host. The target is
    ln(1 + followers), since the counts are heavy-tailed.
    """
    features = {
        "plain_category": normalize_category(),
        "folder": F.col("save_location"),
        "media": F.col("is_image_or_video"),
        "host": link_host(F.col("image_src")),
    }
    followers = F.col("follower_count")
    pins = served.withColumns(
        features | {"actual_log": F.when(followers >= 0, F.log1p(followers))}
    )
    pins = with_split(pins, F.isnotnull("actual_log"))
    aggregated_df, label_stats = materialize_with_metrics(
        filter_training_pins(pins)
        .groupBy(*features)
        .agg(F.count("*").alias("n_pins"), F.avg("actual_log").alias("label")),
        n_pins=F.sum("n_pins"),
        mean=F.expr("sum(label * n_pins) / sum(n_pins)"),
        spread=F.stddev_pop("label"),
    )

    predicted = F.lit(label_stats["mean"]).cast("double")
    if label_stats["n_pins"] and label_stats["spread"] > 1e-6:
        ridge = LinearRegression(
            weightCol="n_pins",
            solver="l-bfgs",
            standardization=False,
            regParam=SHRINKAGE_PINS * label_stats["spread"] / label_stats["n_pins"],
        )
        pins = ridge.fit(
            prepare_training_examples(aggregated_df, [*features])
        ).transform(with_features(pins, [*features]))
        predicted = round_prediction(F.col("prediction"))

    predictions, metrics = materialize_with_metrics(
        pins.select(
            "unique_id", "actual_log", "split", predicted.alias("predicted_log")
        ),
        error=F.sqrt(
            held_out_mean((F.col("predicted_log") - F.col("actual_log")) ** 2)
        ),
    )
    return report_predictions(predictions, "root mean squared error", metrics["error"])
