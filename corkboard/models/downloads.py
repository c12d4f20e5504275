"""Predict which pins' media will fail to download."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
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
    report_predictions,
    round_prediction,
    filter_training_pins,
    with_split,
)
from corkboard.scratch import materialize_with_metrics

# L2 regularization strength, expressed as an equivalent number of pins.
SHRINKAGE_PINS = 3

_METRIC = "area under the ROC curve"


def predict_download_failures(served: DataFrame) -> Predictions:
    """Return each pin's ``failed``, ``split`` and ``p_failure``, plus the test ROC AUC.

    Fits a logistic regression on host, media label and category. Training iterates over a small
    table of counts per feature combination, so the pins are scanned only twice.
    """
    image_url = F.col("image_src")
    features = {
        "host": link_host(image_url),
        "has_link": image_url.isNotNull().cast("string"),
        "media": F.col("is_image_or_video"),
        "plain_category": normalize_category(),
    }
    pins = served.withColumns(features | {"failed": ~F.col("downloaded")})
    pins = with_split(pins, F.isnotnull("failed"))
    test_label = F.when(F.col("split") == "test", F.col("label"))
    aggregated_df, stats = materialize_with_metrics(
        pins.groupBy(
            *features, "split", F.col("failed").cast("double").alias("label")
        ).agg(F.count("*").alias("n_pins")),
        n_examples=F.sum(F.when(F.col("split") == "train", F.col("n_pins"))),
        tests_differ=F.min(test_label) < F.max(test_label),
    )
    output_cols = ("unique_id", "failed", "split")
    if not stats["n_examples"]:
        null_prediction = F.lit(None).cast("double")
        return report_predictions(
            pins.select(*output_cols, null_prediction.alias("p_failure")), _METRIC, None
        )

    model = LogisticRegression(
        family="binomial",
        weightCol="n_pins",
        standardization=False,
        regParam=SHRINKAGE_PINS / stats["n_examples"],
        tol=1e-4,
    ).fit(
        prepare_training_examples(filter_training_pins(aggregated_df), list(features))
    )

    def predict(df: DataFrame) -> DataFrame:
        predictions = model.transform(with_features(df, list(features)))
        return predictions.withColumn(
            "p_failure", round_prediction(vector_to_array("probability")[1])
        )

    auc = None
    if stats["tests_differ"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="p_failure", weightCol="n_pins"
        )
        auc = evaluator.evaluate(predict(aggregated_df.filter(test_label.isNotNull())))
    return report_predictions(
        predict(pins).select(*output_cols, "p_failure"), _METRIC, auc
    )
