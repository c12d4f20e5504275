"""Queries that train a model on the serving table and apply it to every pin.

Supervised models also log their score on the holdout set.
"""

from pyspark.sql import DataFrame, SparkSession

from corkboard.models.category import predict_categories
from corkboard.models.downloads import predict_download_failures
from corkboard.models.followers import estimate_followers
from corkboard.models.tagging import suggest_tags
from corkboard.models.topics import discover_topics
from corkboard.plans.inputs import SERVED


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pin's category from text and tags, to fill missing labels and flag suspect ones."""
    return predict_categories(SERVED.read(spark, data_dir)).rows


def follower_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pin's follower count on a log scale from its other fields."""
    return estimate_followers(SERVED.read(spark, data_dir)).rows


def download_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each pin's media fails to download, to plan retries."""
    return predict_download_failures(SERVED.read(spark, data_dir)).rows


def tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three tags for each pin based on its text and category."""
    return suggest_tags(SERVED.read(spark, data_dir)).rows


def pin_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pin's topic distribution, its dominant topic and that topic's terms."""
    return discover_topics(SERVED.read(spark, data_dir)).rows
