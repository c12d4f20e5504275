"""Unsupervised topic modelling of pin text.

Spherical k-means clusters the pins by their words, iterating over all pins and words until
convergence. A word's topic distribution is the fraction of its pins in each cluster, and a pin's
topic distribution is the weighted mean over its words.
"""

from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.text import words
from corkboard.models.features import MAX_TRAINING_TASKS
from corkboard.operators.ranking import top_n_per_group
from corkboard.operators.skew import skew_join
from corkboard.scratch import materialize, materialize_with_metrics

# Words are hashed into this many features for training, which bounds the model sent to executors.
HASHED_WORDS = 2**16

# A word that occurs in this many pins gets half of its IDF-based weight.
SHRINKAGE_PINS = 3

# Training has converged once no centroid moves by more than this cosine distance in an iteration.
TOLERANCE = 2e-3
MAX_PASSES = 500

WORDS_PER_TOPIC = 10

Numbers = TypeVar("Numbers", Column, np.ndarray)


class Topics(NamedTuple):
    """Per-pin topic assignments and the most representative words of each topic."""

    rows: DataFrame
    words: list[list[str]]


def discover_topics(served: DataFrame, n_topics: int = 24) -> Topics:
    """Learn topics from titles and descriptions and assign them to every pin.

    Each row has the dominant ``topic``, its ``topic_words``, and the topic distribution in
    ``share_0``, ``share_1``, etc. Pins with no words get a uniform distribution and a null topic.
    """
    texts, stats = materialize_with_metrics(
        served.select(
            "unique_id", F.array_distinct(words("title", "description")).alias("words")
        ),
        n_pins=F.count_if(F.size("words") > 0),
    )
    n_pins = stats["n_pins"]
    topic_ids = range(n_topics)
    clustered = (
        _cluster_pins(texts, n_topics, n_pins)
        if n_pins
        else texts.withColumn("topic", F.lit(0))
    )
    topic_counts = F.array(
        *(F.count_if(F.col("topic") == topic) for topic in topic_ids)
    )
    vocabulary = materialize(
        clustered.select("topic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"), topic_counts.alias("counts"))
    )
    top_words = _get_top_topic_words(vocabulary, n_topics)

    doc_freq = F.col("n")
    weight = _compute_word_weight(doc_freq, F.log((n_pins + 1) / doc_freq))
    distribution = F.array(
        *(
            F.sum(weight * F.col("counts")[topic] / doc_freq) / F.sum(weight)
            for topic in topic_ids
        )
    )
    pin_words = texts.select("unique_id", F.explode_outer("words").alias("word"))
    pin_topics = (
        skew_join(
            pin_words,
            vocabulary,
            ["word"],
            ["unique_id"],
            "left",
            at_most=texts.count(),
        )
        .groupBy("unique_id")
        .agg(distribution.alias("mix"))
        .withColumn(
            "topic", (F.array_position("mix", F.array_max("mix")) - 1).cast("int")
        )
    )
    topic_label = F.get(
        F.lit([" ".join(topic_words) for topic_words in top_words]), "topic"
    )
    share_cols = (
        F.nvl(F.col("mix")[k], F.lit(1 / n_topics)).alias(f"share_{k}")
        for k in topic_ids
    )
    result = pin_topics.select(
        "unique_id", "topic", topic_label.alias("topic_words"), *share_cols
    )
    return Topics(result, top_words)


def _compute_word_weight(n_pins: Numbers, idf: Numbers) -> Numbers:
    """Return a positive squared-IDF weight that is low for very common and very rare words."""
    return idf * idf * n_pins / (n_pins + SHRINKAGE_PINS)


def _cluster_pins(texts: DataFrame, n_topics: int, n_pins: int) -> DataFrame:
    """Cluster the pins that have words and assign each its nearest centroid as ``topic``."""
    hasher = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=HASHED_WORDS, binary=True
    )
    hashed = hasher.transform(
        texts.filter(F.size("words") > 0).coalesce(MAX_TRAINING_TASKS)
    )
    doc_freq = np.maximum(IDF(inputCol="hashed").fit(hashed).docFreq, 1)
    weights = _compute_word_weight(doc_freq, np.log((n_pins + 1) / doc_freq))
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="hashed", outputCol="features"
    )
    model = KMeans(
        k=n_topics,
        predictionCol="topic",
        distanceMeasure="cosine",
        # Short texts are roughly equidistant, so k-means|| would seed a catch-all cluster.
        initMode="random",
        tol=TOLERANCE,
        maxIter=MAX_PASSES,
        seed=0,
    ).fit(scaler.transform(hashed))
    if model.summary.numIter >= MAX_PASSES:
        raise ArithmeticError(f"The topics were still moving after {MAX_PASSES} passes")
    return model.transform(scaler.transform(hashed))


def _get_top_topic_words(vocabulary: DataFrame, n_topics: int) -> list[list[str]]:
    """Return each topic's top words: those frequent within the topic and rare outside it."""
    word_counts = vocabulary.select(
        "word", "n", F.posexplode("counts").alias("topic", "inside")
    )
    order_cols = [F.expr("inside / n * inside").desc(), "word"]
    top_words: list[list[str]] = [[] for _ in range(n_topics)]
    ranked = top_n_per_group(
        word_counts.filter("inside > 0"), ["topic"], order_cols, WORDS_PER_TOPIC
    )
    for topic, _, word in sorted(ranked.select("topic", "place", "word").collect()):
        top_words[topic].append(word)
    return top_words
