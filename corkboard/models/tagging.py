"""Suggest tags from a pin's text and category using association rules.

Each rule maps a ``cue`` (a word or the category) to a tag. Its confidence is the fraction of
training pins with that cue that also have the tag, and a tag's score for a pin is the highest
confidence among matching rules. Only the top three tags per cue can therefore be suggested, and
only if they outscore one of the three most frequent tags overall.
"""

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
from corkboard.operators.ranking import top_n_per_group
from corkboard.operators.skew import skew_join
from corkboard.scratch import materialize, materialize_with_metrics, ensure_parallelism

SUGGESTION_COLUMNS = ("tag_1", "tag_2", "tag_3")

# Pseudocount added to the confidence denominator to downweight rare cues.
SHRINKAGE_PINS = 8


def suggest_tags(served: DataFrame) -> Predictions:
    """Return each pin's ``split`` and top three tags, best first, plus the test hit rate."""
    category = F.array(F.concat_ws("", F.lit("#"), normalize_category()))
    tokens = F.array_union(words("title", "description"), category)
    pins = served.select(
        "unique_id", tag_set(F.col("tag_list")).alias("tags"), tokens.alias("cues")
    )
    pins, stats = materialize_with_metrics(
        with_split(pins, F.size("tags") > 0),
        n_pins=F.count("*"),
        n_examples=F.count(F.when(F.col("split") == "train", True)),
    )
    top_n = len(SUGGESTION_COLUMNS)
    tag_counts = (
        filter_training_pins(pins)
        .select(F.explode("tags").alias("tag"))
        .groupBy("tag")
        .count()
    )
    top_tags = tag_counts.orderBy(F.desc("count"), "tag").limit(top_n).collect()
    fallback_scores = {
        tag: count / (stats["n_examples"] + SHRINKAGE_PINS) for tag, count in top_tags
    }
    train_df = filter_training_pins(ensure_parallelism(pins, "unique_id"))
    rules = materialize(
        _learn_tag_rules(train_df, top_n, min(fallback_scores.values(), default=0.0))
    )

    pin_tokens = pins.select("unique_id", F.explode("cues").alias("cue"))
    # The collected list is bounded: at most three candidates for each of the pin's tokens.
    candidates = (
        skew_join(
            pin_tokens,
            rules,
            on=["cue"],
            spread_by=["unique_id"],
            at_most=stats["n_pins"],
        )
        .groupBy("unique_id")
        .agg(F.flatten(F.collect_list("offers")).alias("offers"))
    )

    candidates_type = candidates.schema["offers"].dataType.simpleString()
    fallback = F.array(
        *(F.struct(F.lit(-score), F.lit(tag)) for tag, score in fallback_scores.items())
    )
    ranked = F.sort_array(
        F.concat(F.coalesce("offers", F.array()), fallback.cast(candidates_type))
    )
    suggestions = (
        pins.join(candidates, "unique_id", "left")
        .withColumn("chosen", F.slice(F.array_distinct(ranked["tag"]), 1, top_n))
        .select(
            "unique_id",
            "split",
            *(
                F.get("chosen", i).alias(name)
                for i, name in enumerate(SUGGESTION_COLUMNS)
            ),
            F.arrays_overlap("chosen", "tags").alias("is_hit"),
        )
    )
    predictions, metrics = materialize_with_metrics(
        suggestions, hits=held_out_mean(F.col("is_hit"))
    )
    return report_predictions(predictions.drop("is_hit"), "hit share", metrics["hits"])


def _learn_tag_rules(
    train_df: DataFrame, top_n: int, min_confidence: float
) -> DataFrame:
    """Return each ``cue``'s top tags above ``min_confidence`` as ``offers`` that sort best first."""
    token_tags = train_df.select(F.explode("cues").alias("cue"), "tags")
    cooccurrences = (
        token_tags.select("cue", F.explode("tags").alias("tag"))
        .groupBy("cue", "tag")
        .count()
    )
    token_counts = token_tags.groupBy("cue").agg(F.count("*").alias("n_pins"))
    confidence = F.col("count") / (F.col("n_pins") + SHRINKAGE_PINS)
    return (
        top_n_per_group(cooccurrences, ["cue"], [F.desc("count"), "tag"], top_n)
        .join(token_counts, "cue")
        .filter(confidence > min_confidence)
        .groupBy("cue")
        .agg(
            F.collect_list(F.struct((-confidence).alias("rank"), "tag")).alias("offers")
        )
    )
