"""Test that the models beat a baseline on held-out pins without leaking test labels."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from corkboard.models import topics as topic_model
from corkboard.models.category import predict_categories
from corkboard.models.downloads import predict_download_failures
from corkboard.models.followers import estimate_followers
from corkboard.models.tagging import suggest_tags
from corkboard.models.topics import discover_topics
from corkboard.plans.inputs import SERVED
from corkboard.schemas import CONTENT_FIELDS, EXPORTED_PIN_SCHEMA
from tests.support import assert_rows_equal, make_df, served, parse_tag_set

NULL_CONTENT = dict.fromkeys(CONTENT_FIELDS)

# Each model's label column, a replacement label value, and its prediction columns.
MODELS = {
    predict_categories: ("category", "changed", ["predicted"]),
    estimate_followers: ("follower_count", 7, ["predicted_log"]),
    predict_download_failures: ("downloaded", False, ["p_failure"]),
    suggest_tags: ("tag_list", "changed", ["tag_1", "tag_2", "tag_3"]),
}


def make_correlated_pin(number, rng):
    """Build a pin with category-dependent text, tags and followers, and host-dependent failures."""
    category_id = number % 12
    host_id = rng.randrange(3)
    category_words = [f"word{category_id}x{rng.randrange(15)}" for _ in range(5)]
    return served(
        number,
        category=f"theme{category_id}",
        title=" ".join(category_words[:2]),
        description=" ".join([*category_words[2:], f"noise{rng.randrange(200)}"]),
        tag_list=f"tag{category_id}x{rng.randrange(2)},any{rng.randrange(40)}",
        follower_count=int(math.exp(rng.gauss(3 + category_id / 2, 1))),
        image_src=f"https://host{host_id}.example/{number}.jpg",
        downloaded=rng.random() > (0.05, 0.3, 0.8)[host_id],
    )


@pytest.fixture(scope="module", params=["planted", "sample"])
def pins(request, spark, data_root):
    edge_cases = [
        served(unique_id="f-blank", **NULL_CONTENT),
        served(unique_id="0-unseen", category=" New ", follower_count=2**63 - 1),
        served(unique_id="f-negative", category=" ", follower_count=-5, tag_list=" , "),
    ]
    if request.param == "planted":
        rng = random.Random(4)
        return make_df(
            spark,
            EXPORTED_PIN_SCHEMA,
            [make_correlated_pin(n, rng) for n in range(600)] + edge_cases,
        )
    return SERVED.read(spark, str(data_root / "sf0.01")).union(
        make_df(spark, EXPORTED_PIN_SCHEMA, edge_cases)
    )


@pytest.fixture(scope="module")
def fitted(pins):
    return {model: model(pins) for model in MODELS}


def collect_train_test_rows(predictions):
    rows = predictions.rows.collect()
    return [[row for row in rows if row.split == split] for split in ("train", "test")]


@pytest.mark.parametrize("model", MODELS)
def test_predicts_every_pin_without_label_leakage(pins, fitted, model):
    label_column, replacement, prediction_columns = MODELS[model]
    expected = fitted[model].rows.select("unique_id", *prediction_columns).collect()
    assert len(expected) == pins.count() and all(None not in row for row in expected)

    is_test_row = F.col("unique_id").rlike("^[012]")
    relabelled_df = pins.withColumn(
        label_column, F.when(is_test_row, replacement).otherwise(F.col(label_column))
    )
    assert_rows_equal(
        model(relabelled_df).rows.select("unique_id", *prediction_columns), expected
    )


@pytest.mark.parametrize("model", MODELS)
def test_predictions_are_null_without_training_data(spark, model):
    rows = [served(unique_id="0"), served(unique_id="f", **NULL_CONTENT)]
    result_df = model(make_df(spark, EXPORTED_PIN_SCHEMA, rows)).rows
    columns = MODELS[model][2]
    nulls = [None] * len(columns)
    assert_rows_equal(
        result_df.select("split", *columns), [("test", *nulls), ("unlabelled", *nulls)]
    )


@pytest.mark.parametrize(
    ("model", "expected"),
    list(
        zip(
            MODELS,
            [["tea"], [math.log(2001)], [0.0], ["green", "leaves", None]],
            strict=True,
        )
    ),
)
def test_fits_on_single_training_pin(spark, model, expected):
    rows = [served(unique_id="f"), served(unique_id="0", **NULL_CONTENT)]
    result_df = model(make_df(spark, EXPORTED_PIN_SCHEMA, rows)).rows
    assert_rows_equal(result_df.select(*MODELS[model][2]), [expected] * 2)


def test_category_accuracy(fitted):
    train, test = collect_train_test_rows(fitted[predict_categories])
    majority_label = Counter(row.label for row in train).most_common(1)[0][0]
    accuracy = fmean(row.predicted == row.label for row in test)
    assert accuracy >= fmean(row.label == majority_label for row in test) + 0.25
    assert fitted[predict_categories].score == pytest.approx(accuracy)


def test_category_model_handles_high_cardinality_labels(spark):
    pins = [
        served(n, category=f"label{n % 300}", title=f"cue{n % 300}")
        for n in range(2400)
    ]
    assert predict_categories(make_df(spark, EXPORTED_PIN_SCHEMA, pins)).score > 0.95


@pytest.mark.parametrize("model", [estimate_followers, predict_download_failures])
def test_learns_rare_predictive_host_among_many_frequent_hosts(spark, model):
    def make_pin_with_host(unique_id, host, is_outlier):
        labels = {
            "follower_count": 10**9 if is_outlier else 100,
            "downloaded": not is_outlier,
        }
        return served(
            unique_id=unique_id, image_src=f"https://{host}.example/", **labels
        )

    pins = [
        make_pin_with_host(f"f{n}", f"common{n % 4200}", n % 11 == 0)
        for n in range(4 * 4200)
    ]
    pins += [make_pin_with_host(f"e{n}", "rare", True) for n in range(3)]
    pins += [
        make_pin_with_host("0-rare", "rare", False),
        make_pin_with_host("0-unseen", "unseen", False),
    ]
    test_df = model(make_df(spark, EXPORTED_PIN_SCHEMA, pins)).rows.filter(
        "split = 'test'"
    )
    predictions = dict(test_df.select("unique_id", *MODELS[model][2]).collect())
    assert predictions["0-rare"] > 1.1 * predictions["0-unseen"]


def test_follower_rmse(fitted):
    train, test = collect_train_test_rows(fitted[estimate_followers])
    train_mean = fmean(row.actual_log for row in train)
    rmse = math.sqrt(fmean((row.predicted_log - row.actual_log) ** 2 for row in test))
    assert rmse <= 0.95 * math.sqrt(
        fmean((train_mean - row.actual_log) ** 2 for row in test)
    )
    assert fitted[estimate_followers].score == pytest.approx(rmse)


def test_download_failure_auc(fitted):
    _, test = collect_train_test_rows(fitted[predict_download_failures])
    positive_scores, negative_scores = (
        [row.p_failure for row in test if row.failed is label]
        for label in (True, False)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.7 and all(0 <= row.p_failure <= 1 for row in test)
    assert fitted[predict_download_failures].score == pytest.approx(auc)


def test_tag_hit_rate(pins, fitted):
    tags_by_id = {row.unique_id: parse_tag_set(row.tag_list) for row in pins.collect()}
    train, test = collect_train_test_rows(fitted[suggest_tags])
    train_tag_counts = Counter(
        tag for row in train for tag in tags_by_id[row.unique_id]
    )
    top_tags = {tag for tag, _ in train_tag_counts.most_common(3)}
    assert all(len(set(row[2:]) & train_tag_counts.keys()) == 3 for row in train + test)

    hit_rate = fmean(bool(tags_by_id[row.unique_id] & set(row[2:])) for row in test)
    assert (
        hit_rate
        >= fmean(bool(tags_by_id[row.unique_id] & top_tags) for row in test) + 0.05
    )
    assert fitted[suggest_tags].score == pytest.approx(hit_rate)


def test_unsupervised_topics_align_with_categories(pins):
    topics = discover_topics(pins)
    rows_by_id = {row.unique_id: row for row in topics.rows.collect()}
    assert len(rows_by_id) == pins.count() and rows_by_id["f-blank"].topic is None

    category_counts_by_topic = defaultdict(Counter)
    for pin in pins.collect():
        row = rows_by_id[pin.unique_id]
        topic_distribution = [row[f"share_{n}"] for n in range(len(topics.words))]
        assert sum(topic_distribution) == pytest.approx(1)
        if row.topic is not None:
            assert row.topic_words.split() == topics.words[row.topic]
            assert topic_distribution[row.topic] == max(topic_distribution)
            category_counts_by_topic[row.topic][pin.category] += 1
    n_majority_matches = sum(
        max(counts.values()) for counts in category_counts_by_topic.values()
    )
    assert n_majority_matches >= 2 * max(
        sum(category_counts_by_topic.values(), Counter()).values()
    )


def test_assigns_topics_to_pins_with_only_rare_or_common_words(spark):
    texts = ["everywhere", "once", *(f"everywhere kind{n % 2}" for n in range(900))]
    pins = [served(n, title=text, description=None) for n, text in enumerate(texts)]
    topics_df = discover_topics(
        make_df(spark, EXPORTED_PIN_SCHEMA, pins), n_topics=3
    ).rows
    assert (
        topics_df.count() == len(pins) and topics_df.filter("topic IS NULL").isEmpty()
    )


def test_topic_model_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(topic_model, "MAX_PASSES", 1)
    pins = [make_correlated_pin(n, random.Random(n)) for n in range(100)]
    with pytest.raises(ArithmeticError, match="still moving"):
        discover_topics(make_df(spark, EXPORTED_PIN_SCHEMA, pins), n_topics=3)
