from collections import Counter

import pytest

from corkboard.llm import language
from corkboard.llm.language import (
    identify_language,
    filter_known_languages,
    learn_profiles,
)
from corkboard.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

# Synthetic training examples.
EXAMPLES = [
    (
        "The weather of the north is rather rough, with thick heather on the hills.",
        "en",
    ),
    ("Über den grünen Hügeln zieht ein schöner Schwarm nach Süden.", "de"),
    ("12345 ...", "digits"),
    (None, "en"),
    ("zzzz zzzz", None),
]
NGRAMS_PER_PROFILE = 60


def reference_ngram_counts(text):
    words = "".join(c.lower() if c.isalpha() else " " for c in text).split()
    padded = (f" {word} " for word in words)
    ngrams = (
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def reference_profile(text):
    counts = reference_ngram_counts(text)
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :NGRAMS_PER_PROFILE
    ]


def nearest_by_brute_force(text):
    def distance(profile):
        return sum(
            abs(profile.index(g) - n) if g in profile else NGRAMS_PER_PROFILE
            for n, g in enumerate(doc_profile)
        )

    if not (doc_profile := reference_profile(text or "")):
        return "und", 0.0
    min_distance, lang = min(
        (distance(reference_profile(example)), lang) for example, lang in EXAMPLES[:2]
    )
    return lang, 1 - min_distance / (len(doc_profile) * NGRAMS_PER_PROFILE)


@pytest.fixture(scope="module")
def profiles(spark):
    labelled_df = make_df(spark, {"text": "string", "lang": "string"}, EXAMPLES * 2)
    return materialize(
        learn_profiles(with_conflicting_columns(labelled_df), NGRAMS_PER_PROFILE)
    )


def test_profiles_rank_ngrams_by_frequency(profiles):
    expected = ((lang, reference_profile(text)) for text, lang in EXAMPLES[:2])
    assert_rows_equal(
        profiles,
        [(lang, g, n) for lang, ngrams in expected for n, g in enumerate(ngrams, 1)],
    )


def test_predicts_language_with_smallest_out_of_place_distance(spark, profiles):
    long_text = "the north " * 7_000 + "schöne grüne Hügel " * 40_000
    texts = [
        "the other heath",
        "SCHÖNE GRÜSSE",
        "a",
        "a",
        None,
        "",
        "1 + 2",
        "漢字",
        long_text,
    ]
    rows = identify_language(
        with_conflicting_columns(make_documents_df(spark, texts)), profiles
    ).collect()
    assert [(row.lang_pred, row.score) for row in rows] == list(
        map(nearest_by_brute_force, texts)
    )
    assert [rows[n].lang_pred for n in (0, 1, 4, 6, 7, 8)] == [
        "en",
        "de",
        "und",
        "und",
        "de",
        "de",
    ]
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("slice_characters", [1, 2, 7])
def test_counts_ngrams_across_slice_boundaries(monkeypatch, slice_characters):
    monkeypatch.setattr(language, "SLICE_CHARACTERS", slice_characters)
    ngrams, counts = language._count_ngrams(EXAMPLES[1][0][:-1].encode())
    assert dict(
        zip(map(language._decode_ngram, ngrams), counts)
    ) == reference_ngram_counts(EXAMPLES[1][0])


def test_filter_drops_only_documents_matching_no_profile(spark, profiles):
    docs = make_documents_df(spark, ["the hills", None, "123", "漢字"]).selectExpr(
        "*", "7 AS score"
    )
    assert_rows_equal(filter_known_languages(docs, profiles), [(0, "the hills", 7)])
    assert_rows_equal(
        filter_known_languages(docs, profiles.limit(0)).select("doc_id"), [(0,), (3,)]
    )
    assert_rows_equal(
        identify_language(docs, profiles.limit(0)).select("lang_pred"), [("und",)] * 4
    )


def test_rejects_profiles_exceeding_row_limit(spark, profiles, monkeypatch):
    monkeypatch.setattr(language, "MAX_PROFILE_ROWS", NGRAMS_PER_PROFILE)
    with pytest.raises(ValueError, match="more than"):
        identify_language(make_documents_df(spark, []), profiles)
