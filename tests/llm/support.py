"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import base64
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import tiktoken

from tests.support import make_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
SOURCED_DOCUMENT_SCHEMA = DOCUMENT_SCHEMA | {"source": "string"}
BENCHMARK_ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key _key _found _cut _values _place _coded id row content start end words line site number "
    "node bundle digest part value odd.name"
).split()


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def make_documents_df(spark, texts):
    return make_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def random_words(seed, n_words):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n_words)]


def random_text(seed, n_words):
    return " ".join(random_words(seed, n_words))


def shingle_set(text, n_words=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n_words + 1, 1)) if words else ()
    return {tuple(words[start : start + n_words]) for start in starts}


def brute_force_components(texts, threshold):
    """Label each text with the smallest index in its connected component of near-duplicates."""
    shingles, labels = [shingle_set(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        n_shared = len(shingles[i] & shingles[j])
        if n_shared and Fraction(n_shared, len(shingles[i] | shingles[j])) >= Fraction(
            str(threshold)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_remove_repeats(texts, length, keep_first):
    """Yield each text's removed byte ranges and remaining bytes after substring deduplication."""
    contents = [(text or "").encode() for text in texts]
    occurrences_by_substring = defaultdict(list)
    for doc_index, content in enumerate(contents):
        for start in range(len(content) - length + 1):
            occurrences_by_substring[content[start : start + length]].append(
                (doc_index, start)
            )
    removal_masks = [np.zeros(len(content), bool) for content in contents]
    for occurrences in occurrences_by_substring.values():
        for doc_index, start in (
            occurrences[keep_first:] if len(occurrences) > 1 else ()
        ):
            removal_masks[doc_index][start : start + length] = True
    for content, mask in zip(contents, removal_masks, strict=True):
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(mask)), mask.item)
            if is_removed
        )
        yield [(run[0], run[-1] + 1) for run in runs], np.frombuffer(content, "u1")[
            ~mask
        ].tobytes()


def make_reference_encoder(tokenizer):
    lines = map(bytes.split, tokenizer.rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": tokenizer.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary
