"""Language identification using ranked character n-grams (Cavnar and Trenkle, 1994).

A profile lists the top n-grams of a language or document by descending frequency. The out-of-place
distance sums the rank differences between a document's n-grams and the language's profile.
N-grams are one to three characters long, are lowercased and mark word boundaries with a space.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from corkboard.llm.columns import utf8_bytes, with_struct_fields
from corkboard.llm.workers import apply_row_udf, prepare_workers
from corkboard.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# Profiles are sent to every task, so exceeding this limit (about 1,000 languages) is an error.
MAX_PROFILE_ROWS = 500_000

# Midpoint of the scores measured with 500-n-gram profiles of four Latin-script languages:
# held-out documents score at least 0.44, and 20 or more words of random letters at most 0.24.
MIN_SCORE = 0.34

# Count n-grams in slices of this many characters, so memory does not grow with text length.
SLICE_CHARACTERS = 2**16

# Each n-gram is encoded as a single integer by bit-packing its code points.
_BITS = sys.maxunicode.bit_length()
_SPACE = ord(" ")


def learn_profiles(
    docs: DataFrame,
    size: int = 500,
    text_column: str = "text",
    label_column: str = "lang",
) -> DataFrame:
    """Return each language's top ``size`` n-grams as ``lang``, ``gram`` and 1-based rank ``place``.

    Counts the full text of every labeled row, including duplicate rows. Frequency ties are broken
    by n-gram length, then alphabetically. A language whose texts have no letters gets no profile.
    """
    prepare_workers(docs.sparkSession)
    labeled_docs = docs.filter(F.col(label_column).isNotNull()).select(
        F.col(label_column).cast("string").alias("lang"),
        utf8_bytes(text_column).alias("content"),
    )
    partial_counts = labeled_docs.mapInArrow(
        _count_ngrams_by_language, "lang string, gram string, n long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return top_n_per_group(
        totals, ["lang"], [F.desc("n"), F.length("gram"), "gram"], size
    ).drop("n")


def identify_language(
    docs: DataFrame, profiles: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language with the nearest profile, and ``score``.

    The score is 1 for an identical ranking and 0 if no n-gram is in the profile. Ties are broken
    alphabetically by language. Texts that are null or have no letters get ``und`` and a score of 0,
    as do all texts if there are no profiles.
    """
    profile_rows = (
        profiles.select("lang", "gram", "place").limit(MAX_PROFILE_ROWS + 1).collect()
    )
    if len(profile_rows) > MAX_PROFILE_ROWS:
        raise ValueError(f"The profiles have more than {MAX_PROFILE_ROWS} rows")
    predict = _Profiles.of(profile_rows).nearest
    return with_struct_fields(
        docs,
        apply_row_udf(
            predict, "lang_pred string, score double", utf8_bytes(text_column)
        ),
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: DataFrame,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose text contains a letter and scores at least ``min_score`` for some language.

    Rows are returned unchanged. With no profiles to score against, only the letter check applies.
    """
    if profiles.isEmpty():
        return docs.filter(F.col(text_column).rlike(r"\p{L}"))
    nested_docs = docs.select(
        F.struct("*").alias("row"), F.col(text_column).alias("text")
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return identify_language(nested_docs, profiles).filter(is_known).select("row.*")


@dataclass(frozen=True)
class _Profiles:
    """Per-language lookup arrays of encoded n-grams, sorted ascending, and their ranks."""

    languages: dict[str, np.ndarray]
    size: int

    @classmethod
    def of(cls, profile_rows: list[Row]) -> "_Profiles":
        ranks: dict[str, list[tuple[int, int]]] = {}
        for language, gram, rank in profile_rows:
            ranks.setdefault(language, []).append((_packed(gram), rank - 1))
        languages = {
            name: np.array(sorted(ranks[name])).T.copy() for name in sorted(ranks)
        }
        return cls(languages, max((row["place"] for row in profile_rows), default=0))

    def nearest(self, content: bytes) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(content)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        distance, language = min(
            (self._distance(profile, name), name) for name in self.languages
        )
        return language, 1 - distance / (len(profile) * self.size)

    def _distance(self, profile: np.ndarray, language: str) -> int:
        ngrams, ranks = self.languages[language]
        indices = ngrams.searchsorted(profile, side="right") - 1
        rank_diffs = np.abs(ranks[indices] - np.arange(len(profile)))
        return int(np.where(ngrams[indices] == profile, rank_diffs, self.size).sum())


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["content"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = _count_ngrams(b" ".join(texts.to_pylist()))
            decoded_ngrams = pa.array(map(_decode_ngram, ngrams.tolist()), pa.string())
            labels = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": labels, "gram": decoded_ngrams, "n": counts})


def _count_ngrams(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct encoded n-grams in ascending order, and their counts."""
    text = f" {content.decode(errors='replace')}  "
    ngrams, counts = _count_slice_ngrams(text[: SLICE_CHARACTERS + 2])
    for start in range(SLICE_CHARACTERS, len(text) - 2, SLICE_CHARACTERS):
        slice_ngrams, slice_counts = _count_slice_ngrams(
            text[start : start + SLICE_CHARACTERS + 2]
        )
        ngrams, inverse_indices = np.unique(
            np.append(ngrams, slice_ngrams), return_inverse=True
        )
        counts = np.bincount(inverse_indices, np.append(counts, slice_counts)).astype(
            np.int64
        )
    return ngrams, counts


def _count_slice_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams in a slice, using its first and last characters only as context."""
    code_points = _get_lowercase_lookup()[
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ]
    previous = code_points[:-2]
    current = code_points[1:-1]
    following = code_points[2:]
    is_letter = current != _SPACE
    bigrams = previous << _BITS | current
    trigrams = bigrams << _BITS | following
    ngrams = (
        current[is_letter],
        bigrams[is_letter | (previous != _SPACE)],
        trigrams[is_letter],
    )
    return np.unique(np.concatenate(ngrams), return_counts=True)


@cache
def _get_lowercase_lookup() -> np.ndarray:
    """Return a code point lookup table that maps letters to lowercase and all else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else _SPACE for c in characters), np.int64
    )


def _packed(gram: str) -> int:
    return sum(
        ord(char) << _BITS * position for position, char in enumerate(reversed(gram))
    )


def _decode_ngram(gram: int) -> str:
    return _decode_ngram(gram >> _BITS) + chr(gram % 2**_BITS) if gram else ""
