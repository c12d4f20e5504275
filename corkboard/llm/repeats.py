"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

A corpus-wide suffix array would shuffle dozens of bytes per byte of text. However, suffixes with
the same first ``min_length`` bytes (their window) also have the same anchor, so instead:

1. Split the texts into segments by anchor, and count only the anchors.
2. Extract the segments with a repeated anchor and group them into one bucket per anchor.
3. Sort each bucket's suffixes. The previous and next smaller positions in that order give each
   suffix its longest earlier match, and a match that covers a full window is a duplicate.

Segments of a skewed anchor, one too frequent for a single task, are never collected into a bucket.
Identical segments, and then identical windows, are aggregated to their first position, which
yields the same earlier matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.llm.columns import (
    SPANS_TYPE,
    document_key,
    unique_column_name,
    utf8_bytes,
    join_findings,
)
from corkboard.llm.suffixes import (
    SEGMENT_FIELDS,
    anchored_pieces,
    find_longest_previous_factors,
    build_suffix_array,
)
from corkboard.llm.workers import apply_row_udf
from corkboard.scratch import materialize, release_materialized, short_lived_scratch

# Small buckets share a suffix array of about this many segments, which fits in the CPU cache.
MAX_SEGMENTS_PER_ARRAY = 48

_SEGMENTS_SCHEMA = (
    "anchor array<long>, start array<long>, end array<long>, n_anchors array<long>"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 400,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_bucket: int = 256,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Adds ``removed_spans`` (maximal byte ranges of the UTF-8 input) and ``kept_bytes`` (the rest),
    and replaces the text with what remains, dropping characters split by a span boundary. Matches
    may overlap or occur within one document, but never cross document boundaries. ``keep_first``
    keeps the first occurrence by id (nulls first) and offset; otherwise all are removed.

    Null text has no bytes and stays null. Rows with the same id and text are duplicates that tie
    for first occurrence. ``max_bucket`` caps segments per bucket and does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    key = document_key(id_column, text_column)
    content = utf8_bytes(text_column)
    texts = docs.select(key.alias("key"), content.alias("content"))
    with short_lived_scratch() as persist_result:
        segments = _find_candidate_segments(texts, min_length, max_bucket)
        spans = _find_repeats_in_small_buckets(
            segments.filter("NOT is_crowded"), min_length, keep_first
        )
        spans = spans.union(
            _find_repeats_in_large_buckets(
                segments.filter("is_crowded"), min_length, keep_first
            )
        )
        doc_spans = persist_result(
            spans.groupBy("key").agg(
                F.collect_set(F.array("start", "end")).alias("cuts")
            )
        )

    temp_column = unique_column_name(docs, "_cut")

    def build_cleaned_column(finding: Column) -> dict[str, Column]:
        matched_content = F.when(finding.isNotNull(), content)
        result_type = f"spans {SPANS_TYPE}, rest binary, text string"
        return {
            temp_column: apply_row_udf(
                _remove_spans, result_type, matched_content, finding["cuts"]
            )
        }

    cleaned = F.col(temp_column)
    output_columns = {
        "removed_spans": F.coalesce(cleaned["spans"], F.array().cast(SPANS_TYPE)),
        "kept_bytes": F.coalesce(cleaned["rest"], content),
        text_column: F.coalesce(cleaned["text"], F.col(text_column)),
    }
    return (
        join_findings(docs, key, doc_spans, build_cleaned_column)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def _find_candidate_segments(
    texts: DataFrame, length: int, max_bucket: int
) -> DataFrame:
    """Return ``key``, ``anchor``, ``is_crowded``, ``start``, ``content`` for repeated anchors."""
    segment_arrays = apply_row_udf(
        partial(anchored_pieces, length=length), _SEGMENTS_SCHEMA, F.col("content")
    )
    anchored = materialize(
        texts.select("key", segment_arrays.alias("pieces")).select("key", "pieces.*")
    )
    segments = anchored.select("key", F.inline(F.arrays_zip(*SEGMENT_FIELDS)))
    counts = (
        segments.groupBy("anchor").agg(F.sum("n_anchors").alias("n")).filter("n > 1")
    )
    repeated_anchors = materialize(
        counts.select("anchor", (F.col("n") > max_bucket).alias("is_crowded"))
    )
    span = F.struct("start", "end", "anchor", "is_crowded")
    candidates = materialize(
        segments.join(repeated_anchors, "anchor")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(span)).alias("places"))
    )
    release_materialized(anchored, repeated_anchors)
    fields = "anchor long, is_crowded boolean, start long, content binary"
    return materialize(
        texts.join(candidates, "key").mapInArrow(
            _extract_segments, _build_keyed_schema(texts, fields)
        )
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice segments from their texts. Doing this in SQL would copy the full text per segment."""
    for batch in batches:
        row_indices, spans = (
            batch["places"].value_parent_indices(),
            batch["places"].flatten(),
        )
        texts = batch["content"].to_pylist()
        ranges = (
            array.tolist()
            for array in (row_indices, spans.field("start"), spans.field("end"))
        )
        contents = [
            texts[row_idx][start:end]
            for row_idx, start, end in zip(*ranges, strict=True)
        ]
        yield pa.record_batch(
            {"key": batch["key"].take(row_indices)}
            | {name: spans.field(name) for name in ("anchor", "is_crowded", "start")}
            | {"content": pa.array(contents, pa.binary())}
        )


def _find_repeats_in_small_buckets(
    segments: DataFrame, length: int, keep_first: bool
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of the duplicate spans in small buckets."""
    sorted_segments = F.sort_array(F.collect_list(F.struct("key", "start", "content")))
    bucket = F.array_distinct(sorted_segments) if keep_first else sorted_segments
    buckets = segments.groupBy("anchor").agg(bucket.alias("pieces")).select("pieces")
    search_fn = partial(_search_buckets, length=length, keep_first=keep_first)
    return buckets.mapInArrow(
        search_fn, _build_keyed_schema(segments, "start long, end long")
    )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments = batch["pieces"].flatten()
        contents = segments.field("content").to_pylist()
        bounds = np.append(0, pc.list_value_length(batch["pieces"]).to_numpy().cumsum())
        _, group_starts = np.unique(
            bounds[:-1] // MAX_SEGMENTS_PER_ARRAY, return_index=True
        )
        ranges = [
            _find_repeated_ranges(contents[start:stop], length, keep_first)
            + [[start], [0], [0]]
            for start, stop in pairwise([*bounds[group_starts], bounds[-1]])
        ]
        segment_ids, starts, ends = np.concatenate(ranges, axis=1)
        offsets = segments.field("start").to_numpy()[segment_ids]
        keys = segments.field("key").take(segment_ids)
        yield pa.record_batch(
            {"key": keys, "start": offsets + starts, "end": offsets + ends}
        )


def _find_repeated_ranges(
    segments: list[bytes], length: int, keep_first: bool
) -> np.ndarray:
    """Return each duplicate's segment index, start and end. Each bucket must be in corpus order."""
    n_windows = np.array([len(segment) - length + 1 for segment in segments])
    segment_ids = np.repeat(np.arange(len(segments)), n_windows)
    windows = np.arange(len(segment_ids))
    suffix_array, lcp = build_suffix_array(
        b"".join(segments), windows + segment_ids * (length - 1), length
    )
    match_lengths, sources = find_longest_previous_factors(
        suffix_array, lcp, at_least=length
    )

    is_repeat = match_lengths > 0
    if not keep_first:
        # This marks every first occurrence, since it is the second one's only earlier match.
        is_repeat[sources[is_repeat]] = True
    contiguous = is_repeat[1:] & is_repeat[:-1] & (segment_ids[1:] == segment_ids[:-1])
    is_start = is_repeat & ~np.append(False, contiguous)
    is_end = is_repeat & ~np.append(contiguous, False)
    offsets = windows - (n_windows.cumsum() - n_windows)[segment_ids]
    return np.array(
        [segment_ids[is_start], offsets[is_start], offsets[is_end] + length]
    )


def _find_repeats_in_large_buckets(
    segments: DataFrame, length: int, keep_first: bool
) -> DataFrame:
    """Return duplicate spans for buckets of any size, comparing substrings by 128-bit digest."""
    segments = _with_digest(segments)
    distinct_segments = materialize(_get_first_occurrences(segments, "content"))
    windows = _with_digest(
        distinct_segments.select("first.*")
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.length("content") - length))
        )
        .selectExpr(
            "key",
            "start + offset start",
            f"substr(content, offset + 1, {length}) content",
        )
    )
    repeated_windows = materialize(
        _get_first_occurrences(windows).filter("n_copies > 1")
    )

    def find_duplicates(
        substrings: DataFrame, first_occurrences: DataFrame
    ) -> DataFrame:
        matched = substrings.join(first_occurrences.filter("n_copies > 1"), "digest")
        later_occurrences = matched.filter("key != first.key OR start != first.start")
        return (later_occurrences if keep_first else matched).select(
            "key", "start", "end"
        )

    return find_duplicates(segments, distinct_segments).union(
        find_duplicates(windows, repeated_windows)
    )


def _with_digest(substrings: DataFrame) -> DataFrame:
    digest = F.unhex(F.substring(F.sha2("content", 256), 1, 32))
    return substrings.withColumns(
        {"digest": digest, "end": F.col("start") + F.length("content")}
    )


def _get_first_occurrences(substrings: DataFrame, *extra_columns: str) -> DataFrame:
    first = F.min(F.struct("key", "start", *extra_columns))
    return substrings.groupBy("digest").agg(
        first.alias("first"), F.count("*").alias("n_copies")
    )


def _build_keyed_schema(df: DataFrame, fields: str) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}, {fields}"


def _remove_spans(content: bytes | None, cuts: list[list[int]] | None) -> dict | None:
    if content is None:
        return None
    spans, kept_parts, cursor = [], [], 0
    for start, end in sorted(cuts):
        if start > cursor or not spans:
            kept_parts.append(content[cursor:start])
            spans.append({"start": start})
        spans[-1]["end"] = cursor = max(cursor, end)
    kept_parts.append(content[cursor:])
    text = "".join(part.decode(errors="ignore") for part in kept_parts)
    return {"spans": spans, "rest": b"".join(kept_parts), "text": text}
