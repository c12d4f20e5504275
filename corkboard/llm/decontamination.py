"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash table. Every position in every
document probes it within a single codegen loop, so the corpus is scanned but not shuffled. Each
hash match is verified against the actual words. Implemented entirely in Spark SQL.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.llm.columns import (
    SPANS_TYPE,
    bind_once,
    document_key,
    text_or_empty,
    join_findings,
)
from corkboard.operators.barrier import with_columns_once
from corkboard.scratch import materialize, materialize_with_metrics, short_lived_scratch

# Words are runs of ASCII alphanumerics and non-ASCII characters. Java tests a named character
# class in one step but a list of ranges one by one, which is several times slower.
_WORD_CHARACTERS = r"\p{Alnum}\P{ASCII}"
_WORD = f"[{_WORD_CHARACTERS}]+"
_GAP = f"[^{_WORD_CHARACTERS}]"

# Memory overhead per hash table row and per string, excluding the string contents.
_ROW_BYTES, _TEXT_BYTES = 128, 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter; A-Z are lowercased and punctuation is ignored. A word
    is a hit if it falls within a matched window. The spans are the maximal zero-based ranges of
    such words, and ``item_ids`` lists the ids of the matched items as sorted strings.

    A null text has no words. Items that share an id count as one, and a null id becomes the empty
    string. If the windows exceed ``max_broadcast_bytes``, matching runs in multiple passes.
    """
    key = document_key(id_column, text_column)
    texts = docs.select(key.alias("key"), F.col(text_column).alias("text"))
    with short_lived_scratch() as persist_result:
        windows, metrics = materialize_with_metrics(
            _build_benchmark_windows(benchmark, window_words),
            n_bytes=F.sum(
                _ROW_BYTES + _estimate_bytes("expected") + _estimate_bytes("item_ids")
            ),
            shortest=F.min(F.size("expected")),
        )
        n_passes = math.ceil((metrics["n_bytes"] or 1) / max_broadcast_bytes)
        hash_bucket = F.pmod(F.xxhash64("expected"), F.lit(n_passes))
        matches_per_pass = (
            materialize(
                _find_window_matches(
                    texts, windows.filter(hash_bucket == i), metrics["shortest"] or 1
                )
            )
            for i in range(n_passes)
        )
        findings = persist_result(
            _merge_matches_by_document(reduce(DataFrame.union, matches_per_pass))
        )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        return {
            "n_hit": F.zeroifnull(finding["n_hit"]),
            "hit_spans": F.coalesce(finding["spans"], F.array().cast(SPANS_TYPE)),
            "item_ids": F.coalesce(
                finding["item_ids"], F.array().cast("array<string>")
            ),
            "contaminated": finding.isNotNull(),
        }

    # Count words before the join so the text column can be pruned if the caller does not use it.
    n_words = F.regexp_count(text_or_empty(text_column), F.lit(_WORD)).cast("long")
    return join_findings(
        docs.withColumn("n_words", n_words), key, findings, build_output_columns
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    return (
        _flag_contaminated_rows(docs, benchmark, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Remove matched words and their trailing punctuation and whitespace, keeping all rows."""
    # Part 0 is the text before the first word, and part n + 1 is word n with its trailing separators.
    prefix = F.regexp_extract("text", f"^{_GAP}*", 0)
    parts = F.concat(
        F.array(prefix), F.regexp_extract_all("text", F.lit(f"{_WORD}{_GAP}*"), 0)
    )

    def concat_unmatched_parts(parts: Column) -> Column:
        starts = F.concat(F.array(F.lit(-1)), F.col("hit_spans.end"))
        ends = F.concat(F.col("hit_spans.start"), F.array(F.size(parts) - 1))
        unmatched_slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(parts, start + 2, end - start)
        )
        return F.array_join(F.flatten(unmatched_slices), "")

    cleaned_text = F.when(
        F.col("contaminated"), bind_once(parts, concat_unmatched_parts)
    ).otherwise(F.col("text"))
    flagged_df = _flag_contaminated_rows(
        docs, benchmark, text_column=text_column, **options
    )
    return flagged_df.select(
        F.col("row").withField(text_column, cleaned_text).alias("row")
    ).select("row.*")


def _flag_contaminated_rows(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Flag contamination, nesting the input in a ``row`` struct so no column is overwritten."""
    nested_df = docs.select(F.struct("*"), id_column, text_column).toDF(
        "row", "doc_id", "text"
    )
    return find_contamination(nested_df, benchmark, **options)


def _with_words(df: DataFrame) -> DataFrame:
    lowercase_text = F.translate(
        text_or_empty("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    return with_columns_once(
        df, words=F.regexp_extract_all(lowercase_text, F.lit(_WORD), 0)
    )


def _explode_window_starts(df: DataFrame, width: Column) -> DataFrame:
    """Explode to one row per zero-based ``start`` at which a window of ``width`` words fits."""
    last_start = F.size("words") - width
    return df.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window's words as ``expected``, with the ``item_ids`` containing it."""
    items = _with_words(
        benchmark.select(text_or_empty("item_id").alias("item_id"), "text")
    )
    width = F.least(F.size("words"), F.lit(window_words))
    return (
        _explode_window_starts(items.filter(width > 0), width)
        .groupBy(F.slice("words", F.col("start") + 1, width).alias("expected"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _estimate_bytes(array_column: str) -> Column:
    return F.octet_length(F.array_join(array_column, "")) + _TEXT_BYTES * F.size(
        array_column
    )


def _find_window_matches(
    texts: DataFrame, windows: DataFrame, min_width: int
) -> DataFrame:
    """Return ``key``, ``start``, ``end`` and ``item_ids`` for each verified window match.

    Each position is first joined on its prefix hash to get the candidate window widths, so it costs
    one probe regardless of how many distinct widths there are.
    """
    prefixes = windows.selectExpr(
        f"xxhash64(slice(expected, 1, {min_width})) head", "size(expected) n"
    )
    hashed_windows = windows.withColumn("hash", F.xxhash64("expected"))
    return (
        _explode_window_starts(_with_words(texts), F.lit(min_width))
        .withColumn("head", F.expr(f"xxhash64(slice(words, start + 1, {min_width}))"))
        .join(F.broadcast(prefixes.distinct()), "head")
        .selectExpr(
            "key", "start", "start + n AS end", "slice(words, start + 1, n) AS seen"
        )
        .join(
            F.broadcast(hashed_windows),
            F.expr("xxhash64(seen) = hash AND seen = expected"),
        )
        .select("key", "start", "end", "item_ids")
    )


def _merge_matches_by_document(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping matches into ``spans`` and collect their item ids."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.distinct()
        .withColumn(
            "opens_span", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens_span").over(window_spec))
        .groupBy("key", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            _collect_item_ids(),
        )
    )
    return spans.groupBy("key").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        _collect_item_ids(),
    )


def _collect_item_ids() -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
        "item_ids"
    )
