"""Predefined queries that apply each operator to a full table in a data directory.

Each query takes ``(spark, data_dir)``. The directory contains ``documents``, ``benchmark``,
``pages`` and ``embeddings`` as ``NAME.parquet``. Long outputs are reported as digests. Queries that
can be expressed in DuckDB have a reference SQL constant, and the tests compare the two results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.files import join_path
from corkboard.llm.boilerplate import remove_boilerplate
from corkboard.llm.bpe import Tokenizer
from corkboard.llm.columns import utf8_bytes, with_struct_fields
from corkboard.llm.decontamination import find_contamination
from corkboard.llm.html_text import extract_text
from corkboard.llm.language import identify_language, learn_profiles
from corkboard.llm.near_duplicates import find_near_duplicate_groups
from corkboard.llm.neighbours import PermutationIndex
from corkboard.llm.repeats import remove_duplicate_substrings
from corkboard.llm.sharding import SlotMap, assign_shards, rebalance_shards, record_size
from corkboard.scratch import scratch_folder


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of each duplicated 400-byte substring from the documents.

    ``n_bytes`` is the original size, and ``has_repeats`` flags documents that had bytes removed.
    The digest covers all remaining bytes; ``text`` omits characters split by a span boundary.
    """
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.expr(
        "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start)"
    )
    return remove_duplicate_substrings(docs, min_length=400, keep_first=False).select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (n_removed > 0).alias("has_repeats"),
        "text",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_input(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        "lang",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
    )
    profiles = learn_profiles(docs.filter("NOT held_out"))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_input(spark, data_dir, "documents")
    return with_struct_fields(docs, Tokenizer.load(spark).round_trip("text")).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        _hash_array(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL
), links AS (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = one
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id)
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read_input(spark, data_dir, "documents"), threshold=0.85
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight size-balanced shards using a persisted slot map."""
    docs = read_input(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        record_size("text").alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    slot_map_dir = scratch_folder(spark, "slot-maps")
    rebalance_shards(docs, SlotMap.blank(), n_shards=8).save(spark, slot_map_dir)
    return assign_shards(docs, SlotMap.load(spark, slot_map_dir)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


BOILERPLATE_REMOVED_SQL = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[ \t\r\f\v]+|[ \t\r\f\v]+$', '', 'g') AS bare
    FROM (
        SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS number
        FROM documents
    )
), common AS (
    SELECT bare, true AS is_common FROM lines WHERE bare != ''
    GROUP BY bare HAVING count(DISTINCT source) >= 8
), cleaned AS (
    SELECT doc_id, count(is_common) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_common IS NULL), '') rest
    FROM lines LEFT JOIN common USING (bare) GROUP BY doc_id
)
SELECT doc_id, source, rest AS text, coalesce(n_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def boilerplate_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in eight or more sources from each document."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, min_sites=8)


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT is_item, id, width, unnest(list_transform(range(1, len(words) - width + 2),
        lambda i: {'first': i, 'phrase': array_to_string(words[i:i + width - 1], ' ')}),
        recursive := true)
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.first, doc.first + doc.width)) word
    FROM phrases doc JOIN phrases item USING (phrase) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matching items."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_input(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _hash_array(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    pages = read_input(spark, data_dir, "pages")
    return extract_text(pages).select("page_id", "url", "title", "text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_input(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )


def _array_size(array_column: str) -> Column:
    return F.size(array_column).cast("long")


def _hash_array(string_array: Column) -> Column:
    return F.sha2(F.array_join(string_array, ","), 256)
