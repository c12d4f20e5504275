"""Tests for the built-in queries and the corpus pipeline on sample and empty tables."""

import random
import zlib
from collections import Counter
from hashlib import sha256
from string import ascii_lowercase

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corkboard.llm import queries
from corkboard.llm.bpe import Tokenizer
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    BENCHMARK_ITEM_SCHEMA,
    SOURCED_DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    brute_force_remove_repeats,
    random_text,
    make_reference_encoder,
    with_conflicting_columns,
)
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    make_df,
    get_physical_plan,
)

TABLES = ("documents", "benchmark", "pages", "embeddings")
QUERIES_WITH_SQL = {
    queries.near_duplicates: queries.NEAR_DUPLICATES_SQL,
    queries.boilerplate_removed: queries.BOILERPLATE_REMOVED_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
}
QUERIES_WITHOUT_SQL = (
    queries.repeated_passages,
    queries.document_languages,
    queries.token_round_trip,
    queries.document_shards,
    queries.page_texts,
    queries.nearest_vectors,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def docs(data_dir):
    return table(data_dir, "documents").sort_by("doc_id").to_pydict()


def sha256_hex(content):
    return sha256(content).hexdigest()


def text_outside_spans(text, spans):
    byte_to_char_index = [
        index for index, character in enumerate(text) for _ in character.encode()
    ]
    removed_indices = {
        char_index
        for start, end in spans
        for char_index in byte_to_char_index[start:end]
    }
    return "".join(
        character
        for index, character in enumerate(text)
        if index not in removed_indices
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    result = query(spark, data_dir)
    assert "Python" not in get_physical_plan(result)
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, table(data_dir, name))
        assert_rows_equal(result, connection.sql(QUERIES_WITH_SQL[query]).fetchall())


def test_repeated_passages_matches_brute_force(spark, data_dir, docs):
    removals = brute_force_remove_repeats(docs["text"], 400, keep_first=False)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256_hex(kept_bytes),
        )
        + (bool(spans), text_outside_spans(text, spans))
        for doc_id, text, (spans, kept_bytes) in zip(
            docs["doc_id"], docs["text"], removals, strict=True
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)


def test_repeated_passages_flags_repeats_and_returns_remaining_text(spark, tmp_path):
    # Synthetic texts. The shorter shared passage is one byte below the minimum length for removal.
    long = random_text(1, 60)[:400]
    short = random_text(2, 60)[:399]
    clean = f"é {random_text(3, 300)}"
    texts = [
        f"A{long}B",
        f"C{long}D",
        long,
        f"E{short}F",
        f"G{short}H",
        clean,
        "",
        None,
    ]
    expected_texts = ["AB", "CD", "", *texts[3:]]
    add_parquet_file(
        tmp_path / "documents.parquet", DOCUMENT_SCHEMA, list(enumerate(texts))
    )

    result = queries.repeated_passages(spark, str(tmp_path))
    assert (
        result.columns
        == "doc_id n_bytes n_removed n_spans kept_sha256 has_repeats text".split()
    )
    expected = []
    for doc_id, (text, expected_text) in enumerate(
        zip(texts, expected_texts, strict=True)
    ):
        n_bytes = len((text or "").encode())
        kept_bytes = (expected_text or "").encode()
        has_repeats = doc_id < 3
        expected.append(
            (
                doc_id,
                n_bytes,
                400 * has_repeats,
                int(has_repeats),
                sha256_hex(kept_bytes),
                has_repeats,
                expected_text,
            )
        )
    assert_rows_equal(result, expected)


def test_language_detection_is_accurate_on_held_out_documents(spark, data_dir, docs):
    rows = sorted(queries.document_languages(spark, data_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    labelled_predictions = zip(rows, docs["lang"], strict=True)
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in labelled_predictions
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_language_filter_drops_gibberish_and_keeps_short_texts(spark, data_dir, docs):
    # Generate synthetic words from random letters.
    rng = random.Random(0)
    noise_words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9))) for _ in range(1000)
    ]
    gibberish = [
        " ".join(rng.sample(noise_words, n_words))
        for n_words in (10, 20, 50, 200, 1000)
    ]
    words_per_doc = [
        [word for word in text.split() if word.isalpha()] for text in docs["text"][:30]
    ]
    short_texts = [
        " ".join(words[:n_words])
        for words in words_per_doc
        if words
        for n_words in (1, 3, 10)
    ]

    valid_rows = [
        *zip(docs["text"], docs["lang"], strict=True),
        *((text, None) for text in short_texts),
    ]
    rows = [*valid_rows, *((text, "en") for text in gibberish)]
    input_df = make_df(spark, {"text": "string", "lang": "string"}, rows)
    assert_rows_equal(
        corpus_pipeline.filter_languages(spark, input_df, data_dir), valid_rows
    )


def test_tokens_match_reference_encoder(spark, data_dir, docs):
    encoded = map(make_reference_encoder(Tokenizer.load(spark)), docs["text"])
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids)).encode()),
            sha256_hex(text.encode()),
        )
        for doc_id, text, ids in zip(docs["doc_id"], docs["text"], encoded, strict=True)
    ]
    assert_rows_equal(queries.token_round_trip(spark, data_dir), expected)


def test_document_shards_are_balanced(spark, data_dir, docs):
    result = queries.document_shards(spark, data_dir)
    sizes = Counter()
    assert (
        "Python" not in get_physical_plan(result)
        and get_physical_plan(result).count("Exchange ") == 1
    )
    for row, text in zip(sorted(result.collect()), docs["text"], strict=True):
        assert (row.size, row.text_crc32) == (
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
        )
        sizes[row.shard] += row.size
    assert len(sizes) == 8 and max(sizes.values()) <= 1.02 * min(sizes.values())


def test_page_text_includes_title_and_excludes_css(spark, data_dir):
    rows = queries.page_texts(spark, data_dir).collect()
    assert len(rows) == len(table(data_dir, "pages"))
    assert all(row.title in row.text and "margin:0" not in row.text for row in rows)


def test_nearest_vectors_meets_target_recall(spark, data_root):
    vectors = table(data_root / "sf0.1", "embeddings").to_pydict()
    ids = np.array(vectors["vec_id"])
    matrix = np.array(vectors["embedding"])
    ground_truth = set()
    for row in np.flatnonzero(ids % 20 == 0):
        nearest = np.argsort(-(matrix @ matrix[row]))
        ground_truth.update(
            (ids[row], neighbour_id)
            for neighbour_id in ids[nearest[nearest != row][:20]]
        )
    actual_rows = queries.nearest_vectors(spark, str(data_root / "sf0.1")).collect()
    assert len(actual_rows) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual_rows}
    ) >= 0.9 * len(ground_truth)


@pytest.mark.parametrize("query", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_query_handles_empty_tables(spark, data_dir, tmp_path, query):
    for name in TABLES:
        pq.write_table(table(data_dir, name).slice(0, 0), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [random_text(n, 60) for n in range(10)]
    question = random_text(99, 12)
    rows = [
        (n, f"{text}\nwe use cookies", f"site{n}") for n, text in enumerate(clean_texts)
    ]
    rows += [rows[0], (10, None, None), (11, "1234", "x"), (12, "we use cookies", None)]
    rows += [
        (13, f"{clean_texts[1]} w1", "x"),
        (14, f"{random_text(14, 40)} {question.upper()}", "x"),
    ]
    labelled_df = make_df(spark, SOURCED_DOCUMENT_SCHEMA, rows).selectExpr(
        "*", "'xx' AS lang", "length(text) n_chars"
    )
    with_conflicting_columns(labelled_df).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    add_parquet_file(
        tmp_path / "benchmark.parquet", BENCHMARK_ITEM_SCHEMA, [(1, question)]
    )

    result = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    encode = make_reference_encoder(Tokenizer.load(spark))
    expected = [
        (n, len(text), encode(text), True) for n, text in enumerate(clean_texts)
    ]
    assert [
        (row.doc_id, row.n_chars, row.token_ids, row.round_trip) for row in result
    ] == expected
    assert_conflicting_columns_preserved(result)
