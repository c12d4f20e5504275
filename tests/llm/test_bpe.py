import base64
import heapq
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corkboard.llm import bpe
from corkboard.llm.bpe import Codec, Tokenizer
from corkboard.llm.rank_queue import RankQueue
from tests.llm.support import make_documents_df, make_reference_encoder
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


@pytest.fixture(scope="module")
def codec(tokenizer):
    return Codec(tokenizer)


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return make_reference_encoder(tokenizer)


@given(
    st.lists(
        st.tuples(st.integers(0, 99_999) | st.integers(254, 257), st.integers(0, 5))
    )
)
def test_rank_queue_matches_heap_order_with_interleaved_pushes(entries):
    queue, heap = RankQueue(100_000), []

    def push_next_entries():
        for _ in range(min(2, len(entries))):
            heapq.heappush(heap, entries[-1])
            queue.push(*entries.pop())

    push_next_entries()
    for entry in queue.drain():
        assert entry == heapq.heappop(heap)
        push_next_entries()
    assert not heap


@settings(max_examples=300)
@given(
    text=st.text(st.characters(exclude_categories=["Cn", "Cs"]))
    | st.text("ab 's\n\x1c\xa0é1")
)
def test_encoding_matches_tiktoken(codec, expected_ids, text):
    assert codec.encode(text.encode()).tolist() == expected_ids(text)


def test_merge_can_create_lower_rank_pair():
    tokens = [bytes([byte]) for byte in range(256)] + [b"aba", b"ab"]
    lines = (
        base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens)
    )
    custom_tokenizer = Tokenizer(b"\n".join(lines))
    assert (
        Codec(custom_tokenizer).encode(b"ababab").tolist()
        == make_reference_encoder(custom_tokenizer)("ababab")
        == [256, 98, 257]
    )


def test_cache_eviction_and_batching_do_not_affect_encoding(
    tokenizer, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED", 6)
    monkeypatch.setattr(bpe, "MAX_LISTED", 7)
    text = " ".join(f"word{n % 20}" for n in range(100))
    bounded_codec = Codec(tokenizer)
    assert (
        bounded_codec.encode(text.encode()).tolist() == expected_ids(text)
        and len(bounded_codec) <= 6
    )


def test_columns_round_trip_with_very_long_pre_tokens(spark, tokenizer, expected_ids):
    long_word = "".join(random.Random(1).choices("etaoin", k=30_000))
    texts = [
        None,
        "",
        "<|endoftext|> it's 🍵\0",
        "twice",
        "twice",
        long_word,
        "a" * 30_001,
    ]
    encoded_df = make_documents_df(spark, texts).withColumn(
        "ids", tokenizer.encode("text")
    )
    rows = encoded_df.select(
        "ids", tokenizer.decode("ids"), tokenizer.round_trip("text")
    ).collect()
    for text, (ids, decoded, round_trip) in zip(texts, rows, strict=True):
        assert (
            round_trip
            == (ids, decoded)
            == (expected_ids(text or ""), (text or "").encode())
        )


def test_unknown_ids_decode_to_null(spark, tokenizer):
    ids_df = spark.sql(
        "VALUES (array(0)), (array(-1)), (array(0, 50256)), (array(NULL)), (NULL)"
    )
    assert_rows_equal(
        ids_df.select(tokenizer.decode("col1")), [(b"!",), *[(None,)] * 4]
    )


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        Codec(Tokenizer(b"YQ== 0"))
