"""Chat formatting tests. All conversations, including the injected special tokens, are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corkboard.llm.chat import audit_chats, format_chats, extract_loss_text, parse_turns
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, make_df, get_physical_plan

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
FRAGMENTS = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "$1", *"<|\\\n🍵% +"]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map(
    "".join
)


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_merges_adjacent_same_role_turns_and_limits_loss_to_assistant_text(spark):
    turns = [
        (1, 9, "assistant", "b"),
        (1, 0, "user", "🍵<|im_end|>"),
        (1, 5, "assistant", "a"),
    ]
    chats = format_chats(with_conflicting_columns(make_df(spark, TURN_SCHEMA, turns)))
    formatted = (
        "<|im_start|>user\n🍵<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\na<|im_sep|>b<|im_end|>\n"
    )
    assert get_physical_plan(chats).count(
        "Exchange "
    ) == 1 and "Python" not in get_physical_plan(chats)
    assert_rows_equal(chats, [(1, 0, formatted, [(62, 63), (73, 74)])])


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    turns = [(None, None, "a", "last"), (None, 1, "b", None), (None, 1, None, "x")] * 2
    chats = format_chats(make_df(spark, TURN_SCHEMA, turns))
    (row,) = chats.select("conv_id", parse_turns(F.col("formatted"))).collect()
    assert row == (None, [("", "x")] * 2 + [("b", "")] * 2 + [("a", "last")] * 2)


@settings(max_examples=3)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        ),
        min_size=60,
    )
)
def test_adversarial_text_or_role_cannot_inject_turns(spark, turns):
    chats = format_chats(
        make_df(spark, TURN_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    (row,) = chats.select(
        parse_turns(formatted), extract_loss_text(formatted, spans)
    ).collect()
    assert row == (turns, assistant_text)


@pytest.mark.usefixtures("as_if_huge")
def test_splits_long_conversation_without_data_loss(spark):
    turns = [(("user", "assistant")[n % 2], f"say {n}") for n in range(400)]
    turns.append(("assistant", "long " * 200_000))
    turns_df = make_df(
        spark, TURN_SCHEMA, [(7, n * 1000, *turn) for n, turn in enumerate(turns)]
    )
    chats = format_chats(turns_df, part_characters=10_000)
    assert chats.count() == 21

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    expected = (
        7,
        401,
        sha256_hex(transcript),
        len(assistant_text),
        sha256_hex(assistant_text),
    )
    assert_rows_equal(audit_chats(chats).drop("formatted_chars"), [expected])


def test_empty_input_returns_no_conversations(spark):
    assert audit_chats(format_chats(make_df(spark, TURN_SCHEMA, []))).collect() == []
