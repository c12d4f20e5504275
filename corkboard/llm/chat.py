"""Format conversation turns as training texts with a loss mask, and parse them back.

Each message is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are
merged into one message, separated by ``<|im_sep|>`` to preserve turn boundaries. Inside a text,
``<|`` is escaped as ``<\\|`` and an existing ``<\\|`` gains a backslash, so no text can inject a
marker and the escaping is reversible. Implemented entirely in Spark SQL.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.llm.columns import SPANS_TYPE, text_or_empty
from corkboard.operators.barrier import with_columns_once
from corkboard.operators.blocks import apply_skew_aware_windows, running_total

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# When splitting a conversation into parts, each turn counts as at least this many characters.
MIN_TURN_CHARACTERS = 500

_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"


def format_chats(
    turns: DataFrame,
    trained_role: str = "assistant",
    part_characters: int = 1_000_000,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per conversation part: its id, ``part``, ``formatted`` and ``loss_spans``.

    The spans are the code point ranges of ``formatted`` that hold the texts of ``trained_role``.
    Each conversation starts at part 0. One longer than ``part_characters`` is split at turn
    boundaries into further parts, so no task has to collect an unbounded conversation.

    A null text or role is treated as empty, and rows with a null id form one conversation.
    Unnumbered turns sort last, ties are broken by role and text, and duplicate rows are kept as
    separate turns. Other columns are ignored.
    """
    normalized_turns = turns.select(
        F.col(id_column).alias("id"),
        F.col(turn_column).isNull().alias("is_unnumbered"),
        F.col(turn_column).alias("turn"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    )
    turn_length = F.greatest(F.length("text"), F.lit(MIN_TURN_CHARACTERS))
    end_offset = running_total(turn_length)
    parts = (
        apply_skew_aware_windows(
            normalized_turns,
            ["id"],
            _TURN_ORDER,
            lambda df, over: over(df, end=end_offset),
        )
        .groupBy(
            "id", F.floor((F.col("end") - turn_length) / part_characters).alias("part")
        )
        .agg(F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"))
    )
    messages = F.aggregate("turns", F.array().cast(_MESSAGES_TYPE), _add_turn)
    segments = F.flatten(
        F.transform(
            messages, lambda message: _split_message_segments(message, trained_role)
        )
    )
    return with_columns_once(parts, pieces=segments).select(
        F.col("id").alias(id_column),
        "part",
        F.array_join("pieces.text", "").alias("formatted"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def audit_chats(chats: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Parse and checksum the output of :func:`format_chats` for reconciliation with its source.

    Returns each conversation's ``n_turns``, ``turns_sha256`` (over each role and text, newline
    terminated), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``. The hashes cannot be
    computed per part, so this is the only step that needs each conversation to fit in one row.
    """

    def concat_parts(column: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("part", column)))[column], ""
        )

    listing_sql = r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    parts = chats.select(
        id_column,
        "part",
        F.length("formatted").alias("n_characters"),
        parse_turns(F.col("formatted")).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    ).withColumn("listing", F.expr(listing_sql))
    return parts.groupBy(id_column).agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(concat_parts("listing"), 256).alias("turns_sha256"),
        F.sum(F.length("trained")).alias("loss_chars"),
        F.sha2(concat_parts("trained"), 256).alias("loss_sha256"),
        F.sum("n_characters").alias("formatted_chars"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted text into an array of turns, each with its ``role`` and ``text``."""

    def parse_message(message: Column) -> Column:
        role = F.url_decode(
            F.substr(F.substring_index(message, "\n", 1), F.lit(len(START) + 1))
        )
        texts = F.split(
            F.substr(message, F.instr(message, "\n") + 1), re.escape(SEPARATOR)
        )
        return F.transform(
            texts, lambda text: _named_struct(role=role, text=unescape_markers(text))
        )

    messages = F.array_remove(F.split(formatted, re.escape(END)), "")
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text of all loss spans, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape_markers(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def escape_markers(text: Column) -> Column:
    """Escape markers by adding a backslash to each ``<|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_markers(text: Column) -> Column:
    """Reverse :func:`escape_markers`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _add_turn(messages: Column, turn: Column) -> Column:
    """Append a turn to the last message if their roles match, otherwise start a new message."""
    last_message = F.try_element_at(messages, F.lit(-1))
    updated_message = _named_struct(
        role=last_message["role"],
        texts=F.concat(last_message["texts"], F.array(turn["text"])),
    )
    new_message = _named_struct(role=turn["role"], texts=F.array(turn["text"]))
    merged = F.concat(
        F.slice(messages, 1, F.size(messages) - 1), F.array(updated_message)
    )
    appended = F.concat(messages, F.array(new_message))
    return F.when(last_message["role"] == turn["role"], merged).otherwise(appended)


def _split_message_segments(message: Column, trained_role: str) -> Column:
    """Split a message into ordered marker and text segments, each with an ``is_trained`` flag."""

    def build_marker(text: Column) -> Column:
        return _named_struct(text=text, is_trained=F.lit(False))

    def build_turn_segments(text: Column, index: Column) -> Column:
        header = F.concat(F.lit(START), F.url_encode(message["role"]), F.lit("\n"))
        content = _named_struct(
            text=escape_markers(text), is_trained=message["role"] == trained_role
        )
        return F.array(
            build_marker(F.when(index == 0, header).otherwise(SEPARATOR)), content
        )

    body = F.flatten(F.transform(message["texts"], build_turn_segments))
    return F.concat(body, F.array(build_marker(F.lit(END))))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc["end"] + F.length(segment["text"])
        appended = F.concat(
            acc["spans"], F.array(_named_struct(start=acc["end"], end=end))
        )
        spans = F.when(segment["is_trained"], appended).otherwise(acc["spans"])
        return _named_struct(end=end, spans=spans)

    return F.aggregate(
        segments,
        _named_struct(end=F.lit(0), spans=F.array().cast(SPANS_TYPE)),
        accumulate_spans,
    )["spans"]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
