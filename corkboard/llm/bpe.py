"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary of merge ranks.

A regex splits the text into pre-tokens. Within each, the adjacent pair with the lowest rank is
merged, leftmost first, until no pair has a rank. Parts are stored in a linked list and candidate
pairs in a priority queue, so even a megabyte-long pre-token needs no rescanning.
"""

import base64
import os
from array import array
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from corkboard.files import join_path, read_file
from corkboard.llm.columns import utf8_bytes
from corkboard.llm.rank_queue import RankQueue
from corkboard.llm.workers import apply_batch_udf, apply_row_udf

# The pre-tokenization pattern used to train the 50,000-token vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The rank file is shipped to every task. Rank files of public tokenizers are under 5 MB.
MAX_VOCABULARY_BYTES = 64 * 2**20

# Each worker caches the ids of up to this many short pre-tokens, using about 60 MB. Workers are
# reused, so that memory stays allocated during whatever the executor runs next.
MAX_REMEMBERED = 400_000
MAX_REMEMBERED_LENGTH = 24

# Texts longer than this are processed in batches of this many pre-tokens, which is slightly slower.
MAX_LISTED = 2**18


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer defined by a rank file and a split pattern without capturing groups.

    Each line of the rank file holds a base64 token and its rank. Encoding and decoding are column
    expressions, so they need no shuffle and affect no other column. Special tokens are not
    supported: their strings are encoded as ordinary text.
    """

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        name: str = DEFAULT_VOCABULARY,
        folder: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> "Tokenizer":
        """Read a rank file from any path or URL, by default from the local ``TOKENIZER_DIR``."""
        folder = folder or "file://" + os.path.abspath(os.environ["TOKENIZER_DIR"])
        return cls(
            read_file(spark, join_path(folder, name), MAX_VOCABULARY_BYTES), pattern
        )

    def encode(self, text_column: str) -> Column:
        """Encode each text to token ids without truncation. Null or empty text yields no ids."""
        return apply_row_udf(
            lambda text: self._codec.encode(text), "array<int>", utf8_bytes(text_column)
        )

    def decode(self, ids_column: str) -> Column:
        """Decode each array of ids to bytes, or to null if it is null or contains an unknown id."""
        return apply_batch_udf(
            lambda ids: self._codec.decode(ids), "binary", F.col(ids_column)
        )

    def round_trip(self, text_column: str) -> Column:
        """Encode and decode each text in one UDF, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.BinaryArray) -> pa.StructArray:
            encoded = [self._codec.encode(text.as_py()) for text in texts]
            ids = pa.array(encoded, pa.list_(pa.int32()))
            return pa.StructArray.from_arrays(
                [ids, self._codec.decode(ids)], ["ids", "decoded"]
            )

        return apply_batch_udf(
            encode_and_decode, "ids array<int>, decoded binary", utf8_bytes(text_column)
        )

    @cached_property
    def _codec(self) -> "Codec":
        return _get_cached_codec(self)


class Codec(dict[str, bytes]):
    """A parsed vocabulary that also acts as a cache from pre-tokens to their packed token ids."""

    def __init__(self, tokenizer: Tokenizer):
        entries = (
            line.split() for line in tokenizer.rank_file.splitlines() if line.strip()
        )
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for every single byte"
            )
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._pattern = regex.compile(tokenizer.pattern)
        self._queue = RankQueue(len(self._tokens))

    def encode(self, content: bytes) -> np.ndarray:
        """Encode UTF-8 text to token ids."""
        text = content.decode(errors="replace")
        if len(text) <= MAX_LISTED:
            batches = [self._pattern.findall(text, concurrent=False)]
        else:
            matches = self._pattern.finditer(text, concurrent=False)
            batches = iter(
                lambda: [match[0] for match in islice(matches, MAX_LISTED)], []
            )
        packed_ids = (
            b"".join(map(self.__getitem__, pre_tokens)) for pre_tokens in batches
        )
        return np.frombuffer(b"".join(packed_ids), np.int32)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        decoded = self._join_tokens(id_lists)
        # Intermediate arrays are many times larger than the result, and Arrow would retain that memory.
        pa.default_memory_pool().release_unused()
        return decoded

    def _join_tokens(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.values
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(is_in_range, ids, None))
        joined = pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, tokens), b"")
        return pc.if_else(id_lists.is_valid(), joined, None)

    def __missing__(self, pre_token: str) -> bytes:
        content = pre_token.encode()
        token_id = self._ranks.get(content)
        packed_ids = array(
            "i", self._merge(content) if token_id is None else [token_id]
        ).tobytes()
        if len(pre_token) <= MAX_REMEMBERED_LENGTH:
            if len(self) >= MAX_REMEMBERED:
                # Evict the newest half of the cache, since frequent pre-tokens tend to appear early.
                for _ in range(MAX_REMEMBERED // 2):
                    self.popitem()
            self[pre_token] = packed_ids
        return packed_ids

    def _merge(self, content: bytes) -> list[int]:
        """Apply BPE merges to a pre-token's bytes. Each part is identified by its start offset."""
        size = len(content)
        get_rank = self._ranks.get
        push = self._queue.push
        next_starts = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pair_ranks = [
            get_rank(content[start : start + 2]) for start in range(size - 1)
        ] + [None]
        for start, rank in enumerate(pair_ranks):
            if rank is not None:
                push(rank, start)

        for rank, start in self._queue.drain():
            # An entry is stale once one of its two parts has been merged with another.
            if pair_ranks[start] != rank:
                continue
            right_start = next_starts[start]
            end = next_starts[start] = next_starts[right_start]
            prev_starts[end] = start
            pair_ranks[start] = pair_ranks[right_start] = None
            if end < size:
                pair_ranks[start] = rank = get_rank(content[start : next_starts[end]])
                if rank is not None:
                    push(rank, start)
            if (prev_start := prev_starts[start]) >= 0:
                pair_ranks[prev_start] = rank = get_rank(content[prev_start:end])
                if rank is not None:
                    push(rank, prev_start)

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(content[start : (start := next_starts[start])]))
        return ids


@lru_cache(maxsize=2)
def _get_cached_codec(tokenizer: Tokenizer) -> Codec:
    """Return the worker's codec for this tokenizer, so its tasks share one pre-token cache."""
    return Codec(tokenizer)
