"""NumPy routines for :mod:`corkboard.llm.near_duplicates`.

A shingle set is stored as a sorted array of tokens, the 64-bit hashes of a text's shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# Process tokens and sets in blocks of these sizes to keep intermediate matrices small.
TOKEN_BLOCK_SIZE = 2048
SET_BLOCK_SIZE = 512


@dataclass(frozen=True)
class Shingling:
    """Compares sets of ``n_words``-word shingles against an inclusive Jaccard ``threshold``."""

    n_words: int
    threshold: Fraction

    def tokens(self, text: bytes) -> np.ndarray:
        """Return a text's shingle set: one shingle if under ``n_words`` words, none if blank."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.n_words, len(word_hashes))
        shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            shingles = _mix_hash(
                shingles ^ word_hashes[offset : offset + len(shingles)]
            )
        shingles.sort()
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def sketch(
        self, text: bytes, n_trees: int, depth: int
    ) -> tuple[int, bytes, np.ndarray]:
        """Return the shingle set's size and digest, and its node at ``depth`` in each LSH tree."""
        tokens = self.tokens(text)
        nodes = _mix_hash(_mix_hash(np.arange(1, n_trees + 1, dtype=np.uint64)))
        for _ in range(depth):
            nodes = _compute_child_nodes(nodes, tokens)
        return len(tokens), xxh3_128_digest(tokens.tobytes()), nodes.view(np.int64)

    def leaders(self, texts: list[bytes]) -> np.ndarray:
        """Compare all pairs; label each text with the lowest index in its connected component."""
        sets = [self.tokens(text) for text in texts]
        sizes = np.array([len(tokens) for tokens in sets])
        labels = np.arange(len(sets), dtype=np.int32)
        for i, overlaps in enumerate(_iter_intersection_sizes(sets)):
            linked_labels = labels[self._are_similar(overlaps, sizes[i] + sizes)]
            if (linked_labels != labels[i]).any():
                linked_labels = np.append(linked_labels, labels[i])
                labels[np.isin(labels, linked_labels)] = linked_labels.min()
        return labels

    def most_central(self, texts: list[bytes]) -> tuple[float, int]:
        """Return the slack and index of the text closest to the majority-vote consensus set.

        Two sets with disjoint differences from the consensus are similar if and only if their
        slacks sum to at least zero. So if any such pair is similar, both are similar to this text.
        """
        sets = [self.tokens(text) for text in texts]
        _, inverse, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        in_consensus = 2 * counts > len(sets)
        sizes = np.array([len(tokens) for tokens in sets])
        overlaps = np.add.reduceat(
            in_consensus[inverse].astype(np.int64), sizes.cumsum() - sizes
        )
        max_diff_ratio = float((1 - self.threshold) / (1 + self.threshold))
        slacks = max_diff_ratio * sizes - (sizes + in_consensus.sum() - 2 * overlaps)
        return float(slacks.max()), int(slacks.argmax())

    def pass_hub(
        self, text: bytes, hub: bytes, nodes: list[int], with_twigs: bool
    ) -> tuple[bool, np.ndarray, int]:
        """Return whether a text is similar to the hub, its child nodes and its index prefix length.

        If ``with_twigs`` is set, the children are a prefix of the text's differences from the hub.
        This prefix filter misses no match, however far the text is from the hub. Otherwise each
        node gets one child, a MinHash of those differences.
        """
        tokens = self.tokens(text)
        hub_tokens = self.tokens(hub)
        extra = np.setdiff1d(tokens, hub_tokens, assume_unique=True)
        missing = np.setdiff1d(hub_tokens, tokens, assume_unique=True)
        differences = np.append(extra, ~missing)
        is_similar = bool(
            self._are_similar(len(tokens) - len(extra), len(tokens) + len(hub_tokens))
        )

        if with_twigs:
            index_length, probe_length = self._prefix_lengths(
                len(tokens), len(extra), len(missing)
            )
            children = differences[: index_length if is_similar else probe_length]
        else:
            children = _compute_child_nodes(
                np.array(nodes, np.int64).view(np.uint64), differences
            )
            index_length = len(children)
        return is_similar, children.view(np.int64), index_length

    def _prefix_lengths(
        self, size: int, n_extra: int, n_missing: int
    ) -> tuple[int, int]:
        """Return the index and probe prefix lengths for a set's differences from the hub.

        A prefix must contain the first difference shared with a matching set. The shorter index
        prefix covers matches that are not similar to the hub: they are closer to this set only if
        they share about half of its differences. The longer probe prefix covers all matches, since
        none differs from this set in that many tokens.
        """
        threshold = self.threshold
        probe_length = size * (1 - threshold) // threshold + 1
        index_length = (
            n_extra + n_missing - (threshold * n_extra + n_missing) // (1 + threshold)
        )
        return min(index_length, probe_length), probe_length

    def _are_similar(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray:
        overlap = np.asarray(overlap, np.int64)
        return self.threshold.denominator * overlap >= self.threshold.numerator * (
            total_size - overlap
        )


def _compute_child_nodes(nodes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Derive each node's child from a MinHash of the tokens, seeded by that node."""
    if not len(tokens):
        return nodes[:0]
    multipliers = (nodes | np.uint64(1))[:, None]
    blocks = (
        tokens[start : start + TOKEN_BLOCK_SIZE]
        for start in range(0, len(tokens), TOKEN_BLOCK_SIZE)
    )
    return _mix_hash(
        nodes
        ^ reduce(np.minimum, ((multipliers * block).min(axis=1) for block in blocks))
    )


def _iter_intersection_sizes(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield each set's intersection sizes with the other sets, via an incidence matrix product."""
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[inverse]
    rows = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])[is_shared]
    columns = ((counts > 1).cumsum() - 1)[inverse[is_shared]]
    n_columns = int((counts > 1).sum())
    for row_start in range(0, len(sets), SET_BLOCK_SIZE):
        overlaps = np.zeros(
            (min(SET_BLOCK_SIZE, len(sets) - row_start), len(sets)), np.int32
        )
        for col_start in range(0, n_columns, TOKEN_BLOCK_SIZE):
            in_block = (columns >= col_start) & (columns < col_start + TOKEN_BLOCK_SIZE)
            incidence = np.zeros(
                (len(sets), min(TOKEN_BLOCK_SIZE, n_columns - col_start)), np.float32
            )
            incidence[rows[in_block], columns[in_block] - col_start] = 1
            overlaps += (
                incidence[row_start : row_start + SET_BLOCK_SIZE] @ incidence.T
            ).astype(np.int32)
        yield from overlaps


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(32)
