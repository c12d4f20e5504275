"""A priority queue for a fixed range of small integers, such as the merge ranks of a vocabulary."""

from collections.abc import Iterator
from heapq import heappop, heappush

WORD_BITS = 256


class RankQueue:
    """A bucket queue of positions, ordered by ascending rank and then by ascending position.

    The lower bitmap marks ranks with a non-empty bucket, and the upper bitmap marks non-zero words
    of the lower one. Bits are indexed from the most significant end, so find-first-set is
    ``bit_length``. Finding the next rank takes two such calls, regardless of the queue size.
    """

    def __init__(self, n_ranks: int):
        n_words = n_ranks // WORD_BITS + 1
        self._last = n_words * WORD_BITS - 1
        self._bits = [1 << bit_idx for bit_idx in range(max(WORD_BITS, n_words))]
        self._upper, self._lower = 0, [0] * n_words
        self._buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position with the given rank."""
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
            return
        self._buckets[rank] = [position]
        word_idx, bit_idx = divmod(self._last - rank, WORD_BITS)
        self._lower[word_idx] |= self._bits[bit_idx]
        self._upper |= self._bits[word_idx]

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield ``(rank, position)`` in order, including pairs pushed during iteration."""
        buckets = self._buckets
        lower = self._lower
        masks = self._bits
        max_rank = self._last
        while buckets:
            word_idx = self._upper.bit_length() - 1
            bit_idx = lower[word_idx].bit_length() - 1
            rank = max_rank - word_idx * WORD_BITS - bit_idx
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                del buckets[rank]
                lower[word_idx] = remaining_bits = lower[word_idx] ^ masks[bit_idx]
                if not remaining_bits:
                    self._upper ^= masks[word_idx]
            yield rank, position
