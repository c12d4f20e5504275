"""NumPy routines for :mod:`corkboard.llm.repeats`: minimizers, suffix arrays, previous factors."""

from collections.abc import Callable

import numpy as np

# Text is processed in slices of this many windows to bound memory use regardless of its length.
WINDOWS_PER_SLICE = 2**15

SEGMENT_FIELDS = ("anchor", "start", "end", "n_anchors")

_HASH_BASE = 0x9E3779B97F4A7C15


def anchored_pieces(text: bytes, length: int) -> dict[str, np.ndarray]:
    """Split text into overlapping segments so that each ``length``-byte window lies in one of them.

    A window's anchor (minimizer) is the minimum hash of its half-length substrings. Identical
    windows have the same anchor regardless of position, and a segment is a run of windows sharing
    an anchor. If ``n_anchors`` exceeds 1, the anchor recurs and the segment may itself contain
    duplicate windows.
    """
    segments = [np.empty((len(SEGMENT_FIELDS), 0), np.int64)]
    for offset in range(0, len(text) - length + 1, WINDOWS_PER_SLICE):
        chunk = np.frombuffer(
            text[offset : offset + WINDOWS_PER_SLICE + length - 1], np.uint8
        )
        anchors, starts, n_anchors = _find_anchor_runs(chunk, length)
        ends = np.append(starts[1:] + length - 1, len(chunk))
        segments.append(np.array([anchors, starts + offset, ends + offset, n_anchors]))
    return dict(zip(SEGMENT_FIELDS, np.concatenate(segments, axis=1), strict=True))


def build_suffix_array(
    text: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the suffix array, as indexes into
    ``starts``, and each suffix's longest common prefix (LCP) length with its predecessor.
    """
    prefixes = np.ndarray(len(text) - depth + 1, f"V{depth}", text, strides=(1,))[
        starts
    ]
    suffix_array = prefixes.argsort()
    sorted_prefixes = prefixes[suffix_array].view(np.uint8).reshape(-1, depth)
    mismatches = sorted_prefixes[1:] != sorted_prefixes[:-1]
    first_diff = mismatches.argmax(axis=1)
    return suffix_array, np.append(
        0,
        np.where(mismatches[np.arange(len(first_diff)), first_diff], first_diff, depth),
    )


def find_longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, at_least: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source index of each suffix's longest earlier match, in text order.

    The match is the previous or next smaller value in the suffix array (Crochemore and Ilie,
    2008). Matches shorter than ``at_least`` bytes are reported as length 0.
    """
    prev_source, prev_lcp = _find_previous_smaller(suffix_array, lcp, at_least)
    next_source, next_lcp = _find_previous_smaller(
        suffix_array[::-1], np.append(0, lcp[:0:-1]), at_least
    )
    lengths = np.empty_like(suffix_array)
    sources = np.empty_like(suffix_array)
    lengths[suffix_array] = np.maximum(prev_lcp, next_lcp[::-1])
    sources[suffix_array] = np.where(
        prev_lcp >= next_lcp[::-1], prev_source, next_source[::-1]
    )
    return lengths, sources


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, at_least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each position's previous smaller value and their LCP length using pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= at_least)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] >= at_least]
    return positions[pointers], np.where(match_lengths >= at_least, match_lengths, 0)


def _find_anchor_runs(
    chunk: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, first window and anchor count of each run of windows sharing an anchor."""
    width = (length + 1) // 2
    hashes = _reduce_sliding_windows(chunk * np.uint64(_HASH_BASE), width, _extend_hash)
    # Pack the position into the low bits so that a single minimum also yields the argmin.
    position_mask = np.uint64(2 ** (WINDOWS_PER_SLICE + length).bit_length() - 1)
    packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minima = _reduce_sliding_windows(
        packed, length - width + 1, lambda left, right, _: np.minimum(left, right)
    )

    change_points = np.flatnonzero(_differs_from_previous(minima))
    anchors = hashes[minima[change_points] & position_mask].view(np.int64)
    # Periodic text repeats an anchor indefinitely, so also split runs at each multiple of length.
    run_starts = np.flatnonzero(
        _differs_from_previous(anchors)
        | _differs_from_previous(change_points // length)
    )
    return (
        anchors[run_starts],
        change_points[run_starts],
        np.append(run_starts[1:], len(change_points)) - run_starts,
    )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the span on each iteration."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], step)
        span += step
    return values


def _extend_hash(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    return left * np.uint64(pow(_HASH_BASE, step, 2**64)) + right


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])
