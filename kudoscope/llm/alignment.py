"""Compute the longest common subsequence (LCS) of hash sequences in linear memory."""

from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

_MAX_CACHED_ITEMS = 1024


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence of `left` and `right`."""
    common = set(left).intersection(right)
    positions = [pos for pos, item in enumerate(left) if item in common]
    aligned = _align(
        [left[pos] for pos in positions], [item for item in right if item in common]
    )
    return [positions[index] for index in aligned]


def _align(left: list[int], right: list[int]) -> list[int]:
    """Align with Hirschberg's algorithm (1975) after trimming the common prefix and suffix."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    end = len(left) - suffix_len
    left = left[prefix_len:end]
    right = right[prefix_len : len(right) - suffix_len]
    if len(left) <= 1 or not right:
        indices = [0] if left and left[0] in right else []
    else:
        mid = len(left) // 2
        forward_lengths = _lengths(left[:mid], right)
        split = int(
            np.argmax(forward_lengths + _lengths(left[mid:][::-1], right[::-1])[::-1])
        )
        tail_indices = longest_common_subsequence(left[mid:], right[split:])
        indices = longest_common_subsequence(left[:mid], right[:split]) + [
            mid + index for index in tail_indices
        ]
    return [
        *range(prefix_len),
        *(prefix_len + index for index in indices),
        *range(end, end + suffix_len),
    ]


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of `left` and each prefix of `right`.

    Each row of the dynamic programming table is a bit vector, with a zero wherever the length
    increases (Hyyrö, "Bit-Parallel LCS-length Computation Revisited", 2004).
    """
    positions_by_item = defaultdict(list)
    for pos, item in enumerate(right):
        positions_by_item[item].append(pos)

    @lru_cache(_MAX_CACHED_ITEMS)
    def get_match_mask(item: int) -> int:
        return sum(1 << pos for pos in positions_by_item.get(item, ()))

    row = full_mask = (1 << len(right)) - 1
    for item in left:
        matches = row & get_match_mask(item)
        row = ((row + matches) | (row - matches)) & full_mask
    packed_increments = (row ^ full_mask).to_bytes(len(right) // 8 + 1, "little")
    increments = np.unpackbits(
        np.frombuffer(packed_increments, np.uint8), count=len(right), bitorder="little"
    )
    return np.append(0, increments.cumsum(dtype=np.int64))
