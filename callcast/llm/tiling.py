"""Greedy string tiling with running Karp-Rabin matching, following Wise (1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from callcast.llm.arrays import lengths_to_offsets
from callcast.llm.words import karp_rabin_hash

# (start in the pattern, start in the text, length)
Tile = tuple[int, int, int]


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Find tiles of at least ``min_length`` tokens by repeatedly marking the longest common run of unmarked tokens.

    Ties are broken by the earliest position in the pattern, then in the text. Long matches are found first and the
    search length is halved each round, so the many short matches inside a long one are never enumerated.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles, search_length = [], min(len(pattern), len(text))
    while search_length >= min_length and pattern_unmarked.any():
        queue = [
            (-length, i, j)
            for i, j, length in _find_maximal_matches(
                pattern, text, pattern_unmarked, text_unmarked, search_length
            )
        ]
        heapq.heapify(queue)
        while queue:
            neg_length, i, j = heapq.heappop(queue)
            pattern_span = slice(i, i - neg_length)
            text_span = slice(j, j - neg_length)
            unmarked = pattern_unmarked[pattern_span] & text_unmarked[text_span]
            if unmarked.all():
                pattern_unmarked[pattern_span] = text_unmarked[text_span] = False
                tiles.append((i, j, -neg_length))
            elif unmarked.any():
                for start, end in (
                    np.flatnonzero(np.diff(unmarked, prepend=False, append=False))
                    .reshape(-1, 2)
                    .tolist()
                ):
                    if end - start >= search_length:
                        heapq.heappush(queue, (start - end, i + start, j + start))
        search_length = (
            max(search_length // 2, min_length) if search_length > min_length else 0
        )
    return tiles


def _find_maximal_matches(
    pattern: np.ndarray,
    text: np.ndarray,
    pattern_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[Tile]:
    """Yield matches of at least ``search_length`` unmarked tokens that cannot be extended in either direction."""
    pattern_starts, pattern_hashes = _hash_unmarked_windows(
        pattern, pattern_unmarked, search_length
    )
    text_starts, text_hashes = _hash_unmarked_windows(
        text, text_unmarked, search_length
    )
    # Group by the preceding token so that windows which only continue a match can be skipped together.
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for i, window_hash in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
        starts_by_hash[window_hash][
            pattern[i - 1] if i and pattern_unmarked[i - 1] else None
        ].append(i)
    is_candidate = np.isin(text_hashes, pattern_hashes)
    for j, window_hash in zip(
        text_starts[is_candidate].tolist(), text_hashes[is_candidate].tolist()
    ):
        for prev_token, starts in starts_by_hash[window_hash].items():
            if (
                prev_token is not None
                and j
                and text_unmarked[j - 1]
                and prev_token == text[j - 1]
            ):
                continue
            for i in starts:
                max_length = min(len(pattern) - i, len(text) - j)
                pattern_span = slice(i, i + max_length)
                text_span = slice(j, j + max_length)
                is_match = (
                    (pattern[pattern_span] == text[text_span])
                    & pattern_unmarked[pattern_span]
                    & text_unmarked[text_span]
                )
                length = max_length if is_match.all() else int(is_match.argmin())
                if length >= search_length:
                    yield i, j, length


def _hash_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    marked_cumsum = lengths_to_offsets(~unmarked)
    starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
    return starts, karp_rabin_hash(tokens, starts, length)
