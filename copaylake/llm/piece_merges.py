"""Compatibility checks for adjacent pieces of a BPE vocabulary.

BPE merges a text's characters pairwise, taking the highest-scoring pair first and the leftmost on ties.
A sequence of pieces is a valid BPE encoding if and only if every adjacent pair, encoded in isolation, yields
the same two pieces (Berglund and van der Merwe, Formalizing BPE Tokenization, 2023). A lattice search
restricted to compatible pairs therefore reproduces the model's token IDs.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from copaylake.llm.batches import lengths_to_offsets

KEY_BASE = 0xD6E8FEB86659FD93

NeighbourTest = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Number of slots in the pair compatibility cache (a prime).
_CACHE_SIZE = 524_287


def piece_key(piece_bytes: bytes) -> int:
    """Compute a polynomial hash, so the key of two concatenated pieces can be derived from their keys."""
    key = 0
    for byte in piece_bytes:
        key = (key * KEY_BASE + byte + 1) % 2**64
    return key


@dataclass(frozen=True, eq=False)
class Merges:
    """The merge history of each token ID, from individual characters to a single piece.

    ``first_stage`` is the offset of each ID's stages. A stage stores the keys of its first and last parts, the
    multiplier for appending its first part to a key, and the score of the next merge.
    ``keys`` and ``scores`` cover all pieces. ``is_formed`` is false for IDs that are unreachable by merging.
    """

    keys: np.ndarray
    scores: np.ndarray
    is_formed: np.ndarray
    first_stage: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    head_factors: np.ndarray
    next_scores: np.ndarray

    @classmethod
    def replay(cls, pieces: Sequence[str], scores: Sequence[float]) -> "Merges":
        """Build merge histories from each ID's text and score. IDs that aren't normal pieces have empty text."""
        score_by_piece = {
            piece: score for piece, score in zip(pieces, scores, strict=True) if piece
        }
        get_key = cache(lambda part: piece_key(part.encode()))
        get_factor = cache(lambda part: pow(KEY_BASE, len(part.encode()), 2**64))
        histories = [list(_iter_merge_steps(piece, score_by_piece)) for piece in pieces]
        stages = [stage for history in histories for stage in history]
        sorted_pieces = sorted(score_by_piece, key=get_key)
        return cls(
            keys=np.array([get_key(piece) for piece in sorted_pieces], np.uint64),
            scores=np.array([score_by_piece[piece] for piece in sorted_pieces]),
            is_formed=np.array([len(history[-1][0]) == 1 for history in histories]),
            first_stage=lengths_to_offsets(
                np.array([len(history) for history in histories])
            ),
            heads=np.array([get_key(parts[0]) for parts, _ in stages], np.uint64),
            tails=np.array([get_key(parts[-1]) for parts, _ in stages], np.uint64),
            head_factors=np.array(
                [get_factor(parts[0]) for parts, _ in stages], np.uint64
            ),
            next_scores=np.array([score for _, score in stages]),
        )

    def neighbour_test(self) -> NeighbourTest:
        """Wrap :meth:`stay_apart` in a fixed-size cache, since most pairs recur frequently."""
        pair_cache = np.full(_CACHE_SIZE, -1)

        def is_compatible(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pair_keys = left.astype(np.int64) << 32 | right
            entries = pair_cache[pair_keys % _CACHE_SIZE]
            if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
                entries[misses] = pair_keys[misses] << 1 | self.stay_apart(
                    left[misses], right[misses]
                )
                pair_cache[pair_keys[misses] % _CACHE_SIZE] = entries[misses]
            return entries & 1 == 1

        return is_compatible

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the ID pairs that complete all their stages without a merge across their boundary."""
        is_compatible = np.ones(len(left), bool)
        left = self.first_stage[left]
        right = self.first_stage[right]
        # IDs without text, such as byte-fallback tokens, have key 0 and never merge.
        active_pairs = np.flatnonzero(
            (self.tails[left] != 0) & (self.heads[right] != 0)
        )
        left = left[active_pairs]
        right = right[active_pairs]
        while len(active_pairs):
            boundary_keys = (
                self.tails[left] * self.head_factors[right] + self.heads[right]
            )
            slots = np.searchsorted(self.keys[:-1], boundary_keys)
            boundary_score = self.scores[slots]
            left_score = self.next_scores[left]
            right_score = self.next_scores[right]
            is_merged = (
                (self.keys[slots] == boundary_keys)
                & (boundary_score > left_score)
                & (boundary_score >= right_score)
            )
            is_compatible[active_pairs[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            advance_left = left_score >= right_score
            active_pairs = active_pairs[is_active]
            left = (left + advance_left)[is_active]
            right = (right + ~advance_left)[is_active]
        return is_compatible


def _iter_merge_steps(
    piece: str, score_by_piece: Mapping[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield a piece's parts before each merge with that merge's score, then the final parts with ``-inf``."""
    parts = list(piece) or [""]
    while True:
        scores = [
            score_by_piece.get(first + second, -math.inf)
            for first, second in pairwise(parts)
        ]
        best_score = max(scores, default=-math.inf)
        yield parts, best_score
        if best_score == -math.inf:
            return
        i = scores.index(best_score)
        parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]
