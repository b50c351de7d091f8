"""Vectorized word hashing for batches of texts. Hashes are deterministic across processes and batches."""

from collections.abc import Callable, Sequence

import numpy as np

from copaylake.llm.batches import lengths_to_offsets

CharacterTest = Callable[[np.ndarray], np.ndarray]

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function."""
    values = values.astype(np.uint64) + np.uint64(_BASE)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit rolling hash of each ``values[start:end]``. The cost is independent of span overlap."""
    prefix_sums = _powers(_BASE, len(values) + 1)
    prefix_sums[1:] *= values
    np.cumsum(prefix_sums, out=prefix_sums)
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * _powers(_INVERSE_BASE, len(values) + 1)[starts]
    )


def to_code_points(texts: Sequence[str], gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Join and pad texts with ``gap`` spaces. Return the code points and the offsets of each text and the array's end."""
    joined = (" " * gap).join(["", *texts, ""])
    offsets = (
        lengths_to_offsets(np.array([len(text) + gap for text in texts], np.int64))
        + gap
    )
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), offsets


def character_mask(code_points: np.ndarray, predicate: CharacterTest) -> np.ndarray:
    """Return a mask of the code points that satisfy a predicate such as ``np.strings.isspace``."""
    return predicate(np.arange(code_points.max() + 1, dtype=np.uint32).view("U1"))[
        code_points
    ]


def is_not_space(characters: np.ndarray) -> np.ndarray:
    return ~np.strings.isspace(characters)


def word_hashes(
    texts: Sequence[str], is_word_char: CharacterTest
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each lowercased run of ``is_word_char`` characters. Return the hashes and per-text offsets."""
    code_points, offsets = to_code_points([text.lower() for text in texts])
    word_mask = character_mask(code_points, is_word_char)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    return span_hashes(code_points, starts, ends), np.searchsorted(starts, offsets)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
