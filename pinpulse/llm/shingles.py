"""Word shingles of many texts at once, as 64-bit hashes in NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed together; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20
SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64


#: A random code per byte; A-Z share those of a-z.
_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=_U64)
_CODES[65:91] = _CODES[97:123]
_GAPS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _powers(n: int, base: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, _U64), np.full(n, base, _U64)]))


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit numbers that scatters neighbours."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, up to ``CHUNK_BYTES`` together, with the first one's position."""
    start, held, total = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if held and total + len(raw) > CHUNK_BYTES:
            yield start, held
            start, held, total = i, [], 0
        held.append(raw)
        total += len(raw)
    if held:
        yield start, held


def word_hashes(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, in order, and the number of words of each text.

    A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
    """
    joined = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    gap = _GAPS[joined]
    turn = np.flatnonzero(np.diff(gap, prepend=True))
    first, after = turn[::2], turn[1::2]
    summed = np.concatenate([np.zeros(1, _U64), np.cumsum(_CODES[joined] * _powers(len(joined), _BASE)[:-1], dtype=_U64)])
    inverse = _powers(len(joined), pow(_BASE, -1, 1 << 64))
    words = mix((summed[after] - summed[first]) * inverse[first] + (after - first).astype(_U64))
    ends = np.cumsum([len(r) + 1 for r in raw])
    return words, np.diff(np.searchsorted(first, ends), prepend=0)


def shingle_sets(raw: list[bytes], k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, end to end; and how many each has.

    A text with fewer than ``k`` words has one shingle, the whole sequence;
    a text without words has none.
    """
    words, n_words = word_hashes(raw)
    owner = np.repeat(np.arange(len(raw)), n_words)
    place = np.arange(len(words)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    size = np.minimum(n_words, k)[owner]
    keep = place <= n_words[owner] - size
    value = np.zeros(len(words), _U64)
    for j in range(k):
        inside = j < size
        shifted = np.concatenate([words[j:], np.zeros(min(j, len(words)), _U64)])
        value = np.where(inside, mix(value + shifted + _U64(j + 1)), value)
    value, owner = value[keep], owner[keep]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[fresh], np.bincount(owner[fresh], minlength=len(raw))
