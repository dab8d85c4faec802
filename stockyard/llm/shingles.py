"""Word shingles of whole texts as 64-bit hashes.

Words are runs of anything but white space, with A to Z lower-cased. A document's set holds
its distinct sequences of ``size`` words; a shorter text has its whole sequence as the only
element, and a text without words has none.
"""
from __future__ import annotations

import numpy as np

SLICE = 1 << 20   # bytes hashed at once, to bound memory for very long texts
_rng = np.random.default_rng(20240229)   # fixed, so that hashes agree between workers and runs
EXACT = _rng.integers(0, 1 << 64, 256, np.uint64)   # a value for each byte
FOLDED = EXACT.copy()                               # the same with A to Z as a to z
FOLDED[ord("A"):ord("Z") + 1] = EXACT[ord("a"):ord("z") + 1]
_SPACE = np.zeros(257, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0xD6E8FEB86659FD93)
_ORDER = _rng.integers(0, 1 << 64, 64, np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _hash_words(data: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of a byte array."""
    space = np.concatenate([[True], _SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts[1:]]), np.diff(np.concatenate([[0], starts[1:], [len(data)]])))
    longest = int((ends - starts).max())
    powers = np.multiply.accumulate(np.full(longest, _BASE))
    values = np.where(space[1:-1], np.uint64(0), letters[data] * powers[np.clip(place, 0, longest - 1)])
    return mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64)), starts


def _slices(texts: list[bytes]):
    """Groups of texts of about SLICE bytes; longer texts are cut before a white space."""
    group, held = [], 0
    for i, text in enumerate(texts):
        begin = 0
        while len(text) - begin > SLICE:
            end = begin + SLICE
            while end < len(text) and not _SPACE[text[end]]:
                end += 1
            group.append((i, text[begin:end]))
            yield group
            group, held, begin = [], 0, end
        group.append((i, text[begin:] if begin else text))
        held += len(text) - begin
        if held > SLICE:
            yield group
            group, held = [], 0
    if group:
        yield group


def word_hashes(texts: list[str | None], letters: np.ndarray = EXACT) -> list[np.ndarray]:
    """The hash of each word of each text, in order."""
    words: list[list[np.ndarray]] = [[] for _ in texts]
    for group in _slices([(t or "").encode("utf-8", "surrogatepass") for t in texts]):
        data = np.frombuffer(b" ".join(t for _, t in group), np.uint8)
        hashes, starts = _hash_words(data, letters)
        ends = np.cumsum([len(t) + 1 for _, t in group])
        for (i, _), part in zip(group, np.split(hashes, np.searchsorted(starts, ends[:-1]))):
            words[i].append(part)
    return [np.concatenate(parts) if len(parts) != 1 else parts[0] for parts in words]


def sequences(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words that start at each word; none if there are fewer."""
    n = max(0, len(words) - size + 1) if size else 0
    h = np.full(n, size, np.uint64)
    for j in range(size if n else 0):
        h += words[j:j + n] * _ORDER[j]
    return mix(h)


def shingle_lists(texts: list[str | None], size: int = 5) -> list[np.ndarray]:
    """The shingle hashes of each text in order, repeats included."""
    return [sequences(w, min(size, len(w))) for w in word_hashes(texts, FOLDED)]


def shingle_sets(texts: list[str | None], size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    return [np.unique(s) for s in shingle_lists(texts, size)]
