"""Word and shingle hashes of many texts at once, in numpy."""

from __future__ import annotations

import unicodedata

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower(text: str) -> str:
    """Lower case, sign by sign, so that every sign keeps its place."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


class WordHasher:
    """Hashes the words of texts: runs of letters, digits and combining marks, in lower case.

    A word's hash depends on its characters only, so it is the same in every task.
    """

    def __init__(self) -> None:
        self.is_word = np.array([chr(i).isalnum() or unicodedata.category(chr(i))[0] == "M" for i in range(0x10000)] + [True])
        self.power = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.power) < n:
            size = max(n, 1 << 20)
            step = np.full(size, _BASE, np.uint64)
            step[0] = 1
            self.power = np.cumprod(step)
            step[1:] = pow(_BASE, -1, 1 << 64)
            self.inverse = np.cumprod(step)

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Running character hash, first and end character of every word, and each text's first word (with a final total)."""
        lowered = [lower(t) for t in texts]
        chars = np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = np.zeros(len(chars) + 1, np.int8)
        inside[1:] = self.is_word[np.minimum(chars, 0x10000)]
        edge = np.diff(inside)
        first, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        self._grow(len(chars) + 1)
        running = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * self.power[: len(chars)], out=running[1:])
        begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in lowered])])
        return running, first, end, np.searchsorted(first, begins)

    def between(self, running: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the characters from ``first`` up to ``end``, wherever they stand."""
        return mix((running[end] - running[first]) * self.inverse[first])

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and the position of each text's first word (with a final total)."""
        running, first, end, starts = self.spans(texts)
        return self.between(running, first, end), starts


def shingles(words: np.ndarray, starts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and each text's first run.

    A text with fewer words has one run of all it has; one without words has none.
    """
    counts = np.diff(starts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(starts[:-1] - first[:-1], runs) + np.arange(first[-1])
    stop = np.repeat(starts[1:], runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        part = padded[at + k]
        total = total * np.uint64(_BASE) + np.where(at + k < stop, part, np.uint64(0))
    return mix(total), first


def owner(starts: np.ndarray) -> np.ndarray:
    """Index of the text that each element belongs to."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))
