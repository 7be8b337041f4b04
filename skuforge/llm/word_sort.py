"""Sorts the words of an Arrow text column by pointers to their first bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

STEP = 8  # bytes compared at once
SMALL = 1 << 15  # pointers that are sorted at once instead of being split further

# A letter is one of A-Z and a-z or any byte of a character outside ASCII; A-Z are read as a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True
_FIRST_BYTES = np.array([0] + [(1 << 64) - (1 << (64 - 8 * n)) for n in range(1, STEP + 1)], dtype=np.uint64)


def text_slices(column: pa.Array, max_bytes: int = 16 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``max_bytes``: (first row, bytes in lower case, end of each text in them).

    A longer text is a slice of its own. Null counts as empty. The bytes end with
    STEP zeros, so that a pointer can always read on.
    """
    column = column.cast(pa.large_string()).fill_null("")
    places = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(places, places[first] + max_bytes, side="right")) - 1)
        part = np.zeros(places[last] - places[first] + STEP, dtype=np.uint8)
        part[:-STEP] = _LOWER[data[places[first]:places[last]]]
        yield first, part, places[first + 1:last + 1] - places[first]
        first = last


def word_pointers(data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; a word is a longest run of letters within one text."""
    letter = _LETTER[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    bounds = text_ends[text_ends < len(data) - STEP]
    begins[bounds] = letter[bounds]
    ends = np.zeros(len(data), dtype=bool)
    ends[1:] = letter[:-1] & ~letter[1:]
    ends[bounds[bounds > 0]] |= letter[bounds[bounds > 0] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(text_ends, starts, side="right")


def sort_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of word pointers: their order, and where in it a different word begins.

    A slice is split by the next eight bytes of its words into smaller, equal and
    greater ones; only the equal ones move on to the bytes behind. Equal words keep
    the order of their places in the text.
    """
    windows = np.ndarray(len(data) - STEP + 1, dtype=">u8", buffer=data, strides=(1,))

    def next_bytes(part: np.ndarray, depth: int) -> np.ndarray:
        left = np.minimum(np.maximum(ends[part] - starts[part] - depth, 0), STEP)
        return windows[np.minimum(starts[part] + depth, len(windows) - 1)].astype(np.uint64) & _FIRST_BYTES[left]

    order = np.arange(len(starts))
    changes = np.zeros(len(starts), dtype=bool)
    changes[:1] = True
    slices = [(0, len(starts), 0)]
    while slices:
        low, high, depth = slices.pop()
        if high - low <= SMALL:
            _sort_small(order, changes, np.arange(low, high), depth, next_bytes)
            continue
        part = order[low:high]
        keys = next_bytes(part, depth)
        pivot = np.sort(keys[:: (high - low) // 64])[32]
        less, same = keys < pivot, keys == pivot
        order[low:high] = np.concatenate([part[less], part[same], part[~(less | same)]])
        first, second = low + int(less.sum()), low + int((less | same).sum())
        changes[[c for c in (first, second) if c < high]] = True
        slices += [(low, first, depth), (second, high, depth)]
        if pivot & np.uint64(255):
            slices.append((first, second, depth + STEP))
    return order, changes


def _sort_small(order: np.ndarray, changes: np.ndarray, places: np.ndarray, depth: int, next_bytes: Callable[[np.ndarray, int], np.ndarray]) -> None:
    """Sort the pointers at ``places``: all runs that are equal so far move on together, each within its places."""
    runs = np.zeros(len(places), dtype=np.int64)
    while len(places) > 1:
        part = order[places]
        keys = next_bytes(part, depth)
        by = np.lexsort((keys, runs)) if depth and runs[-1] else np.argsort(keys, kind="stable")
        order[places], keys = part[by], keys[by]
        new = np.ones(len(places), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (runs[1:] != runs[:-1])
        changes[places[1:]] |= new[1:]
        numbers = np.cumsum(new) - 1
        longer = (np.bincount(numbers) > 1)[numbers] & ((keys & np.uint64(255)) > 0)
        places, runs, depth = places[longer], numbers[longer], depth + STEP


def count_words(data: np.ndarray, text_ends: np.ndarray, groups: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Words per group of texts: word, group, how often it occurs, in how many texts.

    ``groups`` numbers the group of each text. A run of equal words in sorted order
    holds all places of one word.
    """
    starts, ends, texts = word_pointers(data, text_ends)
    if not len(starts):
        return [], starts, starts, starts
    order, changes = sort_words(data, starts, ends)
    texts = texts[order]
    new_text = changes.copy()
    new_text[1:] |= texts[1:] != texts[:-1]
    n_groups = int(groups.max()) + 1
    keys, at = np.unique((np.cumsum(changes) - 1) * n_groups + groups[texts], return_inverse=True)
    heads = order[changes]
    spelled = [data[a:b].tobytes().decode("utf-8") for a, b in zip(starts[heads].tolist(), ends[heads].tolist())]
    return [spelled[i] for i in (keys // n_groups).tolist()], keys % n_groups, np.bincount(at), np.bincount(at[new_text])
