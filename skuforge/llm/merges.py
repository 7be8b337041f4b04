"""Byte-pair merges replayed over a whole batch of words at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NONE = np.iinfo(np.int32).max


def starts_of(counts: np.ndarray) -> np.ndarray:
    """First position of every run of the given lengths, with a final total."""
    out = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=out[1:])
    return out


def gather(values: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[starts[r]:starts[r + 1]]`` of the given rows, one after another, and their starts."""
    counts = (starts[1:] - starts[:-1])[rows]
    first = starts_of(counts)
    return values[np.repeat(starts[:-1][rows] - first[:-1], counts) + np.arange(first[-1])], first


class Merges:
    """Pairs of tokens that merge: ``rank`` of each pair, and the token ``made`` at each rank."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, made: np.ndarray) -> None:
        keys = left.astype(np.int64) << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], -1), np.append(rank[order], NONE).astype(np.int32)
        self.made = made.astype(np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; NONE if it never merges or an end is missing (-1)."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE)

    def one_by_one(self, tokens: list[int]) -> list[int]:
        """The same for a single word: merge its first pair of the lowest rank until none is left."""
        while len(tokens) > 1:
            ranks = self.rank(np.array(tokens[:-1]), np.array(tokens[1:]))
            i = int(ranks.argmin())
            if ranks[i] == NONE:
                break
            tokens[i : i + 2] = [int(self.made[ranks[i]])]
        return tokens

    def replay(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the tokens of all words as byte-pair encoding does, and return them with their new starts.

        An inverted index leads from each rank to the positions of its pairs. Every
        merge is applied in rank order, at all its positions together, and only the
        pairs beside a merged one are looked up anew and join the index.
        """
        n = len(tokens)
        given = tokens
        tokens = np.append(tokens, -1).astype(np.int32)  # position n stands for "no neighbour"
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        full = np.flatnonzero(np.diff(starts))
        after[starts[1:][full] - 1], before[starts[:-1][full]] = n, n
        after[n] = n
        now = np.full(n + 1, NONE, np.int32)  # rank of the pair that begins at each position
        now[:n] = self.rank(tokens[:n], tokens[after[:n]])
        index = np.argsort(now, kind="stable").astype(np.int32)
        index = index[: np.searchsorted(now[index], NONE)]
        bounds = np.searchsorted(now[index], np.arange(len(self.made) + 1)).tolist()
        few: dict[int, list[int]] = {}
        many: dict[int, list[np.ndarray]] = {}
        out_of_order = []
        for rank, made in enumerate(self.made.tolist()):
            at = index[bounds[rank] : bounds[rank + 1]]
            more = many.pop(rank, None)
            if some := few.pop(rank, None):
                more = [*(more or ()), np.array(some, np.int32)]
            if more:
                at = np.concatenate([at, *more])
                at.sort()
            elif not len(at):
                continue
            at = at[now[at] == rank]
            right = after[at]
            if (now[right] == rank).any():  # pairs that share a token, as in "aaa": the first one merges
                chosen, used = [], -1
                for i, j in zip(at.tolist(), right.tolist()):
                    if i != used:
                        chosen.append(i)
                        used = j
                at = np.array(chosen, np.int32)
                right = after[at]
            beyond = after[right]
            tokens[at], tokens[right] = made, -1
            after[at], before[beyond] = beyond, at
            now[right], now[at] = NONE, -1
            left = before[at]
            at = np.concatenate([at, left[now[left] != -1]])
            found = self.rank(tokens[at], tokens[after[at]])
            now[at] = found
            live = found != NONE
            at, found = at[live], found[live]
            if not len(at):
                continue
            if found.min() <= rank:
                out_of_order.append(at[found <= rank])
            if len(at) < 50:
                for i, r in zip(at.tolist(), found.tolist()):
                    few.setdefault(r, []).append(i)
            else:
                order = np.argsort(found, kind="stable")
                at, found = at[order], found[order]
                cuts = np.flatnonzero(np.diff(found)) + 1
                for r, part in zip(found[np.concatenate([[0], cuts])].tolist(), np.split(at, cuts)):
                    many.setdefault(r, []).append(part)
        alive = tokens[:n] >= 0
        words = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        counts = np.bincount(words[alive], minlength=len(starts) - 1)
        tokens, ends = tokens[:n][alive], starts_of(counts)
        if out_of_order:  # a merge opened one of a lower rank: these words are done singly
            again = np.unique(words[np.concatenate(out_of_order)])
            parts = [tokens[ends[i] : ends[i + 1]] for i in range(len(counts))]
            for i in again.tolist():
                parts[i] = np.array(self.one_by_one(given[starts[i] : starts[i + 1]].tolist()), np.int32)
            tokens, ends = np.concatenate(parts), starts_of(np.array([len(p) for p in parts]))
        return tokens, ends


def distinct(pieces: list[str]) -> tuple[list[str], np.ndarray]:
    """The different strings of a list, and the index of each element among them."""
    coded = pa.array(pieces, pa.large_string()).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)


def split_at_spaces(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Different pieces between single spaces, the piece at each place, and every text's first place."""
    lists = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False), lists.offsets.to_numpy().astype(np.int64)
