"""Front-coded sorted runs of suffixes and their merge by a loser tree that knows common prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def neighbour_prefixes(suffixes: list[bytes]) -> list[int]:
    """The length of the prefix that each sorted suffix shares with the one before it (0 for the first)."""
    return [0, *(common_prefix(a, b, 0) for a, b in zip(suffixes, suffixes[1:], strict=False))][: len(suffixes)]


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """The common prefix length of two strings that are known to share ``known`` bytes."""
    size = min(len(a), len(b)) - known
    differs = int.from_bytes(a[known: known + size]) ^ int.from_bytes(b[known: known + size])
    return known + size - (differs.bit_length() + 7) // 8


def front_decode(shared: np.ndarray, lengths: np.ndarray, tails: bytes) -> list[bytes]:
    """Rebuild a sorted run from shared prefix lengths, full lengths and the unshared tails."""
    out, before, at = [], b"", 0
    for keep, length in zip(shared.tolist(), lengths.tolist(), strict=True):
        before = before[:keep] + tails[at: at + length - keep]
        at += length - keep
        out.append(before)
    return out


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge (suffixes, neighbour prefixes) runs: yields (run, index, prefix shared with the last output).

    Each waiting suffix keeps the length it shares with the last output. The longer share is the smaller
    suffix; only on a tie are bytes compared, from the shared length on. So no known prefix is read again.
    """
    width = 1 << max(0, (len(runs) - 1).bit_length())
    heads = [run[0][0] if run[0] else b"" for run in runs] + [b""] * (width - len(runs))
    shares = [0 if run[0] else -1 for run in runs] + [-1] * (width - len(runs))  # -1: exhausted, always loses
    indexes = [0] * width
    losers = [0] * width

    def beats(a: int, b: int) -> bool:
        """Whether head a comes first; the loser's share becomes what it has in common with the winner."""
        if shares[a] != shares[b]:
            return shares[a] > shares[b]
        if shares[a] < 0:
            return True
        x, y = heads[a], heads[b]
        common = common_prefix(x, y, shares[a])
        first = len(x) == common if min(len(x), len(y)) == common else x[common] < y[common]
        shares[b if first else a] = common
        return first

    def play(node: int) -> int:
        if node >= width:
            return node - width
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if beats(a, b) else (b, a)
        return winner

    winner = play(1)
    while shares[winner] >= 0:
        index = indexes[winner]
        yield winner, index, shares[winner]
        suffixes, prefixes = runs[winner]
        indexes[winner] = index = index + 1
        if index < len(suffixes):
            heads[winner], shares[winner] = suffixes[index], prefixes[index]
        else:
            shares[winner] = -1
        node = (winner + width) >> 1
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node >>= 1
