"""Vectorised word hashing for text columns.

Operators that compare documents by their words (repeated passages, near
copies, benchmark leaks) need a 64-bit hash of every word, and of every run
of ``k`` consecutive words, for whole texts.  Both are polynomial hashes read
off one running sum, so the cost is a few array passes per byte whatever the
word or window length, and one very long text costs no more than many short
ones.

Words are maximal runs of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time; a longer text is hashed on its own.
CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser); ``seed`` picks one of many."""
    z = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[name] = table = np.multiply.accumulate(table)
    return table


def _run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of codes[start:end] for each pair of bounds."""
    n = len(codes)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes * _power_table("up", _BASE, n + 1)[:n], out=total[1:])
    return (total[ends] - total[starts]) * _power_table("down", _BASE_INVERSE, n + 1)[starts]


@dataclass
class Words:
    """The words of several texts: text ``i`` owns words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``k`` consecutive words that lies within one text."""
        starts = window_starts(self.bounds, k)
        return starts, mixed(_run_hashes(self.hashes, starts, starts + k), k)


def window_starts(bounds: np.ndarray, k: int) -> np.ndarray:
    """Positions at which ``k`` consecutive words of one text begin."""
    total = int(bounds[-1])
    open_ = np.zeros(total + 1, dtype=np.int32)
    room = np.diff(bounds) >= k
    np.add.at(open_, bounds[:-1][room], 1)
    np.add.at(open_, bounds[1:][room] - k + 1, -1)
    return np.flatnonzero(np.cumsum(open_[:total]) > 0)


def hash_words(texts: list[bytes]) -> Words:
    """Hash every word of every text."""
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    text_starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    edges = np.flatnonzero(np.diff(_SPACE[data].view(np.int8), prepend=1, append=1))
    starts, ends = edges[::2], edges[1::2]
    hashes = mixed(_run_hashes(_BYTE_CODES[data], starts, ends))
    return Words(hashes, np.searchsorted(starts, text_starts))


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges of texts holding about ``limit`` bytes each."""
    first = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield first, i
            first, size = i, 0
        size += len(t) + 1
    if first < len(texts):
        yield first, len(texts)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column, null as empty."""
    return [b or b"" for b in column.cast(pa.large_binary()).to_pylist()]
