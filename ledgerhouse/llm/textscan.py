"""Words of many texts at once, as numpy arrays.

A word is a maximal run of letters and digits, in lower case. Each word is known
by a 64-bit hash of its characters, so equal words have equal numbers in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are scanned together until they hold this many characters; a longer text is scanned alone.
CHUNK_CHARS = 100_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_tables.get("up", ())) < n:
        size = max(n, CHUNK_CHARS * 2)
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[key] = np.cumprod(steps, dtype=np.uint64)
    return _tables["up"][:n], _tables["down"][:n]


def class_table(name: str, test) -> np.ndarray:
    """For each code point, whether ``test`` holds for its character."""
    if name not in _tables:
        _tables[name] = np.fromiter((test(chr(i)) for i in range(0x110000)), bool, 0x110000)
    return _tables[name]


def _small_letters() -> np.ndarray:
    """For each code point, that of its small letter, or itself where there is no single one."""
    if "small" not in _tables:
        small = np.arange(0x110000, dtype=np.uint32)
        for i in np.flatnonzero(class_table("word", str.isalnum)).tolist():
            if len(c := chr(i).lower()) == 1:
                small[i] = ord(c)
        _tables["small"] = small
    return _tables["small"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of the texts, each followed by a line break, and where each text begins."""
    joined = "\n".join([*texts, ""])
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    return chars, np.concatenate([[0], np.cumsum(lengths)])


@dataclass
class Words:
    """Words of a chunk of texts. Words of text ``i`` are those from ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    chars: np.ndarray
    sums: np.ndarray
    down: np.ndarray

    def texts(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def prefixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which words have at least ``length`` characters, and the hashes of their first ``length``."""
        which = np.flatnonzero(self.ends - self.starts >= length)
        return which, self.hash(self.starts[which], self.starts[which] + length)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the characters from each start up to its end, in lower case."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def scan(texts: list[str]) -> Words:
    """Find and hash the words of each text."""
    chars, offsets = code_points(texts)
    inside = class_table("word", str.isalnum)[chars]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(len(chars) + 1)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((_small_letters()[chars] + np.uint64(1)) * up[:-1], out=sums[1:])
    found = Words(np.empty(0), np.searchsorted(starts, offsets), starts, ends, chars, sums, down)
    found.hashes = found.hash(starts, ends)
    return found


def chunks(column: pa.Array) -> Iterator[tuple[int, int, list[str]]]:
    """Cut a column of texts into (from, to, texts) of about ``CHUNK_CHARS`` bytes; null becomes empty.

    Only one chunk at a time is turned into Python strings.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    begin = 0
    while begin < len(column):
        held = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, held + CHUNK_CHARS, "right")))
        yield begin, end, [t or "" for t in column.slice(begin, end - begin).to_pylist()]
        begin = end


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the numbers from each start up to its end. Equal spans have equal hashes in every task."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def runs(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` numbers in a row, whatever texts they belong to."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values) * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: max(0, len(values) + 1 - size)])


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where those of each text begin.

    A text with fewer words, but at least one, has one run: all its words.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(words.first[:-1] - begin[:-1], runs)
    total = np.zeros(len(at), np.uint64)
    last = np.repeat(words.first[1:], runs)
    for k in range(size):
        there = at + k
        word = np.where(there < last, words.hashes[np.minimum(there, max(len(words.hashes) - 1, 0))], np.uint64(0)) if len(at) else total
        total = mix(total * np.uint64(31) + word)
    return total, begin
