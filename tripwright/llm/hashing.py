"""Word positions and hashes of many texts at once, as numpy arrays.

The texts of a batch are joined into one byte array, so finding words and
hashing them (or runs of consecutive words) are a few array operations instead
of a Python step per word. A range hash is a difference of two prefix sums of
value * base**position, scaled back by base**-start: equal sequences get equal
hashes wherever they stand. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

#: Odd multipliers of the two independent sequence hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Bytes of text handled at once; temporary arrays take about 40 times this.
CHUNK_BYTES = 2_000_000

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RangeHasher:
    """Hashes of ranges [start, end) of one sequence of numbers."""

    def __init__(self, values: np.ndarray, base: int = BASES[0]):
        n = len(values)
        self._inverse = _power_table(pow(base, -1, 1 << 64), n + 2)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values.astype(np.uint64) * _power_table(base, n), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def without(self, starts: np.ndarray, skipped: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the ranges with the value at `skipped` left out."""
        sums = self._sums
        rest = sums[skipped] - sums[starts] + (sums[ends] - sums[skipped + 1]) * self._inverse[1]
        return mix(rest * self._inverse[starts])


def separator_table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


#: Words split at white space only.
SPACES = separator_table(b" \t\n\v\f\r")
#: Words of letters and digits; all other characters separate, and those of scripts without spaces are words of their own.
PUNCTUATION = separator_table(bytes(c for c in range(128) if not chr(c).isalnum()))


#: Scripts written without spaces: Thai and Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF),
            (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))
SEPARATES, ALONE = 1, 2


@cache
def _kinds() -> np.ndarray:
    """SEPARATES, ALONE or 0 for every character that isn't ASCII."""
    kinds = np.zeros(0x200000, dtype=np.uint8)
    for low, high in UNSPACED:
        kinds[low:high + 1] = ALONE
    kinds[[c for c in range(0x80, 0x20000) if unicodedata.category(chr(c))[0] in "PSZ" or c in (0x85, 0x200B, 0xFEFF)]] = SEPARATES
    return kinds


def _wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, bytes, kind) of every character of UTF-8 text that isn't ASCII."""
    at = np.flatnonzero(data >= 0xC0)
    first = data[at].astype(np.int64)
    width = 2 + (first >= 0xE0) + (first >= 0xF0)
    code = first & (0x7F >> width)
    for k in (1, 2, 3):
        code = np.where(k < width, code << 6 | data[np.minimum(at + k, len(data) - 1)] & 0x3F, code)
    return at, width, _kinds()[code]


@dataclass
class Words:
    """Words of the texts first .. first + count - 1 of a batch.

    starts, ends: byte positions in `data`; doc: text number of each word;
    bounds: words bounds[i] .. bounds[i+1] belong to text first + i;
    begins: where each text starts in `data`.
    """

    first: int
    count: int
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    begins: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(self.first, self.first + self.count), np.diff(self.bounds))

    @cached_property
    def _hasher(self) -> RangeHasher:
        return RangeHasher(np.frombuffer(self.data, np.uint8) + np.uint64(1))

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first `longest` bytes."""
        return self._hasher(self.starts, self.ends if longest is None else np.minimum(self.starts + longest, self.ends))


def words_of(texts: Sequence[str | None], separators: np.ndarray = SPACES,
             chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """Words of all texts, in chunks of whole texts. A null text has no words."""
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        part = (text or "").encode("utf-8", "surrogatepass")
        if parts and size + len(part) > chunk_bytes:
            yield _split(first, parts, separators)
            first, parts, size = i, [], 0
        parts.append(part)
        size += len(part) + 1
    if parts:
        yield _split(first, parts, separators)


def _split(first: int, parts: list[bytes], separators: np.ndarray) -> Words:
    data = b"\n".join(parts)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[np.frombuffer(data, np.uint8)]
    cuts = np.zeros(0, dtype=np.int64)
    if separators[ord(".")]:  # not only white space
        at, width, kind = _wide_characters(np.frombuffer(data, np.uint8))
        for k in range(4):
            inside[1 + at[(kind == SEPARATES) & (k < width)] + k] = 0
        alone = kind == ALONE
        cuts = np.unique(np.concatenate([at[alone], (at + width)[alone]]))
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = np.sort(np.concatenate([edges[::2], cuts])), np.sort(np.concatenate([edges[1::2], cuts]))
    begins = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
    return Words(first, len(parts), data, starts, ends, np.searchsorted(starts, begins), begins[:-1])


def window_hashes(word_hashes: np.ndarray, bounds: np.ndarray, size: int,
                  base: int = BASES[0]) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of `size` consecutive words inside one text."""
    n = len(word_hashes)
    if n < size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    fits = np.ones(n - size + 1, dtype=bool)
    for back in range(1, size):  # a window may not run over the end of its text
        cut = bounds[1:-1] - back
        fits[cut[(cut >= 0) & (cut < len(fits))]] = False
    starts = np.flatnonzero(fits)
    return starts, RangeHasher(word_hashes, base)(starts, starts + size)
