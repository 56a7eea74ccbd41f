"""Fill-in-the-middle examples: texts cut at two places, with the middle moved to the end.

Cuts fall between units such as lines or words. Which characters end a unit is
a question of their class, so the classes of all characters of a batch of texts
are kept in a wavelet matrix: ranks in it count the units before any place, and
a search on ranks finds the place where a given unit ends. Both are asked for all
texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Classes of characters: all others, white space within a line, ends of sentences, line breaks.
OTHER, BLANK, STOP, BREAK = range(4)
CLASS_BITS = 2
CLASS_OF = np.zeros(128, dtype=np.uint8)
CLASS_OF[[9, 11, 12, 13, 32]] = BLANK
CLASS_OF[[ord(c) for c in ".!?"]] = STOP
CLASS_OF[10] = BREAK
#: The classes that end a unit: a unit runs up to and with the next such character, or to the end of the text.
UNITS = {"line": (BREAK,), "sentence": (STOP, BREAK), "word": (BLANK, BREAK), "character": (OTHER, BLANK, STOP, BREAK)}

#: Characters of a batch of texts, about; a longer text is a batch of its own.
BATCH = 4_000_000


class WaveletMatrix:
    """Ranks and places of symbols in a long sequence of small numbers.

    Level by level, from the highest bit down, the bits of all symbols are kept
    in the order that the levels above left; then those with a 0 go before those
    with a 1. A symbol's occurrences thus end up side by side.
    """

    BLOCK = 64  # bits between stored counts

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.n = bits, len(symbols)
        self.levels = []  # (bytes of bits, ones before each block, zeros in all)
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            packed = np.packbits(np.pad(ones, (0, self.BLOCK - len(ones) % self.BLOCK)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((packed, before, self.n - int(before[-1])))
            one = ones.astype(bool)
            symbols = np.concatenate([symbols[~one], symbols[one]])

    def _ones(self, level: int, places: np.ndarray) -> np.ndarray:
        packed, before, _ = self.levels[level]
        block, rest = np.divmod(places, self.BLOCK)
        mask = (np.uint64(1) << rest.astype(np.uint64)) - np.uint64(1)
        return before[block] + np.bitwise_count(packed[np.minimum(block, len(packed) - 1)] & mask)

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often `symbol` occurs before each place."""
        low, high = np.zeros_like(places), places
        for level in range(self.bits):
            zeros = self.levels[level][2]
            if symbol >> (self.bits - 1 - level) & 1:
                low, high = zeros + self._ones(level, low), zeros + self._ones(level, high)
            else:
                low, high = low - self._ones(level, low), high - self._ones(level, high)
        return high - low


def ends_before(matrix: WaveletMatrix, unit: str, places: np.ndarray) -> np.ndarray:
    """How many characters before each place end a unit."""
    return sum(matrix.rank(symbol, places) for symbol in UNITS[unit])


def after_end(matrix: WaveletMatrix, unit: str, n: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The first place from `low` on with n unit ends before it, counted from the start; `high` if there is none.

    By bisection on ranks, for all texts in step.
    """
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        enough = ends_before(matrix, unit, middle) >= n
        high = np.where(open_ & enough, middle, high)
        low = np.where(open_ & ~enough, middle + 1, low)
    return low


def find_cuts(texts: Sequence[str], draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """(units of each text, (texts, 2) places of its cuts); a cut falls after draw % (units + 1) units."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    classes = np.where(codes < 128, CLASS_OF[np.minimum(codes, 127)], OTHER).astype(np.uint8)
    matrix = WaveletMatrix(classes, CLASS_BITS)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    start, end = bounds[:-1], bounds[1:]
    before = ends_before(matrix, unit, bounds)
    last = ends_before(matrix, unit, np.maximum(end - 1, start))
    open_end = (end > start) & (last == before[1:])  # the last unit has no character that ends it
    units = before[1:] - before[:-1] + open_end
    wanted = np.sort(draws % (units[:, None] + 1), axis=1)
    places = np.stack([after_end(matrix, unit, before[:-1] + wanted[:, i], start, end) for i in range(2)], axis=1)
    return units, places - start[:, None]


def rearrange(texts: Sequence[str | None], draws: np.ndarray, unit: str, rate: int, spm_rate: int) -> Iterator[tuple]:
    """(text, form, units, prefix_chars, middle_chars) of each text; draws: four numbers for each."""
    whole = [t or "" for t in texts]
    ends = np.cumsum([len(t) for t in whole])
    parts = np.flatnonzero(np.diff(ends // BATCH)) + 1
    for low, high in zip([0, *parts], [*parts, len(whole)]):
        batch = whole[low:high]
        if not batch:
            continue
        units, cuts = find_cuts(batch, draws[low:high, :2], unit)
        for text, n, (first, second), (form, order) in zip(batch, units.tolist(), cuts.tolist(), (draws[low:high, 2:] % 100).tolist()):
            if not text or form >= rate or PREFIX in text or SUFFIX in text or MIDDLE in text:
                yield text, "plain", n, None, None
                continue
            prefix, middle, suffix = text[:first], text[first:second], text[second:]
            if order < spm_rate:
                yield f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", n, first, second - first
            else:
                yield f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", n, first, second - first


def fill_in_middle(documents: DataFrame, unit: str = "line", rate: int = 100, spm_rate: int = 50, seed: int = 7) -> DataFrame:
    """(doc_id, text, form, n, prefix_chars, middle_chars) of every row of `documents` (doc_id, text).

    text: prefix, suffix and middle behind the marks <P>, <S> and <M>, in this
    order (form psm) or suffix first (spm, for `spm_rate` of 100 texts). It stays
    as it is (plain) for all but `rate` of 100 texts, and where it is empty or holds
    a mark. n is the number of units in the text. A null text counts as empty. Everything
    is drawn from a hash of the seed and the doc_id, so rows that share an id are
    cut after the same draws; a null id hashes as empty text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)])

    @F.pandas_udf("text string, form string, n bigint, prefix_chars bigint, middle_chars bigint")
    def rearranged(texts: pd.Series, draws: pd.Series) -> pd.DataFrame:
        rows = rearrange(texts.tolist(), np.array(draws.tolist(), dtype=np.int64).reshape(-1, 4), unit, rate, spm_rate)
        found = pd.DataFrame(rows, columns=["text", "form", "n", "prefix_chars", "middle_chars"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return documents.select("doc_id", rearranged("text", drawn).alias("found")).select("doc_id", "found.*")


def restore(text: Column, form: Column) -> Column:
    """The text that `fill_in_middle` took apart."""
    return (F.when(form == "psm", F.regexp_replace(text, f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)$", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(text, f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)$", "$2$3$1"))
            .otherwise(text))
