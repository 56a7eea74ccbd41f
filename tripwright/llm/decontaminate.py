"""Benchmark decontamination by greedy string tiling.

Runs of shared words seed the matches between a document and a test item. The
longest match is marked, then the longest among what is left unmarked, and so
on; the share of the item's words that end up marked also finds passages whose
parts were moved. Matching runs on rolling (Karp-Rabin) hashes of words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.frames import known_id
from tripwright.llm.hashing import PUNCTUATION, window_hashes, words_of

#: Words of the shortest match that counts.
MIN_MATCH = 5
#: Share of an item's words that must be found.
MIN_COVERAGE = 0.8
#: Characters of test items that one pass over the documents looks for. More items take more passes.
BLOCK_CHARS = 20_000_000

MATCHES = "doc_id bigint, item_id bigint, coverage double, n_tiles int, tiles array<struct<word:int,item_word:int,length:int>>"


@dataclass
class TestItems:
    """Seeds of a block of test items, sorted by hash: seed s starts at word `places[s]` of item `owners[s]`."""

    ids: list[int | None]
    sizes: np.ndarray
    seeds: np.ndarray
    owners: np.ndarray
    places: np.ndarray


def _lowered(texts: list[str | None]) -> list[str]:
    return [(t or "").lower() for t in texts]


def index_items(ids: list[int | None], texts: list[str | None]) -> TestItems:
    sizes = np.zeros(len(ids), dtype=np.int64)
    seeds, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for words in words_of(_lowered(texts), PUNCTUATION):
        sizes[words.first:words.first + words.count] = np.diff(words.bounds)
        starts, hashes = window_hashes(words.hashes(), words.bounds, MIN_MATCH)
        owner = words.doc[starts]
        seeds.append(hashes)
        owners.append(owner)
        places.append(starts - words.bounds[owner - words.first])
    seed = np.concatenate(seeds)
    order = np.argsort(seed, kind="stable")
    return TestItems(ids, sizes, seed[order], np.concatenate(owners)[order], np.concatenate(places)[order])


def tile(word: np.ndarray, item_word: np.ndarray, min_match: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Greedy tiles (word, item_word, length) from all seed pairs of one document and one item.

    Seeds next to each other on one diagonal form a match. Longest first; of
    equal ones the first in the document. A match that runs into marked words
    is cut back to its unmarked runs.
    """
    order = np.lexsort((word, word - item_word))
    word, item_word = word[order], item_word[order]
    breaks = np.flatnonzero((np.diff(word) != 1) | (np.diff(item_word) != 1)) + 1
    firsts = np.concatenate([[0], breaks])
    lengths = np.diff(np.concatenate([firsts, [len(word)]])) + min_match - 1
    queue = [(-int(n), int(word[i]), int(item_word[i])) for i, n in zip(firsts, lengths)]
    heapq.heapify(queue)
    marked: set[int] = set()
    item_marked: set[int] = set()
    tiles = []
    while queue:
        minus, at, item_at = heapq.heappop(queue)
        free = [at + k not in marked and item_at + k not in item_marked for k in range(-minus)]
        if all(free):
            tiles.append((at, item_at, -minus))
            marked.update(range(at, at - minus))
            item_marked.update(range(item_at, item_at - minus))
            continue
        edges = np.flatnonzero(np.diff(np.array([False, *free, False]).astype(np.int8)))
        for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if high - low >= min_match:
                heapq.heappush(queue, (low - high, at + low, item_at + low))
    return sorted(tiles)


def match_texts(texts: list[str | None], items: TestItems, min_coverage: float) -> Iterator[tuple[int, int, float, list]]:
    """(text, item, coverage, tiles) of every text and item with enough coverage."""
    for words in words_of(_lowered(texts), PUNCTUATION):
        starts, hashes = window_hashes(words.hashes(), words.bounds, MIN_MATCH)
        low = np.searchsorted(items.seeds, hashes)
        hit = np.flatnonzero(items.seeds[np.minimum(low, len(items.seeds) - 1)] == hashes)
        if not len(hit):
            continue
        low, high = low[hit], np.searchsorted(items.seeds, hashes[hit], "right")
        seed = np.arange((high - low).sum()) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)
        start = np.repeat(starts[hit], high - low)
        text = words.doc[start]
        pair = text * len(items.ids) + items.owners[seed]
        order = np.argsort(pair, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1):
            item, doc = int(items.owners[seed[group[0]]]), int(text[group[0]])
            places = items.places[seed[group]]
            if len(np.unique(places)) * MIN_MATCH < min_coverage * items.sizes[item]:
                continue  # not even seeds apart from each other would cover enough
            tiles = tile(start[group] - words.bounds[doc - words.first], places)
            coverage = sum(n for _, _, n in tiles) / items.sizes[item]
            if coverage >= min_coverage:
                yield doc, item, coverage, tiles


def _find(documents: DataFrame, benchmark: DataFrame, min_coverage: float) -> DataFrame:
    """The rows of find_contamination with version, a hash of the document's text, as ids may repeat."""
    spark, columns = documents.sparkSession, f"version bigint, {MATCHES}"
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(index_items([r[0] for r in rows], [r[1] for r in rows]))

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = shared.value
            for batch in batches if len(index.seeds) else ():
                ids = batch["doc_id"]
                versions = batch["version"]
                found = [(int(versions.iloc[doc]), None if pd.isna(ids.iloc[doc]) else int(ids.iloc[doc]), index.ids[item], coverage, len(tiles),
                          [dict(zip(("word", "item_word", "length"), t)) for t in tiles])
                         for doc, item, coverage, tiles in match_texts(batch["text"].tolist(), index, min_coverage)]
                yield pd.DataFrame(found, columns=["version", "doc_id", "item_id", "coverage", "n_tiles", "tiles"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64"})

        return documents.select(F.xxhash64("text").alias("version"), F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(scan, columns)

    result = spark.createDataFrame([], columns)
    for block in range(blocks):
        result = result.unionAll(search(block)) if block else search(block)
    return result


def find_contamination(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document and test item where the document covers enough of the item.

    Columns: doc_id, item_id, coverage (share of the item's words), n_tiles and
    tiles (first word in the document and in the item, words). Words are
    lower-cased runs of letters and digits; in scripts written without spaces
    every character is one. Items of fewer than five words are
    never found: they are too short to tell a copy from chance. Null texts have
    no words. Benchmarks over BLOCK_CHARS are searched block by block.
    """
    return _find(documents, benchmark, min_coverage).drop("version")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`documents` without those that hold a test item (see find_contamination).

    Other documents with the same id, or also without one, stay.
    """
    found = (_find(documents, benchmark, MIN_COVERAGE)
             .select(known_id().alias("found_id"), F.col("version").alias("found_version")).distinct())
    return documents.join(found, (known_id() == F.col("found_id")) & (F.xxhash64("text") == F.col("found_version")), "left_anti")
