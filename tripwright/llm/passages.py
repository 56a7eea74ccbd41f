"""Removal of passages that earlier documents hold, with a count-min prefilter.

First pass: every task counts its windows of words in a sparse one-row
count-min sketch, and the sketches are merged. A sketch never counts too low,
so a window whose merged count is below two occurs once and is done with.
Second pass: the other windows are grouped exactly, by a 96-bit hash, to find
the smallest doc_id that holds each. A task settles what it can by itself and
passes on the windows of one document per group, so a passage that a third of
all documents share costs one entry per task.

Entries travel as numpy arrays, one row for each task and bucket.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.frames import known_id, original_id
from tripwright.llm.hashing import BASES, window_hashes, words_of

WINDOW = 13
#: Counters of the merged sketch, as a power of two; one bit each is broadcast (128 MB).
SKETCH_BITS = 30
#: The sketch is merged in this many regions, as a power of two.
REGION_BITS = 9
#: Windows that a task holds before it passes them on.
HELD_WINDOWS = 3_000_000
#: Windows and documents that are grouped at once, about.
BUCKET_WINDOWS = 500_000
BUCKET_DOCS = 2_000

ENTRY = np.dtype([("hash", "<u8"), ("more", "<u4"), ("id", "<i8"), ("text", "<u4"), ("place", "<u4")])
PLACE = np.dtype([("id", "<i8"), ("text", "<u4"), ("place", "<u4")])


def _by_key(keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(key, its values), in order of the keys."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cuts = np.flatnonzero(np.diff(keys)) + 1
    for at, part in zip(np.concatenate([[0], cuts]), np.split(values[order], cuts)):
        if len(part):
            yield int(keys[at]), part


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(region, wide, cells, n): the counters that a task's windows fall on, sorted, as differences."""
    def sketch(held: list[np.ndarray]) -> pd.DataFrame:
        cells = np.sort(np.concatenate(held))
        low = SKETCH_BITS - REGION_BITS
        bounds = np.searchsorted(cells, np.arange((1 << REGION_BITS) + 1, dtype=np.uint64) << np.uint64(low))
        rows = []
        for region, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if a < b:
                steps = np.diff(cells[a:b] & np.uint32((1 << low) - 1), prepend=np.uint32(0))
                wide = bool(steps.max() >= 1 << 16)
                rows.append((region, wide, steps.astype(np.uint32 if wide else np.uint16).tobytes(), b - a))
        return pd.DataFrame(rows, columns=["region", "wide", "cells", "n"])

    held, size = [], 0
    for batch in batches:
        for words in words_of(batch["text"].tolist()):
            _, hashes = window_hashes(words.hashes(), words.bounds, WINDOW)
            held.append((hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.uint32))
            size += len(hashes)
            if size >= HELD_WINDOWS:
                yield sketch(held)
                held, size = [], 0
    if size:
        yield sketch(held)


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """One region's counters of two and more, as compressed bits."""
    counts = np.zeros(1 << (SKETCH_BITS - REGION_BITS), dtype=np.uint8)
    for wide, cells in zip(rows["wide"], rows["cells"]):
        at, n = np.unique(np.cumsum(np.frombuffer(cells, np.uint32 if wide else np.uint16), dtype=np.int64), return_counts=True)
        counts[at] = np.minimum(counts[at] + np.minimum(n, 2), 2)
    bits = zlib.compress(np.packbits(counts > 1, bitorder="little").tobytes(), 1)
    return pd.DataFrame({"region": [rows["region"].iloc[0]], "bits": [bits], "n": [rows["n"].sum()]})


class RepeatFilter:
    """Tells which window hashes may occur twice. Unpacked once in each Python process."""

    def __init__(self, regions: dict[int, bytes]):
        self.regions = regions
        self._bits: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return {"regions": self.regions, "_bits": None}

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        if self._bits is None:
            self._bits = np.zeros((1 << REGION_BITS, 1 << (SKETCH_BITS - REGION_BITS - 3)), dtype=np.uint8)
            for region, bits in self.regions.items():
                self._bits[region] = np.frombuffer(zlib.decompress(bits), np.uint8)
        cells = hashes >> np.uint64(64 - SKETCH_BITS)
        found = self._bits.reshape(-1)[(cells >> np.uint64(3)).astype(np.int64)]
        return (found >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _settle(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entries of each window's smallest id, entries of larger ids)."""
    entries = entries[np.lexsort((entries["id"], entries["more"], entries["hash"]))]
    new = np.ones(len(entries), dtype=bool)
    new[1:] = (entries["hash"][1:] != entries["hash"][:-1]) | (entries["more"][1:] != entries["more"][:-1])
    smallest = entries["id"][np.flatnonzero(new)][np.cumsum(new) - 1]
    first = entries["id"] == smallest
    return entries[first], entries[~first]


def _places(entries: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """(bucket of documents, places to remove)."""
    places = np.empty(len(entries), dtype=PLACE)
    for name in PLACE.names:
        places[name] = entries[name]
    for bucket, part in _by_key(places["id"] % buckets, places):
        yield bucket, np.sort(part).tobytes()


def _covered(places: np.ndarray, n: int) -> np.ndarray:
    """Which of n words a removed window covers."""
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, places, 1)
    np.add.at(edges, np.minimum(places + WINDOW, n), -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed) of every document.

    A word goes if a window of 13 words around it starts in a document of a
    smaller doc_id as well (nulls last). Words end at ASCII white space; text
    holds the ones left, joined by single spaces. A null text has no words.
    Documents that share an id keep each other's passages.
    """
    spark = documents.sparkSession
    texts = documents.select(known_id().alias("id"), "text")
    merged = (texts.select("text").mapInPandas(_count, "region int, wide boolean, cells binary, n bigint")
              .groupBy("region").applyInPandas(_merge, "region int, bits binary, n bigint").collect())
    repeated = spark.sparkContext.broadcast(RepeatFilter({r["region"]: bytes(r["bits"]) for r in merged}))
    buckets = max(256, sum(r["n"] for r in merged) // BUCKET_WINDOWS)
    doc_buckets = max(256, documents.count() // BUCKET_DOCS)

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def passed_on(held: list[np.ndarray]) -> pd.DataFrame:
            first, later = _settle(np.concatenate(held))
            rows = [(key, -1, part.tobytes()) for key, part in _by_key(first["hash"] % np.uint64(buckets), first)]
            rows += [(bucket % buckets, bucket, part) for bucket, part in _places(later, doc_buckets)]
            return pd.DataFrame(rows, columns=["bucket", "docs", "entries"])

        held, size = [], 0
        for batch in batches:
            ids = batch["id"].to_numpy()
            for words in words_of(batch["text"].tolist()):
                hashes = words.hashes()
                starts, windows = window_hashes(hashes, words.bounds, WINDOW)
                may = repeated.value(windows)
                starts, windows = starts[may], windows[may]
                crcs = np.array([zlib.crc32(words.data[a:b]) for a, b in zip(
                    words.begins, [*(words.begins[1:] - 1), len(words.data)])], dtype=np.uint32)
                doc = words.doc[starts]
                entries = np.empty(len(starts), dtype=ENTRY)
                entries["hash"], entries["id"], entries["text"] = windows, ids[doc], crcs[doc - words.first]
                entries["place"] = starts - words.bounds[doc - words.first]
                _, more = window_hashes(hashes, words.bounds, WINDOW, BASES[1])
                entries["more"] = more[may] >> np.uint64(32)
                held.append(entries)
                size += len(entries)
                if size >= HELD_WINDOWS // 2:
                    yield passed_on(held)
                    held, size = [], 0
        if size:
            yield passed_on(held)

    def settled(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows[rows["docs"] >= 0]
        open_ = rows.loc[rows["docs"] < 0, "entries"]
        _, later = _settle(np.frombuffer(b"".join(open_), ENTRY))
        return pd.DataFrame([*zip(known["docs"], known["entries"]), *_places(later, doc_buckets)], columns=["docs", "places"])

    def cleaned(docs: pd.DataFrame, removed: pd.DataFrame) -> pd.DataFrame:
        places = np.sort(np.frombuffer(b"".join(removed["places"]), PLACE))
        rows = []
        for doc_id, text in zip(docs["id"], docs["text"]):
            data = (text or "").encode("utf-8", "surrogatepass")
            words = data.split()
            low, high = np.searchsorted(places["id"], [doc_id, doc_id + 1] if doc_id < 2**63 - 1 else [doc_id, doc_id])
            own = places[low:high if doc_id < 2**63 - 1 else None]
            own = own["place"][own["text"] == zlib.crc32(data)].astype(np.int64) if len(own) else ()
            gone = _covered(own, len(words)) if len(own) else np.zeros(len(words), dtype=bool)
            kept = b" ".join(compress(words, ~gone) if len(own) else words)
            rows.append((doc_id, kept.decode("utf-8", "surrogatepass"), len(words), int(gone.sum())))
        return pd.DataFrame(rows, columns=["id", "text", "n_words", "n_removed"])

    removed = (texts.mapInPandas(candidates, "bucket int, docs int, entries binary")
               .groupBy("bucket").applyInPandas(settled, "docs int, places binary"))
    keyed = texts.withColumn("docs", F.pmod("id", F.lit(doc_buckets)).cast("int"))
    return (keyed.groupBy("docs").cogroup(removed.groupBy("docs"))
            .applyInPandas(cleaned, "id bigint, text string, n_words bigint, n_removed bigint")
            .select(original_id(F.col("id")).alias("doc_id"), "text", "n_words", "n_removed"))
