"""Line deduplication over a whole corpus, by a deletion-neighbourhood join.

A line goes if a line that stands earlier in the corpus equals it or is one
edited character away. Lines one edit apart become equal when the edited
character is left out: after a substitution at place i both leave the same rest
at i; after an insertion the longer line leaves the whole shorter one. So a line
emits the hash of itself without its i-th character, for every i, and of
itself. Within one hash, the earliest line per place, and the earliest whole
line, are all that later lines need; no pairs are formed.

Lines one edit apart are equal before and after the edited character. Two
checks use that to spare lines without such a partner their variants: one of
the ends of the line must occur in another line, then all of it outside one of
sixteen blocks, and only places in that block are left out in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.frames import known_id, saved
from tripwright.llm.hashing import BASES, CHUNK_BYTES, RangeHasher

#: Blocks of a line that may hold its edited character.
BLOCKS = 16
#: Shorter lines are only compared for equality: one edit changes too much of them.
MIN_EDIT_CHARS = 10


def _ends(line: Column, size: Column) -> Column:
    """Hashes of the first and last p characters of a line, p a quarter to a half of its length.

    Lines one edit apart share one of the two. p is a power of two set by the
    length, and a line whose neighbour lengths have another p emits both.
    """
    power = F.array_distinct(F.transform(
        F.array(size - 1, size, size + 1), lambda n: F.pow(F.lit(2.0), F.floor(F.log2(n)) - 1).cast("int")))
    return F.flatten(F.transform(power, lambda p: F.array(
        F.xxhash64(F.lit(0), p, F.substring(line, 1, p)), F.xxhash64(F.lit(1), p, F.substring(line, -p, p)))))


def _lines(documents: DataFrame) -> DataFrame:
    """(id, version, place, line): every line that is not blank."""
    return (documents.where("text IS NOT NULL")
            .select(known_id().alias("id"), F.xxhash64("text").alias("version"),
                    F.posexplode(F.split("text", "\n")).alias("place", "line"))
            .where("trim(line) <> ''"))


class _Lines:
    """The characters of many lines, for hashing parts of them."""

    def __init__(self, texts: pd.Series):
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.sizes = texts.str.len().to_numpy(np.int64)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.hash = RangeHasher(codes + np.uint64(1))


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, _Lines]]:
    """Rows with a text column, in parts of bounded size."""
    for batch in batches:
        part = np.cumsum(batch["text"].str.len().to_numpy() * 4) // CHUNK_BYTES
        for _, rows in batch.groupby(part):
            yield rows, _Lines(rows["text"])


def _outsides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(line, low, high, outside): the hash of each line outside its characters low .. high - 1.

    The blocks follow the length of the shorter line of a pair, which is this
    line's length or one less.
    """
    for rows, lines in _parts(batches):
        for less in (0, 1):
            shorter = lines.sizes - less
            width = -(-shorter // BLOCKS)
            for block in range(BLOCKS):
                low = np.minimum(block * width, shorter)
                after = np.maximum(shorter - (block + 1) * width, 0)
                outside = (lines.hash(lines.starts, lines.starts + low) * np.uint64(BASES[1])
                           + lines.hash(lines.ends - after, lines.ends)) ^ (shorter * BLOCKS + block).astype(np.uint64)
                yield pd.DataFrame({"line": rows["line"].to_numpy(), "low": low, "high": lines.sizes - after,
                                    "outside": outside.view(np.int64)})


def _variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(line, rest, place): the hash of each line without its character at `place`, for places
    low .. high - 1; place -1 stands for the whole line."""
    for rows, lines in _parts(batches):
        low, high = rows["low"].to_numpy(), rows["high"].to_numpy()
        owner = np.repeat(np.arange(len(rows)), high - low)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(high - low) - high, high - low)
        at = lines.starts[owner] + place
        rest = lines.hash.without(lines.starts[owner], at, lines.ends[owner])
        names = rows["line"].to_numpy()
        yield pd.DataFrame({"line": np.concatenate([names[owner], names]),
                            "rest": np.concatenate([rest, lines.hash(lines.starts, lines.ends)]).view(np.int64),
                            "place": np.concatenate([place, np.full(len(rows), -1)]).astype(np.int32)})


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs in more than one row."""
    return rows.join(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), key, "left_semi")


def _nearly_repeated(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """(hash) of the distinct lines that an earlier line is one edit away from."""
    ends = distinct.where("ends IS NOT NULL").select("hash", F.explode("ends").alias("end"))
    similar = _shared(ends, "end").select("hash").distinct()
    wanted = distinct.join(similar, "hash").select(F.col("hash").alias("line"), "first.*")
    texts = saved(_lines(documents).withColumnRenamed("line", "text").join(wanted, ["id", "version", "place"])
                  .select("line", F.struct("id", "version", "place").alias("at"), "text")
                  .dropDuplicates(["line"]), "similar-lines")

    outsides = texts.select("line", "text").mapInPandas(_outsides, "line bigint, low bigint, high bigint, outside bigint")
    spans = _shared(outsides.distinct(), "outside").select("line", "low", "high").distinct()
    variants = (texts.select("line", "text").join(spans, "line")
                .mapInPandas(_variants, "line bigint, rest bigint, place int").distinct())
    rest, same_place = Window.partitionBy("rest"), Window.partitionBy("rest", "place")
    whole = F.col("place") == -1
    earliest = (_shared(variants, "rest").join(texts.select("line", F.struct("at", "line").alias("order")), "line")
                .select("order", F.when(whole, F.min(F.when(~whole, F.col("order"))).over(rest))
                        .otherwise(F.least(F.min(F.when(whole, F.col("order"))).over(rest),
                                           F.min("order").over(same_place))).alias("earlier"))
                .where("earlier < order").select("order.line", F.col("earlier.line").alias("other")).distinct())
    others = texts.select(F.col("line").alias("other"), F.col("text").alias("other_text"))
    return (earliest.join(texts, "line").join(others, "other")
            .where(F.levenshtein("text", "other_text", 1).between(0, 1)).select(F.col("line").alias("hash")).distinct())


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(id, version, place) of every line that an earlier line equals or nearly equals.

    Earlier means in a document of a smaller doc_id (nulls last), or further up
    in the same one. version is a hash of the text, which tells apart
    documents that share an id; rows equal in both count as one document.
    """
    size = F.length("line")
    at = F.struct("id", "version", "place")
    lines = _lines(documents)
    distinct = saved(
        lines.select(F.xxhash64("line").alias("hash"), at.alias("at"),
                     F.when(size >= MIN_EDIT_CHARS, _ends(F.col("line"), size)).alias("ends"))
        .groupBy("hash").agg(F.min("at").alias("first"), F.first("ends").alias("ends")), "lines")
    near = _nearly_repeated(documents, distinct).withColumn("near", F.lit(True))
    firsts = distinct.select("hash", "first").join(near, "hash", "left")
    return (lines.select(F.xxhash64("line").alias("hash"), at.alias("at")).join(firsts, "hash")
            .where("near OR at <> first").select("at.*"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """`documents` with their repeated lines left out of text, and n_lines_removed.

    Rows and other columns stay, also where no line is left (empty text). Blank
    lines stay. A null text stays null, with 0 lines removed.
    """
    removed = (repeated_lines(documents).distinct().groupBy("id", "version")
               .agg(F.collect_list("place").alias("places")))
    rows = documents.drop("n_lines_removed")
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), known_id().alias("id"),
                        F.xxhash64("text").alias("version"))
    split = F.split("row.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("places"))
    text = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n"))
    return keyed.join(removed, ["id", "version"], "left").select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in rows.columns],
        F.coalesce(F.size("places"), F.lit(0)).alias("n_lines_removed"))
