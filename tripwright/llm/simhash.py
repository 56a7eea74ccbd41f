"""SimHash near-duplicates, found by fuzzy hashing with the Golay code.

A 64-bit fingerprint is cut into three segments of at most 23 bits. The binary
Golay code of length 23 has a codeword within three bits of every 23-bit word,
and two words at most two bits apart share a codeword within four bits of
both. If two fingerprints differ in at most two bits, one segment is equal
and the next differs in at most two bits. So each fingerprint gets, for every
segment, keys made of that segment's exact bits and the index of each nearby
codeword of the next segment (one or six). Fingerprints that share a key are
joined and their distance is checked.
"""

from __future__ import annotations

from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.components import connected_components
from tripwright.llm.frames import known_id, original_id, saved

MAX_DISTANCE = 2
#: (lowest bit, width) of the segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GOLAY_LENGTH = 23
GOLAY_POLYNOMIAL = 0b101011100011
#: Keys shared by more fingerprints than this are handled without forming pairs.
CROWDED_KEY = 200

_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, size: int = 3) -> int:
    """SimHash of the runs of `size` words, as a signed 64-bit number.

    A-Z count as a-z and words end at ASCII white space. A text of fewer words
    has one shingle, all of it; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(size, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    n = len(words) - size + 1
    hashes = np.fromiter((digest(joined[a:b - 1], 42) for a, b in zip([0, *ends], ends[size - 1:])), np.uint64, n)
    votes = np.empty((8, 8), dtype=np.int64)  # [bit in byte, byte]
    pieces = np.arange(0, n, 255)  # a lane of eight bits can count that many
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, pieces)
        votes[bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes.T * 2 > n, bitorder="little").view(np.int64)[0])


@cache
def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """(remainders, errors): the remainder of each single bit, and for each remainder the error
    patterns of at most four bits that leave it, repeated to six."""
    remainders = np.zeros(GOLAY_LENGTH, dtype=np.int64)
    for bit in range(GOLAY_LENGTH):
        value = 1 << bit
        for high in range(bit, 10, -1):
            if value >> high & 1:
                value ^= GOLAY_POLYNOMIAL << (high - 11)
        remainders[bit] = value
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(GOLAY_LENGTH), weight):
            found[int(np.bitwise_xor.reduce(remainders[list(bits)], initial=0))].append(sum(1 << b for b in bits))
    return remainders, np.array([(e * 6)[:6] for e in found])


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """(n, 6) indices of all codewords within four bits of each 23-bit word; a single one is repeated."""
    remainders, errors = _decoder()
    remainder = np.zeros(len(words), dtype=np.int64)
    for bit in range(GOLAY_LENGTH):
        remainder ^= (words >> bit & 1) * remainders[bit]
    return (words[:, None] ^ errors[remainder]) >> 11


def join_keys(prints: np.ndarray) -> list[np.ndarray]:
    """The distinct join keys of each fingerprint."""
    values = prints.astype(np.int64).view(np.uint64)
    parts = [(values >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    keys = [parts[i][:, None] << 12 | codeword_indices(parts[(i + 1) % 3]) | i << 40 for i in range(3)]
    return [np.unique(row) for row in np.concatenate(keys, axis=1)]


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column fp) at most two bits apart."""
    @F.pandas_udf("array<bigint>")
    def keys(values: pd.Series) -> pd.Series:
        return pd.Series(join_keys(values.to_numpy()))

    keyed = saved(prints.select("fp", F.explode(keys("fp")).alias("key")), "simhash-keys")
    crowded = keyed.groupBy("key").count().where(F.col("count") > CROWDED_KEY).select("key")
    calm = keyed.join(crowded, "key", "left_anti")
    pairs = calm.alias("x").join(calm.alias("y"), "key").where(
        (F.col("x.fp") < F.col("y.fp")) & (F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= MAX_DISTANCE))

    # Fingerprints at most two bits apart meet at a value one bit or less from each. At most 65
    # fingerprints meet at a value, so a crowd of near copies costs 65 rows each and no pairs.
    near = F.transform(F.sequence(F.lit(0), F.lit(64)), lambda i: F.when(
        i == 64, F.col("fp")).otherwise(F.col("fp").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), i))))
    meeting = (keyed.join(crowded, "key", "left_semi").select("fp").distinct()
               .select("fp", F.explode(near).alias("value"))
               .groupBy("value").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1))
    stars = meeting.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b")
    return pairs.select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b")).unionAll(stars)


def _classes(documents: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """(id, version, fp) of every row, and (fp, first) of every fingerprint, where `first` is the
    smallest (id, version) of its class. version is a hash of the text, as ids may repeat."""
    printed = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, size) for t in texts], dtype="int64"), "bigint")
    rows = saved(documents.select(known_id().alias("id"), F.xxhash64("text").alias("version"),
                                  printed("text").alias("fp")), "simhash")
    distinct = saved(rows.groupBy("fp").agg(F.min(F.struct("id", "version")).alias("first")), "simhash-distinct")
    labels = connected_components(link_fingerprints(distinct))
    labelled = distinct.join(labels, distinct["fp"] == labels["node"], "left").select(
        "fp", "first", F.coalesce("label", "fp").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("first"))
    return rows, labelled.select("fp", "label").join(smallest, "label").select("fp", "first")


def near_duplicates(documents: DataFrame, size: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) of every row of `documents`.

    component_id is the smallest doc_id reachable over fingerprints at most
    two bits apart. Equal texts share a fingerprint, so groups of copies enter
    the search once. Texts without words all have fingerprint 0 and are linked
    like others. Repeated rows are returned as often as they come; a null
    doc_id is larger than all others.
    """
    rows, classes = _classes(documents, size)
    return rows.join(classes, "fp").select(original_id(F.col("id")).alias("doc_id"), "fp",
                                           original_id(F.col("first.id")).alias("component_id"))


def drop_near_duplicates(documents: DataFrame, size: int = 3) -> DataFrame:
    """`documents` with one row of each class of near duplicates: the one of the smallest doc_id."""
    _, classes = _classes(documents, size)
    kept = classes.select("first.*").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    keyed = documents.select(row, known_id().alias("id"), F.xxhash64("text").alias("version"))
    repeats = Window.partitionBy("id", "version").orderBy("id", "version")
    return (keyed.join(kept, ["id", "version"]).withColumn("repeat", F.row_number().over(repeats))
            .where("repeat = 1").select("row.*"))
