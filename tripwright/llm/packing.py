"""Best-fit packing of tokenized documents into sequences of fixed length.

The packing is planned on the number of pieces of each length, not on the
pieces: at most one count per length reaches the driver, whatever the corpus.
The plan says which ranks among the pieces of a length go to which sequences;
pieces get their rank within their length and join the plan on it.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.frames import saved

SEQUENCE_LENGTH = 2048
END_ID = 0
#: Words whose ids a task remembers; then it starts over.
CACHED_WORDS = 600_000

#: How byte-level BPE vocabularies of this kind split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space that doesn't start a token.
SPACE_RUN = re.compile(r" (?=\s|\Z)")

PIECES = ("doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint, part int, place bigint")


def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE encoding of a tokenizer file's JSON text, with its special tokens."""
    config = json.loads(vocabulary)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {token["content"]: token["id"] for token in config.get("added_tokens", ())}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in config["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class WordIds(dict):
    """Token ids (little-endian 32-bit) of a space and a word without spaces, by word.

    A single space before another character starts a token, so the ids of a
    text are those of its words in turn. Special tokens written out in a text
    have their own ids, and part it.
    """

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding
        self.special = re.compile("|".join(sorted(map(re.escape, encoding.special_tokens_set), key=len, reverse=True)) or r"(?!)")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.ids(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def of_text(self, text: str) -> bytes:
        parts, at = [], 0
        for found in self.special.finditer(text):
            parts += [self.of_plain(text[at:found.start()]), array("I", [self.encoding.encode_single_token(found[0])]).tobytes()]
            at = found.end()
        return b"".join([*parts, self.of_plain(text[at:])]) if parts else self.of_plain(text)

    def of_plain(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        if SPACE_RUN.search(text):
            return self.ids(text)
        words = text.split(" ")
        return self.ids(words[0]) + b"".join(map(self.__getitem__, words[1:]))


def cut(n_ids: int, size: int = SEQUENCE_LENGTH) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: one if it fits, else full ones after a shorter first one."""
    first = n_ids % size or size
    return [(0, first), *((start, size) for start in range(first, n_ids, size))]


def tokenize(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """The pieces of all documents, with their place among the pieces of a length in their task."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(load_encoding(vocabulary.value))
        part, places = TaskContext.get().partitionId(), [0] * (SEQUENCE_LENGTH + 1)
        end = array("I", [END_ID]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = words.of_text(text or "") + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4)):
                    crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
                    rows.append((doc_id, piece, start, length, crc, part, places[length]))
                    places[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(pieces, PIECES)


def plan(counts: dict[int, int], size: int = SEQUENCE_LENGTH) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Returns slots (length, first_rank, last_rank, per_sequence, sequence,
    offset): the pieces of a length with these ranks fill consecutive
    sequences from `sequence` on, `per_sequence` side by side from `offset`.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)
    slots, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        free = length
        while left:
            while free < size and not room[free]:
                free += 1
            each = free // length
            first, n = room[free].pop() if free < size else (opened, -(-left // each))
            if free == size:
                opened += n
            for per, many in ((each, min(n, left // each)), (left % each, 1)):
                if per and many and n and left >= per and (per == each or left < each):
                    slots.append((length, rank, rank + per * many - 1, per, first, size - free))
                    room[free - per * length].append((first, many))
                    rank, left, first, n = rank + per * many, left - per * many, first + many, n - many
            if n:
                room[free].append((first, n))
    return slots


def pack(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pack every document, followed by the id 0, into sequences of at most 2048 tokens.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Only
    longer documents are cut. A null text counts as empty; repeated rows are
    packed as often as they come.
    """
    spark = documents.sparkSession
    pieces = saved(tokenize(documents, tokenizer_file), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = plan(totals)

    # Slots of a length are looked up by blocks of ranks about as wide as its slots.
    n_slots: dict[int, int] = defaultdict(int)
    for length, *_ in slots:
        n_slots[length] += 1
    widths = [(length, -(-totals[length] // n)) for length, n in n_slots.items()]
    width = dict(widths)
    blocks = [(block, *slot) for slot in slots for block in range(slot[1] // width[slot[0]], slot[2] // width[slot[0]] + 1)]
    planned = spark.createDataFrame(blocks, "block bigint, length int, first_rank bigint, last_rank bigint, "
                                            "per_sequence bigint, sequence bigint, room_start bigint")

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
               .join(spark.createDataFrame(widths, "length int, width bigint"), "length"))
    ranked = (pieces.join(offsets, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
              .withColumn("block", F.floor(F.col("rank") / F.col("width"))))
    within = F.col("rank") - F.col("first_rank")
    return (ranked.join(planned, ["length", "block"]).where("rank BETWEEN first_rank AND last_rank")
            .select("doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32",
                    (F.col("sequence") + F.floor(within / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("room_start") + within % F.col("per_sequence") * F.col("length")).alias("offset")))
