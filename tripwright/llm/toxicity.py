"""Toxic passages: maximum-scoring segments over the log-odds of words.

Each word has a score from labelled documents: its log-odds between toxic and
other ones under a Dirichlet prior, less two standard deviations, so only words
known to be telling count. Beginnings of words are scored too, so a telling stem
is known with any ending. Every other word costs a little. A linear scan finds
all maximal segments; how often chance gives a segment that high in a text
that long (extreme-value statistics) says how much the best ones mean.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.frames import saved
from tripwright.llm.hashing import PUNCTUATION, Words, mix, words_of

BUCKET_BITS = 20
#: Labelled documents of each class that a model is fitted on, at most.
MAX_DOCS_PER_CLASS = 4000
#: Added to the count of every word in each class.
PRIOR = 0.5
#: Bytes of a word's beginning.
BEGINNING = 5
#: Words of other documents that tell how often a language has telling words by chance.
LANGUAGE_WORDS = 10_000
#: What a word without evidence costs a segment.
GAP_COST = 0.05
#: A chance of one such segment in this many texts is the border between the classes.
BORDER = 0.05


@dataclass
class ToxicityModel:
    scores: np.ndarray  # by bucket of a word or beginning, float32
    decay: float  # of the chance of a segment with its score
    rate: float  # segments by chance for each word


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _tokens(words: Words) -> np.ndarray:
    """(n, 2) buckets of each word and of its beginning; a shorter word stands for both."""
    whole = words.hashes()
    beginning = np.where(words.ends - words.starts < BEGINNING, whole, mix(~words.hashes(BEGINNING)))
    return _buckets(np.stack([whole, beginning], axis=1))


def _occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(word, before, toxic): each word, and each beginning, with the word before it."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        for words in words_of([(t or "").lower() for t in batch["text"]], PUNCTUATION):
            tokens = _tokens(words)
            before = np.concatenate([[-1], tokens[:-1, 0]])[:len(tokens)]
            yield pd.DataFrame({"word": tokens.ravel(), "before": np.repeat(before, 2),
                                "toxic": np.repeat(toxic[words.doc], 2)}).drop_duplicates()


def _decay(scores: np.ndarray, counts: np.ndarray, highest: float) -> float:
    """Karlin and Altschul: the decay solves mean(exp(decay * score)) = 1 over words of other documents.

    The `highest` score counts as seen PRIOR times more: what never came may come.
    """
    scores, share = np.append(scores, highest), np.append(counts, PRIOR)
    share = share / share.sum()
    low, high = 0.0, 20.0
    for _ in range(60):
        decay = (low + high) / 2
        low, high = (low, decay) if (share * np.exp(decay * scores)).sum() > 1 else (decay, high)
    return max(low, 0.5)


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from the columns text and toxic (0 or 1) of `labelled`, a bounded table, and from lang if it is there.

    A word counts once for each word it follows, so copies of a document weigh
    no more than the document. Some languages have telling words by chance more
    often than others: words that other documents hold too are weighed as in
    the language where such chance is greatest.
    """
    lang = F.coalesce(F.col("lang"), F.lit("")) if "lang" in labelled.columns else F.lit("")
    labelled = saved(labelled.select("text", F.col("toxic").cast("int").alias("toxic"), lang.alias("lang")), "labelled")
    seen = (labelled.select("text", "toxic").mapInPandas(_occurrences, "word int, before int, toxic int").distinct()
            .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other")).toPandas())
    size = 1 << BUCKET_BITS
    toxic, other = np.full(size, PRIOR), np.full(size, PRIOR)
    toxic[seen["word"]] += seen["toxic"]
    other[seen["word"]] += seen["other"]
    odds = np.log(toxic / (toxic.sum() - toxic)) - np.log(other / (other.sum() - other))
    sure = odds - 2 * np.sqrt(1 / toxic + 1 / other)
    scores = np.where(sure > 0, sure, -GAP_COST).astype(np.float32)
    shared = labelled.sparkSession.sparkContext.broadcast(scores)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            langs = batch["lang"].to_numpy()
            for words in words_of([(t or "").lower() for t in batch["text"]], PUNCTUATION):
                found = pd.DataFrame({"lang": langs[words.doc], "score": shared.value[_tokens(words)].max(axis=1)})
                yield found.value_counts().rename("n").reset_index()

    chance = (labelled.where("toxic = 0").select("text", "lang").distinct().mapInPandas(counted, "lang string, score float, n bigint")
              .groupBy("lang", "score").agg(F.sum("n").alias("n")).toPandas())
    highest = float(scores.max())
    decay = _decay(chance["score"].to_numpy(np.float64), chance["n"].to_numpy(np.float64), highest)
    strictest = min([decay, *(_decay(own["score"].to_numpy(np.float64), own["n"].to_numpy(np.float64), highest)
                              for _, own in chance.groupby("lang") if own["n"].sum() >= LANGUAGE_WORDS)])
    scores = np.where((scores > 0) & (other > PRIOR), scores * (strictest / decay), scores).astype(np.float32)
    return ToxicityModel(scores, decay, GAP_COST)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments (start, end, score) of a sequence, in linear time (Ruzzo and Tompa)."""
    # Words between two positive ones only matter by their sum.
    places = np.flatnonzero(scores > 0)
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    # start, end, sum before, sum after, and the place in the stack of the last one below with a smaller sum before (or -1)
    stack: list[tuple[int, int, float, float, int]] = []
    for place, left, right in zip(places.tolist(), sums[places].tolist(), sums[places + 1].tolist()):
        start, below = place, len(stack) - 1
        while True:
            while below >= 0 and stack[below][2] >= left:
                below = stack[below][4]
            if below < 0 or stack[below][3] >= right:
                break
            start, _, left, _, lower = stack[below]  # joins that one, and all above it
            del stack[below:]
            below = lower
        stack.append((start, place + 1, left, right, below))
    return [(start, end, right - left) for start, end, left, right, _ in stack]


def score_texts(texts: Sequence[str | None], model: ToxicityModel) -> Iterator[tuple[int, float, list]]:
    """(text, score, segments) of every text in which a telling word occurs."""
    for words in words_of([(t or "").lower() for t in texts], PUNCTUATION):
        scores = model.scores[_tokens(words)].max(axis=1)
        telling = np.unique(np.searchsorted(words.bounds, np.flatnonzero(scores > 0), "right") - 1)
        for i in telling.tolist():
            low, high = words.bounds[i], words.bounds[i + 1]
            found = segments(scores[low:high])
            best = max(s for _, _, s in found)
            expected = model.rate * (high - low) * np.exp(-model.decay * best)
            chance = -np.expm1(-expected)  # of a segment this high in a text this long
            yield words.first + i, float(BORDER / (BORDER + chance)), [
                (int(words.starts[low + a] - words.begins[i]), int(words.ends[low + b - 1] - words.begins[i]), s) for a, b, s in found]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, passages) of every row.

    score is 0 for texts without a telling word, null and empty ones included,
    and over 0.5 where chance gives such a passage in fewer than one of twenty
    texts. passages holds every maximal segment: start and end (bytes of the
    lower-cased text in UTF-8) and score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<start:int,end:int,score:double>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        scores, passages = [0.0] * len(texts), [[] for _ in range(len(texts))]
        for i, score, found in score_texts(texts.tolist(), shared.value):
            scores[i] = score
            passages[i] = [{"start": a, "end": b, "score": s} for a, b, s in found]
        return pd.DataFrame({"score": scores, "passages": passages})

    return documents.select("doc_id", scored("text").alias("found")).select("doc_id", "found.*")
