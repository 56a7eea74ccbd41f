"""Language identification: multinomial naive Bayes over hashed character n-grams.

Text is lower-cased, every run of other characters than letters counts as one
space, and all n-grams of one to three characters are hashed into a fixed
number of buckets. A model is one log-probability per bucket and language, so
its size is bounded by buckets x languages and it can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.frames import free_name

UNKNOWN = "und"
BUCKET_BITS = 16
ORDERS = 3
#: Labelled documents per language that a model is fitted on, about.
MAX_DOCS_PER_LANGUAGE = 3000
#: Characters handled at once in a task.
CHUNK_CHARS = 500_000

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray  # (buckets, languages), float32


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _ngrams(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bounds, buckets) of chunks of texts; a text's buckets, all orders of each
    position side by side, are buckets[bounds[i]:bounds[i + 1]]. Texts without letters have none."""
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        lower = (text or "").lower()
        if parts and size + len(lower) > CHUNK_CHARS:
            yield first, *_hashed(parts)
            first, parts, size = i, [], 0
        parts.append(lower)
        size += len(lower) + 1
    if parts:
        yield first, *_hashed(parts)


def _hashed(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("\0".join(["", *parts, "\0"]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint32)
    begins = np.cumsum([1] + [len(p) + 1 for p in parts])
    kept = codes != 0
    kept[1:] |= codes[:-1] != 0  # the first of a run of separators
    kept[0] = True
    position = np.concatenate([[0], np.cumsum(kept)])
    codes = codes[kept]
    padded = np.concatenate([codes, np.zeros(ORDERS, np.uint32)])
    buckets = np.empty((len(codes), ORDERS), dtype=np.int64)
    h = np.zeros(len(codes), dtype=np.uint32)
    for n in range(ORDERS):
        h = (h ^ padded[n:n + len(codes)]) * _FACTORS[n]
        h ^= h >> np.uint32(15)
        buckets[:, n] = (h * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS)
    buckets = buckets[codes != 0]  # n-grams start at a letter
    letters = np.concatenate([[0], np.cumsum(codes != 0)])
    return letters[position[begins]] * ORDERS, buckets.ravel()


def fit(labelled: DataFrame, max_docs: int = MAX_DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the columns text and lang of `labelled`; null texts and langs are left out.

    About `max_docs` documents of each language are used, chosen by a hash of
    their text, so the choice does not depend on row order. Counting runs on
    the executors; the driver gets one count per language and bucket.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, max_docs / sizes[lang])])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = totals.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                for _, _, buckets in _ngrams(list(texts)):
                    total += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    counts = (chosen.mapInPandas(count, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((1 << BUCKET_BITS, len(languages)), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    table[counts["bucket"], counts["lang"].map(place).astype(int)] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def predict(texts: Sequence[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """(language, score) of each text. The score is the posterior probability of the language
    when the evidence is averaged over the orders, as n-grams of one place are not independent."""
    names = np.full(len(texts), UNKNOWN, dtype=object)
    scores = np.zeros(len(texts))
    if not model.languages:
        return names, scores
    languages = np.array(model.languages, dtype=object)
    for first, bounds, buckets in _ngrams(texts):
        full = np.flatnonzero(np.diff(bounds))
        if not len(full):
            continue
        sums = np.stack([np.add.reduceat(model.log_probs[:, k][buckets], bounds[full], dtype=np.float64)
                         for k in range(len(languages))], axis=1) / ORDERS
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        names[first + full] = languages[sums.argmax(axis=1)]
        scores[first + full] = 1 / odds.sum(axis=1)
    return names, scores


def scorer(spark: SparkSession, model: LanguageModel) -> Callable[[str], Column]:
    """A column function: the struct (lang_pred, score) of a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        names, scores = predict(texts.tolist(), shared.value)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return scored


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """`documents` with the columns lang_pred and score added.

    Every whole text is scored; a null text, or one without letters, gets
    `und` and score 0. Columns of these two names that were there are replaced.
    """
    kept = documents.drop("lang_pred", "score")
    found = free_name(kept, "found")
    return (kept.withColumn(found, scorer(documents.sparkSession, model)("text"))
            .select(*[F.col(f"`{c}`") for c in kept.columns], f"{found}.lang_pred", f"{found}.score"))


def keep_identified(documents: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The rows of `documents` whose language is recognised with at least `min_score`.

    A model without languages can't tell texts apart: all that hold letters stay.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = free_name(documents, "found")
    return (documents.withColumn(found, scorer(documents.sparkSession, model)("text"))
            .where(f"{found}.score >= {min_score}").drop(found))
