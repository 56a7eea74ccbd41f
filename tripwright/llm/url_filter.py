"""Which web addresses to read: rules first, and a verdict on the words of the address for the rest.

Host names run words together. A Viterbi search over word frequencies splits
them: each piece of a name that occurs as a word on the pages costs the less
the more often it does, and the cheapest way through the name wins. Naive Bayes
then scores the words of host and path. It learns from addresses that hold a
word known to be unwanted, so other words of such addresses come to count too.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.frames import saved

#: Words that mark an address as unwanted, for want of labelled addresses.
UNWANTED = ("adult", "bets", "betting", "casino", "cheap", "escort", "gambling", "pharmacy", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")
#: Letters of a word in a host name, at most.
LONGEST = 20
#: An unknown piece is as likely as a word seen once, and less so by this factor for each letter.
PER_LETTER = 10
#: Words are told apart by this many bits of their hash when they are scored.
BUCKET_BITS = 18
#: Hosts with more than one page in this many are joined as a small table: there are at most that many.
COMMON = 1000

#: Added to the count of every word among unwanted and among other addresses.
PRIOR = 0.1

LETTERS = "[a-z]+"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path of an address; both empty without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (`host/path`) for this host or one above it whose path begins the given one; null if none does."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def word_counts(pages: DataFrame) -> DataFrame:
    """(word, n): how often each run of letters occurs in the text between the tags of all pages."""
    text = F.lower(F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " "))
    words = pages.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), 0)).alias("word"))
    return words.where(F.length("word") <= LONGEST).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def segment(name: str, pieces: list[tuple[int, int, int]], total: int) -> list[str]:
    """Split `name` into the likeliest words. pieces: (start, end, occurrences) of those that are words."""
    cost = {(start, end): math.log(total / n) for start, end, n in pieces}
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + cost.get((start, end), math.log(total) + (end - start) * math.log(PER_LETTER)), start)
                        for start in range(max(0, end - LONGEST), end)))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) of the distinct runs of letters in the column name.

    Only pieces of names meet the word counts, so neither table goes to one place.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    length = F.length("name")
    spans = F.flatten(F.transform(F.sequence(F.lit(1), length), lambda start: F.transform(
        F.sequence(start, F.least(length, start + LONGEST - 1)), lambda end: F.struct(start.alias("start"), end.alias("end")))))
    pieces = (names.select("name", F.explode(spans).alias("span"))
              .select("name", F.expr("substring(name, span.start, span.end - span.start + 1)").alias("word"),
                      (F.col("span.start") - 1).alias("start"), F.col("span.end").alias("end")))
    known = pieces.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("start", "end", "n")).alias("pieces"))

    @F.pandas_udf("array<string>")
    def segmented(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, found in batches:
            yield pd.Series([segment(name, [(p["start"], p["end"], p["n"]) for p in (() if part is None else part)], total)
                             for name, part in zip(texts, found)], dtype=object)

    return names.join(known, "name", "left").select("name", segmented("name", "pieces").alias("words"))


def join_common(left: DataFrame, right: DataFrame, key: str, counted: str) -> DataFrame:
    """Join each row of `left` with its one row of `right`, where a few keys may hold most of `left`.

    counted: the column of `right` with the key's rows in `left`. Keys that hold more than one row in COMMON
    number at most COMMON, so those are sent to all tasks; the others are spread by their key.
    """
    total = right.agg(F.sum(counted)).first()[0] or 0
    often = F.col(counted) * COMMON > total
    common, rare = right.where(often).drop(counted), right.where(~often).drop(counted)
    return (left.join(F.broadcast(common), key)
            .unionByName(left.join(F.broadcast(common.select(key)), key, "left_anti").join(rare, key)))


def filter_urls(pages: DataFrame, rules: dict[str, str], unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """`pages` (url, html and others) without html, with host, path, rule, verdict, score and words.

    rules: verdicts, `allow` or `block`, by `host/path`; the longest that fits an
    address decides. Other addresses are blocked if their score, the log-odds of
    being unwanted by the words of host and path, is above 0. An address that is
    null or has no `://` has an empty host and path, no words, and is allowed.
    Columns of `pages` that have the names of new ones are replaced.
    """
    made = ("host", "path", "rule", "verdict", "score", "words")
    host, path = split_url(F.col("url"))
    kept = [c for c in pages.columns if c.lower() not in (*made, "html")]
    addresses = saved(pages.select(*kept, host.alias("host"), path.alias("path")), "addresses")

    # Words of each host, once for each host.
    hosts = addresses.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"))
    parts = saved(hosts.select("host", "n_pages", F.posexplode_outer(F.regexp_extract_all("host", F.lit(LETTERS), 0)).alias("place", "name")), "host-names")
    names = segment_names(parts.where("name IS NOT NULL").select("name").distinct(), saved(word_counts(pages), "word-counts"))
    words = F.transform(F.array_sort(F.collect_list(F.when(F.col("words").isNotNull(), F.struct("place", "words")))), lambda x: x["words"])
    split = saved(parts.join(names, "name", "left").groupBy("host").agg(F.first("n_pages").alias("n_pages"), F.flatten(words).alias("host_words")),
                  "host-words")

    token = F.concat("host_words", F.regexp_extract_all(F.lower("path"), F.lit(LETTERS), 0))
    seen = saved(join_common(addresses, split, "host", "n_pages").withColumn("words", token).drop("host_words"), "url-words")
    weights = seen.sparkSession.sparkContext.broadcast(fit(seen, unwanted))

    @F.pandas_udf("double")
    def scored(buckets: pd.Series) -> pd.Series:
        odds, prior = weights.value
        ends = np.cumsum([len(b) for b in buckets])
        sums = np.concatenate([[0.0], np.cumsum(odds[np.concatenate([*buckets, np.zeros(0, np.int64)]).astype(np.int64)])])
        return pd.Series(prior + sums[ends] - sums[np.concatenate([[0], ends[:-1]])] if len(ends) else [], dtype=float)

    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    judged = F.when((F.col("score") > 0) & (F.size("words") > 0), "block").otherwise("allow")
    return (seen.withColumn("score", scored(buckets(F.col("words")))).withColumn("rule", rule)
            .withColumn("verdict", F.coalesce(verdict, judged)).select(*kept, *made))


def buckets(words: Column) -> Column:
    return F.transform(words, lambda w: F.shiftrightunsigned(F.xxhash64(w), 64 - BUCKET_BITS).cast("int"))


def fit(addresses: DataFrame, unwanted: tuple[str, ...]) -> tuple[np.ndarray, float]:
    """Log-odds by bucket of a word, and of an address without words, from the column words of all addresses.

    A host counts once for each word that it has in its addresses, however many pages it has.
    """
    bad = F.arrays_overlap("words", F.array(*[F.lit(w) for w in unwanted]))
    labelled = addresses.select("host", bad.alias("bad"), F.explode(F.array_distinct(buckets(F.col("words")))).alias("bucket")).distinct()
    counts = labelled.groupBy("bucket").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).toPandas()  # one row a bucket
    bad_n, good_n = np.full(1 << BUCKET_BITS, PRIOR), np.full(1 << BUCKET_BITS, PRIOR)
    bad_n[counts["bucket"]] += counts["bad"]
    good_n[counts["bucket"]] += counts["good"]
    known = PRIOR * (len(counts) or 1)
    odds = np.log(bad_n / (counts["bad"].sum() + known)) - np.log(good_n / (counts["good"].sum() + known))
    odds[bad_n + good_n == 2 * PRIOR] = 0  # words that never came have no say
    shares = addresses.select("host", bad.alias("bad")).distinct().groupBy().agg(F.count_if("bad").alias("bad"), F.count(F.lit(1)).alias("n")).first()
    return odds, math.log((shares["bad"] + 1) / (shares["n"] - shares["bad"] + 1))
