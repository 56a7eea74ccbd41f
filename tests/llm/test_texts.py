"""Language, near copies, line repeats, test items, passages, secrets and toxicity on small tables.

All texts are made up for the tests; so are the credentials.
"""

from __future__ import annotations

import hashlib
import random
import time
import re

import numpy as np
import pytest
import xxhash

from tripwright.llm import decontaminate, language, lines, passages, secrets, simhash, toxicity

SCHEMA = "doc_id bigint, text string, lang string"
NOUNS = "river stone window garden letter winter market bridge silver candle forest harbour engine ribbon".split()


def prose(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(NOUNS) + str(chance.randrange(300)) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Null, empty and blank texts, a long one, repeated rows, a repeated id and a null id."""
    long = prose(99, 30_000)
    return [(1, None, None), (2, "", "en"), (3, " \t\n", "en"), (4, long, "en"), (5, "a", None), (5, "a", None),
            (6, "b c", "en"), (6, "another text", "de"), (None, "a", "en"), (7, "line\nline\n\nline two here", "en")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_language_is_recognised_and_odd_rows_have_a_result(spark, odd, empty):
    english = ["the cat and the dog went over the hill", "where there is a will there is the way", "this thing that they have"]
    german = ["der hund und die katze gehen über den berg", "nicht ohne grund ist das schwer", "ich weiß es wird schön"]
    model = language.fit(spark.createDataFrame([(t, "en") for t in english] + [(t, "de") for t in german] + [(None, "fr")], "text string, lang string"))
    assert model.languages == ["de", "en"]
    asked = spark.createDataFrame([(1, "The hill and the way", "x"), (2, "der schwere berg", "y"), (3, None, None), (4, "12 !?", None)],
                                  "doc_id bigint, text string, lang_pred string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(asked, model).collect()}
    assert (found[1][0], found[2][0]) == ("en", "de") and found[3] == found[4] == ("und", 0.0)
    assert language.identify(odd, model).count() == odd.count()
    assert language.identify(empty, language.fit(empty)).count() == 0
    assert [r["doc_id"] for r in language.keep_identified(asked, model).collect()] == [1, 2]


def slow_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "One", "Ünd ÄB c", prose(1, 2), prose(2, 3), prose(3, 900), "a\x85b c \x1cd"])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text) % 2**64 == slow_simhash(text)


@pytest.mark.parametrize("crowded", [simhash.CROWDED_KEY, 3])
def test_fingerprints_link_at_two_bits_exactly(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED_KEY", crowded)
    chance = random.Random(4)
    prints = set()
    for _ in range(40):
        value = chance.getrandbits(64)
        for _ in range(8):
            prints.add(value)
            for bit in chance.sample(range(64), chance.randint(1, 3)):
                value ^= 1 << bit
    prints = sorted(prints)
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 2 and label[b] < label[a]:
                    label[a], changed = label[b], True
    signed = {p: p - 2**64 if p >= 2**63 else p for p in prints}
    from tripwright.llm.components import connected_components
    found = {r["node"]: r["label"] for r in connected_components(simhash.link_fingerprints(
        spark.createDataFrame([(v,) for v in signed.values()], "fp bigint"))).collect()}
    groups = {}
    for p in prints:
        groups.setdefault(label[p], set()).add(signed[p])
    got = {}
    for p in signed.values():
        got.setdefault(found.get(p, p), set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, got.values()))


def test_one_of_each_group_of_copies_stays(spark, odd, empty):
    found = simhash.near_duplicates(odd).collect()
    assert sorted((r["doc_id"] or 99, r["component_id"]) for r in found) == [
        (1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (5, 5), (6, 6), (6, 6), (7, 7), (99, 5)]
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6, 6, 7]
    assert simhash.near_duplicates(empty).count() == 0


def edits_at_most_one(a: str, b: str) -> bool:
    if a == b:
        return True
    if min(len(a), len(b)) < lines.MIN_EDIT_CHARS or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def test_lines_go_if_an_earlier_one_is_an_edit_away(spark, odd, empty):
    chance = random.Random(5)
    pool = [prose(i, chance.randint(1, 12))[:chance.choice([5, 15, 16, 17, 31, 32, 33, 200])] for i in range(12)] + ["", " ", "é" * 12]
    docs = []
    for doc in range(60):
        text = []
        for _ in range(chance.randint(1, 6)):
            line = chance.choice(pool)
            for _ in range(chance.choice([0, 0, 1, 1, 2])):
                at = chance.randint(0, len(line))
                line = line[:at] + chance.choice(["", "x", "é"]) + line[at + chance.choice([0, 1]):]
            text.append(line)
        docs.append((doc, "\n".join(text), None))
    seen, want = [], {}
    for doc, text, _ in docs:
        kept = []
        for line in text.split("\n"):
            if line.strip(" ") == "" or not any(edits_at_most_one(line, other) for other in seen):
                kept.append(line)
            if line.strip(" "):
                seen.append(line)
        want[doc] = "\n".join(kept)
    got = lines.drop_repeated_lines(spark.createDataFrame(docs, SCHEMA).repartition(5))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want
    found = sorted((str(r["doc_id"]), r["text"] or "", r["n_lines_removed"]) for r in lines.drop_repeated_lines(odd).collect())
    assert len(found) == 10 and ("7", "line\n\nline two here", 1) in found and ("None", "", 1) in found
    assert lines.drop_repeated_lines(empty).count() == 0


def test_test_items_are_found_also_with_moved_parts(spark, odd, empty):
    item = prose(7, 40)
    words = item.split()
    moved = " ".join(words[20:] + ["between"] + words[:20])
    docs = [(1, prose(8, 50) + " " + item.upper() + "! " + prose(9, 5), None), (2, moved, None), (3, " ".join(words[:25]), None), (4, prose(10, 90), None)]
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (1, item)], "item_id bigint, text string")
    found = {r["doc_id"]: r for r in decontaminate.find_contamination(spark.createDataFrame(docs, SCHEMA), benchmark).collect()}
    assert set(found) == {1, 2}
    assert found[1]["coverage"] == 1 and [tuple(t) for t in found[1]["tiles"]] == [(50, 0, 40)] and found[2]["n_tiles"] == 2
    assert decontaminate.find_contamination(odd, benchmark).count() == 0
    assert decontaminate.drop_contaminated(odd, benchmark.limit(0)).count() == odd.count()
    assert decontaminate.find_contamination(empty, benchmark).count() == 0


def test_passages_of_earlier_documents_go(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(passages, "HELD_WINDOWS", 400)
    chance = random.Random(6)
    shared = [prose(100 + i, 30).split() for i in range(5)]
    docs = []
    for doc in range(80):
        words = prose(200 + doc, chance.randint(0, 40)).split()
        for _ in range(chance.randint(0, 3)):
            part = chance.choice(shared)
            at, low = chance.randint(0, len(words)), chance.randint(0, 15)
            words[at:at] = part[low:low + chance.randint(8, 30)]
        docs.append((doc, chance.choice([" ", "\n", " \t"]).join(words), None))
    first = {}
    for doc, text, _ in docs:
        words = text.split()
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), doc)
    want = {}
    for doc, text, _ in docs:
        words = text.split()
        gone = {k for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < doc for k in range(i, i + 13)}
        want[doc] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    got = passages.remove_repeated_passages(spark.createDataFrame(docs, SCHEMA).repartition(6)).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in got} == want
    assert passages.remove_repeated_passages(odd).count() == odd.count()
    assert passages.remove_repeated_passages(empty).count() == 0


def test_secrets_and_their_parts(spark, odd, empty):
    access, key = "AKIA" + "Q7" * 8, "abcDEF1234" * 4  # made up
    text = f'é Password = "hunter22" token:abc {access} x {key} at https://store.example.com/a'
    found = secrets.find_spans(text)
    assert [(text[a:b], kind) for a, b, kind in found] == [
        ('Password = "hunter22', "assign"), (access, "access"), (key, "key"), ("https://store.example.com/a", "endpoint")]
    assert secrets.find_spans(f"{key} https://store.example.com/a") == []  # weak parts alone
    far = "-" * 2 * secrets.SCOPE
    assert [kind for *_, kind in secrets.find_spans(access + far + key)] == ["access"]
    digest = hashlib.sha256(b"x").hexdigest()
    assert secrets.find_spans(digest) == [(0, 64, "hex")]
    assert secrets.find_secrets(odd).count() == odd.count() and secrets.find_secrets(empty).count() == 0


def slow_segments(scores):
    """Split at the best segment, then both sides."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0, 0))
    if best[0] <= 0:
        return []
    _, _, i, j = best
    return slow_segments(scores[:i]) + [(i, j)] + [(a + j, b + j) for a, b in slow_segments(scores[j:])]


def test_segments_take_linear_time():
    def seconds(n):
        scores = np.where(np.arange(2 * n) % 2, -1.0 - np.arange(2 * n) / n, 1.0)  # each sum before a word is below all earlier ones
        times = []
        for _ in range(3):
            began = time.perf_counter()
            assert len(toxicity.segments(scores)) == n
            times.append(time.perf_counter() - began)
        return min(times)

    assert seconds(80_000) < 8 * seconds(20_000)  # 16 times if each word looked at all earlier ones


def test_segments_are_the_maximal_ones():
    import numpy as np
    for seed in range(50):
        scores = np.random.default_rng(seed).normal(-0.2, 1, 25)
        assert [(a, b) for a, b, _ in toxicity.segments(scores)] == slow_segments(list(scores))


def test_toxicity_learns_telling_words(spark, odd, empty):
    rows = [(prose(i, 30) + (" blorp " if i % 2 else " ") + prose(i + 500, 20), i % 2) for i in range(300)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    asked = spark.createDataFrame([(1, "what a BLORP! " + prose(900, 40), ""), (2, prose(901, 60), ""), (3, None, ""), (4, "", "")], SCHEMA)
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(asked, model).collect()}
    assert found[1]["score"] > 0.5 and found[1]["passages"][0]["start"] == 7
    assert found[2]["score"] < 0.5 and found[3]["score"] == found[4]["score"] == 0
    assert toxicity.score_toxicity(odd, model).count() == odd.count()
    assert toxicity.score_toxicity(empty, toxicity.fit(empty.selectExpr("text", "1 AS toxic"))).count() == 0


def test_a_telling_word_is_found_in_a_long_text_and_with_an_unknown_ending(spark):
    rows = [(prose(i, 100) + (f" blorp{'aeiou'[i // 2 % 5]}{i % 7} " if i % 2 else " ") + prose(i + 500, 100), i % 2) for i in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    asked = [prose(900, 1500) + " blorpa1 " + prose(901, 1500), prose(902, 40) + " blorpish", prose(903, 3000)]
    scores = {i: score for i, score, _ in toxicity.score_texts(asked, model)}
    assert scores[0] > 0.5 and scores[1] > 0.5 and scores.get(2, 0) < 0.5


def test_clean_documents_stay_beside_a_contaminated_one_with_their_id(spark):
    item = prose(7, 40)
    docs = [(None, item, "en"), (None, prose(8, 50), "en"), (3, item + " more", "en"), (3, prose(9, 50), "en"), (None, None, None)]
    kept = decontaminate.drop_contaminated(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame([docs[1], docs[3], docs[4]], SCHEMA).collect()))


def test_test_items_in_scripts_without_spaces_are_found():
    items = ["河流的长度是多少公里？", "この橋は何年に建てられましたか", "แม่น้ำสายนี้ยาวเท่าไร", "one—two…three\u00a0four\u3000five «six»"]
    index = decontaminate.index_items([1, 2, 3, 4], items)
    texts = [f"前文{items[0]}后文", f"前の文。{items[1]}。", f"ก่อน{items[2]}หลัง", "so: one two three four five six, über", "河流很长"]
    assert [(text, item, coverage) for text, item, coverage, _ in decontaminate.match_texts(texts, index, 0.8)] == [(i, i, 1.0) for i in range(4)]


def test_texts_stay_if_no_document_has_a_language(spark):
    docs = spark.createDataFrame([(1, "the hill", None), (2, "über", None), (3, "12 !?", None), (4, None, None)], SCHEMA)
    assert sorted(r["doc_id"] for r in language.keep_identified(docs, language.fit(docs)).collect()) == [1, 2]
