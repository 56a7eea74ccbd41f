"""Packing, page text and vector neighbours on small tables; the texts are made up for the tests."""

from __future__ import annotations

import os
import itertools
import random
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.llm.test_texts import SCHEMA, odd_rows, prose
from tripwright.llm import dom, neighbours, packing, pages
from tripwright.llm.queries import tokenizer_file

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_tokenizer
def test_word_ids_are_those_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    with open(tokenizer_file(), encoding="utf-8") as file:
        words = packing.WordIds(packing.load_encoding(file.read()))
    chance = random.Random(3)
    pieces = [" ", "  ", "\n", " \n", "\t", " ", "\x1c", "\x85", "don't", "it's", "'s", "Ab", "é", "漢字", "12", "3½", "...", "<|endoftext|>", "😀", "_"]
    for text in ["", " ", "a ", " a", *("".join(chance.choices(pieces, k=12)) for _ in range(500))]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.of_text(text), "<u4").tolist() == ids, repr(text)


@needs_tokenizer
def test_packed_pieces_fill_sequences_without_gaps(spark):
    rows = odd_rows() + [(i, prose(i, random.Random(i).randint(1, 900)), None) for i in range(100, 400)]
    found = [r.asDict() for r in packing.pack(spark.createDataFrame(rows, SCHEMA).repartition(7), tokenizer_file()).collect()]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want, total = [], 0
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        want += [(doc_id or -1, i, start, n, zlib.crc32(np.array(ids[start:start + n], "<u4").tobytes()))
                 for i, (start, n) in enumerate(packing.cut(len(ids)))]
    assert sorted((r["doc_id"] or -1, r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found) == sorted(want)
    sequences: dict = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_LENGTH
    assert len(sequences) <= total / packing.SEQUENCE_LENGTH * 1.02 + 1
    assert packing.pack(spark.createDataFrame([], SCHEMA), tokenizer_file()).count() == 0


def test_plan_is_best_fit_decreasing():
    chance = random.Random(1)
    for size in (10, 50):
        counts = {n: chance.randint(1, 9) for n in chance.sample(range(1, size + 1), 8)}
        rooms: list[int] = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fits = [r for r in rooms if r >= length]
                rooms.remove(min(fits)) if fits else None
                rooms.append((min(fits) if fits else size) - length)
        slots = packing.plan(counts, size)
        used = {s for _, low, high, per, first, _ in slots for s in range(first, first + (high - low) // per + 1)}
        assert len(used) == len(rooms)
        assert sum(high - low + 1 for _, low, high, *_ in slots) == sum(counts.values())


def page(article: str, n: int, markup: str = "article") -> str:
    return (f'<html><head><title>t</title><style>p {{}}</style></head><body><nav><ul><li><a href="/">Home {n}</a></ul></nav>'
            f'<div class="ad">Buy {n}</div><{markup}>{article}</{markup.split()[0]}><footer>&copy; {n}</footer></body></html>')


def test_main_text_of_known_and_unknown_layouts(spark):
    articles = [[prose(i * 9 + k, 5 + 7 * k) + "." for k in range(1 + i % 5)] for i in range(150)]
    rows = [(i, page(f"<h1>Head {i}</h1>" + "".join(f"<p>{b}" for b in blocks), i)) for i, blocks in enumerate(articles)]
    model = pages.fit(spark.createDataFrame(rows, "page_id bigint, html string"))
    asked = [page("<h1>Tom &amp; Jerry</h1><p>One  <b>bo</b>ld\n line.</p><script>var a='</p>';</script><p>" + prose(1, 40), 1),
             page("<h2>Head</h2><p>" + prose(2, 30) + "<p>" + prose(3, 30), 2, 'div class="post-body"'),
             "<p>Only this text. It has no layout.", None, "", "<", "<div " * 50, "<p>" * 3000 + "deep"]
    found = pages.extract_texts(asked, model)
    assert found[0] == "Tom & Jerry\nOne bold line.\n" + prose(1, 40)
    assert found[1] == "Head\n" + prose(2, 30) + "\n" + prose(3, 30)
    assert found[2] == "Only this text. It has no layout." and found[3] == found[4] == "" and found[7] == "deep"
    table = spark.createDataFrame([(1, None, "old"), (1, asked[0], "old")], "page_id bigint, html string, text string")
    assert sorted(r["text"] for r in pages.extract_main_text(table, model).collect()) == ["", found[0]]
    none = table.limit(0)
    assert pages.extract_main_text(none, pages.fit(none)).count() == 0


def test_articles_come_out_whole(spark, sf001):
    chance = random.Random(7)

    def text(n: int) -> str:
        return prose(chance.randrange(10**6), n) + "."

    marked = spark.read.parquet(f"{sf001}/pages.parquet").where("html LIKE '%<article%'").orderBy("page_id").select("html")
    model = pages.learn([r["html"] for r in marked.collect()])
    for article in (f"<article><h1>Head</h1><p>{text(30)}</p><ul><li>{text(5)}</li><li>{text(6)}</li></ul><p>{text(30)}</p></article>",
                    f"<article><h1>Head</h1><p>{text(30)}</p><table><tr><td>a<td>{text(2)}</table><figure><figcaption>{text(6)}</figcaption></figure></article>",
                    f"<article><h1>Head</h1><div>{text(40)}</div><div>{text(50)}</div></article>",
                    f"<div><h1>Head</h1></div><div><p>{text(40)}</p><p>{text(50)}</p></div>"):
        alone = pages.parse(article)
        want = pages.render(alone, np.ones(len(alone.elements), dtype=bool))
        rest = f'<div class="comments"><p>{text(20)}</p></div><footer>2025</footer></body>'
        html = f'<body><nav><a href="/">Home</a></nav><div class="ad">Buy</div>{article}{rest}'
        assert pages.extract_texts([html, f"<html>{html}</html>"], model) == [want, want]


def test_readings_of_small_pages_are_the_likeliest_of_all():
    chance = np.random.default_rng(8)
    for _ in range(60):
        size = int(chance.integers(1, 7))
        elements = [dom.Element("", "", -1, 0)]
        for i in range(1, size + 1):
            up = int(chance.integers(0, i))
            elements.append(dom.Element("section", "", up, elements[up].depth + 1))
            elements[up].children.append(i)
        odds = chance.normal(size=size + 1)

        def worth(states: tuple) -> float:  # 0: outside the article, 1: in it, 2: cut out of it
            states = (0, *states)
            follows = {0: (0, 1), 1: (1, 2), 2: (2,)}
            ok = all(states[i] in follows[states[elements[i].parent]] for i in range(1, size + 1))
            return sum(odds[i] if states[i] == 1 else -odds[i] for i in range(1, size + 1)) if ok else -np.inf

        best = max(itertools.product(range(3), repeat=size), key=worth)
        kept = pages.choose(dom.Page(elements, []), odds)
        if 1 in best:
            assert kept[1:].tolist() == [s == 1 for s in best]
        else:
            assert kept[0]


def test_vector_links_match_brute_force(spark):
    chance = np.random.default_rng(2)
    points = chance.normal(size=(120, 16))
    points = np.concatenate([points, points[:40] + chance.normal(size=(40, 16)) * 0.1, points[:5], points[:1] * 3])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    bad = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None] * 8), (904, [1.0]), (905, [float("inf")] + [1.0] * 15), (906, [])]
    found = {r["vec_id"]: r for r in neighbours.near_duplicate_vectors(spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert len(found) == len(rows) + len(bad)
    assert [found[i]["n_links"] for i in range(len(points))] == (near.sum(axis=1) - 1).tolist()
    label = np.arange(len(points))
    for _ in range(len(points)):
        label = np.where(near, label, len(points)).min(axis=1)
    assert [found[i]["component_id"] for i in range(len(points))] == label.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in bad)
    mixed = [*rows[:50], (30, [1.0, 0.0]), (40, [2.0, 0.1]), (41, [0.0, 1.0])]  # two lengths in one table
    got = neighbours.near_duplicate_vectors(spark.createDataFrame(mixed, "vec_id bigint, embedding array<double>")).collect()
    assert len(got) == 53
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in got} >= {(30, 1, 30), (40, 1, 30), (41, 0, 41)}
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert neighbours.near_duplicate_vectors(empty).count() == 0


@pytest.mark.parametrize("spread", [0.04, 0.09])
def test_groups_of_near_copies_are_counted_exactly(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "SHARD", 60)
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(3, 16))
    centres[1] = centres[0] + chance.normal(size=16) * 0.3
    points = np.concatenate([c + chance.normal(size=(n, 16)) * spread * np.linalg.norm(c) for c, n in zip(centres, (300, 60, 25))]
                            + [chance.normal(size=(100, 16))])
    ids = [*range(len(points) - 2), 7, None]  # a repeated and a null id
    rows = [(i, p.tolist()) for i, p in zip(ids, points)]
    found = neighbours.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    known = np.array([len(points) if i is None else i for i in ids])
    label = known
    for _ in range(len(points)):
        label = np.where(near, label, len(points)).min(axis=1)
    want = sorted((i, n, c) for i, n, c in zip(known.tolist(), (near.sum(axis=1) - 1).tolist(), label.tolist()))
    got = sorted(tuple(len(points) if x is None else x for x in (r["vec_id"], r["n_links"], r["component_id"])) for r in found)
    assert [g[::2] for g in got] == [w[::2] for w in want]
    assert sum(g[1] for g in got) >= neighbours.MIN_RECALL * sum(w[1] for w in want)
    assert all(g[1] <= w[1] for g, w in zip(got, want))


def test_audit_sees_missed_pairs_beside_a_large_group(spark):
    chance = np.random.default_rng(5)
    base = chance.normal(size=(100, 64))
    points = np.concatenate([base, base + chance.normal(size=(100, 64)) * 0.1, chance.normal(size=64) + chance.normal(size=(600, 64)) * 0.01])
    members = spark.createDataFrame([(i, p.tolist(), min(i, 200)) for i, p in enumerate(points)], "id bigint, vector array<double>, ball bigint")
    links = [(a, b, True) for i in range(50) for a, b in ((i, i + 100), (i + 100, i))]  # half of the pairs
    assert neighbours._recall(members, spark.createDataFrame(links, "a bigint, b bigint, whole boolean"), 0.9) == pytest.approx(0.5)


def test_memory_of_a_shard_grows_with_its_rows_only():
    points = neighbours.unit(pd.Series(list(np.random.default_rng(6).normal(size=(6000, 64)))))
    tracemalloc.start()
    lists = neighbours.prune(points)
    neighbours.search(points, lists, np.zeros(len(points)), 0.9)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 150e6  # one full similarity matrix has 288 MB
