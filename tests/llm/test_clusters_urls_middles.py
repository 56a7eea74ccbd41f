"""Vector clusters, address filters and fill-in-the-middle examples, each against a plain version; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest

from tripwright.llm import centroids, fill_middle, url_filter

ODD_TEXTS = [None, "", "\n", "a", "a\n", "\n\n", "one\ntwo", "one\r\ntwo\n", "x <P> y\nz", "<S", "><M\n>", "é😀\n漢字\n", "a. b! c?\n d", "  \t ", "line\n" * 3000 + "end"]


@pytest.mark.parametrize("unit, pattern", [("line", r"[^\n]*\n|[^\n]+"), ("word", r"[^\s]*\s|[^\s]+"), ("sentence", r"[^.!?\n]*[.!?\n]|[^.!?\n]+")])
def test_cuts_match_a_split_by_pattern(spark, monkeypatch, unit, pattern):
    monkeypatch.setattr(fill_middle, "BATCH", 500)
    chance = random.Random(1)
    texts = ODD_TEXTS + ["".join(chance.choices("ab .!\n\té", k=chance.randint(1, 200))) for _ in range(300)]
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, form string")
    found = fill_middle.fill_in_middle(table, unit=unit, rate=90)
    found = {r["doc_id"]: r for r in found.withColumn("restored", fill_middle.restore(found["text"], found["form"])).collect()}
    assert len(found) == len(texts)
    forms = set()
    for doc_id, text, _ in rows:
        r, text = found[doc_id], text or ""
        digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        units = re.findall(pattern, text)
        assert "".join(units) == text and r["n"] == len(units) and r["restored"] == text
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(p) for p in (units[:low], units[low:high], units[high:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = ("plain", text, None, None)
        elif h[3] % 100 < 50:
            want = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle))
        else:
            want = ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle))
        assert (r["form"], r["text"], r["prefix_chars"], r["middle_chars"]) == want
        forms.add(r["form"])
    assert forms == {"plain", "spm", "psm"}
    assert fill_middle.fill_in_middle(table.limit(0)).count() == 0


def test_wavelet_ranks():
    symbols = np.random.default_rng(0).integers(0, 4, 1000).astype(np.uint8)
    for n in (0, 1, 63, 64, 65, 1000):
        matrix = fill_middle.WaveletMatrix(symbols[:n], 2)
        places = np.arange(n + 1)
        for symbol in range(4):
            assert matrix.rank(symbol, places).tolist() == np.concatenate([[0], np.cumsum(symbols[:n] == symbol)]).tolist()


def test_clusters_match_plain_loops(spark):
    chance = np.random.default_rng(3)
    points = np.concatenate([chance.normal(size=(60, 64)), chance.normal(size=(1, 64)).repeat(40, axis=0)])
    rows = [(i, p.tolist(), i) for i, p in enumerate(points)] + [(None, points[3].tolist(), 0), (7, points[7].tolist(), 0)]
    bad = [(200, None, 0), (201, [1.0] * 63, 0), (202, [float("nan")] * 64, 0), (203, [None] * 64, 0), (204, [float("-inf")] * 64, 0), (205, [], 0)]
    schema = "vec_id bigint, embedding array<float>, cluster int"
    got = centroids.cluster_vectors(spark.createDataFrame(rows + bad, schema), k=12, rounds=3).collect()

    whole = [(i, [math.floor(256 * x) for x in np.array(p, np.float32).astype(float).tolist()]) for i, p, _ in rows]
    drawn = sorted(whole, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    middles = [v for _, v in drawn[:12]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(middles))

    for _ in range(3):
        groups = {}
        for _, v in whole:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, group in groups.items():
            middles[i] = [sum(column) // len(group) for column in zip(*group)]
    want = [(i, *nearest(v)) for i, v in whole]
    inertia = {c: sum(d for _, d, x in want if x == c) for _, _, c in want}
    full = sorted(((-1 if i is None else i), c, d, inertia[c], sum(inertia.values()), middles[c]) for i, d, c in want)
    assert sorted((-1 if r["vec_id"] is None else r["vec_id"], r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], r["centroid"])
                  for r in got) == full
    assert centroids.cluster_vectors(spark.createDataFrame(bad, schema)).count() == 0
    few = centroids.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64, 0), (2, [-1e30] * 64, 0)], schema))
    assert [r["distance"] for r in few.collect()] == [0, 0]


def test_segments_are_the_likeliest_of_all():
    counts = {"cheap": 9, "pills": 5, "hea": 2, "p": 1, "ill": 4, "s": 30, "the": 50, "he": 20}
    total = sum(counts.values())

    def cost(words):
        return sum(math.log(total / counts[w]) if w in counts else math.log(total) + len(w) * math.log(url_filter.PER_LETTER) for w in words)

    for name in ("cheappills", "theill", "zzpills", "q", "sthes"):
        pieces = [(a, b, counts[name[a:b]]) for a, b in itertools.combinations(range(len(name) + 1), 2) if name[a:b] in counts]
        splits = [[name[a:b] for a, b in itertools.pairwise((0, *cuts, len(name)))]
                  for n in range(len(name)) for cuts in itertools.combinations(range(1, len(name)), n)]
        assert cost(url_filter.segment(name, pieces, total)) == pytest.approx(min(map(cost, splits)))


def test_addresses_are_judged_by_rules_and_words(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "COMMON", 4)
    text = "<script>casino</script><p>the garden news of cheap pills and a garden shop</p>" * 5
    good = [f"https://garden{i}.example.net/news/{i}" for i in range(30)]
    rules = {"org/": "allow", "example.org/es/": "block", "com/": "allow", "com/x": "block"}
    asked = {"http://WWW.CheapPills.example.net/a?x=http://b.org/": ("www.cheappills.example.net", "/a", None, "block"),
             "http://cheap-pills.example.org/en/": ("cheap-pills.example.org", "/en/", "org/", "allow"),
             "x://example.org/es/1#t": ("example.org", "/es/1", "example.org/es/", "block"),
             "x://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
             "http://a.org": ("a.org", "", None, "allow"), "http://a.com/x/y": ("a.com", "/x/y", "com/x", "block"),
             "http://garden1.example.net/casino/1": ("garden1.example.net", "/casino/1", None, "block"),
             "://": ("", "", None, "allow"), "mailto:x": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "http://\n/a\nb": ("\n", "/a\nb", None, "allow")}
    urls = [*good, *[good[0]] * 30, *[f"http://cheappills.example.net/{i}" for i in range(5)], *asked]
    table = spark.createDataFrame([(i, u, text if i % 3 else None, 5) for i, u in enumerate(urls)], "page_id bigint, url string, html string, score int")
    found = url_filter.filter_urls(table, rules).collect()
    assert sorted(r["page_id"] for r in found) == list(range(len(urls)))
    by_url = {r["url"]: r for r in found}
    assert {u: tuple(by_url[u][c] for c in ("host", "path", "rule", "verdict")) for u in asked} == asked
    assert by_url["http://cheappills.example.net/3"]["words"] == ["cheap", "pills", "example", "net"]
    assert all(by_url[u]["verdict"] == "allow" for u in good)
    assert url_filter.filter_urls(table.limit(0), rules).count() == 0
