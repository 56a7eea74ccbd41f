"""The pipeline and the registered corpus queries on small tables; texts and credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest

import corpus_pipeline
from tests.llm.test_texts import prose
from tripwright.llm import queries

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_tables(spark, folder, documents: list[tuple], items: list[tuple] = ()) -> str:
    rows = [(i, text, lang, "made up", None if text is None else len(text)) for i, text, lang in documents]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items), "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_every_stage_takes_effect(spark, tmp_path):
    clean = [(i, prose(i, 80), "en") for i in range(20)]
    item = prose(500, 40)
    long = prose(600, 400)
    near = long.replace(long.split()[200], "lantern", 1)  # one word differs, so the line isn't a repeat
    planted = [(30, "1234 5678", "en"), (31, clean[3][1], "en"), (32, clean[3][1], "en"),
               (33, f"{prose(501, 30)} {item} {prose(502, 30)}", "en"), (34, long, "en"), (35, near, "en"), (36, None, None)]
    folder = write_tables(spark, tmp_path, clean + planted, [(1, item)])

    # Each stage on its own input, without the ones before it.
    docs, stages = spark.read.parquet(f"{folder}/documents.parquet"), dict(corpus_pipeline.STAGES)
    left = {name: {r["doc_id"]: r["text"] for r in stages[name](spark, docs, folder).collect()}
            for name in ("language", "repeated lines", "near copies", "test items")}
    everything = {i for i, _, _ in clean + planted}
    assert everything - left["language"].keys() == {30, 36}
    assert left["repeated lines"] == {i: "" if i in (31, 32) else text for i, text, _ in clean + planted}
    assert {31, 32} <= everything - left["near copies"].keys() <= {31, 32, 35}
    assert everything - left["test items"].keys() == {33}

    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in packed}
    assert {i for i, _, _ in clean} | {34} <= kept and not kept & {30, 32, 33, 36}
    assert [r["length"] for r in packed if r["doc_id"] == 31] == [1]  # nothing of the copy is left but its end


def test_secret_digests_match_plain_patterns(spark, tmp_path):
    key = "AKIA" + "Q7" * 9
    texts = [None, "", "no secrets", f"é😀 API-KEY apikey: 'abc123XYZ' and {key}", "token=short token = longer_one" + "0123456789abcdef" * 2,
             f"password={'ab12' * 8}", f"{key}{key} AKIASHORT", "secret: \n secret:\t x" + "f" * 23]
    folder = write_tables(spark, tmp_path, [(i, text, None) for i, text in enumerate(texts)])
    found = {r["doc_id"]: r for r in queries.document_secrets(spark, folder).collect()}
    assert found.keys() == set(range(len(texts)))
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text or "", re.I | re.A) if len(m[1]) > 5]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        listed = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
        counts = tuple(sum(kind == k for _, kind, _ in spans) for k in range(3))
        assert (found[i]["n_assign"], found[i]["n_access"], found[i]["n_hex"]) == counts, text
        assert found[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), text


def test_languages_of_held_out_documents(spark, sf001):
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    found = queries.document_languages(spark, sf001).collect()
    assert len(found) == len(known)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    asked = [r for r in found if r["held_out"] and known[r["doc_id"]]]
    assert sum(r["lang_pred"] == known[r["doc_id"]] for r in asked) >= 0.97 * len(asked) > 0
