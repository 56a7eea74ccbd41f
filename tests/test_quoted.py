"""Records of CSV text cut anywhere. The texts are made up for the tests."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from tripwright.plans.raw_files import read_blocks
from tripwright.schemas import RAW_FIELDS
from tripwright.session import scratch_dir

HEADER = ",".join(RAW_FIELDS)


def plain_reader(text: str) -> list[list[str | None]]:
    """The records of a whole text, one character at a time."""
    records, row, field, state = [], [], "", "start"
    was_quoted = False
    text = text.removeprefix("﻿")

    def end_field():
        nonlocal field, state, was_quoted
        row.append(field if field or was_quoted else None)
        field, state, was_quoted = "", "start", False

    i, begin = 0, 0
    while i < len(text):
        c = text[i]
        if state == "quoted":
            if c == '"' and text[i + 1:i + 2] == '"':
                field, i = field + '"', i + 1
            elif c == '"':
                state = "plain"
            else:
                field += c
        elif c == '"' and state == "start":
            state, was_quoted = "quoted", True
        elif c == ",":
            end_field()
        elif c in "\r\n":
            end_field()
            if text[begin:i].strip(" \t"):
                records.append(row)
            row, begin = [], i + 1
        else:
            field, state = field + c, "plain"
        i += 1
    end_field()
    if text[begin:].strip(" \t"):
        records.append(row)
    return records


def test_clean_files_match_the_standard_reader():
    rows = [["a", 'say "x", y', "two\nlines"], ["", "b", " c "]]
    out = io.StringIO()
    csv.writer(out).writerows(rows)
    assert [[f or "" for f in r] for r in plain_reader(out.getvalue())] == rows


def test_files_bind_by_name_or_are_rejected_with_a_reason(spark):
    line = "A,POINT (1 2),POINT (3 4),2025-01-01 00:00:00,app\n"
    texts = {1: HEADER + "\n" + line + 'T5" x' + line[1:] + '"NA"' + line[1:] + "B\n", 2: "a,b\n1,2\n", 3: HEADER + '\nA,"open\n', 4: HEADER + "\n" + line[:-1] + ",more\n",
             5: "\n \n", 6: '"datasource",' + HEADER.removesuffix(",datasource") + "\r\n\r\n" + "app," + line.removesuffix(",app\n"), 7: HEADER}
    blocks = [(i, f, n + 1, t[a:a + 9]) for i, (f, t) in enumerate(texts.items()) for n, a in enumerate(range(0, len(t), 9))]
    lines, rejected = read_blocks(spark, spark.createDataFrame(blocks, "block_id bigint, file_id bigint, block_no bigint, text string"), scratch_dir(spark, "blocks"))
    assert {r["file_id"]: r["reason"] for r in rejected.collect()} == {2: "bad_columns", 3: "open_quote", 4: "too_many_fields", 5: "missing_header"}
    found = sorted(tuple(r)[:3] + (r["datasource"],) for r in lines.collect())
    assert [f[:2] for f in found] == [(1, 1), (1, 2), (1, 3), (1, 4), (6, 1)]
    assert [f[2:] for f in found] == [("A", "app"), ('T5" x', "app"), (None, "app"), ("B", None), ("A", "app")]
