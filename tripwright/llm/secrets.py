"""Secret scanning with multipart credential linking.

Some parts of a credential are plain to see: an assignment to a word like
password, an access identifier, a long hexadecimal run. Others are not: a key
of forty characters or an address is only worth a report beside its other
parts. Those weak candidates are joined with the parts around them, by
overlap of their intervals, and reported where the parts complement each other.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "key", "endpoint")
BASE_KINDS = KINDS[:3]
#: Characters before and after an access identifier in which its other parts are looked for.
SCOPE = 400

ASSIGN_WORDS = ("passw", "secret", "token", "api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEY = re.compile(r"(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
ENDPOINT = re.compile(r"(?:https?|s3|wss?)://[^\s\"'<>]+|(?<![a-z0-9.-])[a-z0-9.-]+\.amazonaws\.com\b")

Span = tuple[int, int, str]


def overlapping(spans: list[Span], scopes: list[tuple[int, int]]) -> list[Span]:
    """The spans that overlap a scope. Both sorted; spans of one list don't overlap each other."""
    starts, ends = [s[0] for s in spans], [s[1] for s in spans]
    found: dict[Span, None] = {}
    for low, high in scopes:
        found |= dict.fromkeys(spans[bisect_right(ends, low):bisect_left(starts, high)])
    return list(found)


def find_spans(text: str | None) -> list[Span]:
    """(start, end, kind) of all secrets, in code points, sorted by start and then kind."""
    text = text or ""
    lower = text.lower()
    assign = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if any(
        word in lower for word in ASSIGN_WORDS) else []
    access = [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans = assign + access + [(*m.span(), "hex") for m in HEX.finditer(text)]
    if access:
        scopes = [(start - SCOPE, end + SCOPE) for start, end, _ in access]
        keys = overlapping([(*m.span(), "key") for m in KEY.finditer(text)], scopes)
        taken = {key for kind in BASE_KINDS for key in overlapping(keys, [(a, b) for a, b, k in spans if k == kind])}
        keys = [key for key in keys if key not in taken]
        spans += keys
        complete = [(start - SCOPE, end + SCOPE) for start, end, _ in overlapping(sorted(access), [
            (start - SCOPE, end + SCOPE) for start, end, _ in sorted(keys + assign)])]
        spans += overlapping([(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)], complete)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, secrets) of every row: secrets is an array of (start, end, kind), end exclusive.

    Whole texts are scanned; a null text has no secrets. Kinds key and endpoint
    only occur near an access identifier, and endpoint only where a secret is
    near that as well.
    """
    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in find_spans(t)] for t in texts])

    return documents.select("doc_id", scan("text").alias("secrets"))
