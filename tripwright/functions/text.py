"""Text column expressions: missing-value tokens, WKT points, decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwright.schemas import NULL_TOKENS

PLAIN_DECIMAL_RE = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens: list[str] | None = None) -> Column:
    """NULL when the text equals one of the missing-value tokens exactly
    (case and surrounding spaces count), else the text unchanged."""
    c = _col(c)
    toks = NULL_TOKENS if tokens is None else tokens
    return F.when(c.isin(*toks), F.lit(None).cast("string")).otherwise(c)


def strip_wkt(c: str | Column) -> Column:
    """Remove every exact 'POINT (' and every ')' from a point text.

    Case-sensitive and without validation: 'point (' stays, and 'POINT(' keeps
    its prefix while losing ')'. Spaces are not trimmed; NULL stays NULL.
    """
    return F.regexp_replace(F.regexp_replace(_col(c), r"POINT \(", ""), r"\)", "")


def split_point(c: str | Column) -> tuple[Column, Column]:
    """Split a stripped point at its first space.

    Returns (before, rest): the text before the first space and everything
    after it (which may hold further spaces). Without a space, rest is NULL.
    """
    parts = F.split(_col(c), " ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def is_plain_decimal(c: str | Column) -> Column:
    """True when the text is an optional '-', digits, and optionally '.' and
    digits, with nothing else; NULL for NULL."""
    return _col(c).rlike(PLAIN_DECIMAL_RE)
