"""From raw delivered lines to clean trips.

Steps, in this order (it decides which line survives):
1. missing-value tokens become NULL;
2. within each delivery (or each fixed-size chunk of it) only the first line
   of each raw key (origin, destination, time text) is kept, in file order;
3. lines with an invalid time, an over-long region or an over-long source are
   rejected (quarantined);
4. the time is parsed, the WKT wrappers stripped and each point split into
   two coordinate texts.

The first-line rule is a rank-1 filter per file and key. Catalyst plans it
with a partial WindowGroupLimit on the map side, so a key repeated a million
times costs one row per map task before the shuffle, never a whole group in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions.text import null_if_token, split_point, strip_wkt
from tripwright.functions.time import parse_trip_time
from tripwright.schemas import RAW_FIELDS, RAW_KEY, REGION_MAX_LEN, TEXT_MAX_LEN

LINE_COLS = ["seq", "delivery_id", "line_no", *RAW_FIELDS]


def normalize_null_tokens(raw: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Replace missing-value tokens in the five raw fields by NULL (idempotent)."""
    others = [c for c in raw.columns if c not in RAW_FIELDS]
    return raw.select(*others, *[null_if_token(c, tokens).alias(c) for c in RAW_FIELDS])


def keep_first_line(lines: DataFrame, within: list[str] | None = None,
                    key: list[str] | None = None, order: str | list[str] = "line_no") -> DataFrame:
    """Keep, per group `within` + `key`, only the line with the lowest `order`.

    NULL equals NULL in the key. `order` (a column or a list of columns) must
    be unique within a group (line numbers are unique within a delivery), so the survivor is deterministic
    and independent of partitioning. Catalyst plans the rank-1 filter as a
    partial WindowGroupLimit before the shuffle and a final one after it.
    """
    within = ["delivery_id"] if within is None else within
    key = RAW_KEY if key is None else key
    order = [order] if isinstance(order, str) else order
    w = Window.partitionBy(*within, *key).orderBy(*[F.col(c) for c in order])
    return lines.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_keep_first(raw: DataFrame) -> DataFrame:
    """Normalised lines of each delivery, keeping the first line per raw key."""
    kept = keep_first_line(normalize_null_tokens(raw))
    return kept.select(*LINE_COLS)


def with_chunk(lines: DataFrame, chunk_size: int) -> DataFrame:
    """Add the chunk number floor((line_no - 1) / chunk_size) of each line."""
    if chunk_size < 1:
        raise ValueError("chunk_size must be positive")
    return lines.withColumn("chunk", F.floor((F.col("line_no") - 1) / F.lit(chunk_size)).cast("bigint"))


def dedup_per_chunk(raw: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Like dedup_keep_first, but lines compete only within one chunk of a file,
    reproducing a loader that reads large files in fixed-size chunks."""
    lines = with_chunk(normalize_null_tokens(raw), chunk_size)
    kept = keep_first_line(lines, within=["delivery_id", "chunk"])
    return kept.select("seq", "delivery_id", "chunk", "line_no", *RAW_FIELDS)


def reject_reason(region: str = "region", datetime: str = "datetime",
                  datasource: str = "datasource", region_limit: int = REGION_MAX_LEN) -> Column:
    """First failing validation of a normalised line, NULL when it passes."""
    dt = F.col(datetime)
    return (F.when(dt.isNotNull() & parse_trip_time(dt).isNull(), F.lit("bad_datetime"))
             .when(F.length(region) > region_limit, F.lit("region_too_long"))
             .when(F.length(datasource) > TEXT_MAX_LEN, F.lit("datasource_too_long")))


def to_clean_columns(lines: DataFrame, fix_axes: bool = False) -> list[Column]:
    """Clean-trip columns of validated lines: parsed time and split points.

    By default the first number of each point is labelled lat_* and the rest
    long_*, as the warehouse tables label them. With fix_axes=True the same texts are
    returned under lon_* and lat_* labels that match WKT's axis order.
    """
    o_first, o_rest = split_point(strip_wkt("origin_coord"))
    d_first, d_rest = split_point(strip_wkt("destination_coord"))
    if fix_axes:
        coords = [o_first.alias("lon_origin"), o_rest.alias("lat_origin"),
                  d_first.alias("lon_destination"), d_rest.alias("lat_destination")]
    else:
        coords = [o_first.alias("lat_origin"), o_rest.alias("long_origin"),
                  d_first.alias("lat_destination"), d_rest.alias("long_destination")]
    return [F.col("region"), parse_trip_time("datetime").alias("datetime"), F.col("datasource"), *coords]


def _checked(deduped: DataFrame, region_limit: int = REGION_MAX_LEN) -> DataFrame:
    return deduped.withColumn("_reason", reject_reason(region_limit=region_limit))


def clean_lines(deduped: DataFrame, on_error: str = "drop", keep: list[str] | None = None,
                region_limit: int = REGION_MAX_LEN) -> DataFrame:
    """Validate, parse and split already deduplicated lines.

    on_error: 'drop' leaves rejected lines out (see quarantine_lines),
    'fail' raises an error at the first rejected line.
    """
    keep = ["seq", "delivery_id"] if keep is None else keep
    checked = _checked(deduped, region_limit)
    if on_error == "fail":
        checked = checked.where(F.when(F.col("_reason").isNotNull(),
                                       F.raise_error(F.concat(F.lit("rejected line: "), F.col("_reason"))))
                                .otherwise(F.lit(True)))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    good = checked.where(F.col("_reason").isNull())
    return good.select(*[F.col(c) for c in keep], *to_clean_columns(good))


def quarantine_lines(deduped: DataFrame) -> DataFrame:
    """Deduplicated lines that fail validation, with the first failing reason."""
    bad = _checked(deduped).where(F.col("_reason").isNotNull())
    return bad.select("seq", "delivery_id", "line_no", F.col("_reason").alias("reason"), "region",
                      F.col("datetime").alias("raw_datetime"), "datasource")


def clean_trips(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    """Raw delivered lines to clean trips, one row per surviving line (keyed by seq)."""
    return clean_lines(dedup_keep_first(raw), on_error=on_error)


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    """The deduplicated lines that clean_trips rejects, with the reason."""
    return quarantine_lines(dedup_keep_first(raw))


def parse_trip_datetime(raw: DataFrame) -> DataFrame:
    """Per raw line: the normalised time text, its parsed value and validity."""
    from tripwright.functions.time import is_valid_trip_time
    rawdt = null_if_token("datetime")
    return raw.select("seq", rawdt.alias("raw"), parse_trip_time(rawdt).alias("ts"),
                      is_valid_trip_time(rawdt).alias("valid"))


def strip_wkt_points(raw: DataFrame) -> DataFrame:
    """Per raw line: both point texts with the WKT wrapper removed."""
    return raw.select("seq", strip_wkt(null_if_token("origin_coord")).alias("origin"),
                      strip_wkt(null_if_token("destination_coord")).alias("destination"))


def split_coords(raw: DataFrame, fix_axes: bool = False) -> DataFrame:
    """Per raw line: the stripped points split into coordinate texts."""
    o_first, o_rest = split_point(strip_wkt(null_if_token("origin_coord")))
    d_first, d_rest = split_point(strip_wkt(null_if_token("destination_coord")))
    if fix_axes:
        return raw.select("seq", o_first.alias("lon_origin"), o_rest.alias("lat_origin"),
                          d_first.alias("lon_destination"), d_rest.alias("lat_destination"))
    return raw.select("seq", o_first.alias("lat_origin"), o_rest.alias("long_origin"),
                      d_first.alias("lat_destination"), d_rest.alias("long_destination"))
