"""Delivered CSV files: reading by header name, line numbering, writing.

A delivery is a headed CSV whose columns are bound by *name*: some senders
add an unnamed index column or swap two columns. Every field is read as text
(no type inference); types are applied later by the cleaning step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.time import parse_trip_time
from tripwright.schemas import COORD_COLS, RAW_FIELDS, TRIP_COLS


def read_delivery_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of delivered CSV file(s): _file, line_no and the five raw fields.

    Each file's fields bind by the names in its own header line, so files
    with an index column or swapped columns can be read together (Spark's
    CSV header option would apply the first file's header to all of them by
    position). A field missing from a header is NULL; check headers with
    operators.quality.validate_delivery_headers.
    """
    from tripwright.streaming.inbox import bind_by_header, number_lines, read_inbox_once

    lines, _ = bind_by_header(number_lines(read_inbox_once(spark, path)), keep_file=True)
    return lines.select("_file", "line_no", *RAW_FIELDS)


def _time_text(c: str) -> F.Column:
    """'yyyy-MM-dd HH:mm:ss', plus '.' and the fraction when it is not zero."""
    ts = F.col(c)
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))


def write_trips_csv(trips: DataFrame, uri: str, mode: str = "overwrite") -> None:
    """Write clean trips as headed CSV (the seven columns, no index column).

    NULL is written as an empty field and empty text as "" so that both
    survive a round trip; leading and trailing spaces are kept. Quotes are
    doubled in quoted fields, which may hold line breaks. As such files are
    read whole, they are kept to a million rows.
    """
    out = trips.select("region", _time_text("datetime").alias("datetime"), "datasource", *COORD_COLS)
    (out.write.mode(mode).option("header", True).option("nullValue", None)
     .option("escape", '"').option("maxRecordsPerFile", 1_000_000)
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(uri))


def read_trips_csv(spark: SparkSession, uri: str) -> DataFrame:
    """Read clean-trip CSV files back by header name, typed as clean trips.

    An unquoted empty field is NULL and a quoted one ("") is empty text: the
    NULL marker is set to a character that never occurs, so only the parser's
    own empty-field rule makes NULLs.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("nullValue", "\u0000").option("multiLine", True).option("escape", '"').csv(uri))
    return raw.select("region", parse_trip_time("datetime").alias("datetime"), "datasource", *COORD_COLS)


def csv_round_trip(spark: SparkSession, trips: DataFrame, uri: str) -> DataFrame:
    """Write clean trips to `uri` as CSV and return them read back."""
    write_trips_csv(trips.select(*TRIP_COLS), uri)
    return read_trips_csv(spark, uri)
