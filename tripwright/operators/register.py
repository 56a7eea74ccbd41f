"""One register of real trips from the reports of all deliveries."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.operators.quality import coordinate_problem
from tripwright.schemas import COORD_COLS

# Stored labels are swapped: lat_* holds the longitude.
NUMBERS = {"origin_lon": "lat_origin", "origin_lat": "long_origin",
           "destination_lon": "lat_destination", "destination_lat": "long_destination"}


def trip_register(clean: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per trip: a time and four coordinates, compared as numbers.

    clean: clean trips with seq and delivery_id; those without a time or with
    an invalid coordinate are left out. first_seq and region come from the
    report that arrived first (unknown arrivals last, then delivery_id and
    seq); sources lists every data source that reported the trip. Reports are
    merged map-side, and a list holds each source once.
    """
    valid = reduce(and_, [coordinate_problem(c).isNull() for c in COORD_COLS])
    arrivals = deliveries.select("delivery_id", "arrived_at")
    reports = (clean.where(F.col("datetime").isNotNull() & valid).join(arrivals, "delivery_id", "left")
               .select("datetime", *[F.col(c).try_cast("double").alias(name) for name, c in NUMBERS.items()], "datasource",
                       F.struct(F.col("arrived_at").isNull(), "arrived_at", "delivery_id", "seq", "region").alias("report")))
    return (reports.groupBy("datetime", *NUMBERS)
            .agg(F.min("report").alias("first"), F.count(F.lit(1)).alias("reports"),
                 F.array_sort(F.collect_set("datasource")).alias("sources"))
            .select(F.col("first.seq").alias("first_seq"), "datetime", *NUMBERS, F.col("first.region").alias("region"),
                    "reports", "sources"))
