"""What reports miss: trips without a usable region, weeks still filling up, and sources that only repeat others; and trips on a map."""

from __future__ import annotations

import math
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.text import is_plain_decimal
from tripwright.operators import clean
from tripwright.operators.geo import areas_of
from tripwright.schemas import COORD_COLS, TRIP_KEY

DAY = 86_400_000_000  # microseconds
MAX_ZOOM = 14


def repair_regions(raw: DataFrame, areas: DataFrame, cell: float = 0.5) -> DataFrame:
    """Clean trips, however long their region, with new_region and method where the region is not a known one.

    Known regions are those of `areas`. method is spelling (one known region
    differs only in case or outer spaces), location (all areas around the origin name
    one region) or unknown; it is NULL where the region needs no repair.
    Origins are looked up once each.
    """
    trips = clean.clean_lines(clean.dedup_keep_first(raw), region_limit=sys.maxsize)
    known = areas.where("region IS NOT NULL")
    names = known.select("region").distinct()
    exact = names.select("region", F.lit(True).alias("_exact"))
    spelled = (names.groupBy(F.lower(F.trim("region")).alias("_spelling")).agg(F.min("region").alias("_spelled"), F.count(F.lit(1)).alias("_n"))
               .where("_n = 1").drop("_n"))
    marked = trips.join(exact, "region", "left").withColumn("_spelling", F.lower(F.trim("region"))).join(spelled, "_spelling", "left")

    plain = F.coalesce(is_plain_decimal("lat_origin") & is_plain_decimal("long_origin"), F.lit(False))
    lost = marked.where("_exact IS NULL AND _spelled IS NULL").where(plain).select(
        F.concat_ws(" ", "lat_origin", "long_origin").alias("_origin"), F.col("lat_origin").try_cast("double").alias("_lon"),
        F.col("long_origin").try_cast("double").alias("_lat")).distinct()
    around = (areas_of(lost, known, "_lon", "_lat", "area_id", cell).join(known.select("area_id", F.col("region").alias("_located")), "area_id")
              .groupBy("_origin").agg(F.min("_located").alias("_located"), F.max("_located").alias("_other"))
              .where("_located = _other").drop("_other"))
    # Trips without such an origin keep a key of their own, so they don't pile up in one task.
    origin = F.when(plain, F.concat_ws(" ", "lat_origin", "long_origin")).otherwise(F.col("seq").cast("string"))
    found = marked.withColumn("_origin", origin).join(around, "_origin", "left")
    method = (F.when(F.col("_exact"), F.lit(None)).when(F.col("_spelled").isNotNull(), "spelling")
              .when(F.col("_located").isNotNull(), "location").otherwise("unknown"))
    return found.select(*trips.columns, F.when(F.col("_exact").isNull(), F.coalesce("_spelled", "_located")).alias("new_region"), method.alias("method"))


def week_completeness(trips: DataFrame, deliveries: DataFrame, delays: list[int] | None = None) -> DataFrame:
    """Per region, ISO week and delay in days: the trips of the week, and those known that long after its end.

    A trip is a distinct region, time and pair of points, and known from its first arrival on. settled: whether
    deliveries came in after that moment, so the number is final.
    """
    delays = [0, 7, 30, 90] if delays is None else delays
    arrivals = deliveries.select("delivery_id", F.unix_micros("arrived_at").alias("_at"))
    latest = arrivals.agg(F.max("_at")).first()[0]
    first = (trips.where("region IS NOT NULL AND datetime IS NOT NULL").join(arrivals, "delivery_id")
             .groupBy("region", "datetime", *COORD_COLS).agg(F.min("_at").alias("_at")))
    week = F.date_sub(F.to_date("datetime"), F.weekday("datetime"))
    end = (F.unix_date("week_start") + 7) * F.lit(DAY)
    counted = first.withColumn("week_start", week).groupBy("region", "week_start").agg(
        F.count(F.lit(1)).alias("trips"), *[F.count_if(F.col("_at") <= end + d * DAY).alias(f"_{i}") for i, d in enumerate(delays)])
    rows = F.array(*[F.struct(F.lit(d).alias("delay_days"), F.col(f"_{i}").alias("known"), (F.lit(latest) >= end + d * DAY).alias("settled"))
                     for i, d in enumerate(delays)])
    return counted.select("region", "week_start", "trips", F.explode(rows).alias("_row")).select(
        "region", "week_start", "_row.delay_days", "trips", "_row.known", (F.col("_row.known") / F.col("trips")).alias("share"), "_row.settled")


def source_overlap(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per pair of sources that report common trips: how many, and how often each is first.

    All valid lines count, also those that a load leaves out as repeated. Lines
    are reduced to one for each trip and source before sources meet.
    """
    lines = clean.clean_lines(clean.normalize_null_tokens(raw), keep=["seq", "delivery_id", "line_no"]).dropna(subset=[*TRIP_KEY, "datasource"])
    order = F.struct("arrived_at", "delivery_id", "line_no", "seq")
    reports = (lines.join(deliveries.select("delivery_id", "arrived_at"), "delivery_id")
               .groupBy(*TRIP_KEY, "datasource").agg(F.min(order).alias("_first")))
    totals = reports.groupBy("datasource").agg(F.count(F.lit(1)).alias("trips"))
    by_trip = reports.groupBy(*TRIP_KEY).agg(F.array_sort(F.collect_list(F.struct("_first", "datasource"))).alias("_sources")).where(F.size("_sources") > 1)
    pairs = (by_trip.select(F.posexplode("_sources.datasource").alias("_a", "datasource"), F.col("_sources.datasource").alias("_all"))
             .select("_a", "datasource", F.posexplode("_all").alias("_b", "other_source")).where("_a <> _b")
             .groupBy("datasource", "other_source").agg(F.count(F.lit(1)).alias("shared"), F.count_if(F.col("_a") < F.col("_b")).alias("first")))
    return pairs.join(totals, "datasource").select(
        "datasource", "other_source", "trips", "shared", "first", (F.col("shared") / F.col("trips")).alias("share"))


def origin_map_tiles(trips: DataFrame) -> DataFrame:
    """Trip starts and their sources by Web Mercator tile, for the zoom levels 0 to MAX_ZOOM.

    Trips are counted by tile and source at the closest zoom first; the wider ones add those counts up.
    """
    plain = F.coalesce(is_plain_decimal("lat_origin") & is_plain_decimal("long_origin"), F.lit(False))
    points = trips.where(plain).select("datasource", F.col("lat_origin").try_cast("double").alias("_lon"), F.col("long_origin").try_cast("double").alias("_lat"))
    points = points.where("_lon >= -180 AND _lon < 180 AND _lat BETWEEN -85 AND 85")
    angle, tiles = F.radians("_lat"), F.lit(float(2**MAX_ZOOM))
    x = F.floor((F.col("_lon") + 180) / 360 * tiles)
    y = F.floor((1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / F.lit(math.pi)) / 2 * tiles)
    closest = points.groupBy(x.alias("_x"), y.alias("_y"), "datasource").agg(F.count(F.lit(1)).alias("_n"))
    up = F.lit(MAX_ZOOM) - F.col("z")
    return (closest.select("*", F.explode(F.sequence(F.lit(0), F.lit(MAX_ZOOM))).alias("z"))
            .groupBy("z", F.call_function("shiftright", "_x", up).alias("x"), F.call_function("shiftright", "_y", up).alias("y"), "datasource").agg(F.sum("_n").alias("_n"))
            .groupBy("z", "x", "y").agg(F.sum("_n").alias("trips"), F.count("datasource").alias("sources")))
