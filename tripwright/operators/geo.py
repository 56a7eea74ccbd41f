"""Spatial views of warehouse trips: grid groups of similar trips, trips per
named bounding box, and origin hotspots.

Coordinates are stored as text; they are read as numbers only when the text
is a plain decimal. The stored labels are swapped (lat_* holds the
longitude), so origin longitude = lat_origin and latitude = long_origin.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.text import is_plain_decimal
from tripwright.operators.weekly import _weeks_between
from tripwright.schemas import COORD_COLS


def _numeric_coords(trips: DataFrame) -> DataFrame:
    ok = F.lit(True)
    for c in COORD_COLS:
        ok = ok & F.coalesce(is_plain_decimal(c), F.lit(False))
    return trips.where(ok & F.col("datetime").isNotNull())


def similar_trip_groups(trips: DataFrame, cell: float = 0.01) -> DataFrame:
    """Trips grouped by origin cell, destination cell and hour of day.

    A cell is floor(coordinate / cell) on each axis, in double precision.
    The groups are an aggregation, so every trip lands in exactly one group
    and a busy cell merges its partial counts map-side.
    """
    t = _numeric_coords(trips)
    cells = [F.floor(F.col(c).cast("double") / F.lit(cell)).cast("bigint") for c in COORD_COLS]
    per_source = t.groupBy(cells[0].alias("o_x"), cells[1].alias("o_y"), cells[2].alias("d_x"),
                           cells[3].alias("d_y"), F.hour("datetime").alias("hour"), "datasource").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_source.groupBy("o_x", "o_y", "d_x", "d_y", "hour").agg(
        F.sum("_n").alias("trips"), F.count("datasource").alias("sources"))


def origins(trips: DataFrame) -> DataFrame:
    """Trips with a parseable origin and a time, as numeric lon / lat."""
    ok = F.coalesce(is_plain_decimal("lat_origin") & is_plain_decimal("long_origin"), F.lit(False))
    t = trips.where(ok & F.col("datetime").isNotNull())
    return t.select("*", F.col("lat_origin").cast("double").alias("lon"),
                    F.col("long_origin").cast("double").alias("lat"))


def area_cells(areas: DataFrame, cell: float) -> DataFrame:
    """Each bounding box exploded to the grid cells it touches (a small table:
    the number of cells per box is its extent divided by the cell size)."""
    xs = F.sequence(F.floor(F.col("min_lon") / cell).cast("bigint"), F.floor(F.col("max_lon") / cell).cast("bigint"))
    ys = F.sequence(F.floor(F.col("min_lat") / cell).cast("bigint"), F.floor(F.col("max_lat") / cell).cast("bigint"))
    return (areas.select("area_id", "min_lon", "min_lat", "max_lon", "max_lat", F.explode(xs).alias("cx"), ys.alias("_ys"))
            .select("area_id", "min_lon", "min_lat", "max_lon", "max_lat", "cx", F.explode("_ys").alias("cy")))


def trips_in_areas(trips: DataFrame, areas: DataFrame, cell: float = 0.5) -> DataFrame:
    """(area_id, trip) pairs for every trip origin inside a box.

    A range join written as an equi-join on grid cells: each trip falls in one
    cell, each box is listed under the cells it covers, and the exact bounds
    are checked after the join. Overlapping boxes each get the trip.
    """
    o = origins(trips).select("datetime", "lon", "lat",
                              F.floor(F.col("lon") / cell).cast("bigint").alias("cx"),
                              F.floor(F.col("lat") / cell).cast("bigint").alias("cy"))
    cells = area_cells(areas, cell)
    j = o.join(cells, ["cx", "cy"])
    inside = ((F.col("lon") >= F.col("min_lon")) & (F.col("lon") <= F.col("max_lon"))
              & (F.col("lat") >= F.col("min_lat")) & (F.col("lat") <= F.col("max_lat")))
    return j.where(inside).select("area_id", "datetime")


def weekly_average_in_area(trips: DataFrame, areas: DataFrame, cell: float = 0.5) -> DataFrame:
    """Per named box: trips starting inside, ISO weeks of activity, average per week."""
    inside = trips_in_areas(trips, areas, cell)
    per = inside.groupBy("area_id").agg(F.count(F.lit(1)).alias("_trips"),
                                        F.min("datetime").alias("_first"), F.max("datetime").alias("_last"))
    j = areas.select("area_id", "area_name").join(per, "area_id", "left")
    trips_n = F.coalesce(F.col("_trips"), F.lit(0)).cast("bigint")
    weeks = F.coalesce(_weeks_between(F.col("_first"), F.col("_last")), F.lit(0)).cast("bigint")
    avg = F.when(weeks > 0, trips_n / weeks)
    return j.select("area_id", "area_name", trips_n.alias("trips"), weeks.alias("weeks"), avg.alias("avg_per_week"))


def areas_of(points: DataFrame, areas: DataFrame, lon: str, lat: str, area: str, cell: float) -> DataFrame:
    """`points` with the id of each area that holds (lon, lat) as column `area`; one row per such area."""
    cells = area_cells(areas, cell)
    inside = F.col(lon).between(F.col("min_lon"), F.col("max_lon")) & F.col(lat).between(F.col("min_lat"), F.col("max_lat"))
    return (points.withColumn("cx", F.floor(F.col(lon) / cell).cast("bigint")).withColumn("cy", F.floor(F.col(lat) / cell).cast("bigint"))
            .join(cells, ["cx", "cy"]).where(inside).select(*points.columns, F.col("area_id").alias(area)))


def area_flows(trips: DataFrame, areas: DataFrame, cell: float = 0.5) -> DataFrame:
    """Trips from each named box to each other, and their share of all trips starting in the first.

    Boxes may overlap; a trip counts once for every pair of boxes it links.
    Trips with a coordinate that is not a plain decimal are left out. Trips
    between the same two points are counted before the joins.
    """
    known = reduce(and_, [F.coalesce(is_plain_decimal(c), F.lit(False)) for c in COORD_COLS])
    routes = (trips.where(known).select(*[F.col(c).try_cast("double").alias(c) for c in COORD_COLS])
              .groupBy(*COORD_COLS).agg(F.count(F.lit(1)).alias("n")))
    starts = areas_of(routes, areas, "lat_origin", "long_origin", "from_area_id", cell)
    totals = starts.groupBy("from_area_id").agg(F.sum("n").alias("started"))
    flows = (areas_of(starts, areas, "lat_destination", "long_destination", "to_area_id", cell)
             .groupBy("from_area_id", "to_area_id").agg(F.sum("n").alias("trips")))
    return flows.join(totals, "from_area_id").select(
        "from_area_id", "to_area_id", "trips", (F.col("trips") / F.col("started")).alias("share"))
