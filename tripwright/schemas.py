"""Column names, keys and declared schemas of the trip data.

Types are declared once here and never inferred: raw lines are all text,
clean trips carry a timestamp without zone and coordinate texts, weekly rows
carry an ISO week number and a count.
"""

from pyspark.sql import types as T

# The five fields of a delivered CSV line, in the usual header order.
RAW_FIELDS = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]

# Raw key: a line repeats another when these three texts are equal.
RAW_KEY = ["origin_coord", "destination_coord", "datetime"]

# Coordinate columns of a clean trip. The first number of a WKT point is
# stored as lat_* and the second as long_*, the labelling of the warehouse tables
# (WKT is "longitude latitude", so lat_* really holds a longitude).
COORD_COLS = ["lat_origin", "long_origin", "lat_destination", "long_destination"]

# Trip key used when merging into the warehouse.
TRIP_KEY = ["datetime", *COORD_COLS]

# The seven columns of a clean trip, in warehouse order.
TRIP_COLS = ["region", "datetime", "datasource", *COORD_COLS]

WEEKLY_KEY = ["region", "weekofyear", "count"]

# Textual missing-value markers that the original CSV reader turned into NULL.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# Column length limits of the warehouse tables.
REGION_MAX_LEN = 10
TEXT_MAX_LEN = 100

RAW_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_FIELDS])

CLEAN_TRIP_SCHEMA = T.StructType([
    T.StructField("region", T.StringType(), True),
    T.StructField("datetime", T.TimestampNTZType(), True),
    T.StructField("datasource", T.StringType(), True),
    *[T.StructField(c, T.StringType(), True) for c in COORD_COLS],
])

WAREHOUSE_TRIP_SCHEMA = T.StructType([T.StructField("id", T.LongType(), False),
                                      *CLEAN_TRIP_SCHEMA.fields])

WEEKLY_SCHEMA = T.StructType([
    T.StructField("region", T.StringType(), True),
    T.StructField("weekofyear", T.IntegerType(), True),
    T.StructField("count", T.LongType(), True),
])

WAREHOUSE_WEEKLY_SCHEMA = T.StructType([T.StructField("id", T.LongType(), False),
                                        *WEEKLY_SCHEMA.fields])
