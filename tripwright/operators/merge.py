"""Merging staged trips and weekly rows into the warehouse tables.

The warehouse is append-only. A staged trip is new when its trip key
(datetime and the four coordinate texts) is absent from the warehouse; a NULL
key column never matches, unless null_safe=True. Weekly rows are matched on
region, week *and* count, so they stay partial counts, as the weekly table
kept them.

Scale notes. Only distinct warehouse keys take part in an anti-join, so a key
repeated many times in the warehouse costs one row after the map-side partial
aggregation. Rows with a NULL key column cannot match in the default mode and
bypass the join entirely instead of piling into one hash partition. With
probe=True (one delivery against a large warehouse) the warehouse is not
shuffled at all: the staged key set, measured at runtime by adaptive
execution, is broadcast into a semi-join over the warehouse scan, and only
the matching keys come back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.operators.ids import with_surrogate_ids
from tripwright.schemas import TRIP_COLS, TRIP_KEY, WEEKLY_KEY


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _null_safe_anti(left: DataFrame, right_keys: DataFrame, key: list[str]) -> DataFrame:
    r = right_keys.select(*[F.col(c).alias(f"_r_{c}") for c in key])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in key])
    return left.join(r, cond, "left_anti")


def absent_keys(staged: DataFrame, warehouse: DataFrame, key: list[str] | None = None,
                null_safe: bool = False, probe: bool = False) -> DataFrame:
    """Staged rows whose key equals no warehouse row's key (rows kept as they are)."""
    key = TRIP_KEY if key is None else key
    return _absent(staged, warehouse, key, null_safe, probe).select(*staged.columns)


def _absent(staged: DataFrame, warehouse: DataFrame, key: list[str], null_safe: bool,
            probe: bool) -> DataFrame:
    if null_safe:
        wkeys = warehouse.select(*key)
        if probe:
            skeys = staged.select(*key).distinct()
            wkeys = _null_safe_semi(wkeys, skeys, key)
        return _null_safe_anti(staged, wkeys.distinct(), key)
    return without_keys(staged.where(~_any_null(key)), warehouse, key, probe).unionByName(staged.where(_any_null(key)))


def without_keys(complete: DataFrame, warehouse: DataFrame, key: list[str], probe: bool = False) -> DataFrame:
    """As absent_keys, for rows without a NULL in their key, which are then read once."""
    wkeys = warehouse.select(*key).where(~_any_null(key))
    if probe:
        wkeys = wkeys.join(complete.select(*key).distinct(), key, "left_semi")
    # One row of each key, dealt out by the key just as the join needs it (distinct() would deal the rows out twice).
    copy = F.row_number().over(Window.partitionBy(*key).orderBy(key[0]))
    wkeys = wkeys.withColumn("_copy", copy).where(F.col("_copy") == 1).drop("_copy")
    return complete.join(wkeys, key, "left_anti").select(*complete.columns)


def without_stored_keys(few: DataFrame, warehouse: DataFrame, key: list[str]) -> DataFrame:
    """As absent_keys with probe=True, in fewer steps: suits so few rows that many with a NULL in their key do no harm."""
    found = warehouse.select(*key).join(few.select(*key), key, "left_semi")
    return few.join(found, key, "left_anti").select(*few.columns)


def _null_safe_semi(left: DataFrame, right_keys: DataFrame, key: list[str]) -> DataFrame:
    r = right_keys.select(*[F.col(c).alias(f"_r_{c}") for c in key])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in key])
    return left.join(r, cond, "left_semi")


def new_trips_anti_join(staged: DataFrame, warehouse: DataFrame, null_safe: bool = False,
                        probe: bool = False) -> DataFrame:
    """Staged trip rows whose trip key the warehouse lacks, before collapsing."""
    return absent_keys(staged, warehouse, TRIP_KEY, null_safe=null_safe, probe=probe)


def distinct_staged_trips(staged: DataFrame) -> DataFrame:
    """One row per distinct seven-column trip (NULL equal to NULL), with its row count n."""
    return staged.groupBy(*TRIP_COLS).agg(F.count(F.lit(1)).alias("n"))


def trips_to_append(staged: DataFrame, warehouse: DataFrame, null_safe: bool = False,
                    probe: bool = False) -> DataFrame:
    """Distinct staged trips (over the seven columns) whose key is new.

    When the staged rows carry their line id `seq`, each distinct trip keeps
    the lowest as first_seq.
    """
    if "seq" in staged.columns:
        distinct = staged.groupBy(*TRIP_COLS).agg(F.min("seq").alias("first_seq"))
    else:
        distinct = staged.select(*TRIP_COLS).distinct()
    return absent_keys(distinct, warehouse, TRIP_KEY, null_safe=null_safe, probe=probe)


def merge_trips(staged: DataFrame, warehouse: DataFrame, start_id: int, null_safe: bool = False,
                probe: bool = False) -> DataFrame:
    """The trips one merge run appends, each with a new id above `start_id`.

    Ids follow the staged lines' order (first_seq) when the rows carry seq,
    else the trip columns.
    """
    new = trips_to_append(staged, warehouse, null_safe=null_safe, probe=probe)
    order = ["first_seq"] if "first_seq" in new.columns else TRIP_COLS
    return with_surrogate_ids(new, start_id, order=order, ordered=True).select("id", *TRIP_COLS)


def new_weekly_rows(staged_weekly: DataFrame, stored_weekly: DataFrame) -> DataFrame:
    """Staged weekly rows whose (region, weekofyear, count) no stored row has.

    Equality is plain, so a stored triple with a NULL matches nothing. The
    weekly tables hold one row per region, week and partial count, so both
    sides are small compared with the trips.
    """
    stored = stored_weekly.select(*WEEKLY_KEY).where(~_any_null(WEEKLY_KEY)).distinct()
    return staged_weekly.join(stored, WEEKLY_KEY, "left_anti").select(*staged_weekly.columns)


def merge_weekly(staged_weekly: DataFrame, stored_weekly: DataFrame, start_id: int) -> DataFrame:
    """Distinct new weekly triples, each with a new id above `start_id`."""
    new = new_weekly_rows(staged_weekly, stored_weekly).select(*WEEKLY_KEY).distinct()
    return with_surrogate_ids(new, start_id, order=WEEKLY_KEY, ordered=True).select("id", *WEEKLY_KEY)


def distinct_weekly_rows(stored_weekly: DataFrame) -> DataFrame:
    """One row per distinct stored (region, weekofyear, count), with its copies."""
    return stored_weekly.groupBy(*WEEKLY_KEY).agg(F.count(F.lit(1)).alias("copies"))
