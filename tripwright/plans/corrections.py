"""Jobs that check and correct what earlier loads left in the warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators import clean, merge, runs, weekly
from tripwright.operators.ids import with_surrogate_ids
from tripwright.plans.cleaning import CLEAN_TRIPS_SQL, FIRST_LINES_SQL, clean_sql, reason_sql
from tripwright.plans.ingest import accepted_deliveries, first_holder, load_deliveries, staged_months
from tripwright.plans.loads import ACCEPTED_SQL, BACKFILL_DELIVERIES_SQL, backfill_sql, commit_or_fail, warehouse_for
from tripwright.plans.warehouse import SEEDS, Warehouse
from tripwright.schemas import TEXT_MAX_LEN, TRIP_COLS, TRIP_KEY, WEEKLY_KEY
from tripwright.sources import tables


def verify_committed_loads(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Per delivery logged as loaded: its distinct trip keys, and how many the warehouse holds and lacks.

    The clean trips with lost keys are written to the warehouse folder's
    lost_trips table, from which they can be loaded again. NULL equals NULL.
    """
    wh, run = warehouse_for(spark, base_dir, root), uuid.uuid4().hex
    committed = runs.committed_deliveries(tables.load_runs(spark, base_dir))
    cleaned = clean.clean_trips(tables.trip_rows(spark, base_dir).join(committed, "delivery_id", "left_semi"))
    stored = tables.warehouse_trips(spark, base_dir).select(*[F.col(c).alias(f"_{c}") for c in TRIP_KEY]).distinct()
    same = [cleaned[c].eqNullSafe(stored[f"_{c}"]) for c in TRIP_KEY]
    checked = wh.materialize(spark, cleaned.join(stored.withColumn("_held", F.lit(True)), same, "left").select(
        *cleaned.columns, F.col("_held").isNotNull().alias("held")), run, "checked")
    wh.write_run("lost_trips", checked.where(~F.col("held")).drop("held"), run)

    per = (checked.select("delivery_id", *TRIP_KEY, "held").distinct().groupBy("delivery_id")
           .agg(F.count(F.lit(1)).alias("trips"), F.count_if("held").alias("found")))
    names = tables.deliveries(spark, base_dir).select("delivery_id", "file_name")
    trips, found = (F.coalesce(c, F.lit(0)) for c in ("trips", "found"))
    return committed.join(names, "delivery_id", "left").join(per, "delivery_id", "left").select(
        "delivery_id", "file_name", trips.alias("trips"), found.alias("found"), (trips - found).alias("lost"))


def reload_quarantined(spark: SparkSession, lines: DataFrame, wh: Warehouse, region_limit: int = TEXT_MAX_LEN) -> DataFrame:
    """Load the lines of the quarantine table that pass with longer region names; return the trips appended.

    lines: the raw lines that the quarantined ones came from. Recovered lines
    leave the quarantine, the others stay.
    """
    run, base = uuid.uuid4().hex, wh.begin(spark)
    held = wh.quarantine(spark, base)
    checked = clean.normalize_null_tokens(lines.join(held.select("seq"), "seq", "left_semi")).withColumn(
        "_reason", clean.reject_reason(region_limit=region_limit))
    good = checked.where(F.col("_reason").isNull())
    staged = wh.materialize(spark, good.select("seq", "delivery_id", *clean.to_clean_columns(good)), run, "recovered")

    stored = wh.trips(spark, staged_months(staged), base)
    # A trip belongs to the delivery of its first line.
    carriers = staged.select(F.col("seq").alias("first_seq"), "delivery_id")
    new = wh.materialize(spark, merge.trips_to_append(staged, stored, probe=True).join(carriers, "first_seq"), run, "new_trips")
    numbered = with_surrogate_ids(new, wh.reserve_ids(spark, "trips", new.count()), order=["first_seq"], ordered=True)
    wh.write_trips(numbered.select("delivery_id", "id", *TRIP_COLS), run)

    partial = merge.new_weekly_rows(weekly.staged_weekly_counts(staged), wh.weekly(spark, base)).select(*WEEKLY_KEY).distinct()
    partial = wh.materialize(spark, partial, run, "new_weekly")
    wh.write_run("weekly", with_surrogate_ids(partial, wh.reserve_ids(spark, "weekly", partial.count()), order=WEEKLY_KEY, ordered=True), run)

    wh.write_run("quarantine", held.join(staged.select("seq"), "seq", "left_anti").select(*held.columns), run)
    commit_or_fail(spark, wh, run, base, {"quarantine": list(base.of("quarantine"))})
    appended = wh.appended_trips(spark, run).select(*TRIP_COLS)
    wh.remove_work(spark, run)
    return appended


def reload_quarantined_trips(spark: SparkSession, base_dir: str, region_limit: int = TEXT_MAX_LEN,
                             root: str | None = None) -> DataFrame:
    """Load the rejected lines whose only fault was a long region name.

    The quarantine table is first filled from the deliveries if the warehouse has none.
    """
    wh = warehouse_for(spark, base_dir, root)
    lines = tables.trip_rows(spark, base_dir)
    if not wh.begin(spark).of("quarantine"):
        ok, run = accepted_deliveries(tables.deliveries(spark, base_dir)).where("header_ok").select("delivery_id"), uuid.uuid4().hex
        wh.write_run("quarantine", clean.quarantine_bad_rows(lines.join(ok, "delivery_id", "left_semi")), run)
        wh.commit(spark, run)
    return reload_quarantined(spark, lines, wh, region_limit)


def lines_with(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """The delivered lines whose trip key is that of one of `trips`.

    Lines with equal raw keys have equal trip keys, so the first line of each is still the first among these.
    """
    normal = clean.normalize_null_tokens(lines)
    parsed = dict(zip(TRIP_COLS, clean.to_clean_columns(normal)))
    keys = trips.select(*[F.col(c).alias(f"_{c}") for c in TRIP_KEY]).distinct()
    found = normal.select("*", *[parsed[c].alias(f"_{c}") for c in TRIP_KEY]).join(keys, [f"_{c}" for c in TRIP_KEY], "left_semi")
    return found.select(*normal.columns)


def retract(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, wh: Warehouse, delivery_id: int) -> DataFrame:
    """Take a delivery back out of the warehouse, as if it had never arrived; return the trips that change.

    A trip that a later delivery holds too is now that delivery's: only trips
    with the removed keys are looked for in the lines of the others. Trips with
    a NULL in their key never kept another out, so nothing takes their place.
    The weekly table is replaced by true totals of the corrected warehouse.
    """
    run, base = uuid.uuid4().hex, wh.begin(spark)
    removed = wh.materialize(spark, wh.all_trips(spark, at=base).where(F.col("delivery_id") == delivery_id), run, "removed")
    months = staged_months(removed)
    ok = accepted_deliveries(deliveries.where(F.col("delivery_id") != delivery_id)).where("header_ok").select("delivery_id", "arrival_pos")
    others = clean.clean_trips(lines_with(lines.join(ok, "delivery_id", "left_semi"), removed)).join(ok, "delivery_id")
    heirs = others.groupBy("delivery_id", "arrival_pos", *TRIP_COLS).agg(F.min("seq").alias("first_seq"))
    added = wh.materialize(spark, first_holder(heirs, TRIP_KEY), run, "added")
    numbered = with_surrogate_ids(added, wh.reserve_ids(spark, "trips", added.count()), order=["arrival_pos", "first_seq"], ordered=True)

    # Only the folders that hold trips of the delivery are written anew.
    held = wh.parts_with(spark, base, months, F.col("delivery_id") == delivery_id)
    kept = wh.all_trips(spark, at=base, parts=held, with_seeds=False).where(~F.col("delivery_id").eqNullSafe(F.lit(delivery_id)))
    wh.write_trips(kept.unionByName(numbered.select("delivery_id", "id", *TRIP_COLS)), run)
    others = wh.all_trips(spark, at=base, parts=[p for p in base.of("trips") if p not in held]).unionByName(wh.appended_trips(spark, run))
    wh.write_run("weekly", with_surrogate_ids(weekly.rebuild_weekly_counts(others), 0, order=WEEKLY_KEY), run)
    commit_or_fail(spark, wh, run, base, {"trips": held, "weekly": [*base.of("weekly"), SEEDS]})
    columns = ["delivery_id", *TRIP_COLS]
    return (removed.select(F.lit("removed").alias("change"), *columns)
            .unionAll(added.select(F.lit("added").alias("change"), *columns)))


def retract_delivery(spark: SparkSession, base_dir: str, delivery_id: int | None = None, root: str | None = None) -> DataFrame:
    """Load every delivery, then take one back out (default: the one that appended most trips)."""
    lines, deliveries = tables.trip_rows(spark, base_dir), tables.deliveries(spark, base_dir)
    wh = warehouse_for(spark, base_dir, root)
    loaded = load_deliveries(spark, lines, deliveries, wh).appended_trips
    if delivery_id is None:
        most = loaded.groupBy("delivery_id").count().orderBy(F.desc("count"), "delivery_id").first()
        delivery_id = most["delivery_id"] if most else -1
    return retract(spark, lines, deliveries, wh, delivery_id)


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

_COLS_SQL = ", ".join(TRIP_COLS)
_KEY_SQL = ", ".join(TRIP_KEY)

VERIFY_COMMITTED_LOADS_SQL = f"""
WITH k AS (SELECT DISTINCT delivery_id, {_KEY_SQL} FROM ({CLEAN_TRIPS_SQL}) c),
w AS (SELECT DISTINCT {_KEY_SQL}, 1 AS held FROM warehouse_trips),
n AS (SELECT delivery_id, count(*) AS trips, count(held) AS found
      FROM k LEFT JOIN w ON {' AND '.join(f'k.{c} IS NOT DISTINCT FROM w.{c}' for c in TRIP_KEY)} GROUP BY 1)
SELECT delivery_id, file_name, coalesce(trips, 0) AS trips, coalesce(found, 0) AS found,
  coalesce(trips, 0) - coalesce(found, 0) AS lost
FROM (SELECT DISTINCT delivery_id FROM load_runs WHERE status = 'success') r
LEFT JOIN deliveries USING (delivery_id) LEFT JOIN n USING (delivery_id)
"""

RELOAD_QUARANTINED_TRIPS_SQL = f"""
SELECT DISTINCT {_COLS_SQL} FROM ({clean_sql(FIRST_LINES_SQL, reason=reason_sql(100))}) s
WHERE length(region) > 10 AND delivery_id IN (SELECT delivery_id FROM ({ACCEPTED_SQL}) a WHERE header_ok)
  AND NOT EXISTS (SELECT 1 FROM warehouse_trips w WHERE {' AND '.join(f'w.{c} = s.{c}' for c in TRIP_KEY)})
"""

RETRACT_DELIVERY_SQL = f"""
WITH loaded AS ({BACKFILL_DELIVERIES_SQL}),
wrong AS (SELECT delivery_id FROM loaded GROUP BY 1 ORDER BY count(*) DESC, delivery_id LIMIT 1),
without AS ({backfill_sql("SELECT * FROM deliveries WHERE delivery_id NOT IN (SELECT delivery_id FROM wrong)")})
SELECT 'removed' AS change, delivery_id, {_COLS_SQL} FROM loaded WHERE delivery_id IN (SELECT delivery_id FROM wrong)
UNION ALL
SELECT 'added', * FROM (SELECT delivery_id, {_COLS_SQL} FROM without EXCEPT ALL SELECT delivery_id, {_COLS_SQL} FROM loaded) a
"""
