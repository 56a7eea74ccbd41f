"""Load jobs over the tables under `base_dir`.

They continue the warehouse stored there (its trips and weekly tables are
read-only seeds) and write into a fresh folder: under the session's shared
`spark.checkpoint.dir` when set, else a new local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators import clean, merge, runs, weekly
from tripwright.operators.ids import max_id, with_surrogate_ids
from tripwright.operators.quality import validate_delivery_headers
from tripwright.plans.cleaning import CLEAN_TRIPS_SQL, FIRST_LINES_SQL, QUARANTINE_BAD_ROWS_SQL
from tripwright.plans.ingest import LoadResult, accepted_deliveries, archive_moves, finish_moves, load_deliveries, read_delivered, staged_months
from tripwright.plans.quality import PENDING_DELIVERIES_SQL, VALIDATE_DELIVERY_HEADERS_SQL
from tripwright.plans.weekly import NEW_WEEKLY_ROWS_SQL, REBUILD_WEEKLY_COUNTS_SQL, STAGED_WEEKLY_COUNTS_SQL
from tripwright.plans.warehouse import RUNS_SCHEMA, SEEDS, Snapshot, Warehouse
from tripwright.schemas import TRIP_COLS, TRIP_KEY, WEEKLY_KEY
from tripwright.session import scratch_dir
from tripwright.sources import tables
from tripwright.sources.csv import csv_round_trip
from tripwright.sources.staging import read_staging_trips, write_staging


def warehouse_for(spark: SparkSession, base_dir: str, root: str | None = None) -> Warehouse:
    """A writable warehouse continuing the one stored under `base_dir`."""
    return Warehouse(root or scratch_dir(spark, "warehouse"),
                     seed_trips=[tables.table_path(base_dir, "warehouse_trips")],
                     seed_weekly=[tables.table_path(base_dir, "weekly_area_counts")])


def next_pending_delivery(spark: SparkSession, base_dir: str) -> int:
    """The first delivery, in arrival order, without a successful load run."""
    committed = runs.committed_deliveries(tables.load_runs(spark, base_dir))
    pending = tables.deliveries(spark, base_dir).join(committed, "delivery_id", "left_anti")
    row = pending.orderBy("arrived_at", "delivery_id").select("delivery_id").first()
    if row is None:
        last = tables.deliveries(spark, base_dir).orderBy(F.desc("arrived_at"), F.desc("delivery_id")).first()
        return int(last["delivery_id"])
    return int(row[0])


def ingest_delivery(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    """Load one delivered file (default: the next pending one); return the trips appended."""
    d = next_pending_delivery(spark, base_dir) if delivery_id is None else delivery_id
    lines = tables.trip_rows(spark, base_dir).where(F.col("delivery_id") == d)
    dels = tables.deliveries(spark, base_dir).where(F.col("delivery_id") == d)
    result = load_deliveries(spark, lines, dels, warehouse_for(spark, base_dir), probe=True)
    return result.appended_trips.select("id", *TRIP_COLS)


def backfill_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every delivery in arrival order; return appended trips with their delivery."""
    result = load_deliveries(spark, tables.trip_rows(spark, base_dir), tables.deliveries(spark, base_dir),
                             warehouse_for(spark, base_dir))
    return result.appended_trips.select("delivery_id", "id", *TRIP_COLS)


def ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit rows a load of every delivery writes, one per delivery."""
    result = load_deliveries(spark, tables.trip_rows(spark, base_dir), tables.deliveries(spark, base_dir),
                             warehouse_for(spark, base_dir))
    return result.audit.select("delivery_id", "file_name", "status", "lines_read", "after_dedup",
                               "rejected", "staged", "trips_appended", "weekly_rows")


def resume_after_stop(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load every delivery without a committed run, in arrival order.

    A run row is written for each delivery before the merge ('running') and
    replaced after it, by 'success' or by 'failed' with the error, so a later
    resume skips what this one committed and repeats what failed.
    """
    wh = warehouse_for(spark, base_dir, root)
    log = wh.runs(spark, seeds=[tables.table_path(base_dir, "load_runs")])
    todo = tables.deliveries(spark, base_dir).join(runs.committed_deliveries(log), "delivery_id", "left_anti")
    lines = tables.trip_rows(spark, base_dir).join(todo.select("delivery_id"), "delivery_id", "left_semi")
    run = uuid.uuid4().hex
    result = load_and_log(spark, lines, todo, log, wh, run)
    wh.remove_work(spark, f"{run}-log")
    return result.appended_trips.select("delivery_id", *TRIP_COLS)


def load_and_log(spark: SparkSession, lines: DataFrame, todo: DataFrame, log: DataFrame, wh: Warehouse, run: str,
                 moves: list[tuple[str, str]] | None = None, on_stage: Callable[[str], None] = lambda stage: None) -> LoadResult:
    """load_deliveries with a new attempt in the run log for each delivery: how far it came, and how it ended.

    A delivery whose header is not valid fails, without stopping the others. If
    the load stops, all fail with its error, unless it had committed by then.
    """
    begun, reached = begin_runs(spark, todo, log, wh, run), ["stage"]

    def passed(stage: str) -> None:
        reached.append(stage)
        on_stage(stage)

    checked = begun.join(validate_delivery_headers(todo), "delivery_id")
    done = F.when(F.col("header_ok"), "success").otherwise("failed")
    try:
        result = load_deliveries(spark, lines, todo, wh, run=run, moves=moves, on_stage=passed)
    except BaseException as error:
        if wh.audit(spark).where(F.col("run_tag") == run).limit(1).count():
            write_runs(checked, wh, reached[-1], done, run, F.col("reason"))
        else:
            write_runs(begun, wh, reached[-1], "failed", run, str(error) or type(error).__name__)
        raise
    write_runs(checked, wh, reached[-1], done, run, F.col("reason"))
    return result


def begin_runs(spark: SparkSession, todo: DataFrame, log: DataFrame, wh: Warehouse, run: str) -> DataFrame:
    """Log a new attempt, still running, for each delivery of `todo`, in arrival order; return the attempts."""
    attempts = log.groupBy("delivery_id").agg(F.max("attempt").alias("before"))
    rows = todo.join(attempts, "delivery_id", "left").select(
        "delivery_id", "arrived_at", (F.coalesce("before", F.lit(0)) + 1).cast("int").alias("attempt"), F.current_timestamp().alias("started_at"))
    numbered = with_surrogate_ids(rows, max_id(log, "run_id"), order=["arrived_at", "delivery_id"], id_col="run_id", ordered=True)
    begun = wh.materialize(spark, numbered, f"{run}-log", "begun")
    write_runs(begun, wh, "stage", "running", run)
    return begun


def load_outstanding(spark: SparkSession, inbox: str, wh: Warehouse, archive_dir: str,
                     earlier_logs: list[str] | None = None, on_stage: Callable[[str], None] = lambda stage: None) -> DataFrame:
    """Load the files of an inbox that no logged run has committed, and log each attempt; return the attempts.

    A file whose header is not valid fails and stays in the inbox, without
    stopping the others; a loaded one is archived once all is written. Runs
    that an earlier stop left open are closed as failed, and files that one had
    loaded but not archived yet are archived first. earlier_logs: run
    logs that the warehouse's own continues. on_stage: see load_deliveries.
    """
    run = uuid.uuid4().hex
    finish_moves(spark, wh)
    log = wh.materialize(spark, wh.runs(spark, earlier_logs), f"{run}-log", "log")
    open_runs = log.where("status = 'running'")
    wh.write_run("runs", open_runs.select(*[c for c in log.columns if c not in ("status", "finished_at", "message")],
                                          F.lit("failed").alias("status"), F.current_timestamp().alias("finished_at"),
                                          F.lit("stopped before its end").alias("message")), f"{run}-closed")

    lines, deliveries = read_delivered(spark, inbox, wh, f"{run}-log", runs.committed_deliveries(log))
    valid = deliveries.join(validate_delivery_headers(deliveries).where("header_ok"), "delivery_id", "left_semi")
    result = load_and_log(spark, lines, deliveries, log, wh, run, archive_moves(inbox, archive_dir, valid), on_stage)
    wh.remove_work(spark, f"{run}-log")
    logged = wh.run_rows(spark, "runs", RUNS_SCHEMA, run)
    return logged.join(result.audit.select("delivery_id", "trips_appended"), "delivery_id").select(
        "delivery_id", "attempt", "status", F.col("message").alias("error"), "trips_appended", "started_at", "finished_at")


def write_runs(begun: DataFrame, wh: Warehouse, stage: str, status: str | Column, run: str,
               message: str | Column | None = None) -> None:
    """Write the run rows of one load, in place of those it wrote before."""
    wh.write_run("runs", begun.select(
        "run_id", "delivery_id", "attempt", F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(stage).alias("stage"), F.lit(status).alias("status"), "started_at",
        F.when(F.lit(status) != "running", F.current_timestamp()).alias("finished_at"),
        F.lit(message).cast("string").alias("message")), run)


def _staged_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean trips of every delivery whose header binds the fields by name."""
    ok = accepted_deliveries(tables.deliveries(spark, base_dir)).where(F.col("header_ok"))
    cleaned = clean.clean_trips(tables.trip_rows(spark, base_dir))
    return cleaned.join(ok.select("delivery_id"), "delivery_id", "left_semi")


def commit_or_fail(spark: SparkSession, wh: Warehouse, run: str, base: Snapshot, drop: dict[str, list[str]] | None = None) -> None:
    """Commit a run that has to start anew if the warehouse changed after `base`."""
    if not wh.commit(spark, run, base, drop):
        raise RuntimeError("another load changed the warehouse; nothing was written, run this again")


def _merge_once(spark: SparkSession, base_dir: str, null_safe: bool) -> DataFrame:
    wh = warehouse_for(spark, base_dir)
    run = uuid.uuid4().hex
    base = wh.begin(spark)
    staged = wh.materialize(spark, _staged_all(spark, base_dir), run, "staged")
    trips_now = wh.trips(spark, staged_months(staged), base)
    new = wh.materialize(spark, merge.trips_to_append(staged, trips_now, null_safe=null_safe), run, "new_trips")
    appended = with_surrogate_ids(new, wh.reserve_ids(spark, "trips", new.count()), order=["first_seq"], ordered=True)
    wh.write_trips(appended.select(F.lit(None).cast("bigint").alias("delivery_id"), "id", *TRIP_COLS), run)
    commit_or_fail(spark, wh, run, base)
    return wh.appended_trips(spark, run).select("id", *TRIP_COLS)


def merge_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append, in one run, the distinct staged trips with a new trip key."""
    return _merge_once(spark, base_dir, null_safe=False)


def merge_trips_null_safe(spark: SparkSession, base_dir: str) -> DataFrame:
    """merge_trips with NULL matching NULL in the trip key."""
    return _merge_once(spark, base_dir, null_safe=True)


def merge_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the distinct staged weekly triples the weekly table lacks."""
    wh = warehouse_for(spark, base_dir)
    run = uuid.uuid4().hex
    staged = weekly.staged_weekly_counts(clean.clean_trips(tables.trip_rows(spark, base_dir)))
    base = wh.begin(spark)
    stored = wh.weekly(spark, base)
    new = wh.materialize(spark, merge.new_weekly_rows(staged, stored).select(*WEEKLY_KEY).distinct(), run, "new")
    appended = with_surrogate_ids(new, wh.reserve_ids(spark, "weekly", new.count()), order=WEEKLY_KEY, ordered=True)
    wh.write_run("weekly", appended.select("id", *WEEKLY_KEY), run)
    commit_or_fail(spark, wh, run, base)
    return wh.appended_weekly(spark, run).select("id", *WEEKLY_KEY)


def rebuild_weekly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overwrite the weekly table with true totals of warehouse trips; return them."""
    wh = warehouse_for(spark, base_dir)
    base, run = wh.begin(spark), uuid.uuid4().hex
    wh.write_run("weekly", with_surrogate_ids(weekly.rebuild_weekly_counts(wh.trips(spark, at=base)), 0, order=WEEKLY_KEY), run)
    commit_or_fail(spark, wh, run, base, {"weekly": [*base.of("weekly"), SEEDS]})
    return wh.weekly(spark).select(*WEEKLY_KEY)


def new_trips_anti_join(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = clean.clean_trips(tables.trip_rows(spark, base_dir))
    return merge.new_trips_anti_join(cleaned, tables.warehouse_trips(spark, base_dir))


def distinct_staged_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge.distinct_staged_trips(clean.clean_trips(tables.trip_rows(spark, base_dir)))


def assign_trip_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids for every clean trip, continuing after the warehouse's largest id."""
    cleaned = clean.clean_trips(tables.trip_rows(spark, base_dir))
    start = max_id(tables.warehouse_trips(spark, base_dir))
    wh = warehouse_for(spark, base_dir)
    seqs = wh.materialize(spark, cleaned.select("seq"), uuid.uuid4().hex, "seq")
    return with_surrogate_ids(seqs, start, order=["seq"], ordered=True).select("seq", "id")


def union_deliveries(spark: SparkSession, base_dir: str, delivery_ids: list[int] | None = None) -> DataFrame:
    """Bag union, by column name, of the clean trips of the chosen deliveries (default all)."""
    lines = tables.trip_rows(spark, base_dir)
    if delivery_ids is not None:
        lines = lines.where(F.col("delivery_id").isin(list(delivery_ids)))
    return clean.clean_trips(lines)


def export_clean_trips_csv(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write clean trips as headed CSV to `target` (any Hadoop URI) and read them back."""
    uri = target or scratch_dir(spark, "csv")
    return csv_round_trip(spark, clean.clean_trips(tables.trip_rows(spark, base_dir)), uri)


def stage_delivery_files(spark: SparkSession, base_dir: str, delivery_id: int | None = None,
                         run_date: dt.date | None = None, max_rows: int = 100_000,
                         staging_dir: str | None = None) -> DataFrame:
    """Write one delivery's clean trips and weekly counts as dated staging files; read them back.

    Defaults: the next pending delivery, and its arrival date as run date.
    """
    d = next_pending_delivery(spark, base_dir) if delivery_id is None else delivery_id
    if run_date is None:
        arrived = tables.deliveries(spark, base_dir).where(F.col("delivery_id") == d).select(
            F.to_date("arrived_at").alias("day")).first()
        run_date = arrived["day"]
    lines = tables.trip_rows(spark, base_dir).where(F.col("delivery_id") == d)
    cleaned = clean.clean_trips(lines)
    target = staging_dir or scratch_dir(spark, "staging")
    write_staging(cleaned, weekly.weekly_trip_counts(cleaned), target, run_date, max_rows)
    return read_staging_trips(spark, target)


def parallel_inbox_loads(spark: SparkSession, base_dir: str, at_once: int = 4) -> DataFrame:
    """Load the deliveries of every inbox folder, one job each, at the same time; return the distinct keys of the trips appended.

    deliveries: how many deliveries appended trips with the key; first_id: the lowest id of these trips.
    """
    wh, lines, deliveries = warehouse_for(spark, base_dir), tables.trip_rows(spark, base_dir), tables.deliveries(spark, base_dir)
    wh.begin(spark)

    def load(inbox: str) -> None:
        own = deliveries.where(F.col("inbox") == inbox)
        load_deliveries(spark, lines.join(own.select("delivery_id"), "delivery_id", "left_semi"), own, wh, staging=f"staging/{uuid.uuid4().hex}")

    inboxes = [r["inbox"] for r in deliveries.select("inbox").distinct().orderBy("inbox").collect()]
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(load, inboxes))
    # Dealt out by the key, which serves both steps of the distinct count.
    return wh.appended_trips(spark).select(*TRIP_KEY, "delivery_id", "id").repartition(*TRIP_KEY).groupBy(*TRIP_KEY).agg(
        F.count_distinct("delivery_id").alias("deliveries"), F.min("id").alias("first_id"))


def compact_warehouse(spark: SparkSession, base_dir: str, rows_per_file: int = 100_000, root: str | None = None) -> DataFrame:
    """Load the deliveries month by month as they arrived, then merge small files; return what each trip month consists of."""
    wh, lines, deliveries = warehouse_for(spark, base_dir, root), tables.trip_rows(spark, base_dir), tables.deliveries(spark, base_dir)
    arrived = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("arrived_at").cast("timestamp_ntz")), "yyyy-MM")
    months = [r[0] for r in deliveries.select(arrived).distinct().orderBy(arrived).collect()]
    for month in months:
        own = deliveries.where(arrived == month)
        load_deliveries(spark, lines.join(own.select("delivery_id"), "delivery_id", "left_semi"), own, wh)
    if not wh.compact(spark, uuid.uuid4().hex, rows_per_file):
        raise RuntimeError("a correction changed the warehouse; run this again")
    wh.remove_replaced(spark)  # no other reader knows this warehouse yet
    return month_contents(wh.all_trips(spark))


def month_contents(stored: DataFrame) -> DataFrame:
    """Per month of trips read from files: trips, deliveries that appended any, and files that hold any."""
    month = F.trunc("datetime", "month").alias("month")
    return stored.select(month, "delivery_id", F.input_file_name().alias("file")).groupBy("month").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("delivery_id").alias("deliveries"), F.count_distinct("file").alias("files"))


# Reference SQL (DuckDB dialect) stating what the load jobs return, over the
# tables registered as views under their names. Ids follow the order the
# jobs give them: arrival order of the deliveries, then the first line that
# carried each trip.

_KEY = ["datetime", "lat_origin", "long_origin", "lat_destination", "long_destination"]
_COLS = ["region", "datetime", "datasource", "lat_origin", "long_origin", "lat_destination", "long_destination"]
_COLS_SQL = ", ".join(_COLS)
_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in _COLS)
_KEY_NULL_SQL = " OR ".join(f"{c} IS NULL" for c in _KEY)
_MAX_ID_SQL = "(SELECT coalesce(max(id), 0) FROM warehouse_trips)"


def _key_match(a: str, b: str, null_safe: bool = False) -> str:
    op = "IS NOT DISTINCT FROM" if null_safe else "="
    return " AND ".join(f"{a}.{c} {op} {b}.{c}" for c in _KEY)


ACCEPTED_SQL = f"""
SELECT d.delivery_id, d.file_name, h.header_ok, row_number() OVER (ORDER BY d.arrived_at, d.delivery_id) AS pos
FROM deliveries d JOIN ({VALIDATE_DELIVERY_HEADERS_SQL}) h USING (delivery_id)
"""

STAGED_ALL_SQL = f"""
SELECT c.* FROM ({CLEAN_TRIPS_SQL}) c JOIN ({ACCEPTED_SQL}) a USING (delivery_id) WHERE a.header_ok
"""


def _merge_sql(null_safe: bool) -> str:
    keep = f"NOT EXISTS (SELECT 1 FROM warehouse_trips w WHERE {_key_match('w', 's', null_safe)})"
    return f"""
SELECT {_MAX_ID_SQL} + row_number() OVER (ORDER BY first_seq) AS id, {_COLS_SQL}
FROM (SELECT {_COLS_SQL}, min(seq) AS first_seq FROM ({STAGED_ALL_SQL}) st GROUP BY ALL) s WHERE {keep}
"""


MERGE_TRIPS_SQL = _merge_sql(False)
MERGE_TRIPS_NULL_SAFE_SQL = _merge_sql(True)

NEW_TRIPS_ANTI_JOIN_SQL = f"""
SELECT seq, delivery_id, {_COLS_SQL} FROM ({CLEAN_TRIPS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM warehouse_trips w WHERE {_key_match('w', 's')})
"""

DISTINCT_STAGED_TRIPS_SQL = f"SELECT {_COLS_SQL}, count(*) AS n FROM ({CLEAN_TRIPS_SQL}) c GROUP BY ALL"

MERGE_WEEKLY_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM weekly_area_counts)
         + row_number() OVER (ORDER BY region ASC NULLS FIRST, weekofyear ASC NULLS FIRST, count ASC NULLS FIRST) AS id,
       region, weekofyear, count
FROM (SELECT DISTINCT region, weekofyear, count FROM ({NEW_WEEKLY_ROWS_SQL}) n) d
"""

ASSIGN_TRIP_IDS_SQL = f"""
SELECT seq, {_MAX_ID_SQL} + row_number() OVER (ORDER BY seq) AS id FROM ({CLEAN_TRIPS_SQL}) c
"""

UNION_DELIVERIES_SQL = CLEAN_TRIPS_SQL

EXPORT_CLEAN_TRIPS_CSV_SQL = f"SELECT {_COLS_SQL} FROM ({CLEAN_TRIPS_SQL}) c"


def backfill_sql(deliveries_sql: str = "SELECT * FROM deliveries") -> str:
    """Trips appended when the given deliveries load one after another in arrival order."""
    return f"""
WITH acc AS (
  SELECT d.delivery_id, row_number() OVER (ORDER BY d.arrived_at, d.delivery_id) AS pos
  FROM ({deliveries_sql}) d JOIN ({VALIDATE_DELIVERY_HEADERS_SQL}) h USING (delivery_id) WHERE h.header_ok
), s AS (
  SELECT c.delivery_id, acc.pos, {', '.join('c.' + x for x in _COLS)}, min(c.seq) AS first_seq
  FROM ({CLEAN_TRIPS_SQL}) c JOIN acc USING (delivery_id) GROUP BY ALL
), firsts AS (
  SELECT * FROM (SELECT *, min(pos) OVER (PARTITION BY {', '.join(_KEY)}) AS first_pos FROM s
                 WHERE NOT ({_KEY_NULL_SQL})) f
  WHERE pos = first_pos
), app AS (
  SELECT delivery_id, pos, first_seq, {_COLS_SQL} FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM warehouse_trips w WHERE {_key_match('w', 'f')})
  UNION ALL
  SELECT delivery_id, pos, first_seq, {_COLS_SQL} FROM s WHERE {_KEY_NULL_SQL}
)
SELECT delivery_id, {_MAX_ID_SQL} + row_number() OVER (ORDER BY pos, first_seq) AS id, {_COLS_SQL}
FROM app
"""


BACKFILL_DELIVERIES_SQL = backfill_sql()

RESUME_AFTER_STOP_SQL = f"""
SELECT delivery_id, {_COLS_SQL} FROM ({backfill_sql(
    "SELECT * FROM deliveries WHERE delivery_id NOT IN "
    "(SELECT delivery_id FROM load_runs WHERE status = 'success')")}) b
"""

NEXT_PENDING_SQL = f"""
SELECT coalesce((SELECT delivery_id FROM ({PENDING_DELIVERIES_SQL}) p WHERE queue_pos = 1),
                (SELECT delivery_id FROM deliveries ORDER BY arrived_at DESC, delivery_id DESC LIMIT 1))
"""

INGEST_DELIVERY_SQL = f"""
SELECT id, {_COLS_SQL} FROM ({backfill_sql(f"SELECT * FROM deliveries WHERE delivery_id = ({NEXT_PENDING_SQL})")}) b
"""

INGEST_AUDIT_SQL = f"""
WITH acc AS ({ACCEPTED_SQL}),
rd AS (SELECT delivery_id, count(*) AS n FROM trip_rows GROUP BY 1),
dd AS (SELECT delivery_id, count(*) AS n FROM ({FIRST_LINES_SQL}) f GROUP BY 1),
rj AS (SELECT delivery_id, count(*) AS n FROM ({QUARANTINE_BAD_ROWS_SQL}) q GROUP BY 1),
sg AS (SELECT delivery_id, count(*) AS n FROM ({CLEAN_TRIPS_SQL}) c GROUP BY 1),
ap AS (SELECT delivery_id, count(*) AS n FROM ({BACKFILL_DELIVERIES_SQL}) b GROUP BY 1),
wk AS (SELECT delivery_id, count(*) AS n FROM ({STAGED_WEEKLY_COUNTS_SQL}) w GROUP BY 1)
SELECT acc.delivery_id, acc.file_name, CASE WHEN acc.header_ok THEN 'loaded' ELSE 'rejected' END AS status,
  coalesce(rd.n, 0) AS lines_read,
  CASE WHEN acc.header_ok THEN coalesce(dd.n, 0) ELSE 0 END AS after_dedup,
  CASE WHEN acc.header_ok THEN coalesce(rj.n, 0) ELSE 0 END AS rejected,
  CASE WHEN acc.header_ok THEN coalesce(sg.n, 0) ELSE 0 END AS staged,
  CASE WHEN acc.header_ok THEN coalesce(ap.n, 0) ELSE 0 END AS trips_appended,
  CASE WHEN acc.header_ok THEN coalesce(wk.n, 0) ELSE 0 END AS weekly_rows
FROM acc LEFT JOIN rd USING (delivery_id) LEFT JOIN dd USING (delivery_id) LEFT JOIN rj USING (delivery_id)
  LEFT JOIN sg USING (delivery_id) LEFT JOIN ap USING (delivery_id) LEFT JOIN wk USING (delivery_id)
"""

# True weekly totals of the warehouse trips (the rows rebuild_weekly_counts writes).
REBUILT_WEEKLY_TOTALS_SQL = REBUILD_WEEKLY_COUNTS_SQL

STAGE_DELIVERY_FILES_SQL = f"""
SELECT strftime(CAST(d.arrived_at AS DATE), '%m_%d_%Y') AS load_date, {', '.join('c.' + x for x in _COLS)}
FROM ({CLEAN_TRIPS_SQL}) c JOIN deliveries d USING (delivery_id)
WHERE c.delivery_id = ({NEXT_PENDING_SQL})
"""

#: The keys that parallel loads append. How many deliveries hold one, and which ids they get, depends on the jobs' order.
PARALLEL_KEYS_SQL = f"SELECT DISTINCT {', '.join(_KEY)} FROM ({BACKFILL_DELIVERIES_SQL}) b"

COMPACT_WAREHOUSE_SQL = f"""
SELECT CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS trips, count(DISTINCT delivery_id) AS deliveries FROM (
  SELECT datetime, NULL AS delivery_id FROM warehouse_trips UNION ALL SELECT datetime, delivery_id FROM ({BACKFILL_DELIVERIES_SQL}) b) t
GROUP BY 1
"""
