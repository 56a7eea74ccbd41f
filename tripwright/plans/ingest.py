"""Loading delivered files into the warehouse.

One code path serves a single delivery, a catch-up of many deliveries and a
resume after a stop. For a set of deliveries taken in arrival order the
result equals loading them one after another:

* lines of each accepted delivery are deduplicated (first line per raw key),
  validated (rejects go to the quarantine table) and staged;
* a staged trip whose key has no NULL is appended when the warehouse lacks
  the key and no earlier delivery of the set staged it; every distinct row of
  the first delivery holding the key is appended, whatever its source;
* a staged trip with a NULL key column never matches, so it is appended once
  for every delivery staging it (null_safe=True matches NULL to NULL);
* weekly partial counts follow the same rule on (region, week, count);
* one audit row per delivery records the row counts of every step.

All of it becomes visible at once, by a commit after the last write. If another
load committed in the meantime, what it added is taken into account first, so
loads may run at the same time.

"Earliest delivery per key" is a rank-1 filter, of which every map task does
its part before the shuffle: no delivery is processed in a driver loop, and of a
key that many deliveries repeat only the first rows of each map task are gathered. Intermediate results are written as tables (staging, appended rows)
and read back, which cuts lineage and makes every step restartable.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.operators import clean, merge, weekly
from tripwright.operators.ids import number_places, with_places
from tripwright.operators.quality import arrival_order, validate_delivery_headers
from tripwright.plans.warehouse import AUDIT_SCHEMA, COMPRESSION, RUN_COL, STAGED_WEEKLY_SCHEMA, Snapshot, Warehouse, month_of, side_by_side, trip_month
from tripwright.schemas import TRIP_COLS, TRIP_KEY, WEEKLY_KEY
from tripwright.sources.files import exists, list_names, move, read_text, write_new
from tripwright.sources.staging import load_date_stamp


@dataclass
class LoadResult:
    """Tables written by one load run, read back."""

    appended_trips: DataFrame    # delivery_id, id and the seven trip columns
    appended_weekly: DataFrame   # delivery_id, id, region, weekofyear, count
    audit: DataFrame             # one row per delivery of the run
    run_tag: str
    staged_weekly: DataFrame     # delivery_id, region, weekofyear, count
    compared: tuple[int, int] | None = None  # loaded trips in the folders it compared with, and in the whole warehouse


def accepted_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries with their arrival position and header verdict."""
    checked = validate_delivery_headers(deliveries).select("delivery_id", "header_ok")
    return arrival_order(deliveries.select("delivery_id", "file_name", "arrived_at")).join(checked, "delivery_id")


def first_holder(staged: DataFrame, key: list[str]) -> DataFrame:
    """Rows of `staged` that belong to the earliest delivery holding their key (NULL equal to NULL)."""
    place = F.rank().over(Window.partitionBy(*key).orderBy("arrival_pos"))
    return staged.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def _any_null(cols: list[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def trips_in_arrival_order(staged: DataFrame, warehouse: DataFrame, null_safe: bool = False,
                           probe: bool = False, alone: bool = False) -> DataFrame:
    """Trips appended when the deliveries in `staged` load one after another.

    staged: clean trips with seq, delivery_id and arrival_pos. Returns
    delivery_id, arrival_pos, the seven trip columns and first_seq, the
    first line (lowest seq) of the delivery that carried the row.
    alone: all staged trips are of one delivery, so none comes before another.
    """
    def firsts_of(trips: DataFrame) -> DataFrame:
        return rows(trips if alone else first_holder(trips, TRIP_KEY))

    def rows(trips: DataFrame) -> DataFrame:
        return trips.groupBy("delivery_id", "arrival_pos", *TRIP_COLS).agg(F.min("seq").alias("first_seq"))

    if null_safe:
        return merge.absent_keys(firsts_of(staged), warehouse, TRIP_KEY, null_safe=True, probe=probe)
    if alone and probe:
        return merge.without_stored_keys(rows(staged).localCheckpoint(eager=False), warehouse, TRIP_KEY)
    # The trips are dealt out by their key once, which serves all three steps.
    firsts = firsts_of(staged.where(~_any_null(TRIP_KEY)))
    new = merge.without_keys(firsts, warehouse, TRIP_KEY, probe=probe)
    return new.unionByName(rows(staged.where(_any_null(TRIP_KEY))))


def weekly_in_arrival_order(staged_weekly: DataFrame, stored_weekly: DataFrame, alone: bool = False) -> DataFrame:
    """Weekly triples appended when deliveries load one after another.

    staged_weekly: delivery_id, arrival_pos, region, weekofyear, count.
    A triple is appended by the earliest delivery staging it, unless stored.
    alone: all rows are of one delivery.
    """
    complete = staged_weekly.where(~_any_null(WEEKLY_KEY))
    firsts = complete if alone else first_holder(complete, WEEKLY_KEY)
    new = merge.new_weekly_rows(firsts, stored_weekly)
    return new.select("delivery_id", "arrival_pos", *WEEKLY_KEY).distinct()


def staged_months(staged: DataFrame) -> list[str | None]:
    """The distinct trip months ('yyyy-MM', None for no time) of staged trips.

    At most one value per calendar month the data spans, so it is a small
    list on the driver whatever the data volume.
    """
    return [r[0] for r in staged.select(trip_month().alias("m")).distinct().collect()]


def stage(rows: DataFrame, path: str, max_rows: int = 100_000) -> DataFrame:
    """Replace the staging table at `path` with `rows`, as files of today's date of at most `max_rows` rows; read it back."""
    (rows.withColumn("load_date", F.lit(load_date_stamp(dt.date.today()))).write.mode("overwrite").option("compression", COMPRESSION)
     .option("maxRecordsPerFile", max_rows).partitionBy("load_date").parquet(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


#: Up to so many stored trips, a small load compares with all of its months rather than look for the folders that matter.
FEW_STORED = 1_000_000
#: Up to so many staged trips, a small load puts its new rows in order in one task.
ONE_TASK = 100_000


def load_deliveries(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, wh: Warehouse,
                    null_safe: bool = False, probe: bool = False, run: str | None = None,
                    batch_id: int | None = None, keep_work: bool = False, staging: str = "staging",
                    moves: list[tuple[str, str]] | None = None, on_stage: Callable[[str], None] = lambda stage: None) -> LoadResult:
    """Load the given deliveries (raw lines + delivery rows) into `wh`, in arrival order.

    lines: seq, delivery_id, line_no and the five raw text fields.
    probe=True suits a small load, such as one file, against a large warehouse (see merge.absent_keys). Its time is
    mostly the fixed cost of jobs, so what is read again stays with the executors and is not written, and independent steps run side by side.
    run names the load run; a run that committed is not done again when it is repeated.
    Its intermediate tables are removed at the end unless keep_work is set.
    staging: folder of the staging tables, which the load replaces. Loads that
    run at the same time need one each.
    moves: files to move, as (from, to), once the load has committed.
    on_stage is called after each stage: stage, merge_trips, merge_weekly, archive (after every few files).
    """
    if run is not None and f"{RUN_COL}={run}" in wh.snapshot(spark).of("audit"):
        finish_moves(spark, wh, on_stage)
        return _result(spark, wh, run)
    run = run or uuid.uuid4().hex
    base = wh.begin(spark)

    def keep(rows: DataFrame, name: str) -> DataFrame:
        return rows.localCheckpoint(eager=False) if probe else wh.materialize(spark, rows, run, name)

    # Small, and needed at every step.
    order = spark.createDataFrame(accepted_deliveries(deliveries).toArrow()) if probe else keep(accepted_deliveries(deliveries), "order")
    ok = order.where(F.col("header_ok")).select("delivery_id", "arrival_pos")
    only = order.select("delivery_id", "header_ok", F.unix_micros("arrival_pos.arrived_at").alias("micros")).collect() if probe else []

    def with_arrival(rows: DataFrame) -> DataFrame:
        """The rows of accepted deliveries, with arrival_pos."""
        if len(only) == 1 and only[0]["header_ok"]:  # one file needs no join
            arrived_at = F.timestamp_micros(F.lit(only[0]["micros"])).alias("arrived_at")
            return rows.where(F.col("delivery_id") == only[0]["delivery_id"]).withColumn("arrival_pos", F.struct(arrived_at, "delivery_id"))
        return rows.join(ok, "delivery_id")

    # 1. Deduplicate and validate the lines of accepted files once; the
    #    verdicts are written and read back, which cuts the lineage.
    accepted_lines = with_arrival(lines).drop("arrival_pos") if probe else lines.join(ok.select("delivery_id"), "delivery_id", "left_semi")
    checked = keep(clean.dedup_keep_first(accepted_lines).withColumn("_reason", clean.reject_reason()), "checked")

    # 2. Staging outputs of the run replace the previous staging.
    good = checked.where(F.col("_reason").isNull())
    clean_trips = good.select("seq", "delivery_id", *clean.to_clean_columns(good))
    quarantined = clean.quarantine_lines(checked.drop("_reason"))
    one_task = alone = False  # few staged trips; all of one delivery

    # 3. Trips and weekly rows to append. Only folders of the months that the
    #    staged trips fall in can hold their keys, and of those few do.
    #    Ids follow the order of arrival, then of the lines that carried the trips.
    def find_trips(at: Snapshot, name: str = "") -> tuple[DataFrame, dict[str | None, int], list[str]]:
        """The new trips, how many each month has, and the folders they were compared with."""
        parts = [p for p in at.of("trips") if month_of(p) in months]
        if not probe or any(at.of("trips")[p][1] < 0 for p in parts) or sum(at.of("trips")[p][1] for p in parts) > FEW_STORED:
            parts = wh.parts_to_compare(spark, staged, months, at)
        new = trips_in_arrival_order(staged, wh.trips(spark, months, at, parts), null_safe, probe, alone)
        new = keep(with_places(new, ["arrival_pos", "first_seq"], True, one_task), f"new_trips{name}")
        return new, {r[0]: r[1] for r in new.groupBy(trip_month()).count().collect()}, parts

    def find_weekly(at: Snapshot, name: str = "") -> tuple[DataFrame, int]:
        new = weekly_in_arrival_order(staged_weekly, wh.weekly(spark, at), alone)
        new = keep(with_places(new, ["arrival_pos", *WEEKLY_KEY], True, one_task), f"new_weekly{name}")
        return new, new.count()

    def with_ids(trips: DataFrame, n_trips: int, counts: DataFrame, n_counts: int) -> list[DataFrame]:
        return side_by_side(lambda: number_places(trips, wh.reserve_ids(spark, "trips", n_trips), one_task=one_task),
                            lambda: number_places(counts, wh.reserve_ids(spark, "weekly", n_counts), one_task=one_task))

    def write_staged_weekly() -> None:
        wh.write_run("staged_weekly", staged_weekly.drop("arrival_pos"), run)

    if probe:
        staged = keep(with_arrival(clean_trips), "staged")
        staged_weekly, of_months = side_by_side(
            lambda: keep(with_arrival(weekly.staged_weekly_counts(staged)), "staged_weekly"),
            lambda: staged.groupBy(trip_month()).agg(F.count(F.lit(1)), F.min("arrival_pos"), F.max("arrival_pos")).collect())
        months, one_task = [r[0] for r in of_months], sum(r[1] for r in of_months) <= ONE_TASK
        alone = len({pos for r in of_months for pos in r[2:]}) <= 1
        found_trips, found_weekly, *_ = side_by_side(
            lambda: find_trips(base), lambda: find_weekly(base),
            lambda: stage(staged.drop("arrival_pos"), wh.path(f"{staging}/trips")),
            lambda: stage(staged_weekly, wh.path(f"{staging}/weekly")),
            lambda: wh.write_run("quarantine", quarantined, run), write_staged_weekly)
        on_stage("stage")
    else:
        staged, _ = side_by_side(lambda: stage(clean_trips, wh.path(f"{staging}/trips")).join(ok, "delivery_id"),
                                 lambda: wh.write_run("quarantine", quarantined, run))
        staged_weekly, months = side_by_side(
            lambda: stage(weekly.staged_weekly_counts(staged).join(ok, "delivery_id"), wh.path(f"{staging}/weekly")), lambda: staged_months(staged))
        on_stage("stage")
        found_trips, found_weekly = side_by_side(lambda: find_trips(base), lambda: find_weekly(base))

    held = base.of("trips")
    new_trips, by_month, parts = found_trips
    compared = (sum(held[p][1] for p in parts), sum(n for _, n in held.values()))
    trips, counts = with_ids(new_trips, sum(by_month.values()), *found_weekly)
    if moves:
        plan_moves(spark, wh, run, moves)
    tries = 0
    while True:
        now = wh.snapshot(spark)
        if now.version == base.version:
            def write_trips() -> None:
                rows = trips.select("delivery_id", "id", *TRIP_COLS)
                if probe:
                    wh.write_few_trips(rows, run, one_task)
                else:
                    wh.write_trips(rows, run)
                on_stage("merge_trips")

            def write_weekly() -> None:
                wh.write_run("weekly", counts.select("delivery_id", "id", *WEEKLY_KEY), run)

            def write_audit() -> None:
                wh.write_run("audit", audit_rows(lines, order, checked, staged_weekly, new_trips, run, batch_id), run)

            if probe:
                side_by_side(write_trips, write_weekly, write_audit)
            else:
                write_trips()
                side_by_side(write_weekly, write_staged_weekly, write_audit)
            on_stage("merge_weekly")
            if wh.commit(spark, run, base, counted=by_month):
                break
            now = wh.snapshot(spark)
        # Another load committed. Only what it added is compared, unless it took something away.
        # Rows that are left keep their ids, so they need not be put in order again.
        tries, added = tries + 1, now.later_than(base)
        if added is None:
            (new_trips, by_month, _), found_weekly = side_by_side(lambda: find_trips(now, f"_{tries}"), lambda: find_weekly(now, f"_{tries}"))
            trips, counts = with_ids(new_trips, sum(by_month.values()), *found_weekly)
        else:
            stored = wh.trips(spark, months, added, wh.parts_to_compare(spark, staged, months, added))
            left = merge.absent_keys(trips, stored, TRIP_KEY, null_safe=null_safe, probe=probe)
            trips = new_trips = keep(left, f"new_trips_{tries}")
            by_month = {r[0]: r[1] for r in trips.groupBy(trip_month()).count().collect()}
            counts = keep(merge.new_weekly_rows(counts, wh.weekly(spark, added)), f"new_weekly_{tries}")
        base = now

    finish_moves(spark, wh, on_stage)
    if not keep_work:
        wh.remove_work(spark, run)
    return replace(_result(spark, wh, run), compared=compared)


def _result(spark: SparkSession, wh: Warehouse, run: str) -> LoadResult:
    return LoadResult(wh.appended_trips(spark, run), wh.appended_weekly(spark, run), wh.run_rows(spark, "audit", AUDIT_SCHEMA, run), run,
                      wh.run_rows(spark, "staged_weekly", STAGED_WEEKLY_SCHEMA, run))


#: Files moved at a time.
MOVED_AT_ONCE = 4


def plan_moves(spark: SparkSession, wh: Warehouse, run: str, moves: list[tuple[str, str]]) -> None:
    """Write down which files move once `run` has committed, so that a stop in between leaves none behind."""
    write_new(spark, wh.path(f"moves/{run}.json"), json.dumps(moves))


def finish_moves(spark: SparkSession, wh: Warehouse, on_stage: Callable[[str], None] = lambda stage: None) -> None:
    """Move the files of all runs that committed; a list of moves is emptied when all are made."""
    waiting = {name: moves for name in list_names(spark, wh.path("moves"))
               if not exists(spark, wh.path(f"moves-done/{name}")) and (moves := json.loads(read_text(spark, wh.path(f"moves/{name}"))))}
    if not waiting:
        return
    runs = [name.removesuffix(".json") for name in waiting]
    committed = {r[0] for r in wh.audit(spark).where(F.col("run_tag").isin(runs)).select("run_tag").distinct().collect()}
    with ThreadPoolExecutor(MOVED_AT_ONCE) as pool:
        for name, run in zip(waiting, runs):
            if run in committed:
                for i in range(0, len(waiting[name]), MOVED_AT_ONCE):
                    list(pool.map(lambda pair: exists(spark, pair[0]) and move(spark, *pair), waiting[name][i:i + MOVED_AT_ONCE]))
                    on_stage("archive")
                write_new(spark, wh.path(f"moves-done/{name}"), "")


def audit_rows(lines: DataFrame, order: DataFrame, checked: DataFrame, staged_weekly: DataFrame,
               appended: DataFrame, tag: str, batch_id: int | None) -> DataFrame:
    """Per delivery of the run: row counts after each ingest step.

    All steps are counted in one aggregation, so the join only sees the
    (small) delivery list. Checked lines are read once: those without a reason were staged.
    """
    rejected = F.when(F.col("_reason").isNull(), "staged").otherwise("rejected")
    steps = [(lines, F.lit("lines_read")), (checked, rejected), (appended, F.lit("trips_appended")), (staged_weekly, F.lit("weekly_rows"))]
    passed = reduce(DataFrame.unionAll, [rows.select("delivery_id", step.alias("step")) for rows, step in steps])
    counts = (passed.groupBy("delivery_id").agg(*[F.count_if(F.col("step") == step).alias(step) for step in
                                                  ("lines_read", "rejected", "staged", "trips_appended", "weekly_rows")])
              .withColumn("after_dedup", F.col("rejected") + F.col("staged")))
    out = order.select("delivery_id", "file_name", "header_ok").join(counts, "delivery_id", "left")
    ok = F.col("header_ok")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    def after(c: str):
        return F.when(ok, z(c)).otherwise(F.lit(0).cast("bigint"))

    return out.select(F.lit(tag).alias("run_tag"), "delivery_id", "file_name",
                      F.when(ok, F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
                      z("lines_read").alias("lines_read"), after("after_dedup").alias("after_dedup"),
                      after("rejected").alias("rejected"), after("staged").alias("staged"),
                      after("trips_appended").alias("trips_appended"), after("weekly_rows").alias("weekly_rows"),
                      F.lit(batch_id).cast("bigint").alias("batch_id"))


def load_inbox(spark: SparkSession, inbox: str, wh: Warehouse, null_safe: bool = False,
               archive_dir: str | None = None) -> LoadResult:
    """Load every delivered file in an inbox folder in one run, in arrival (modification time) order.

    The same reading and header binding as the ingest stream; the result
    equals streaming the files one per micro-batch. With archive_dir, the
    files are moved there once all is committed, so the next run finds only new ones.
    """
    finish_moves(spark, wh)
    run = uuid.uuid4().hex
    lines, deliveries = read_delivered(spark, inbox, wh, run)
    moves = archive_moves(inbox, archive_dir, deliveries) if archive_dir else None
    return load_deliveries(spark, lines, deliveries, wh, null_safe=null_safe, run=run, moves=moves)


def read_delivered(spark: SparkSession, inbox: str, wh: Warehouse, run: str,
                   done: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(lines, deliveries) of the files in an inbox folder, without the deliveries in `done` (delivery_id)."""
    from tripwright.streaming.inbox import bind_by_header, empty_files, number_lines, read_inbox_once

    def outstanding(df: DataFrame) -> DataFrame:
        return df if done is None else df.join(done, "delivery_id", "left_anti")

    raw = wh.materialize(spark, outstanding(number_lines(read_inbox_once(spark, inbox))), run, "raw")
    lines, deliveries = bind_by_header(raw)
    empty = wh.materialize(spark, outstanding(empty_files(spark, inbox)), run, "empty")
    return lines, wh.materialize(spark, deliveries.unionByName(empty), run, "deliveries")


def archive_moves(inbox: str, archive_dir: str, deliveries: DataFrame) -> list[tuple[str, str]]:
    """From where to where the files of `deliveries` move: each into its delivery's folder of the archive."""
    parts = [f"delivery_id={r['delivery_id']}/{r['file_name']}" for r in deliveries.select("delivery_id", "file_name").collect()]
    return [(f"{inbox.rstrip('/')}/{part}", f"{archive_dir.rstrip('/')}/{part}") for part in parts]
