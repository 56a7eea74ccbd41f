"""The warehouse and staging tables that loads write, and what readers see of them.

The warehouse tables are Parquet datasets. A load run writes folders of its
own, and a last small file, the next version of the commit log, makes all of
them part of the tables at once. Readers take the folders that the newest
version names, so a load that stops half-way shows nothing, and one that
replaces folders (a correction, a compaction) never disturbs readers that
began before. A table may also include read-only seed datasets (an existing
warehouse that the loads continue).
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.operators.reports import latest_per_source, merge_pairs
from tripwright.schemas import TRIP_KEY, WAREHOUSE_TRIP_SCHEMA, WAREHOUSE_WEEKLY_SCHEMA
from tripwright.sources.files import list_files, list_names, read_text, remove, write_new

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_tag", T.StringType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("lines_read", T.LongType()),
    T.StructField("after_dedup", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("staged", T.LongType()),
    T.StructField("trips_appended", T.LongType()),
    T.StructField("weekly_rows", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("delivery_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("batch_id", T.LongType()),
    T.StructField("stage", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()), T.StructField("finished_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("delivery_id", T.LongType()),
    T.StructField("line_no", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("region", T.StringType()), T.StructField("raw_datetime", T.StringType()),
    T.StructField("datasource", T.StringType()),
])


RUN_COL = "load_run"
MONTH_COL = "trip_month"


#: Trips with the delivery that appended each.
DELIVERED_TRIPS = T.StructType([T.StructField("delivery_id", T.LongType()), *WAREHOUSE_TRIP_SCHEMA.fields])
#: Weekly counts of each delivery, as staged.
STAGED_WEEKLY_SCHEMA = T.StructType([T.StructField("delivery_id", T.LongType()), T.StructField("region", T.StringType()),
                                     T.StructField("weekofyear", T.IntegerType()), T.StructField("count", T.LongType())])
#: Latest trip time and number of trips by region and source.
PAIRS = T.StructType([T.StructField("region", T.StringType()), T.StructField("datasource", T.StringType()),
                      T.StructField("latest", T.TimestampNTZType()), T.StructField("n", T.LongType())])
#: A hash of each trip's key, so that a load finds the folders it has to compare with.
KEYS = T.StructType([T.StructField("key", T.LongType())])
#: How a folder names the month of trips without a time.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def trip_month(c: str = "datetime") -> F.Column:
    """'yyyy-MM' of a trip time (NULL for a NULL time): the warehouse's second partition key."""
    return F.date_format(F.col(c), "yyyy-MM")


def key_hash() -> F.Column:
    """A hash of the trip key, the same for equal keys, also where NULL counts as equal to NULL."""
    return F.xxhash64(*TRIP_KEY)


def month_of(part: str) -> str | None:
    """The trip month of a folder of the trips table."""
    month = part.rpartition(f"{MONTH_COL}=")[2]
    return None if month == NO_MONTH else month


def in_months(months: list[str | None], c: str = "datetime") -> F.Column:
    """Rows whose time falls in one of `months` ('yyyy-MM'; None stands for a NULL time).

    One list of months, and one range from the first to the last that Parquet
    scans can use to skip row groups: the filter stays flat for any number of months.
    """
    named = sorted(m for m in months if m is not None)
    out = F.col(c).isNull() if None in months else F.lit(False)
    if named:
        first, last = (F.lit(f"{m}-01 00:00:00").cast("timestamp_ntz") for m in (named[0], named[-1]))
        within = (F.col(c) >= first) & (F.col(c) < last + F.expr("INTERVAL 1 MONTH"))
        out = out | (within & trip_month(c).isin(named))
    return out


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def _with_run(schema: T.StructType) -> T.StructType:
    return T.StructType([*_nullable(schema).fields, T.StructField(RUN_COL, T.StringType(), True)])


def _with_run_month(schema: T.StructType) -> T.StructType:
    return T.StructType([*_with_run(schema).fields, T.StructField(MONTH_COL, T.StringType(), True)])


def footer_scan(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet scan through the V2 reader, whose MIN / MAX / COUNT are answered from footers.

    The files' own schema is used (a declared schema makes pushed aggregates
    pick statistics by position), and partition values stay text. The scan
    belongs to a session of its own, so its settings touch no other query.
    """
    own = spark.newSession()
    sources = own.conf.get("spark.sql.sources.useV1SourceList").split(",")
    own.conf.set("spark.sql.sources.useV1SourceList", ",".join(x for x in sources if x.strip().lower() != "parquet"))
    own.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    own.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return _read(own, path, None)


def _read(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as err:
        # A table whose rows were all taken out has folders but no files.
        if not any(m in str(err) for m in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            raise
        return None


#: Tables whose folders count once a version of the commit log names them. The others are visible as written.
COMMITTED = ("trips", "source_pairs", "trip_keys", "weekly", "audit", "quarantine")
#: Tables with a folder for each folder of trips; they come and go with those.
SUMMARIES = ("source_pairs", "trip_keys")
#: Stands for a table's seed datasets among the folders that a version leaves out.
SEEDS = "seeds"


#: How tables are stored: trips are mostly digits, which take about half the room of Parquet's default this way.
COMPRESSION = "zstd"


def side_by_side(*steps: Callable[[], Any]) -> list[Any]:
    """The results of independent jobs, run at the same time: small ones mostly wait for the scheduler."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [started.result() for started in [pool.submit(step) for step in steps]]


@dataclass(frozen=True)
class Snapshot:
    """One version of the commit log.

    parts: by table, the folders it consists of, each with its numbers of files and rows (-1: not counted).
    dropped: by table, whether its seeds were replaced.
    """

    version: int
    parts: dict[str, dict[str, list[int]]]
    without_seeds: list[str]

    def of(self, table: str) -> dict[str, list[int]]:
        return self.parts.get(table, {})

    def later_than(self, other: Snapshot) -> Snapshot | None:
        """Only what this version has and `other` lacks; None if anything of `other` is gone."""
        if self.without_seeds != other.without_seeds or any(not other.of(t).keys() <= self.of(t).keys() for t in other.parts):
            return None
        new = {t: {p: n for p, n in found.items() if p not in other.of(t)} for t, found in self.parts.items()}
        return Snapshot(self.version, new, list(COMMITTED))


@dataclass
class Warehouse:
    """Warehouse, staging, quarantine and audit tables under one root folder.

    The tables in COMMITTED change only by `commit`. Every load run writes into
    folders named after it, `load_run=<run>`, trips also by trip month. A run
    that is repeated before it committed replaces its own folders. Seeds are
    read-only datasets of an existing warehouse that the tables continue.
    """

    root: str
    seed_trips: list[str] = field(default_factory=list)
    seed_weekly: list[str] = field(default_factory=list)
    _made: set[str] = field(default_factory=set, repr=False)  # folders that this object wrote
    _replaced: list[str] = field(default_factory=list, repr=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def trips_dir(self) -> str:
        return self.path("trips")

    # The commit log.

    def snapshot(self, spark: SparkSession) -> Snapshot:
        """The newest version of the tables. A warehouse without a commit log holds all folders that lie there."""
        names = list_names(spark, self.path("versions"))
        if names:
            found = json.loads(read_text(spark, self.path(f"versions/{names[-1]}")))
            return Snapshot(int(names[-1].partition(".")[0]), found["parts"], found["without_seeds"])
        return Snapshot(0, {table: self._written(spark, table) for table in COMMITTED}, [])

    def begin(self, spark: SparkSession) -> Snapshot:
        """The newest version; makes the first one, so that what is written from now on waits for its commit."""
        now = self.snapshot(spark)
        if now.version == 0:
            self._publish(spark, Snapshot(1, now.parts, now.without_seeds))
            now = self.snapshot(spark)
        return now

    def _publish(self, spark: SparkSession, new: Snapshot) -> bool:
        text = json.dumps({"parts": new.parts, "without_seeds": new.without_seeds})
        return write_new(spark, self.path(f"versions/{new.version:012d}.json"), text)

    def commit(self, spark: SparkSession, run: str, base: Snapshot | None = None, drop: dict[str, list[str]] | None = None,
               counted: dict[str | None, int] | None = None) -> bool:
        """Make what `run` wrote part of the tables, in place of the parts in `drop`; all at once.

        The summaries of dropped folders of trips go with them.
        False, and nothing changes, if another commit came after `base`, or took away a part to be dropped.
        counted: how many trips of each month the run wrote, if the caller knows.
        """
        written, drop = {table: self._written(spark, table, run, counted) for table in COMMITTED}, drop or {}
        while True:
            now = self.snapshot(spark)
            gone = [p for table, parts in drop.items() for p in parts if p != SEEDS and p not in now.of(table)]
            if gone or (base is not None and now.version != base.version):
                return False
            left_out = drop | {t: [p for p in drop.get("trips", ()) if p in now.of(t)] for t in SUMMARIES}
            parts = {t: {p: n for p, n in now.of(t).items() if p not in left_out.get(t, ())} | written[t] for t in COMMITTED}
            seedless = sorted({*now.without_seeds, *(t for t, dropped in drop.items() if SEEDS in dropped)})
            if self._publish(spark, Snapshot(now.version + 1, parts, seedless)):
                self._replaced += [f"{self.path(t)}/{p}" for t, dropped in left_out.items() for p in dropped if p != SEEDS]
                return True

    def _written(self, spark: SparkSession, table: str, run: str = "*", counted: dict[str | None, int] | None = None) -> dict[str, list[int]]:
        """The folders that a run (or any) wrote to a table, with their numbers of files and rows."""
        by_month = table in ("trips", *SUMMARIES)
        depth = f"{RUN_COL}={run}/*/*" if by_month else f"{RUN_COL}={run}/*"
        files: dict[str, int] = {}
        for path in list_files(spark, f"{self.path(table)}/{depth}", whole=True):
            folder = "/".join(path.split("/")[-3 if by_month else -2:-1])
            files[folder] = files.get(folder, 0) + 1
        rows: dict[str, int] = {}
        if table == "trips" and counted is not None:
            rows = {f"{RUN_COL}={run}/{MONTH_COL}={month or NO_MONTH}": n for month, n in counted.items()}
        elif table == "trips" and files:  # the summary has a few rows for each folder
            pairs = self._read_parts(spark, "source_pairs", list(files), _with_run_month(PAIRS))
            rows = {f"{RUN_COL}={r[0]}/{MONTH_COL}={r[1] or NO_MONTH}": r[2] for r in
                    pairs.groupBy(RUN_COL, MONTH_COL).agg(F.sum("n")).collect()}
        return {folder: [n, rows.get(folder, -1)] for folder, n in files.items()}

    def remove_replaced(self, spark: SparkSession) -> list[str]:
        """Remove the folders that commits of this object replaced and that it wrote itself; return the others.

        Call it once no reader that began before those commits is left.
        """
        for folder in [f for f in self._replaced if f in self._made or f.rpartition("/")[0] in self._made]:
            remove(spark, folder)
            self._replaced.remove(folder)
        return list(self._replaced)

    def reserve_ids(self, spark: SparkSession, table: str, n: int) -> int:
        """Set n ids aside for the caller alone; return the id before the first. No two writers get the same ones."""
        folder = self.path(f"ids/{table}")
        while True:
            names = list_names(spark, folder)
            last = int(read_text(spark, f"{folder}/{names[-1]}")) if names else self.max_id(spark, table)
            if write_new(spark, f"{folder}/{len(names) + 1:012d}.txt", str(last + n)):
                return last

    def max_id(self, spark: SparkSession, table: str) -> int:
        """Largest id in `trips` or `weekly` (0 when empty), from Parquet footers.

        The scans are built with the V2 Parquet reader, which answers MAX
        from each file's column statistics instead of reading the id column.
        """
        seeds = {"trips": self.seed_trips, "weekly": self.seed_weekly}[table]
        scans = [footer_scan(spark, path) for path in [*seeds, self.path(table)]]
        values = [df.agg(F.max("id")).first()[0] for df in scans if df is not None]
        return int(max((v for v in values if v is not None), default=0))

    # Reading.

    def _read_parts(self, spark: SparkSession, name: str, parts: list[str], schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).option("basePath", self.path(name)).parquet(*[f"{self.path(name)}/{p}" for p in sorted(parts)])

    def table(self, spark: SparkSession, name: str, schema: T.StructType, seeds: list[str], at: Snapshot | None = None) -> DataFrame:
        """The rows of a table with its seeds; committed tables as of the version `at` (default: the newest)."""
        own = None
        if name in COMMITTED:
            at = at or self.snapshot(spark)
            seeds = [] if name in at.without_seeds else seeds
            own = self._read_parts(spark, name, list(at.of(name)), _with_run(schema)) if at.of(name) else None
        else:
            own = _read(spark, self.path(name), _with_run(schema))
        frames = [f for f in (_read(spark, p, _nullable(schema)) for p in seeds) if f is not None]
        if own is not None:
            frames.append(own.drop(RUN_COL))
        return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], _nullable(schema))

    def trips(self, spark: SparkSession, months: list[str | None] | None = None, at: Snapshot | None = None,
              parts: list[str] | None = None) -> DataFrame:
        """Warehouse trips (seeds and loaded runs), optionally only those of some trip months or folders.

        A month restriction leaves out whole folders of the loaded runs; on the seeds it
        becomes time-range filters pushed to the Parquet scan.
        """
        return self.all_trips(spark, months, at, parts).drop("delivery_id")

    def weekly(self, spark: SparkSession, at: Snapshot | None = None) -> DataFrame:
        return self.table(spark, "weekly", WAREHOUSE_WEEKLY_SCHEMA, self.seed_weekly, at)

    def all_trips(self, spark: SparkSession, months: list[str | None] | None = None, at: Snapshot | None = None,
                  parts: list[str] | None = None, with_seeds: bool = True) -> DataFrame:
        """Warehouse trips with the delivery that appended each (NULL for the seeds); parts: only these folders."""
        at = at or self.snapshot(spark)
        frames = []
        if with_seeds and "trips" not in at.without_seeds:
            for p in self.seed_trips:
                seed = _read(spark, p, _nullable(WAREHOUSE_TRIP_SCHEMA))
                if seed is not None:
                    if months is not None:
                        seed = seed.where(in_months(months))
                    frames.append(seed.withColumn("delivery_id", F.lit(None).cast("bigint")))
        chosen = [p for p in (at.of("trips") if parts is None else parts) if months is None or month_of(p) in months]
        if chosen:
            frames.append(self._read_parts(spark, "trips", chosen, _with_run_month(DELIVERED_TRIPS)))
        if not frames:
            return spark.createDataFrame([], _nullable(DELIVERED_TRIPS))
        return reduce(DataFrame.unionByName, [f.select(*DELIVERED_TRIPS.names) for f in frames])

    def parts_with(self, spark: SparkSession, at: Snapshot, months: list[str | None], condition: F.Column) -> list[str]:
        """The folders of the trips table, among those of some months, that hold a row for which the condition is true."""
        parts = [p for p in at.of("trips") if month_of(p) in months]
        if not parts:
            return []
        rows = self._read_parts(spark, "trips", parts, _with_run_month(DELIVERED_TRIPS)).where(condition)
        return [f"{RUN_COL}={r[0]}/{MONTH_COL}={r[1] or NO_MONTH}" for r in rows.select(RUN_COL, MONTH_COL).distinct().collect()]

    def parts_to_compare(self, spark: SparkSession, staged: DataFrame, months: list[str | None], at: Snapshot) -> list[str]:
        """The folders of the trips table, among those of some months, that may hold the trip key of a staged row.

        Only the key hashes are read. Folders written before there were any are always among the result.
        """
        parts = [p for p in at.of("trips") if month_of(p) in months]
        indexed = [p for p in parts if p in at.of("trip_keys")]
        if not indexed:
            return parts
        stored = self._read_parts(spark, "trip_keys", indexed, _with_run_month(KEYS))
        hits = stored.join(staged.select(key_hash().alias("key")).distinct(), "key", "left_semi").select(RUN_COL, MONTH_COL).distinct()
        found = {f"{RUN_COL}={r[0]}/{MONTH_COL}={r[1] or NO_MONTH}" for r in hits.collect()}
        return [p for p in parts if p in found or p not in at.of("trip_keys")]

    def appended_trips(self, spark: SparkSession, run: str | None = None) -> DataFrame:
        """Trips the load runs appended (all runs, or what one wrote), with the delivery that appended each."""
        if run is None:
            return self.all_trips(spark, with_seeds=False)
        own = _read(spark, f"{self.trips_dir}/{RUN_COL}={run}", _nullable(DELIVERED_TRIPS))
        return spark.createDataFrame([], _nullable(DELIVERED_TRIPS)) if own is None else own.select(*DELIVERED_TRIPS.names)

    def source_pairs(self, spark: SparkSession) -> DataFrame:
        """region, datasource, latest, n of the whole warehouse, from the summary each load run wrote.

        The summary of the seeds is written on first use.
        """
        at, parts = self.snapshot(spark), []
        if "trips" not in at.without_seeds:
            seeds = self.read_path(spark, self.path("state/seed_pairs"), PAIRS)
            if seeds is None:
                frames = [_read(spark, p, _nullable(WAREHOUSE_TRIP_SCHEMA)) for p in self.seed_trips]
                rows = [latest_per_source(f) for f in frames if f is not None]
                if rows:
                    merge_pairs(*rows).write.mode("overwrite").option("compression", COMPRESSION).parquet(self.path("state/seed_pairs"))
                    seeds = self.read_path(spark, self.path("state/seed_pairs"), PAIRS)
            parts += [seeds] if seeds is not None else []
        if at.of("source_pairs"):
            parts.append(self._read_parts(spark, "source_pairs", list(at.of("source_pairs")), _with_run_month(PAIRS)))
        parts = [f.select("region", "datasource", "latest", "n") for f in parts]
        return merge_pairs(*parts) if parts else latest_per_source(self.trips(spark))

    def appended_weekly(self, spark: SparkSession, run: str | None = None) -> DataFrame:
        """Weekly rows the load runs appended, with the delivery that appended each."""
        schema = T.StructType([T.StructField("delivery_id", T.LongType()), *WAREHOUSE_WEEKLY_SCHEMA.fields])
        return self.table(spark, "weekly", schema, []) if run is None else self.run_rows(spark, "weekly", schema, run)

    def audit(self, spark: SparkSession) -> DataFrame:
        return self.table(spark, "audit", AUDIT_SCHEMA, [])

    def runs(self, spark: SparkSession, seeds: list[str] | None = None) -> DataFrame:
        """The run log: the given seed logs plus the run rows the loads wrote.

        A run that was closed later has a second row, which replaces its open one.
        """
        rows = self.table(spark, "runs", RUNS_SCHEMA, seeds or [])
        last = F.max_by(F.struct(*RUNS_SCHEMA.names), F.coalesce(F.unix_micros("finished_at"), F.lit(-1)))
        return rows.groupBy("run_id").agg(last.alias("run")).select("run.*")

    def quarantine(self, spark: SparkSession, at: Snapshot | None = None) -> DataFrame:
        return self.table(spark, "quarantine", QUARANTINE_SCHEMA, [], at)

    def run_rows(self, spark: SparkSession, name: str, schema: T.StructType, run: str) -> DataFrame:
        """The rows run `run` wrote to table `name` (empty if none)."""
        own = _read(spark, f"{self.path(name)}/{RUN_COL}={run}", _nullable(schema))
        return spark.createDataFrame([], _nullable(schema)) if own is None else own

    def rows_of_others(self, spark: SparkSession, name: str, schema: T.StructType, run: str) -> DataFrame:
        """The rows that all runs but `run` wrote to a table outside COMMITTED."""
        own = _read(spark, self.path(name), _with_run(schema))
        return spark.createDataFrame([], _nullable(schema)) if own is None else own.where(F.col(RUN_COL) != run).drop(RUN_COL)

    def read_path(self, spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The Parquet dataset at `path` (None if it does not exist)."""
        return _read(spark, path, schema)

    def table_rows(self, spark: SparkSession, name: str) -> DataFrame | None:
        """Every row of a table outside COMMITTED with its stored schema (None if never written)."""
        return _read(spark, self.path(name), None)

    # Writing.

    def write_trips(self, rows: DataFrame, run: str) -> None:
        """Write trips (delivery_id, id and the trip columns) into the folders of `run`, by trip month, and their summaries.

        Rows are gathered by month first, and large months split by size, so a
        month gets few files however many tasks made its rows.
        """
        self._write_trips(rows.withColumn(MONTH_COL, trip_month()).hint("rebalance", MONTH_COL), run)

    def write_few_trips(self, rows: DataFrame, run: str, gathered: bool) -> None:
        """write_trips for rows that are cheap to read again, so the summaries need not wait for the written trips.

        gathered: they are in one partition already.
        """
        rows = rows.withColumn(MONTH_COL, trip_month())
        self._write_trips(rows if gathered else rows.hint("rebalance", MONTH_COL), run, rows)

    def _write_trips(self, rows: DataFrame, run: str, source: DataFrame | None = None) -> None:
        for name in ("trips", *SUMMARIES):
            self._made.add(f"{self.path(name)}/{RUN_COL}={run}")

        def write(name: str, rows: DataFrame) -> None:
            rows.write.mode("overwrite").option("compression", COMPRESSION).partitionBy(MONTH_COL).parquet(f"{self.path(name)}/{RUN_COL}={run}")

        if source is None:
            write("trips", rows)
        stored = source if source is not None else _read(rows.sparkSession, f"{self.trips_dir}/{RUN_COL}={run}", T.StructType(
            [*_nullable(DELIVERED_TRIPS).fields, T.StructField(MONTH_COL, T.StringType())]))
        pairs = stored.groupBy(MONTH_COL, "region", "datasource").agg(F.max("datetime").alias("latest"), F.count(F.lit(1)).alias("n"))
        keys = stored.select(MONTH_COL, key_hash().alias("key")).sortWithinPartitions(MONTH_COL, "key")
        side_by_side(lambda: write("source_pairs", pairs.coalesce(1)), lambda: write("trip_keys", keys),
                     *([lambda: write("trips", rows)] if source is not None else []))

    def write_run(self, name: str, rows: DataFrame, run: str) -> None:
        """Write `rows` into the folder of `run` in table `name`, in place of what is there."""
        self._made.add(f"{self.path(name)}/{RUN_COL}={run}")
        rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{self.path(name)}/{RUN_COL}={run}")

    def materialize(self, spark: SparkSession, rows: DataFrame, run: str, name: str) -> DataFrame:
        """Write `rows` to the run's work folder and read them back.

        Used before any step that reads its input more than once (numbering
        rows samples, counts and joins them), so the plan above is computed
        once and the lineage ends at the written table.
        """
        path = self.path(f"work/{run}/{name}")
        rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def remove_work(self, spark: SparkSession, run: str) -> None:
        """Remove the intermediate tables that load run `run` wrote."""
        remove(spark, self.path(f"work/{run}"))

    def compact(self, spark: SparkSession, run: str, rows_per_file: int = 100_000, seeds: bool = True) -> bool:
        """Merge small files of the trips table, so that a month has at most 1 + 2 * rows / rows_per_file of them.

        Only months with more files take part, and of those only folders whose
        files are less than half full on average: what is merged once stays until much is added.
        Seeds are taken over the first time, unless seeds is False. Readers see the same rows before and after.
        False if a correction came in between; then nothing changed.
        """
        at = self.begin(spark)
        months: dict[str | None, list[str]] = {}
        for part in at.of("trips"):
            months.setdefault(month_of(part), []).append(part)
        with_seeds = seeds and "trips" not in at.without_seeds and bool(self.seed_trips)
        small = []
        for parts in months.values():
            files, rows = (sum(at.of("trips")[p][i] for p in parts) for i in range(2))
            if with_seeds or files > 1 + 2 * rows / rows_per_file:
                small += [p for p in parts if at.of("trips")[p][1] < at.of("trips")[p][0] * rows_per_file / 2]
        if not small and not with_seeds:
            return True
        trips = self.all_trips(spark, at=at, parts=small, with_seeds=with_seeds).withColumn(MONTH_COL, trip_month())
        files = trips.groupBy(F.col(MONTH_COL).alias("_month")).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
        dealt = (trips.join(F.broadcast(files), F.col(MONTH_COL).eqNullSafe(F.col("_month")))  # a row for each month
                 .repartition(MONTH_COL, F.pmod(F.xxhash64("id"), F.col("_files"))).sortWithinPartitions(MONTH_COL, "datetime", "id"))
        self._write_trips(dealt.drop("_month", "_files"), run)
        return self.commit(spark, run, drop={"trips": [*small, *([SEEDS] if with_seeds else [])]})

    def register_views(self, spark: SparkSession, suffix: str = "") -> None:
        """Name the tables for SQL: trips_ldw, trips_by_area_ldw, trips_stg, trips_by_area_stg,
        load_audit and quarantine (temporary views of this session)."""
        views = {"trips_ldw": self.trips(spark), "trips_by_area_ldw": self.weekly(spark),
                 "load_audit": self.audit(spark), "quarantine": self.quarantine(spark)}
        for name, folder in (("trips_stg", "staging/trips"), ("trips_by_area_stg", "staging/weekly")):
            staged = _read(spark, self.path(folder), None)
            if staged is not None:
                views[name] = staged
        for name, df in views.items():
            df.createOrReplaceTempView(name + suffix)
