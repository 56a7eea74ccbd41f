"""Session helpers: a SparkSession tuned for the trip jobs, and the shared
checkpoint folder used to cut long lineages."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings the jobs rely on. Timestamps without zone are compared as text-like
# instants, and delivery arrival times are instants, so the session zone only
# affects display; UTC keeps it unambiguous.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoints taken while numbering rows are removed once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tripwright",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above; `conf` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`.

    On a cluster this must be a shared file system. `fallback` is only used
    when the session names none (local runs and tests); it is then set on the
    session so that `DataFrame.checkpoint()` can use it.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback was given")
    if "://" not in fallback:
        os.makedirs(fallback, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write under the shared `spark.checkpoint.dir`.

    Only a local session without the setting gets a new local temporary
    folder (as for scratch_dir); on a cluster the setting is required.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for checkpoints")
    import tempfile
    return checkpoint_dir(spark, tempfile.mkdtemp(prefix="tripwright-checkpoints-"))


def scratch_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder for the intermediate tables of one job run.

    Under the shared `spark.checkpoint.dir` named by the session. Only a
    local session (master `local[...]`, e.g. tests) without that setting
    gets a new local temporary folder; on a cluster the setting is required,
    since executors cannot see a machine-local folder.
    """
    import tempfile
    import uuid

    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return f"{shared.rstrip('/')}/tripwright-{label}-{uuid.uuid4().hex}"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    return tempfile.mkdtemp(prefix=f"tripwright-{label}-")
