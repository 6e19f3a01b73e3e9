"""Publishing result tables without ever exposing a half-written one.

A published table lives in a folder with two parts:

* ``data/run=<run id>/`` holds each complete version, written by one Spark
  job (the run id sorts by publication time);
* ``log/`` gets one row per version, appended only after that version's
  write has committed.

A keyed table may also be kept in parts, by a hash of its key.  Merging then
writes only the parts that it touches, with one log row for each.  The number
of parts grows with the table, so that a few changes touch little of it.

Readers take the newest logged version, or that of every part.  A run that fails or is stopped
before its log row is written leaves the previous version current, and a
rerun simply publishes a new version.  Nothing is overwritten in place, so
publishing is safe to retry.  Old versions stay until ``prune`` is called.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType(), False),
        T.StructField("published_at", T.TimestampNTZType(), False),
        T.StructField("part", T.IntegerType(), True),
        T.StructField("parts", T.IntegerType(), True),
        T.StructField("rows", T.LongType(), True),
    ]
)
#: Least number of parts of a table that is merged by key.  Where Spark's shuffle partitions are a multiple, a task writes one part.
PARTS = 32
#: Rows of a part; a table is divided anew, into twice as many parts or more, when they hold twice as many on average.
PART_ROWS = 100_000
#: Version folders that this process has written, the only ones that it may remove.
_written: set[str] = set()


def new_run_id(prefix: str = "r") -> str:
    """A run id that sorts by creation time and never repeats."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{prefix}{stamp}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, target: str, run_id: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``target``; return its run id."""
    run_id = run_id or new_run_id()
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(f"{target}/data/run={run_id}")
    _written.add(f"{target}/data/run={run_id}")
    _log(spark, target, run_id, [(None, None, None)])
    return run_id


def _log(spark: SparkSession, target: str, run_id: str, parts: list[tuple[int | None, int | None, int | None]]) -> None:
    """Make a run's whole version, or its parts as (part, of how many, rows), current."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = spark.createDataFrame([(run_id, now, *part) for part in parts], LOG_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{target}/log")


def _newest(spark: SparkSession, target: str) -> list[Row]:
    """The newest log row of each part of each division, and of the whole versions."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{target}/log")
        newest = log.groupBy("part", F.coalesce("parts", F.lit(PARTS)).alias("parts"))
        return newest.agg(F.max(F.struct("run", "rows")).alias("newest")).select("part", "parts", "newest.*").collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":  # nothing was published yet
            return []
        raise


def latest_run(spark: SparkSession, target: str) -> str | None:
    """Run id of the newest published version, or None if nothing is published."""
    return max((row.run for row in _newest(spark, target)), default=None)


@dataclass(frozen=True)
class Division:
    """The folders of a table's current rows: one for None, or one for each of ``parts`` parts that has rows."""

    folders: dict[int | None, str]
    parts: int
    rows: int


def _current(spark: SparkSession, target: str) -> Division:
    newest = _newest(spark, target)
    whole = max((row.run for row in newest if row.part is None), default="")
    divided = [row for row in newest if row.part is not None and row.run > whole]
    if not divided:
        return Division({None: f"{target}/data/run={whole}"} if whole else {}, 0, 0)
    parts = max(divided, key=lambda row: row.run).parts
    held = [row for row in divided if row.parts == parts and row.rows != 0]
    return Division({row.part: f"{target}/data/run={row.run}/part={row.part}" for row in held}, parts, sum(row.rows or 0 for row in held))


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The current version of a published table."""
    current = _current(spark, target)
    if current.folders:
        return spark.read.parquet(*current.folders.values())
    if current.parts:  # all rows were removed; any part written before has the columns
        return spark.read.parquet(f"{target}/data").drop("run", "part").limit(0)
    raise FileNotFoundError(f"nothing has been published at {target}")


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.hash(key), F.lit(parts)).cast("int")


def _touched(changes: DataFrame, key: str, parts: int) -> set[int]:
    return {row.part for row in changes.select(_part(key, parts).alias("part")).distinct().collect()}


def rows_beside(changes: DataFrame, target: str, key: str) -> DataFrame | None:
    """The published rows in the parts which the keys of ``changes`` fall into, None if there are none."""
    spark = changes.sparkSession
    current = _current(spark, target)
    folders = current.folders
    if current.parts:
        touched = _touched(changes, key, current.parts)
        folders = {part: folder for part, folder in folders.items() if part in touched}
    return spark.read.parquet(*folders.values()) if folders else None


def merge_published(
    changes: DataFrame, target: str, key: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame], run_id: str | None = None
) -> None:
    """Merge ``changes`` into the table at ``target``, writing only the parts that they touch.

    ``merge`` gets the published rows of these parts (None if there are none)
    and the changes, and returns the rows that these parts hold from now on.
    A table published as a whole is divided into parts by its first merge, and
    one that has outgrown its parts is divided anew.
    """
    spark = changes.sparkSession
    if changes.isEmpty():
        if latest_run(spark, target) is None:
            publish(merge(None, changes), target, run_id)
        return
    current = _current(spark, target)
    parts, folders = current.parts, current.folders
    if not parts or current.rows > 2 * PART_ROWS * parts:
        rows = current.rows or (spark.read.parquet(folders[None]) if folders else changes).count()
        parts = max(PARTS, 2 ** math.ceil(math.log2(max(rows / PART_ROWS, 1))))
        touched = set(range(parts))
    else:
        touched = _touched(changes, key, parts)
        folders = {part: folder for part, folder in folders.items() if part in touched}
    merged = merge(spark.read.parquet(*folders.values()) if folders else None, changes).withColumn("part", _part(key, parts))
    run_id = run_id or new_run_id()
    folder = f"{target}/data/run={run_id}"
    merged.write.partitionBy("part").parquet(folder)
    held = {row.part: row["count"] for row in spark.read.schema(merged.schema).parquet(folder).groupBy("part").count().collect()}
    _log(spark, target, run_id, [(part, parts, held.get(part, 0)) for part in sorted(touched)])


def versions(spark: SparkSession, target: str) -> list[str]:
    """Folders of the whole versions still stored at ``target``, the newest first."""
    runs = spark.read.schema(LOG_SCHEMA).parquet(f"{target}/log").where("part is null").select("run").distinct().collect()
    folders = [f"{target}/data/run={run}" for run in sorted((row.run for row in runs), reverse=True)]
    return [folder for folder in folders if _file_system(spark, folder, "exists")]


def prune(spark: SparkSession, target: str, keep: int = 2) -> None:
    """Remove all but the newest ``keep`` whole versions of the table at ``target``, the oldest first.

    Only versions which this process has published are removed; those of
    earlier runs are left to the storage's own retention rules.
    """
    if keep < 1:
        raise ValueError("at least the current version must be kept")
    for folder in reversed(versions(spark, target)[keep:]):
        if folder in _written:
            _file_system(spark, folder, "delete", True)


def _file_system(spark: SparkSession, folder: str, action: str, *args) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return getattr(path.getFileSystem(spark._jsc.hadoopConfiguration()), action)(path, *args)


def table_location(spark: SparkSession, name: str) -> str:
    """Default home of a published table: under the session's warehouse folder.

    Spark's own default for that folder is on the driver's disk, which a
    cluster's executors don't share.  There, tables lie under ``tables`` in
    the shared checkpoint folder instead.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    unset = base.removeprefix("file:") == os.path.join(os.getcwd(), "spark-warehouse")
    if unset and not spark.sparkContext.master.startswith("local"):
        base = f"{checkpoint_root(spark)}/tables"
    return f"{base}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only a local-mode
    session without the setting gets a fresh local folder, which is then
    also registered as the context's checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="campuslake-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def scratch_location(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint root that no earlier run has used."""
    return os.path.join(checkpoint_root(spark), name, new_run_id())


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a scratch folder and read again, so that it is computed once and survives lost executors."""
    folder = scratch_location(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
