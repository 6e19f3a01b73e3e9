"""Keeping the current enrolment state, and module headcounts, up to date from a stream.

The enrolment extract arrives as files of versions, in any order and with
repeats.  Each micro-batch is merged into a published table, of which only the
parts that the batch touches are rewritten.  Per enrolment the newest version
wins, so late versions and exact repeats change nothing, nor does a batch that
is replayed after a failure (Structured Streaming delivers at least once).
Progress is checkpointed by Structured Streaming in the given checkpoint
folder, so a restarted query resumes with the first unprocessed file.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslake.operators.versions import latest_version, merge_versions
from campuslake.plans.enrolments import merge_enrolment_versions
from campuslake.sources.schemas import SCHEMAS
from campuslake.sources.sinks import (
    latest_run, merge_published, new_run_id, publish, read_published, rows_beside, scratch_location, stored, table_location,
)

KEY = "e_id"
VERSION = "e_modified"
ENROLMENT_SCHEMA = SCHEMAS["enrolments"]
PAIR = ["e_module", "e_student"]
COUNT_SCHEMA = T.StructType(
    [T.StructField("e_module", T.LongType(), True), T.StructField("learners", T.LongType(), False)]
)


def run_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    apply: Callable[[DataFrame, int], None],
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start a stream of enrolment versions from ``source`` (a folder or glob of Parquet files).

    ``apply`` gets each batch and its number.  With ``available_now`` the query
    processes every file present and then stops (and this call waits for it);
    otherwise it keeps running and the ``StreamingQuery`` is returned.
    """
    reader = spark.readStream.schema(ENROLMENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_enrolment_state_stream(spark: SparkSession, source: str, target: str, checkpoint: str, **options):
    """Keep the current-state table at ``target``, which ``read_published`` reads; ``options`` are those of ``run_stream``."""
    return run_stream(spark, source, checkpoint, lambda batch, _: merge_enrolment_versions(batch, target), **options)


def enrolment_change_stream(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Maintain the current enrolment state from the extract read as a stream; return the state.

    Without ``target`` and ``checkpoint``, each call keeps its state in a
    fresh folder under ``enrolment_state`` in the session's warehouse folder
    and its progress under the session's checkpoint folder, so it reads the
    whole extract once.  Pass both to keep one state across runs.
    """
    target = target or table_location(spark, f"enrolment_state/{new_run_id()}")
    checkpoint = checkpoint or scratch_location(spark, "enrolment_change_stream")
    run_enrolment_state_stream(spark, f"{root}/enrolments.parquet*", target, checkpoint)
    return read_published(spark, target).select(*ENROLMENT_SCHEMA.names)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Structured Streaming keeps in a checkpoint folder; a new folder counts its batches from 0 again."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first().value)["id"].replace("-", "")


def _applied(spark: SparkSession, target: str, stream: str, batch_id: int) -> bool:
    """Whether the newest run at ``target``, whose id ends with its stream and batch number, is of this batch or a later one."""
    *_, last_stream, last_batch = ("", "", *(latest_run(spark, target) or "").split("-"))
    return last_stream == stream and int(last_batch) >= batch_id


def enrolled_changes(versions: DataFrame, target: str) -> DataFrame:
    """``n`` enrolments more (or fewer) that each learner has in a module once ``versions`` join the state at ``target``."""
    versions = latest_version(versions.select(KEY, VERSION, *PAIR, "e_status"), KEY, VERSION)
    stored = rows_beside(versions, target, KEY)
    stored = versions.limit(0) if stored is None else stored.select(*versions.columns)
    ids = versions.select(F.col(KEY).alias("_id"))
    stored = stored.join(ids, F.col(KEY).eqNullSafe(F.col("_id")), "left_semi")

    def current(df: DataFrame, n: int) -> DataFrame:
        return df.where((F.col("e_status") == F.lit("1")) & F.col("e_student").isNotNull()).select(*PAIR, F.lit(n).cast("long").alias("n"))

    both = current(merge_versions(stored, versions, KEY, VERSION), 1).unionByName(current(stored, -1))
    return both.groupBy(*PAIR).agg(F.sum("n").alias("n")).where("n != 0")


def _add_pairs(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Enrolments per module and learner; pairs that fall to 0 stay, so that no part loses all its rows."""
    rows = changes if stored is None else stored.unionByName(changes)
    return rows.groupBy(*PAIR).agg(F.sum("n").alias("n"))


def update_module_counts(spark: SparkSession, batch: DataFrame, target: str, stream: str, batch_id: int) -> None:
    """Apply one micro-batch of ``stream`` (see ``stream_id``) to the learners per module.

    The counts, the enrolments per module and learner, and the state are
    written in this order, each from what the later ones held before the
    batch.  A replayed batch skips the tables that already have it.
    """
    counts, pairs, state = (f"{target}/{name}" for name in ("counts", "pairs", "state"))
    changes, run = stored(enrolled_changes(batch, state), "headcount-changes"), f"{new_run_id()}-{stream}-{batch_id}"
    if not _applied(spark, counts, stream, batch_id):
        before = rows_beside(changes, pairs, "e_student")
        marked = changes.select(*PAIR, F.lit(0).cast("long").alias("old"), "n")
        if before is not None:
            touched = before.join(changes.select("e_student").distinct(), "e_student", "left_semi")
            marked = marked.unionByName(touched.select(*PAIR, F.col("n").alias("old"), F.lit(0).cast("long").alias("n")))
        now = marked.groupBy(*PAIR).agg(F.sum("old").alias("old"), F.sum("n").alias("n"))
        gained = (F.col("old") + F.col("n") > 0).cast("long") - (F.col("old") > 0).cast("long")
        learners = now.select("e_module", gained.alias("learners")).where("learners != 0")
        if latest_run(spark, counts) is not None:
            learners = read_published(spark, counts).unionByName(learners)
        publish(learners.groupBy("e_module").agg(F.sum("learners").alias("learners")), counts, run)
    if not _applied(spark, pairs, stream, batch_id):
        merge_published(changes, pairs, "e_student", _add_pairs, run)
    merge_enrolment_versions(batch, state)


def run_module_headcount_stream(spark: SparkSession, source: str, target: str, checkpoint: str, **options):
    """Keep the live module headcounts at ``target``/counts; ``options`` are those of ``run_stream``."""

    def apply(batch: DataFrame, number: int) -> None:
        update_module_counts(spark, batch, target, stream_id(spark, checkpoint), number)

    return run_stream(spark, source, checkpoint, apply, **options)


def module_counts(spark: SparkSession, target: str) -> DataFrame:
    """The latest published module headcounts (modules with no current learner have no row)."""
    if latest_run(spark, f"{target}/counts") is None:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return read_published(spark, f"{target}/counts").where(F.col("learners") > 0).select("e_module", "learners")


def live_module_headcount_stream(
    spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Keep current learners per module up to date from the extract read as a stream; return the counts."""
    target = target or table_location(spark, f"module_headcount_live/{new_run_id()}")
    checkpoint = checkpoint or scratch_location(spark, "live_module_headcount_stream")
    run_module_headcount_stream(spark, f"{root}/enrolments.parquet*", target, checkpoint)
    return module_counts(spark, target)
