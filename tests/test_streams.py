"""The streaming jobs end in the batch state, whatever the file order, batch size or restarts."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from campuslake.plans.enrolments import enrolment_current_state, merge_enrolment_extract, merge_enrolment_versions
from campuslake.sources import sinks
from campuslake.sources.sinks import read_published
from campuslake.streaming import enrolment_state as es
from tests.conftest import data_path
from tests.test_job_edges import enrolment


def _shuffled_parts(spark, root, parts=10, seed=3):
    src = spark.read.parquet(f"{root}/enrolments.parquet").withColumn("_r", F.rand(seed))
    chunks = [src.where((F.col("_r") >= i / parts) & (F.col("_r") < (i + 1) / parts)).drop("_r") for i in range(parts)]
    # repeat one chunk, so exact repeats arrive in a later file
    chunks.append(chunks[0])
    random.Random(seed).shuffle(chunks)
    return chunks


def test_state_stream_survives_restart_and_any_order(spark):
    root = data_path("odd")
    work = tempfile.mkdtemp(prefix="stream-")
    inbox, glob = f"{work}/inbox", f"{work}/inbox/*/*.parquet"
    chunks = _shuffled_parts(spark, root)
    for k, chunk in enumerate(chunks[:5]):
        chunk.coalesce(1).write.parquet(f"{inbox}/p{k:02d}")
    es.run_enrolment_state_stream(spark, glob, f"{work}/state", f"{work}/ckpt", files_per_batch=1)
    for k, chunk in enumerate(chunks[5:], start=5):
        chunk.coalesce(1).write.parquet(f"{inbox}/p{k:02d}")
    # restart with the same checkpoint: only the new files are read
    es.run_enrolment_state_stream(spark, glob, f"{work}/state", f"{work}/ckpt", files_per_batch=2)
    state = read_published(spark, f"{work}/state")
    expected = enrolment_current_state(spark, root)
    assert state.count() == expected.count()
    assert state.exceptAll(expected).count() == 0 and expected.exceptAll(state).count() == 0
    # replaying a batch (at-least-once delivery) changes nothing
    merge_enrolment_versions(chunks[3], f"{work}/state")
    assert read_published(spark, f"{work}/state").exceptAll(expected).count() == 0


def test_module_headcount_stream_matches_batch_counts(spark):
    root = data_path("odd")
    work = tempfile.mkdtemp(prefix="stream-")
    for k, chunk in enumerate(_shuffled_parts(spark, root, parts=6, seed=9)):
        chunk.coalesce(1).write.parquet(f"{work}/inbox/p{k:02d}")
    es.run_module_headcount_stream(spark, f"{work}/inbox/*/*.parquet", f"{work}/counts", f"{work}/ckpt", files_per_batch=1)
    got = es.module_counts(spark, f"{work}/counts")
    expected = (
        enrolment_current_state(spark, root)
        .where(F.col("e_status") == "1")
        .groupBy("e_module")
        .agg(F.count_distinct("e_student").alias("learners"))
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_merging_later_extracts_matches_one_pass(spark):
    root = data_path("odd")
    work = tempfile.mkdtemp(prefix="merge-")
    src = spark.read.parquet(f"{root}/enrolments.parquet").withColumn("_r", F.rand(1))
    src.where("_r >= 0.5").drop("_r").coalesce(1).write.parquet(f"{work}/later")
    src.where("_r < 0.5").drop("_r").coalesce(1).write.parquet(f"{work}/earlier")
    target = f"{work}/state"
    merge_enrolment_extract(spark, f"{work}/later", target)
    merge_enrolment_extract(spark, f"{work}/earlier", target)
    expected = enrolment_current_state(spark, root, target=f"{work}/one_pass")
    state = read_published(spark, target)
    assert state.exceptAll(expected).count() == 0 and expected.exceptAll(state).count() == 0
    merge_enrolment_extract(spark, f"{work}/earlier", target)
    assert read_published(spark, target).exceptAll(expected).count() == 0


def test_headcounts_go_on_after_a_lost_checkpoint(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    for step, (student, module) in enumerate([(1, 10), (2, 10), (3, 20)]):
        rows = [tuple(enrolment(step, student, module, "CS").get(name) for name in es.ENROLMENT_SCHEMA.names)]
        spark.createDataFrame(rows, es.ENROLMENT_SCHEMA).write.parquet(f"{work}/inbox/{step}")
        # each run has a checkpoint of its own, so it reads all files again and counts its batches from 0
        es.run_module_headcount_stream(spark, f"{work}/inbox/*/*.parquet", f"{work}/counts", f"{work}/checkpoint-{step}")
    assert sorted(map(tuple, es.module_counts(spark, f"{work}/counts").collect())) == [(10, 2), (20, 1)]


def test_few_changes_rewrite_little_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(sinks, "PART_ROWS", 1000)
    target = tempfile.mkdtemp(prefix="parts-") + "/table"

    def merge(old, new):
        return new if old is None else old.join(new, "id", "left_anti").unionByName(new.where("id >= 0"))

    for first in (0, 30_000, 60_000):
        sinks.merge_published(spark.range(first, first + 30_000), target, "id", merge)
    assert sinks._current(spark, target).parts == 32
    sinks.merge_published(spark.range(90_000, 90_003), target, "id", merge)  # the table has outgrown its parts
    assert sinks._current(spark, target).parts == 128
    sinks.merge_published(spark.range(90_003, 90_006), target, "id", merge)
    newest = max(row.run for row in sinks._newest(spark, target))
    assert spark.read.parquet(f"{target}/data/run={newest}").count() < 4000
    assert sorted(r.id for r in read_published(spark, target).collect()) == list(range(90_006))
