"""Session settings the college jobs are designed around."""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings for running the jobs at scale.

    Adaptive execution re-plans joins from real sizes (broadcasting a side
    only when it is measured small), coalesces small shuffle partitions and
    splits partitions of skewed keys such as the college-wide tutorial
    module.  Runtime Bloom filters (on by default; stated here because the
    jobs rely on them) cut the large side of selective joins before it is
    shuffled.  ``shuffle_partitions`` is the starting
    partition count, about two or three per executor core; adaptive
    execution coalesces from there.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(app_name: str, master: str | None = None, **overrides: str) -> SparkSession:
    """A session with ``recommended_conf``; ``overrides`` (dots written as ``__``) take precedence."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = recommended_conf()
    conf.update({k.replace("__", "."): v for k, v in overrides.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
