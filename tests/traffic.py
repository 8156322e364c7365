"""Test helpers for measuring the shuffle writes and scratch disk usage of Spark jobs."""

import os
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from tablewright.runtime import get_shared_dir, ship_package, unique_name


@dataclass
class ShuffleMetrics:
    """Total shuffle bytes written across all measured stages."""

    shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    sc = spark.sparkContext
    tag = unique_name("measured")
    metrics = ShuffleMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            metrics.shuffled += (
                jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
            )


def get_scratch_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size of each file in the shared directory. Spark may delete old checkpoints during the listing."""
    ship_package(spark)
    sizes = {}
    for dirpath, _, filenames in os.walk(urlparse(get_shared_dir(spark)).path):
        for path in (Path(dirpath, name) for name in filenames):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def count_new_scratch_bytes(spark: SparkSession, baseline: dict[Path, int]) -> int:
    return sum(
        size
        for path, size in get_scratch_file_sizes(spark).items()
        if path not in baseline
    )
