"""Helpers for measuring peak Python memory and local Spark executor metrics."""

import tracemalloc
import uuid
from contextlib import contextmanager
from types import SimpleNamespace


def get_shuffle_write_metrics(sc):
    metrics = sc._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    return [
        registry.counter(f"shuffle{unit}Written").getCount()
        for unit in ("Bytes", "Records")
    ]


@contextmanager
def cost_of(spark):
    """Yield metrics populated on exit: shuffle ``bytes`` and ``rows``, and max ``tasks`` per stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    baseline = get_shuffle_write_metrics(sc)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    metrics.bytes, metrics.rows = (
        b - a for a, b in zip(baseline, get_shuffle_write_metrics(sc), strict=True)
    )
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    )
    metrics.tasks = max(stage.numTasks for stage in stages if stage)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
