"""Assertions on Spark job counts, which, unlike run time, are machine-independent."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from quadra.models.boosted_trees import Boosting

NO_EARLY_STOPPING = Boosting(patience=Boosting.max_trees)


@contextmanager
def fewer_jobs_than(spark: SparkSession, limit: int) -> Iterator[None]:
    """Assert that the block starts fewer than ``limit`` Spark jobs across all threads."""
    start_job_id = _run_marker_job(spark)
    yield
    n_jobs = _run_marker_job(spark) - start_job_id - 1
    assert n_jobs < limit, f"{n_jobs} jobs"


def _run_marker_job(spark: SparkSession) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    spark.range(1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return max(sc.statusTracker().getJobIdsForGroup(job_group))
