"""Run independent Spark jobs at the same time."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_together(spark: SparkSession, jobs: dict[str, Callable[[], Result]], most: int = 8) -> dict[str, Result]:
    """The results of the jobs by name. Each runs in a scheduler pool of its own, so that
    with ``spark.scheduler.mode=FAIR`` a short one does not wait for the tasks of a long one.
    If some fail, the others still end, then the first failure is raised."""

    def run(name: str, job: Callable[[], Result]) -> Result:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        return job()

    with ThreadPoolExecutor(max_workers=max(1, min(most, len(jobs)))) as threads:
        running = {name: threads.submit(run, name, job) for name, job in jobs.items()}
    return {name: job.result() for name, job in running.items()}
