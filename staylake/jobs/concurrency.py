"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

from staylake.datasets import Dataset


def for_each_dataset(
    spark: SparkSession, datasets: Sequence[Dataset], job: Callable[[Dataset], None]
) -> None:
    """Run the job for all datasets concurrently, so that one table's straggler tasks do not leave the cluster idle.

    If a job fails, its exception is raised after the other jobs have finished.
    """
    with ThreadPoolExecutor(max(1, len(datasets))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), dataset)
            for dataset in datasets
        ]
    for future in futures:
        future.result()
