"""Submit independent Spark jobs concurrently so that small tables don't leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def for_each_table(
    spark: SparkSession, table_names: Iterable[str], job: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``job`` for each table concurrently. Wait for all jobs to finish before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in table_names
        }
    return {name: future.result() for name, future in futures.items()}
