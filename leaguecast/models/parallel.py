"""Running independent model fits at the same time.

A tree fit is a long chain of small Spark jobs that each use a few cores.
Submitting independent fits from separate threads lets Spark schedule their jobs
side by side, as pyspark.ml's own model selection does with ``parallelism``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any], max_workers: int = 4) -> list[Any]:
    """Run each zero-argument task in its own thread; results in task order.

    Threads inherit the session's job properties and tags.
    """
    wrap = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        futures = [pool.submit(wrap(task)) for task in tasks]
        return [f.result() for f in futures]
