"""Run independent Spark actions concurrently, so that short ones don't leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Result](
    actions: Mapping[str, Callable[[], Result]],
) -> dict[str, Result]:
    """Run actions in a thread pool and return results by name. Errors are raised once all finish."""
    wrap_target = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(wrap_target(action)) for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
