"""SparkSession setup and helpers for running concurrent actions on a shared session."""

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULTS = {
    # The jobs build large query plans, and capturing each expression's Python call site is slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # They also run many similar plans, which overflow the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Let Spark clean up the checkpoints of completed model fits.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
COMPILED_METHOD_BYTES = 8000


def build_session(
    app_name: str = "tillcast", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying `conf` over `DEFAULTS` and the spark-submit config."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULTS | (conf or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order.

    Each thread inherits the caller's job group and scheduler pool.
    """
    tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        return list(pool.map(lambda task: task(), tasks))


@contextmanager
def default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply `defaults` for any config keys that the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, skip whole-stage codegen if a method would be too large to JIT-compile.

    Binning two dozen features for a tree model, for example, exceeds the limit.
    """
    return default_settings(spark, {METHOD_LIMIT_SETTING: str(COMPILED_METHOD_BYTES)})
