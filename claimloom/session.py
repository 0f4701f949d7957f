"""Spark session setup and helpers for scratch storage, checkpointing, caching and concurrency."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from claimloom.sources.files import delete_scratch, delete_scratch_on_exit

T = TypeVar("T")

CONCURRENT_JOBS = 8

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation dominates the runtime of small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job overflows the default codegen cache, forcing the next job to recompile classes.
    # Compilation is also faster without per-session class loaders, which are not needed here.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Lets AQE coalesce the small partitions of cached DataFrames, as it does after any other shuffle.
_CACHE_COALESCE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_CACHE_PLANNING_LOCK = threading.Lock()

# Paths materialised in the current `scratch_scope`, or None outside a scope.
_SCRATCH_PATHS: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("claimloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_CONF, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may leave it unset and get a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="claimloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise(
    df: DataFrame,
    purpose: str,
    dictionary: bool = True,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    Unlike :func:`checkpoint`, this enables column pruning and gives Spark size statistics.
    Disable ``dictionary`` encoding to speed up writing tables of hashes.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.option("parquet.enable.dictionary", dictionary).parquet(
        path, partitionBy=partition_by
    )
    if (scratch_paths := _SCRATCH_PATHS.get()) is None:
        delete_scratch_on_exit(df.sparkSession, path)
    else:
        scratch_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialised in a ``with`` block when it ends, rather than at process exit.

    Any output that depends on those tables must be written before the block ends.
    """
    scratch_paths: list[str] = []
    token = _SCRATCH_PATHS.set(scratch_paths)
    try:
        yield
    finally:
        _SCRATCH_PATHS.reset(token)
        for path in scratch_paths:
            delete_scratch(spark, path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block.

    The cache is populated eagerly so that Spark has size statistics for join planning. Lineage is
    preserved, so lost cache blocks are recomputed.
    """
    with _CACHE_PLANNING_LOCK, overridden(df.sparkSession, _CACHE_COALESCE_CONF):
        df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def concurrently(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
        return [future.result() for future in futures]


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
