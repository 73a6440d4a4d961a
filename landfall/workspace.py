"""Utilities for shared scratch space, lineage truncation and size-bounded control data."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from itertools import batched
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.sources import files

T = TypeVar("T")

MAX_CONTROL_ROWS = 200_000
MAX_CONCURRENT_JOBS = 8

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Allocate a new, empty scratch directory under the shared `spark.checkpoint.dir`."""
    path = files.allocate_unique_folder(_get_scratch_root(spark), label)
    if scope := _scope.get():
        scope.callback(files.discard, spark, path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this context on exit. DataFrames backed by them become unreadable."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write `frame` to shared scratch space and read it back, truncating its lineage.

    The result survives executor loss and has accurate size statistics, so Spark broadcasts it only if it is small and
    can otherwise split skewed partitions when joining with it.
    """
    spark = frame.sparkSession
    path = scratch_folder(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def collect_bounded(frame: DataFrame, description: str) -> list[Row]:
    """Collect control data such as config entries or directory names, raising if it exceeds `MAX_CONTROL_ROWS`."""
    rows = frame.take(MAX_CONTROL_ROWS + 1)
    if len(rows) > MAX_CONTROL_ROWS:
        raise ValueError(f"more than {MAX_CONTROL_ROWS} {description}")
    return rows


def iter_row_batches(frame: DataFrame) -> Iterator[Sequence[Row]]:
    """Yield a potentially large result, such as partitions to rewrite, in bounded batches (always at least one)."""
    batches = batched(frame.toLocalIterator(), MAX_CONTROL_ROWS)
    yield next(batches, ())
    yield from batches


def broadcast_bounded(frame: DataFrame, description: str) -> DataFrame:
    """Mark control data, such as one row per table, for broadcast, raising if it exceeds `MAX_CONTROL_ROWS`."""
    rows = frame.limit(MAX_CONTROL_ROWS + 1).toArrow()
    if len(rows) > MAX_CONTROL_ROWS:
        raise ValueError(f"more than {MAX_CONTROL_ROWS} {description}")
    return frame.sparkSession.createDataFrame(rows, frame.schema).hint("broadcast")


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's auto-broadcast join threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def create_control_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of control rows whose size is known to the optimizer."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).where("false")


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` only if `df` has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if at_once == 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="landfall-")
