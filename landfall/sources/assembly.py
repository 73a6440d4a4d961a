"""Concatenate the part files of a parallel write into a single file without parsing rows."""

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.sources import files
from landfall.sources.task_folder import TaskFolder
from landfall.workspace import create_control_df


def concatenate(
    spark: SparkSession, folder: str, part_sizes: Mapping[str, int], target: str
) -> None:
    """Concatenate part files into `target` within `folder`. `part_sizes` maps file names to sizes, in output order.

    On a mounted file system, tasks copy the parts to their offsets in parallel. HDFS only relinks their blocks.
    Stores that only support sequential writes use a single copy task. Tasks are idempotent.
    """
    store = TaskFolder.of(spark, folder)
    part_sizes = {name: size for name, size in part_sizes.items() if size}
    if files.is_mounted(store.uri):
        _copy_to_offsets(spark, store, part_sizes, target)
    elif files.can_concat(spark, folder):
        files.concat(
            spark,
            [files.join(folder, name) for name in part_sizes],
            files.join(folder, target),
        )
    else:
        _copy_sequentially(spark, store, list(part_sizes), target)


def _copy_to_offsets(
    spark: SparkSession, store: TaskFolder, part_sizes: Mapping[str, int], target: str
) -> None:
    def copy_part(name: str, offset: int) -> None:
        with open(
            os.open(store.path(target), os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as target_file:
            target_file.seek(offset)
            target_file.writelines(store.chunks(name))

    offsets = accumulate(part_sizes.values(), initial=0)
    _run_on_executors(
        copy_part,
        create_control_df(
            spark, zip(part_sizes, offsets), "name string, offset bigint"
        ),
    )


def _copy_sequentially(
    spark: SparkSession, store: TaskFolder, part_names: Sequence[str], target: str
) -> None:
    def copy_parts(names: Sequence[str]) -> None:
        store.put(target, (chunk for name in names for chunk in store.chunks(name)))

    _run_on_executors(
        copy_parts, create_control_df(spark, [[part_names]], "names array<string>")
    )


def _run_on_executors(func: Callable, kwargs_df: DataFrame) -> None:
    """Call `func` with each row as kwargs. Unlike `foreach`, this shares Python workers with other library tasks."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                func(**row)
            yield batch

    kwargs_df.mapInArrow(process_batches, kwargs_df.schema).write.format("noop").mode(
        "overwrite"
    ).save()
