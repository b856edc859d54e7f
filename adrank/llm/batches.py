"""Helpers shared by the corpus operators: table reading and Arrow batches inside tasks."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adrank.session import fresh_path

ROWS = 1024  # rows handled at once inside a task, so that memory does not follow Spark's batch size


def table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a Parquet table in ``tables_dir`` (all columns if none is named)."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def map_slices(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]], schema) -> DataFrame:
    """Apply a function to slices of ``df``'s rows; ``start`` runs once per task and returns it.

    The function may return None for "no rows". Rows stay in their partition: no shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # slices leave no reference cycles, and looking for some in large caches takes a tenth of the time
        step = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                out = step(batch.slice(at, ROWS))
                if out is not None and out.num_rows:
                    yield out
        gc.enable()
        return_freed()

    return df.mapInArrow(run, schema)


def return_freed() -> None:
    """Give freed memory back at the end of a task, as its worker process lives on, busy or idle."""
    pa.default_memory_pool().release_unused()
    library = ctypes.CDLL(None)
    if hasattr(library, "malloc_trim"):
        library.malloc_trim(0)


def release_memory() -> None:
    """Free what earlier tasks of this worker process have left behind, reference cycles too."""
    gc.collect()
    return_freed()


def keep_rows(df: DataFrame, start: Callable[[], Callable[[str], bool]], text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text passes, with all their columns; ``start`` runs once per task and returns the test."""

    def begin():
        passes = start()
        return lambda batch: batch.filter(pa.array([passes(t) for t in texts_of(batch, text)], pa.bool_()))

    return map_slices(df, begin, df.schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back from there."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(batch: pa.RecordBatch, column: str | int = "text") -> list[str]:
    """A text column as Python strings; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def record(arrays: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a) for a in arrays.values()], list(arrays))
