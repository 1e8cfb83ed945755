"""Adding columns to a DataFrame by a function over Arrow batches."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def give_back_memory() -> None:
    """Return what a task has freed to the system.

    Spark keeps Python workers for later tasks, and without this each one holds on to the
    memory of its largest task. C libraries that have no such call are left alone.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


#: Bytes of rows that go to a Python worker at once. Long texts would otherwise make very large batches,
#: which the executor and the worker both hold several times over.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20

_caches: list = []
_kind: list[str] = []


def worker_cache(make: Callable) -> Callable:
    """``make``, whose last result stays in the Python worker while it runs tasks of one kind."""
    _caches.append(lru_cache(maxsize=1)(make))
    return _caches[-1]


def begin_task(kind: str) -> None:
    """Drop what this worker keeps for tasks of another kind."""
    if _kind != [kind]:
        for cache in _caches:
            cache.cache_clear()
        gc.collect()
        give_back_memory()
        _kind[:] = [kind]


def mapped(df: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str, kind: str = "", keep: bool = True) -> DataFrame:
    """``df.mapInArrow``, with each task's memory given back at its end.

    Tasks whose functions stand in one module are of one kind and share what ``worker_cache`` keeps;
    without ``keep`` nothing outlives its task, which leaves room for the steps after it. A session
    that sets no size of Arrow batches gets one of 8 MB.
    """
    kind = kind or make.__module__
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_task(kind)
        yield from make(batches)
        if not keep:
            begin_task("")
        give_back_memory()

    return df.mapInArrow(run, schema)


def with_arrow_columns(df: DataFrame, schema: str, make: Callable[[pa.RecordBatch], dict[str, pa.Array]], keep: bool = True) -> DataFrame:
    """``df`` with the columns of ``schema``, which ``make`` computes for each batch.

    A column of ``df`` that has the name of a new one, in any case, is replaced.
    """
    fields = T.StructType.fromDDL(schema).fields
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = make(batch)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(n)) for n in names), *(made[f.name] for f in fields)],
                names=[*names, *(f.name for f in fields)],
            )

    return mapped(df, run, T.StructType([*kept, *fields]), make.__module__, keep)
