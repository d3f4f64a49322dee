"""Small helpers shared by the text operations."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quarry.session import checkpoint_root

SLICE_ROWS = 500
_trim = getattr(ctypes.pythonapi, "malloc_trim", None)  # only some C libraries have it


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it from
    there: later steps do not repeat its work, even after an executor is lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def release_memory() -> None:
    """Give memory that is no longer in use back to the machine.

    Python workers outlive their tasks.  Without this, an idle one keeps the most that it
    ever needed, beside the workers and the shuffles of later stages.
    """
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict | None],
                schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``, ``SLICE_ROWS`` rows at a time, which
    bounds what a task holds beside the batch itself.

    ``fn`` returns a dict with one array (Arrow, numpy or list) per output column, or
    None for no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                out = fn(batch.slice(start, SLICE_ROWS))
                if out is not None:
                    yield pa.RecordBatch.from_pydict(out)
    return map_stream(df, run, schema)


def map_stream(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
               schema: StructType | str) -> DataFrame:
    """``df.mapInArrow``, after which the worker gives back the memory that ``fn`` took."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fn(batches)
        release_memory()
    return df.mapInArrow(run, schema)


_model: dict = {}


def one_model(build: Callable, source):
    """``build(source)``, made once and kept until this Python worker needs another model.

    Workers are reused from job to job, and what each job keeps for its words would add up.
    """
    key = build, source
    if key not in _model:
        _model.clear()
        gc.collect()  # a model and its memos refer to each other
        _model[key] = build(source)
    return _model[key]


def strings(column: pa.Array) -> list[str]:
    """A text column as Python strings; null counts as empty."""
    return ["" if t is None else t for t in column.to_pylist()]


class Recent(dict):
    """A bounded memo of ``compute(key)``; string keys over 64 characters are not kept.

    At ``limit`` entries the memo becomes the older generation and a new one starts;
    keys still in use move over, the rest are forgotten.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self._compute, self._limit, self._older = compute, limit, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if isinstance(key, str) and len(key) > 64:
            return value
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value
