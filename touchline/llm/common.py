"""Steps shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from touchline.session import work_path


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's files under the folder that all executors share."""
    return work_path(spark, "corpus", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Later steps start from the files, so a lost executor costs a read and not
    a recomputation, and values that depend on how rows were dealt out (such
    as partition numbers) stay fixed.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def in_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``limit`` bytes of a binary column; a row is never split."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        size = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def binary_rows(values: np.ndarray, begin: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between the places in ``begin``."""
    edges = (begin * values.itemsize).astype(np.int64)
    rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin) - 1, [None, pa.py_buffer(edges),
                                                                                pa.py_buffer(np.ascontiguousarray(values))])
    return rows.cast(pa.binary())
