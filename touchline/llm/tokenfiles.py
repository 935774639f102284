"""Token ids of whole corpora as compressed files.

The files hold documents in ascending order of id, cut into blocks of about
``BLOCK_IDS`` token ids.  A block is one row: its place, the ids and lengths
of its documents, and the token ids as ``mixing`` codes them.  A document is
never cut, so every block can be read alone and in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import binary_rows, in_slices
from touchline.llm.mixing import decode_block, encode_block
from touchline.llm.tokens import encoder

BLOCK_IDS = 1_000_000


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode the texts of ``docs`` and write them to the new folder ``folder``.

    ``tokenizer`` is a byte-level vocabulary file; ``end_id`` closes every
    document.  Null text counts as empty.  Repeated ids are ordered by text,
    and rows without an id come first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer, spaced=True)
        vocabulary = max(coder.tokenizer.get_vocab_size(), end_id + 1)
        part, block = TaskContext.get().partitionId(), 0
        names, sizes, ids, held = [], [], [], 0

        def closed() -> pa.RecordBatch:
            data = encode_block(np.concatenate(ids), vocabulary)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([names], pa.list_(id_type)),
                 pa.array([np.concatenate(sizes)], pa.list_(pa.int64())), pa.array([data], pa.binary())],
                ["part", "block", "doc_ids", "sizes", "data"])

        for batch in in_slices(batches, "text", 1_000_000):
            new, begin = coder.encode(batch.column(1).to_pylist())
            ids.append(np.insert(new, begin[1:], end_id))
            sizes.append(np.diff(begin) + 1)
            names += batch.column(0).to_pylist()
            held += len(ids[-1])
            if held >= BLOCK_IDS:
                yield closed()
                names, sizes, ids, held, block = [], [], [], 0, block + 1
        if names:
            yield closed()

    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[kind]
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    parts = max(docs.select("doc_id").rdd.getNumPartitions(), 1)
    (rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
         .mapInArrow(run, f"part int, block int, doc_ids array<{kind}>, sizes array<long>, data binary")
         .write.parquet(folder))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(part, block, doc_id, within, ids)``: each document's token ids from the files.

    ``ids`` are little-endian unsigned 32-bit numbers, the end id included, and
    ``within`` counts the ids before them in the block.  A damaged block fails the read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block, names, sizes, data in zip(*batch.columns):
                begin = np.concatenate([[0], np.cumsum(sizes.values.to_numpy())])
                n = len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(part, n), pa.repeat(block, n), names.values, pa.array(begin[:-1]),
                     binary_rows(decode_block(data.as_py()), begin)], ["part", "block", "doc_id", "within", "ids"])

    blocks = spark.read.parquet(folder)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.select("part", "block", "doc_ids", "sizes", "data").mapInArrow(
        run, f"part int, block int, doc_id {kind}, within long, ids binary")


def block_starts(spark: SparkSession, folder: str) -> DataFrame:
    """``(part, block, start)``: how many ids the files hold before each block."""
    sizes = spark.read.parquet(folder).select(
        "part", "block", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("whole"))
    so_far = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part file, so one task can add them up.
    parts = parts.select("part", F.coalesce(F.sum("whole").over(so_far.orderBy("part")), F.lit(0)).alias("earlier"))
    inside = F.coalesce(F.sum("n").over(so_far.partitionBy("part").orderBy("block")), F.lit(0))
    return sizes.withColumn("inside", inside).join(parts, "part").select(
        "part", "block", (F.col("earlier") + F.col("inside")).alias("start"))
