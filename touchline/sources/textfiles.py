"""Text files with names of their own, on any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_named_texts(texts: DataFrame, folder: str) -> None:
    """Write each row ``(file_name, text)`` as one file of exactly that name.

    Executors write the files to a staging folder; once all are complete, each
    is renamed to its place, over an earlier file of that name.  Other files
    in ``folder`` stay.  Names must be distinct.
    """
    spark, staging = texts.sparkSession, f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    # The writer ends each row with a line break of its own.
    texts.select(F.regexp_replace("text", r"\n\z", "").alias("text"), "file_name").write.partitionBy("file_name").text(staging)
    path = jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    system, context = path(staging).getFileSystem(conf), jvm.org.apache.hadoop.fs.FileContext.getFileContext(path(staging).toUri(), conf)
    overwrite = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    for status in system.globStatus(path(f"{staging}/file_name=*/part-*")) or []:
        name = status.getPath().getParent().getName().removeprefix("file_name=")
        target = system.makeQualified(path(f"{folder.rstrip('/')}/{name}"))
        if system.exists(target):  # only this slower call replaces a file on every file system
            context.rename(status.getPath(), target, overwrite)
        else:
            system.rename(status.getPath(), target)
    system.delete(path(staging), True)


def read_named_texts(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """``(file_name, text)`` of the files in ``folder`` whose names fit the glob ``pattern``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("content").cast("string").alias("text"))
