"""Which run of a streaming job to continue, and when to start a new one.

A stream reads each file once. Its results go wrong when a file it has read
is replaced or removed, or when a table it looks rows up in changes. So every
job notes the files it has used, and starts anew when they are no longer the
same. Files that are only added to the stream are what it is waiting for.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.sinks.versioned import current_version, publish, read_current


def _files(spark: SparkSession, path: str, streamed: bool) -> DataFrame:
    """Path, size and time of the files under ``path``; their contents aren't read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return found.select("path", "length", "modificationTime", F.lit(streamed).alias("streamed"))


def run_folder(spark: SparkSession, job_dir: str, stream: str, *lookups: str) -> str:
    """The folder for the job's progress and results over the files of ``stream``.

    It stays the same while files are only added to ``stream``, and is a new
    one when a file of it has changed or gone or when anything changed in the
    tables ``lookups``.
    """
    files = reduce(DataFrame.unionByName, [_files(spark, stream, True), *[_files(spark, path, False) for path in lookups]])
    run = f"run-{uuid.uuid4().hex}"
    inputs = f"{job_dir}/inputs"
    if current_version(spark, inputs):
        used = read_current(spark, inputs)
        keys = ["path", "length", "modificationTime", "streamed"]
        gone = used.join(files, keys, "left_anti")
        new = files.where("NOT streamed").join(used, keys, "left_anti")
        last = used.select("run").first()
        if last and gone.isEmpty() and new.isEmpty():
            run = last[0]
    publish(files.withColumn("run", F.lit(run)), inputs)
    return f"{job_dir}/{run}"
