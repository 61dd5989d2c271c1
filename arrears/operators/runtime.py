"""Session-level helpers: lineage cuts, output folders and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when a count proves it has at most this many rows.
BROADCAST_MAX_ROWS = 200_000

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back, cutting its lineage.

    Used where one computed result feeds several consumers that must see the
    same rows, and so that a lost executor costs a re-read, not a recompute.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read back.

    As ``materialize``, but far smaller where rows are many, and later steps
    read only the columns they need.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    with shuffle_files_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each query in the block when the query ends, not some time later."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before) if before else spark.conf.unset(SHUFFLE_CLEANUP)


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write: ``arrears.output.dir``, else under the checkpoint folder."""
    root = spark.conf.get("arrears.output.dir", None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/arrears-output"
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Where ``job`` keeps what it writes for the tables in ``source``: the same folder on every run."""
    return f"{output_root(spark)}/{job}-{sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of a job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"


def bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """``(df, True)`` with a broadcast hint when a count proves ``df`` small, else ``(df, False)``."""
    df, n = counted(df, max_rows)
    return df, n <= max_rows


def counted(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, int]:
    """``df`` (with a broadcast hint when small) and its row count, counted up to ``max_rows + 1``."""
    n = df.limit(max_rows + 1).count()
    return (F.broadcast(df) if n <= max_rows else df), n

