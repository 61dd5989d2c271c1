"""Tables replaced atomically: each write goes to a fresh version folder and a
small pointer file is then swapped by rename, so readers see either the old
or the new table, never a mix or a partial one. Rerunning a write gives the
same table contents under a new version.

The version before the current one stays for those who are still reading it.
Older ones that this process wrote are removed."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"
KEPT_VERSIONS = 2
_written: dict[str, list[str]] = defaultdict(list)  # versions of each table that this process wrote and may remove again


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    fs, p, jvm = _fs(spark, f"{table_dir}/{POINTER}")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line.strip() if line else None


@contextmanager
def _new_version(spark: SparkSession, table_dir: str, tag: str = "") -> Iterator[str]:
    """Name a version for the block to write; it becomes current if the block succeeds and is removed if not."""
    version = f"v-{tag}{'-' if tag else ''}{uuid.uuid4().hex}"
    try:
        yield version
        point_to(spark, table_dir, version)
    except Exception:
        remove_own(spark, f"{table_dir}/{version}")
        raise
    own = _written[table_dir]
    own.append(version)
    while len(own) > KEPT_VERSIONS:
        remove_own(spark, f"{table_dir}/{own.pop(0)}")


def publish(df: DataFrame, table_dir: str, tag: str = "") -> str:
    """Write ``df`` as a new version of the table at ``table_dir`` and make it current."""
    with _new_version(df.sparkSession, table_dir, tag) as version:
        df.write.parquet(f"{table_dir}/{version}")
    return version


def publish_together(tables: dict[str, DataFrame], root: str) -> None:
    """Write several tables as one new version under ``root``, so that they change together or not at all."""
    with _new_version(next(iter(tables.values())).sparkSession, root) as version:
        for name, df in tables.items():
            df.write.parquet(f"{root}/{version}/{name}")


def point_to(spark: SparkSession, table_dir: str, version: str) -> None:
    """Make ``version`` the current one in a single step."""
    staged = f"{table_dir}/{POINTER}.{uuid.uuid4().hex}"
    _write_text(spark, staged, version)
    fs, src, jvm = _fs(spark, staged)
    dst = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{POINTER}")
    # rename over an existing file is not atomic everywhere; FileContext.rename with OVERWRITE is.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(src, dst, options)


def read_current(spark: SparkSession, table_dir: str, table: str = "") -> DataFrame:
    """The current version of a table, or of one of the tables published together under ``table_dir``."""
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no published version under {table_dir}")
    return spark.read.parquet(f"{table_dir}/{version}/{table}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (never a caller's path)."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
