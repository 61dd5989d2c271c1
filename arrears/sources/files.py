"""Ledger dumps and databases as sources.

``read_allocations_csv`` loads an allocation dump in the source system's
export form: a header line, commas, CRLF line ends and the word ``NULL`` for
missing values. The declared schema is applied (no type guessing) and a
malformed line fails the job rather than being skipped.

``read_ledger_jdbc`` reads one ledger table from a relational database in
parallel, split into id ranges; rows outside the bounds still come back,
in the first and last ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.schemas import ALLOCATIONS, ALLOCATIONS_TABLE, RECEIPTS_TABLE, SCHEDULE_TABLE
from arrears.sources.tables import scan_allocations, scan_receipts, scan_schedule

SCANS = {SCHEDULE_TABLE: scan_schedule, ALLOCATIONS_TABLE: scan_allocations, RECEIPTS_TABLE: scan_receipts}


def read_allocations_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = (
        spark.read.schema(ALLOCATIONS)
        .option("header", True)
        .option("nullValue", "NULL")
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    # Needs every column, so that counts and narrow selections parse whole lines too.
    whole = raw.where(F.length(F.concat_ws(",", *raw.columns)) >= 0)
    return scan_allocations(whole)


def read_ledger_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    column: str = "id",
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` id ranges and conform it to its ledger schema.

    ``kind`` names the ledger table (payment_schedule, receipt_allocations or
    customer_receipts) when the database table is called something else.
    """
    df = spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
    return SCANS[kind or table](df)
