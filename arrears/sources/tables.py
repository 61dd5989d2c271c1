"""Bring any ledger source to its declared schema.

``conform`` works on a DataFrame from any reader (Parquet, a catalog table,
JDBC, CSV): it matches columns by lower-cased name, accepts the source's
misspellings, fills declared columns the source lacks with typed NULLs, and
fails the job on a NULL id or on a value that cannot take its declared type.
Columns that already have their declared type pass through untouched, so
filters on them still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.schemas import (
    ALLOCATIONS,
    ALLOCATIONS_TABLE,
    BANK_STATEMENT,
    BANK_STATEMENT_TABLE,
    RECEIPTS,
    RECEIPTS_TABLE,
    SCHEDULE,
    SCHEDULE_TABLE,
    SOURCE_ALIASES,
)


def _source_column(df: DataFrame, name: str, table: str) -> str | None:
    by_lower: dict[str, list[str]] = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), []).append(c)
    found = []
    for spelling in (name, *SOURCE_ALIASES.get(name, ())):
        found.extend(by_lower.get(spelling, []))
    if len(found) > 1:
        raise ValueError(f"{table}: column {name} is given more than once: {found}")
    return found[0] if found else None


def _typed(df: DataFrame, src: str, field: T.StructField, table: str) -> Column:
    source_type = df.schema[src].dataType
    raw = F.col(f"`{src}`")
    if source_type == field.dataType:
        value = raw
    else:
        cast = raw.try_cast(field.dataType)
        lost = cast.isNull()
        if not isinstance(source_type, T.StringType) and not isinstance(field.dataType, T.StringType):
            lost = lost | (cast.try_cast(source_type) != raw)  # a fraction or a time of day, for example
        value = F.when(
            raw.isNotNull() & lost,
            F.raise_error(
                F.concat(
                    F.lit(f"{table}.{field.name}: cannot read as {field.dataType.simpleString()}: "),
                    raw.cast("string"),
                )
            ),
        ).otherwise(cast)
    if not field.nullable:
        value = F.when(value.isNull(), F.raise_error(F.lit(f"{table}.{field.name} is NULL"))).otherwise(value)
    return value.cast(field.dataType)


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Project ``df`` onto ``schema``: lower-case names, declared types, typed NULLs for gaps."""
    cols = []
    for field in schema.fields:
        src = _source_column(df, field.name, table)
        if src is None:
            if not field.nullable:
                raise ValueError(f"{table}: required column {field.name} is missing")
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(_typed(df, src, field, table).alias(field.name))
    return df.select(*cols)


def scan_schedule(df: DataFrame) -> DataFrame:
    """Payment stages in the declared fifteen-column schema; stage names stay text."""
    return conform(df, SCHEDULE, SCHEDULE_TABLE)


def scan_allocations(df: DataFrame) -> DataFrame:
    """Allocation rows in the declared six-column schema, repeats kept."""
    return conform(df, ALLOCATIONS, ALLOCATIONS_TABLE)


def scan_receipts(df: DataFrame) -> DataFrame:
    """Customer receipts with the misspelled date and type columns renamed."""
    return conform(df, RECEIPTS, RECEIPTS_TABLE)


def _parquet(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def load_payment_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return scan_schedule(_parquet(spark, folder, SCHEDULE_TABLE))


def load_receipt_allocations(spark: SparkSession, folder: str) -> DataFrame:
    return scan_allocations(_parquet(spark, folder, ALLOCATIONS_TABLE))


def load_customer_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return scan_receipts(_parquet(spark, folder, RECEIPTS_TABLE))


def load_bank_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the company's bank statements; credits are positive, returned payments negative."""
    return conform(_parquet(spark, folder, BANK_STATEMENT_TABLE), BANK_STATEMENT, BANK_STATEMENT_TABLE)


def read_ledger(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three ledger tables of a folder of Parquet files: (schedule, allocations, receipts)."""
    return (
        load_payment_schedule(spark, folder),
        load_receipt_allocations(spark, folder),
        load_customer_receipts(spark, folder),
    )


# Reference SQL (DuckDB) for the loaders over the raw source tables.
LOAD_PAYMENT_SCHEDULE_SQL = """
SELECT id, percent, GSTper AS gstper, invoice_no, invoice_on, due_date, amount, gst, total_amount,
       total_paid_amount, total_balance_amount, Stage AS stage, Stage_name AS stage_name, booking_id,
       payment_schedule_id
FROM payment_schedule
"""

LOAD_RECEIPT_ALLOCATIONS_SQL = """
SELECT id, against, amount, object_id, content_type_id, receipt_id FROM receipt_allocations
"""

LOAD_CUSTOMER_RECEIPTS_SQL = """
SELECT id, receipt_no, mode_of_pay, transaction_details, bank_name, amount, recieved_date AS received_date,
       advance_amount, milestone_amount, status, created_on, bank_details_id, booking_id, created_by_id,
       customer_receipt_tpye AS customer_receipt_type, updated_on
FROM customer_receipts
"""
