import datetime as dt

from pyspark.sql import functions as F

from arrears.operators.numbering import number_rows
from arrears.plans.report import interest_report, interest_report_by_booking
from tests.ledgers import  ledger


def test_global_numbering_follows_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(7)
    got = number_rows(df, [F.col("v")]).collect()
    assert [(r.v, r.row_number) for r in got] == [(i, i + 1) for i in range(5000)]
