"""Customer receipts against the company's bank statement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.interest import days_late, default_received_amount, total_interest
from arrears.plans.charges import charged_rows
from arrears.plans.report import INTEREST_REPORT_BY_BOOKING_SQL_BODY, interest_sql

NOT_ARRIVED = ["returned", "missing"]


def _reference(text: Column) -> Column:
    """The first run of six or more digits, NULL without one."""
    found = F.regexp_extract(text, "[0-9]{6,}", 0)
    return F.when(found != "", found)


def reconcile_bank_statement(receipts: DataFrame, statement: DataFrame) -> DataFrame:
    """What became of each receipt, and the credits that nobody entered.

    Receipts and statement lines meet by payment reference and amount. Each
    return voids the earliest credit left; the other credits pair with the
    receipts in order of their dates. Outcomes are ``cleared``, ``returned``
    (the group has a return but no credit for the receipt), ``missing``,
    ``no_reference`` (no reference or no amount above 0) and, for a credit
    without a receipt, ``unknown``.
    """
    key = ["reference", "sum"]
    entered = receipts.select(
        F.col("id").alias("receipt_id"), "received_date", F.col("amount").alias("receipt_amount"), F.col("amount").alias("sum"),
        F.when(F.col("amount") > 0, _reference(F.col("transaction_details"))).alias("reference"),
    )
    lines = statement.where("amount <> 0").select(
        "line_id", "value_date", F.col("amount").alias("line_amount"), F.abs("amount").alias("sum"), _reference(F.col("narrative")).alias("reference")
    )
    known = F.col("reference").isNotNull()
    returned = lines.where((F.col("line_amount") < 0) & known).groupBy(*key).agg(F.count(F.lit(1)).alias("returns"))
    in_order = Window.partitionBy(*key)
    credits = (
        lines.where((F.col("line_amount") > 0) & known)
        .withColumn("place", F.row_number().over(in_order.orderBy(F.asc_nulls_first("value_date"), "line_id")))
        .join(returned, key, "left")
        .withColumn("place", F.col("place") - F.coalesce("returns", F.lit(0)))
        .where("place > 0")
        .drop("returns")
    )
    waiting = entered.where(known).withColumn("place", F.row_number().over(in_order.orderBy(F.asc_nulls_first("received_date"), "receipt_id")))
    paired = waiting.join(credits, [*key, "place"], "full").join(returned, key, "left")
    outcome = (
        F.when(F.col("receipt_id").isNull(), "unknown")
        .when(F.col("line_id").isNotNull(), "cleared")
        .when(F.col("returns").isNotNull(), "returned")
        .otherwise("missing")
    )
    nothing = F.lit(None)
    result = ["receipt_id", "line_id", "outcome", "amount", "cleared_on"]
    matched = paired.select("receipt_id", "line_id", outcome.alias("outcome"), F.coalesce("receipt_amount", "line_amount").alias("amount"), F.col("value_date").alias("cleared_on"))
    unmatchable = entered.where(~known).select(
        "receipt_id", nothing.cast("long").alias("line_id"), F.lit("no_reference").alias("outcome"), F.col("receipt_amount").alias("amount"), nothing.cast("date").alias("cleared_on")
    )
    unnamed = lines.where((F.col("line_amount") > 0) & ~known).select(
        nothing.cast("long").alias("receipt_id"), "line_id", F.lit("unknown").alias("outcome"), F.col("line_amount").alias("amount"), F.col("value_date").alias("cleared_on")
    )
    return matched.unionByName(unmatchable).unionByName(unnamed).select(*result)


def interest_by_clearing_date(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame, statement: DataFrame) -> DataFrame:
    """Per booking, interest by received date and by the day the money reached the bank.

    Receipts without a payment reference, such as cash, keep their received
    date. Money that was returned or never arrived is charged nothing and
    summed in ``uncleared_amount``, once for each allocation.
    """
    outcomes = reconcile_bank_statement(receipts, statement).where(F.col("receipt_id").isNotNull()).select("receipt_id", "outcome", "cleared_on")
    rows = charged_rows(schedule, allocations, receipts).join(outcomes, "receipt_id", "left")
    on = F.when(F.col("outcome") == "cleared", F.col("cleared_on")).when(F.col("outcome") == "no_reference", F.col("received_date"))
    cleared = total_interest(default_received_amount(F.col("amount")), days_late(F.col("due_date"), on))
    lost = F.when(F.col("outcome").isin(NOT_ARRIVED), F.col("amount"))
    # An advance stands in several rows of its booking but is lost only once.
    each = rows.groupBy("booking_id", "allocation_id").agg(F.sum("total").alias("received"), F.sum(cleared).alias("cleared"), F.max(lost).alias("lost"))
    sums = {"received": "total_by_received_date", "cleared": "total_by_clearing_date", "lost": "uncleared_amount"}
    return each.groupBy("booking_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for c, name in sums.items()])


# Reference SQL (DuckDB) over the raw source tables.
RECONCILE_BANK_STATEMENT_SQL = """
WITH r AS (SELECT id, amount, recieved_date, nullif(regexp_extract(transaction_details, '[0-9]{6,}'), '') AS ref FROM customer_receipts),
l AS (SELECT line_id, amount, value_date, nullif(regexp_extract(narrative, '[0-9]{6,}'), '') AS ref FROM bank_statement),
v AS (SELECT ref, -amount AS amount, count(*) AS returns FROM l WHERE amount < 0 AND ref IS NOT NULL GROUP BY ALL),
c AS (SELECT l.*, row_number() OVER (PARTITION BY l.ref, l.amount ORDER BY value_date NULLS FIRST, line_id) - coalesce(returns, 0) AS k
      FROM l LEFT JOIN v USING (ref, amount) WHERE l.amount > 0 AND l.ref IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY ref, amount ORDER BY recieved_date NULLS FIRST, id) AS k FROM r WHERE amount > 0 AND ref IS NOT NULL)
SELECT w.id AS receipt_id, c.line_id, CASE WHEN c.line_id IS NOT NULL THEN 'cleared' WHEN v.ref IS NOT NULL THEN 'returned' ELSE 'missing' END AS outcome,
  w.amount, c.value_date AS cleared_on
FROM w LEFT JOIN c USING (ref, amount, k) LEFT JOIN v ON v.ref = w.ref AND v.amount = w.amount
UNION ALL SELECT id, NULL, 'no_reference', amount, NULL FROM r WHERE ref IS NULL OR amount IS NULL OR amount <= 0
UNION ALL SELECT NULL, line_id, 'unknown', amount, value_date FROM l WHERE amount > 0 AND ref IS NULL
UNION ALL SELECT NULL, line_id, 'unknown', amount, value_date FROM c WHERE k > 0 AND (ref, amount, k) NOT IN (SELECT (ref, amount, k) FROM w)
"""

INTEREST_BY_CLEARING_DATE_SQL = f"""
WITH o AS (SELECT * FROM ({RECONCILE_BANK_STATEMENT_SQL}) WHERE receipt_id IS NOT NULL),
t AS (SELECT t.*, outcome, CASE outcome WHEN 'cleared' THEN cleared_on WHEN 'no_reference' THEN recieved_date END AS arrived
      FROM ({INTEREST_REPORT_BY_BOOKING_SQL_BODY}) t LEFT JOIN o USING (receipt_id) LEFT JOIN customer_receipts r ON r.id = t.receipt_id),
d AS (SELECT *, CASE WHEN due_date > arrived THEN 0 ELSE arrived - due_date END AS days FROM t),
u AS (SELECT booking_id, sum(received_amount) AS lost FROM (SELECT DISTINCT booking_id, allocation_id, received_amount FROM t
      WHERE outcome IN ('returned', 'missing')) GROUP BY booking_id)
SELECT d.booking_id, CAST(coalesce(sum(calculated_interest_gst), 0) AS BIGINT) AS total_by_received_date,
  CAST(coalesce(sum({interest_sql("received_amount", "days")[2]}), 0) AS BIGINT) AS total_by_clearing_date, CAST(coalesce(any_value(lost), 0) AS BIGINT) AS uncleared_amount
FROM d LEFT JOIN u ON u.booking_id IS NOT DISTINCT FROM d.booking_id GROUP BY d.booking_id
"""
