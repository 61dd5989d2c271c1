"""Bookings linked through receipts applied across bookings.

An allocation that applies one booking's receipt to another booking's stage
ties the two ledgers together; such bookings must be handled as one unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.components import component_labels
from arrears.operators.dedup import distinct_allocations
from arrears.operators.runtime import materialize


def payment_link_components(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """(booking_id, component, size) for every booking; component is the smallest linked booking."""
    stage_b = schedule.select(F.col("id").alias("object_id"), F.col("booking_id").alias("u"))
    receipt_b = receipts.select(F.col("id").alias("receipt_id"), F.col("booking_id").alias("v"))
    a = distinct_allocations(allocations.where(F.col("object_id").isNotNull() & F.col("receipt_id").isNotNull()))
    edges = (
        a.select("object_id", "receipt_id")
        .join(stage_b, "object_id")
        .join(receipt_b, "receipt_id")
        .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
    )
    labels = component_labels(edges)
    nodes = (
        schedule.select(F.col("booking_id").alias("node"))
        .unionByName(receipts.select(F.col("booking_id").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    labelled = nodes.join(labels, "node", "left").select(
        F.col("node").alias("booking_id"), F.coalesce("component", "node").alias("component")
    )
    # Joined from saved rows, a component that holds many bookings can be split over tasks.
    labelled = materialize(labelled)
    sizes = materialize(labelled.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("size")))
    return labelled.join(sizes, "component").select("booking_id", "component", "size")


# Reference SQL (DuckDB): reachability by a recursive query (fine for the
# small link graphs of test ledgers; the DataFrame plan above is what scales).
PAYMENT_LINK_COMPONENTS_SQL = """
WITH RECURSIVE
a AS (SELECT DISTINCT object_id, receipt_id FROM receipt_allocations
      WHERE object_id IS NOT NULL AND receipt_id IS NOT NULL),
links AS (
  SELECT DISTINCT s.booking_id AS u, r.booking_id AS v
  FROM a JOIN payment_schedule s ON s.id = a.object_id JOIN customer_receipts r ON r.id = a.receipt_id
  WHERE s.booking_id IS NOT NULL AND r.booking_id IS NOT NULL AND s.booking_id <> r.booking_id
),
edges AS (SELECT u, v FROM links UNION SELECT v, u FROM links),
nodes AS (SELECT booking_id AS n FROM payment_schedule WHERE booking_id IS NOT NULL
          UNION SELECT booking_id FROM customer_receipts WHERE booking_id IS NOT NULL),
reach(n, r) AS (
  SELECT n, n FROM nodes
  UNION
  SELECT reach.n, edges.v FROM reach JOIN edges ON edges.u = reach.r
),
comp AS (SELECT n AS booking_id, min(r) AS component FROM reach GROUP BY n)
SELECT booking_id, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size FROM comp
"""
