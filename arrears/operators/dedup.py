"""Repeated deliveries of allocation rows.

Copies share an id and are identical, so one row per id is the set of
distinct rows. ``distinct`` is a hash aggregate on the row that combines
map-side first, so even an id delivered millions of times collapses before
the shuffle (``dropDuplicates`` on the id alone would need a sort-based
aggregate to carry the text columns).
"""

from pyspark.sql import DataFrame


def distinct_allocations(allocations: DataFrame) -> DataFrame:
    """One row per allocation id, all columns unchanged; applying it twice changes nothing."""
    return allocations.distinct()


# Reference SQL (DuckDB): the set of distinct allocation rows.
DEDUPLICATE_ALLOCATIONS_SQL = """
SELECT DISTINCT id, against, amount, object_id, content_type_id, receipt_id FROM receipt_allocations
"""
