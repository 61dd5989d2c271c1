import random

from arrears.plans import checks
from tests.ledgers import golden, ledger
from tests.random_ledgers import random_ledger


def test_quarantine_reasons_on_golden_ledger(spark):
    got = {(r.allocation_id, r.reason) for r in checks.orphan_allocations(*golden(spark)).collect()}
    assert got == {(17, "no_stage"), (18, "unknown_stage"), (15, "unknown_receipt")}


def test_integrity_counts_always_list_all_ten(spark):
    s, a, r = golden(spark)
    counts = {x["check"]: x["count"] for x in checks.integrity_counts(s, a.unionByName(a.limit(2)), r).collect()}
    assert list(counts) == checks.CHECKS
    assert counts["repeated_allocation_rows"] == 2
    assert counts["allocations_no_stage"] == 1 and counts["unallocated_advances"] == 1
    assert counts["stages_null_due_date"] == 0


def test_thresholds_fail_or_warn(spark):
    import pytest

    counts = checks.integrity_counts(*golden(spark))
    with pytest.raises(ValueError):
        checks.enforce_thresholds(counts, {"allocations_no_stage": 0})
    with pytest.warns(UserWarning):
        assert checks.enforce_thresholds(counts, {"allocations_no_stage": 0}, mode="warn")
    assert checks.enforce_thresholds(counts, {"allocations_no_stage": 5}) == []


def _brute_reversals(allocs):
    seen, rows = set(), []
    for a in allocs:
        if a[0] not in seen:
            seen.add(a[0])
            rows.append(a)
    out = {}
    for n in rows:
        if n[2] is None or n[2] >= 0:
            continue
        cands = [
            p[0]
            for p in rows
            if p[0] < n[0]
            and n[3] is not None
            and n[4] is not None
            and p[3] == n[3]
            and p[4] == n[4]
            and p[2] == -n[2]
        ]
        out[n[0]] = (n[2], len(cands), min(cands) if cands else None)
    return out


def test_reversals_match_brute_force(spark):
    rng = random.Random(5)
    allocs = []
    for i in range(300):
        # made-up allocations on few stages and receipts, so reversals collide
        amount = rng.choice([100, -100, 250, -250, None, 0])
        allocs.append((i, "Invoice", amount, rng.choice([1, 2, None]), rng.choice([7, 8, None])))
    allocs += allocs[:20]
    _, a, _ = ledger(spark, [], allocs, [])
    got = {r.allocation_id: (r.amount, r.candidates, r.earliest_candidate) for r in checks.allocation_reversals(a).collect()}
    assert got == _brute_reversals(allocs)


def test_receipts_without_allocations_counts_dangling_references(spark):
    s, a, r = ledger(spark, *random_ledger(2))
    referenced = {x.receipt_id for x in a.collect()}
    got = {x.receipt_id for x in checks.receipts_without_allocations(a, r).collect()}
    assert got == {x.id for x in r.collect()} - referenced


def test_mismatch_and_cross_booking_on_golden(spark):
    s, a, r = golden(spark)
    stage = {x.schedule_id: x.difference for x in checks.stage_paid_mismatch(s, a).collect()}
    assert stage == {2: -10000, 3: 200000}
    cross = checks.cross_booking_allocations(s, a, r).collect()
    assert cross == []


def test_integrity_job_enforces_limits_from_the_session(spark, data_dir):
    import os

    import pytest

    from arrears import jobs

    folder = os.path.join(data_dir, "sf0.001")
    spark.conf.set("arrears.integrity.max.repeated_allocation_rows", "0")
    try:
        with pytest.raises(ValueError, match="repeated_allocation_rows"):
            jobs.ledger_integrity_checks(spark, folder)
    finally:
        spark.conf.unset("arrears.integrity.max.repeated_allocation_rows")
    assert jobs.ledger_integrity_checks(spark, folder).count() == 10
