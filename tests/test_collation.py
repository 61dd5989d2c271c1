import datetime as dt

from arrears.plans.report import DEFAULT_COLLATION, interest_report, numbered_names
from tests.ledgers import AS_OF, ledger

D = dt.date
SCHEDULE = [
    (1, "On Agreement", D(2024, 1, 1), 1000, 1),
    (2, "ON AGREEMENT", D(2024, 2, 1), 500, 1),
    (3, "On Agreement ", D(2024, 3, 1), 700, 1),
    (4, "Café", D(2024, 1, 1), 300, 2),
    (5, "CAFE", D(2024, 1, 5), 100, 2),
]
ALLOCS = [(10, "Invoice", 200, 1, 100), (11, "Invoice", 100, 2, 100), (12, "Invoice", 50, 5, 100), (13, "ADVANCE", 7, None, 100)]
RECEIPTS = [(100, D(2024, 4, 1), "Online", 1)]


def _rows(df):
    return {(r.schedule_id, r.allocation_id): r for r in df.collect()}


def test_names_share_a_balance_ignoring_case_and_accents(spark):
    got = _rows(interest_report(*ledger(spark, SCHEDULE, ALLOCS, RECEIPTS), as_of=AS_OF, collation=DEFAULT_COLLATION))
    # 'ADVANCE' counts as an advance under the collation, so every stage has it
    assert {k[0] for k in got if k[1] == 13} == {1, 2, 3, 4, 5}
    # stages 1 and 2 share one balance; stage 3 differs by a trailing space
    assert got[(2, 11)].initial_amount == 1000 - 200 - 7
    assert got[(3, 13)].initial_amount == 700
    assert got[(5, 12)].initial_amount == 300 - 7
    assert got[(2, 11)].stage_name == "ON AGREEMENT"


def test_renaming_within_a_group_changes_only_the_name(spark):
    base = _rows(interest_report(*ledger(spark, SCHEDULE, ALLOCS, RECEIPTS), as_of=AS_OF, collation=DEFAULT_COLLATION))
    renamed = [(i, "on agreement" if n == "ON AGREEMENT" else n, d, p, b) for (i, n, d, p, b) in SCHEDULE]
    other = _rows(interest_report(*ledger(spark, renamed, ALLOCS, RECEIPTS), as_of=AS_OF, collation=DEFAULT_COLLATION))
    assert base.keys() == other.keys()
    for k in base:
        a, b = base[k].asDict(), other[k].asDict()
        a.pop("stage_name"), b.pop("stage_name")
        assert a == b


def test_numbers_stand_for_names_in_order(spark):
    names = ["Roof", "ROOF", None, "cafe", "Café", "CAFE ", "roof", "Attic", None]
    rows = numbered_names(spark.createDataFrame(list(enumerate(names)), "schedule_id long, stage_name string"), DEFAULT_COLLATION)
    number = {r.schedule_id: r.name_number for r in rows.collect()}
    assert len(number) == len(names)
    groups = [{2, 8}, {7}, {3, 4}, {5}, {0, 1, 6}]  # in order, NULL first
    found = [{number[i] for i in g} for g in groups]
    assert all(len(f) == 1 for f in found)
    assert sorted(f.pop() for f in [set(f) for f in found]) == [min(f) for f in found]


def test_balances_do_not_compare_names_under_the_collation(spark):
    tables = ledger(spark, SCHEDULE, ALLOCS, RECEIPTS)
    report = interest_report(*tables, as_of=AS_OF, collation=DEFAULT_COLLATION, ordered=False)
    assert "collat" not in report._jdf.queryExecution().optimizedPlan().toString().lower()
