import datetime as dt

from arrears.plans.report import interest_report, interest_report_by_booking
from tests.ledgers import AS_OF, golden

D = dt.date
N = None

# (schedule id, allocation id, stage, due, due amount, received, amount, type, days, interest, gst, total)
G1 = [
    (1, 11, "Foundation", D(2024, 1, 10), 500000, D(2024, 1, 5), 100000, "Cheque", 0, 0, 0, 0),
    (1, 12, "Foundation", D(2024, 1, 10), 400000, D(2024, 1, 11), 73000, "Online", 1, 21, 4, 24),
    (1, 13, "Foundation", D(2024, 1, 10), 327000, D(2024, 3, 1), 327000, "Loan", 51, 4683, 843, 5526),
    (3, N, "Handover", D(2024, 6, 1), 200000, AS_OF, 0, N, N, N, N, N),
    (4, 16, "Handover", D(2024, 7, 1), N, D(2024, 7, 31), 90000, "Online", 30, 758, 136, 895),
    (2, 14, "Roof", D(2024, 3, 1), 240000, D(2024, 3, 1), 250000, "Loan", 0, 0, 0, 0),
    (2, 15, "Roof", D(2024, 3, 1), 300000, AS_OF, 60000, N, N, N, N, N),
]

G2 = [
    (1, 11, "Foundation", D(2024, 1, 10), 500000, D(2024, 1, 5), 100000, "Cheque", 0, 0, 0, 0),
    (1, 12, "Foundation", D(2024, 1, 10), 400000, D(2024, 1, 11), 73000, "Online", 1, 21, 4, 24),
    (1, 13, "Foundation", D(2024, 1, 10), 327000, D(2024, 3, 1), 327000, "Loan", 51, 4683, 843, 5526),
    (1, 19, "Foundation", D(2024, 1, 10), 500000, D(2024, 4, 15), 40000, "Cash", 96, 1078, 194, 1272),
    (3, 19, "Handover", D(2024, 6, 1), 200000, D(2024, 4, 15), 40000, "Cash", 0, 0, 0, 0),
    (4, 19, "Handover", D(2024, 7, 1), 160000, D(2024, 4, 15), 40000, "Cash", 0, 0, 0, 0),
    (4, 16, "Handover", D(2024, 7, 1), 120000, D(2024, 7, 31), 90000, "Online", 30, 758, 136, 895),
    (2, 14, "Roof", D(2024, 3, 1), 240000, D(2024, 3, 1), 250000, "Loan", 0, 0, 0, 0),
    (2, 19, "Roof", D(2024, 3, 1), -10000, D(2024, 4, 15), 40000, "Cash", 45, 505, 91, 596),
    (2, 15, "Roof", D(2024, 3, 1), 300000, AS_OF, 60000, N, N, N, N, N),
]


def _rows(df):
    return [
        (
            r.schedule_id,
            r.allocation_id,
            r.stage_name,
            r.due_date,
            r.initial_amount,
            r.received_date,
            r.received_amount,
            r.customer_receipt_type,
            r.date_difference,
            r.interest_percentage,
            r.calculated_interest_18_percent,
            r.calculated_interest_gst,
        )
        for r in df.collect()
    ]


def test_whole_ledger_without_advance(spark):
    assert _rows(interest_report(*golden(spark, with_advance=False), as_of=AS_OF)) == G1


def test_whole_ledger_with_advance(spark):
    assert _rows(interest_report(*golden(spark), as_of=AS_OF)) == G2


def test_per_booking(spark):
    got = interest_report_by_booking(*golden(spark), as_of=AS_OF)
    rows = _rows(got)
    expected = [r for r in G2 if (r[0], r[1]) not in {(4, 19), (4, 16)}]
    expected.append((4, 16, "Handover", D(2024, 7, 1), 90000, D(2024, 7, 31), 90000, "Online", 30, 758, 136, 895))
    assert rows == expected
    assert [r.booking_id for r in got.collect()] == [7] * 8 + [8]


def test_report_schema(spark):
    got = interest_report(*golden(spark), as_of=AS_OF)
    assert [f.simpleString() for f in got.schema.fields] == [
        "stage_name:string",
        "due_date:date",
        "initial_amount:bigint",
        "received_date:date",
        "received_amount:bigint",
        "customer_receipt_type:string",
        "date_difference:bigint",
        "interest_per:decimal(10,2)",
        "interest_percentage:bigint",
        "calculated_interest_18_percent:bigint",
        "calculated_interest_gst:bigint",
        "schedule_id:bigint",
        "allocation_id:bigint",
    ]
