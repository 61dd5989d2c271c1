"""A plain-Python, row-by-row model of the interest report, for comparison in tests."""

from __future__ import annotations

import datetime as dt


def _nf(v):
    """Sort key putting None first."""
    return (v is not None, v)


def _round_half_away(n: int, d: int) -> int:
    q = (2 * abs(n) + d) // (2 * d)
    return -q if n < 0 else q


def amounts(amount: int, days: int, rate_bp: int = 1025, gst_bp: int = 1800):
    x = amount * days
    return (
        _round_half_away(x * rate_bp, 3650000),
        _round_half_away(x * rate_bp * gst_bp, 36500000000),
        _round_half_away(x * rate_bp * (10000 + gst_bp), 36500000000),
    )


def model_report(schedule, allocations, receipts, as_of: dt.date, by_booking: bool = False):
    """schedule: (id, name, due, total_paid, booking); allocations: (id, against, amount, object_id, receipt_id);
    receipts: (id, date, type, booking). Returns report rows as dicts, in report order."""
    seen, allocs = set(), []
    for a in allocations:
        if a[0] not in seen:
            seen.add(a[0])
            allocs.append(a)
    rec = {r[0]: r for r in receipts}
    ledger = []
    for s in schedule:
        sid, name, due, paid, booking = s
        pairs = [a for a in allocs if a[3] is not None and a[3] == sid]
        for a in allocs:
            if a[3] is None and a[1] == "Advance":
                if by_booking:
                    r = rec.get(a[4])
                    if r is None or r[3] is None or booking is None or r[3] != booking:
                        continue
                pairs.append(a)
        if not pairs:
            ledger.append((s, None))
        ledger.extend((s, a) for a in pairs)

    def group(row):
        s = row[0]
        return (s[4], s[1]) if by_booking else (s[1],)

    def raw_date(a):
        if a is None or a[4] is None or a[4] not in rec:
            return None
        return rec[a[4]][1]

    groups: dict = {}
    for row in ledger:
        groups.setdefault(group(row), []).append(row)
    out = []
    for rows in groups.values():
        rows.sort(key=lambda r: (_nf(r[0][2]), _nf(raw_date(r[1])), _nf(r[1][0] if r[1] else None), r[0][0]))
        balance, prev_amount, broken = None, None, False
        for i, (s, a) in enumerate(rows):
            if i == 0:
                balance = s[3]
                broken = balance is None
            else:
                if broken or prev_amount is None:
                    broken = True
                    balance = None
                else:
                    balance = balance - prev_amount
            amount = a[2] if a else None
            prev_amount = amount
            received = raw_date(a)
            due = s[2]
            if due is None or received is None:
                days = None
            else:
                days = max((received - due).days, 0)
            paid = amount if amount is not None else 0
            money = amounts(paid, days) if days is not None else (None, None, None)
            r = rec.get(a[4]) if a else None
            row = {
                "stage_name": s[1],
                "due_date": due,
                "initial_amount": s[3] if balance == 0 else balance,
                "received_date": received if received is not None else as_of,
                "received_amount": paid,
                "customer_receipt_type": r[2] if r else None,
                "date_difference": days,
                "interest_percentage": money[0],
                "calculated_interest_18_percent": money[1],
                "calculated_interest_gst": money[2],
                "schedule_id": s[0],
                "allocation_id": a[0] if a else None,
                "balance": balance,
                "previous_amount": rows[i - 1][1][2] if i > 0 and rows[i - 1][1] else None,
                "position": i + 1,
            }
            if by_booking:
                row["booking_id"] = s[4]
            out.append(row)
    def key(r):
        head = (_nf(r["booking_id"]),) if by_booking else ()
        return head + (
            _nf(r["stage_name"]),
            _nf(r["due_date"]),
            _nf(r["received_date"]),
            _nf(r["allocation_id"]),
            r["schedule_id"],
        )

    out.sort(key=key)
    return out
