"""Random small ledgers with the awkward cases the report must handle.

All values are made up: NULLs in every nullable column, repeated allocation
rows, dangling stage and receipt ids, refunds, advances in several
spellings, shared and near-identical stage names, and one hot stage name.
"""

from __future__ import annotations

import datetime as dt
import random

NAMES = ["On Booking", "On Booking ", "on booking", "Slab Casting", "Café", "CAFE", "10", "9", None]
KINDS = ["Invoice", "Invoice", "Invoice", "Advance", "advance", "INVOICE ", None]
TYPES = ["Own Contribution", "Loan Disbursement", "TDS", None]


def _date(rng: random.Random, nullable: float = 0.1):
    if rng.random() < nullable:
        return None
    return dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(0, 900))


def random_ledger(seed: int, stages: int = 12, allocations: int = 30, bookings: int = 3, hot: bool = False):
    rng = random.Random(seed)
    schedule = []
    for i in range(1, stages + 1):
        name = "Bulk" if hot and i % 2 == 0 else rng.choice(NAMES)
        schedule.append(
            (
                i,
                name,
                _date(rng),
                None if rng.random() < 0.1 else rng.choice([0, 50000, 120000, 300000]),
                None if rng.random() < 0.1 else rng.randrange(1, bookings + 1),
            )
        )
    receipts = []
    for rid in range(100, 100 + allocations // 2):
        receipts.append(
            (
                rid,
                _date(rng, 0.15),
                rng.choice(TYPES),
                None if rng.random() < 0.1 else rng.randrange(1, bookings + 1),
            )
        )
    allocs = []
    for aid in range(1000, 1000 + allocations):
        kind = rng.choice(KINDS)
        obj = None if kind in ("Advance", "advance") or rng.random() < 0.1 else rng.randrange(1, stages + 4)
        if kind == "Advance" and rng.random() < 0.3:
            obj = rng.randrange(1, stages + 1)
        amount = None if rng.random() < 0.08 else rng.choice([-73000, 0, 73000, 363642, 100000, 40000, 5])
        rid = None if rng.random() < 0.05 else rng.randrange(100, 100 + allocations // 2 + 3)
        row = (aid, kind, amount, obj, rid)
        allocs.append(row)
        if rng.random() < 0.1:
            allocs.append(row)
    rng.shuffle(allocs)
    # keep advances rare so most ledgers still have unpaid stages
    if rng.random() < 0.5:
        allocs = [a for a in allocs if not (a[3] is None and a[1] == "Advance")]
    return schedule, allocs, receipts
