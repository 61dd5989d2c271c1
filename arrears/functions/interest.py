"""Days late and simple interest with tax, computed exactly.

Interest is ``amount × days × rate / 36500`` with the rate in percent a year
and a 365-day year; tax is a percentage of that interest. The three amounts
(interest, tax, interest plus tax) are each rounded to whole units, halves
away from zero. Chains of decimal operations lose digits in Spark once they
pass 38 digits, so each amount is formed as one integer ratio ``n / d`` with
rates in basis points and rounded with integer arithmetic only.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Report defaults: 10.25% a year simple interest, 18% GST on the interest.
DEFAULT_RATE = Decimal("10.25")
DEFAULT_GST = Decimal("18")

WHOLE = T.DecimalType(38, 0)
RATE_TYPE = T.DecimalType(10, 2)


def basis_points(value: Decimal | float | int | str, what: str = "rate") -> int:
    """A percentage as whole basis points; finer rates are rejected, never truncated."""
    bp = Decimal(str(value)) * 100
    if bp != bp.to_integral_value():
        raise ValueError(f"{what} {value} is finer than a basis point")
    return int(bp)


def days_late(due: Column, received: Column) -> Column:
    """Days from due date to payment: 0 if paid early, NULL if either date is NULL."""
    return F.when(due > received, F.lit(0)).otherwise(F.datediff(received, due)).cast("long")


def round_ratio(n: Column, d: int) -> Column:
    """``n / d`` rounded half away from zero, exactly, for a whole-number ``n`` and ``d > 0``."""
    two_d = 2 * d
    m = F.abs(n) * F.lit(2) + F.lit(d)
    q = ((m - m % F.lit(two_d)) / F.lit(two_d)).cast("long")
    return F.when(n < 0, -q).otherwise(q)


LONG_MAX = 2**63 - 1
# Largest day count between two Spark dates (years 1 to 9999).
MAX_DAYS = 3_660_000


def _quotient(multiple: Column, divisor: int) -> Column:
    """Exact ``multiple / divisor`` for a non-negative exact multiple below 2^63
    whose quotient is below 2^41: the double division lands within far less
    than 0.5 of it, so truncating after adding 0.5 recovers it."""
    return (multiple / F.lit(divisor) + F.lit(0.5)).cast("long")


def _split(value: Column, two_d: int) -> tuple[Column, Column]:
    """(q, r) with value = q·two_d + r and 0 <= r < two_d, for value >= 0."""
    r = value % F.lit(two_d)
    return _quotient(value - r, two_d), r


def _decomposed(amount: Column, days: Column, two_d: int) -> tuple[Column, Column]:
    """(Q, R) with |amount × days| = Q·two_d + R and 0 <= R < two_d, in 64-bit integers.

    With |amount| = qa·two_d + ra and ra·|days| = qb·two_d + rb: Q = qa·|days| + qb,
    R = rb. Every term fits in 64 bits for any 64-bit amount and any day count
    between Spark dates, unless Q itself does not.
    """
    n_days = F.abs(days)
    qa, ra = _split(F.abs(amount), two_d)
    qb, rb = _split(ra * n_days, two_d)
    return qa * n_days + qb, rb


def _rounded(q: Column, r: Column, sign: Column, k: int, d: int) -> Column:
    """round(±(q·2d + r)·k / d) halves away from zero: 2k·q + floor((2k·r + d) / 2d)."""
    m = r * F.lit(2 * k) + F.lit(d)
    return (q * F.lit(2 * k) + _quotient(m - m % F.lit(2 * d), 2 * d)) * sign


def _fits(k: int, d: int) -> bool:
    return d * (4 * k + 1) < LONG_MAX and 2 * d * MAX_DAYS < 2**62


def interest_amounts(
    amount: Column,
    days: Column,
    rate: Decimal | str = DEFAULT_RATE,
    gst: Decimal | str = DEFAULT_GST,
) -> tuple[Column, Column, Column]:
    """(interest, tax on it, interest plus tax), each rounded on its own; NULL when days is NULL.

    With x = amount × days and rates in basis points (r, g): interest is
    x·r / (100·36500), tax x·r·g / (100·36500·10^4) and the total
    x·r·(10^4 + g) / (100·36500·10^4), each rounded half away from zero. The
    three share one decomposition of x per denominator, computed once per row
    in 64-bit integers; day counts are those between Spark dates.
    """
    r = basis_points(rate, "rate")
    g = basis_points(gst, "gst")
    amount, days = amount.cast("long"), days.cast("long")
    d_interest = 100 * 36500
    d_tax = d_interest * 10_000
    ks = [(r, d_interest), (r * g, d_tax), (r * (10_000 + g), d_tax)]
    if not all(_fits(k, d) for k, d in ks):
        x = amount.cast(WHOLE) * days.cast(WHOLE)
        return tuple(round_ratio(x * F.lit(k).cast(WHOLE), d) for k, d in ks)
    sign = F.when((amount < 0) != (days < 0), F.lit(-1)).otherwise(F.lit(1)).cast("long")
    parts = {d: _decomposed(amount, days, 2 * d) for d in {d_interest, d_tax}}
    return tuple(_rounded(*parts[d], sign, k, d) for k, d in ks)


def interest_at_rates(amount: Column, rate_days: Column, gst: Decimal | str = DEFAULT_GST) -> tuple[Column, Column, Column]:
    """The three amounts of ``interest_amounts`` for a delay whose rate changed.

    ``rate_days`` sums the basis points in force on each day of the delay.
    """
    g = basis_points(gst, "gst")
    x = amount.cast(WHOLE) * rate_days.cast(WHOLE)
    d = 100 * 36500
    ks = [(1, d), (g, d * 10_000), (10_000 + g, d * 10_000)]
    return tuple(round_ratio(x * F.lit(k).cast(WHOLE), d) for k, d in ks)


def rate_literal(rate: Decimal | str = DEFAULT_RATE) -> Column:
    """The constant rate column of the report, as decimal(10,2)."""
    basis_points(rate, "rate")
    return F.lit(Decimal(str(rate))).cast(RATE_TYPE)


def late_interest(amount: Column, days: Column, rate: Decimal | str = DEFAULT_RATE) -> Column:
    """Simple interest on ``amount`` for ``days`` at ``rate`` percent a year, rounded."""
    return interest_amounts(amount, days, rate)[0]


def gst_on_interest(amount: Column, days: Column, rate=DEFAULT_RATE, gst=DEFAULT_GST) -> Column:
    """Tax at ``gst`` percent on the unrounded interest, rounded on its own."""
    return interest_amounts(amount, days, rate, gst)[1]


def total_interest(amount: Column, days: Column, rate=DEFAULT_RATE, gst=DEFAULT_GST) -> Column:
    """Interest plus tax, rounded once; it need not equal the sum of the two rounded parts."""
    return interest_amounts(amount, days, rate, gst)[2]


def due_amount_fallback(balance: Column, total_paid: Column) -> Column:
    """The balance shown before a payment: a zero balance shows the stage's paid-to-date amount."""
    return F.when(balance == 0, total_paid).otherwise(balance)


def default_received_date(received: Column, as_of: Column) -> Column:
    """Unpaid rows show the report date."""
    return F.coalesce(received, as_of)


def default_received_amount(amount: Column) -> Column:
    """Unpaid rows show an amount of 0."""
    return F.coalesce(amount, F.lit(0)).cast("long")
