from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arrears.functions.interest import basis_points, days_late, interest_amounts


@pytest.mark.parametrize(
    "amount, days, expected",
    [
        (73000, 1, (21, 4, 24)),
        (363642, 1, (102, 18, 120)),
        (-73000, 1, (-21, -4, -24)),
        (3683803, 583, (603109, 108560, 711669)),
        (327000, 51, (4683, 843, 5526)),
        (0, 100, (0, 0, 0)),
    ],
)
def test_rounding_examples(spark, amount, days, expected):
    df = spark.createDataFrame([(amount, days)], "a long, d long")
    i, g, t = interest_amounts(F.col("a"), F.col("d"))
    assert tuple(df.select(i, g, t).first()) == expected


def test_exact_rounding_sweep_matches_integer_model(spark):
    df = spark.range(0, 200000).select(((F.col("id") * 7919 + 1) * F.when(F.col("id") % 3 == 0, -1).otherwise(1)).alias("a"), (F.col("id") % 700).alias("d"))
    i, g, t = interest_amounts(F.col("a"), F.col("d"))
    rows = df.select("a", "d", i.alias("i"), g.alias("g"), t.alias("t")).collect()

    def rnd(n, d):
        q = (2 * abs(n) + d) // (2 * d)
        return -q if n < 0 else q

    for r in rows:
        x = r.a * r.d
        assert (r.i, r.g, r.t) == (rnd(x * 1025, 3650000), rnd(x * 1845000, 36500000000), rnd(x * 12095000, 36500000000))


def test_null_days_give_null_amounts(spark):
    df = spark.createDataFrame([(100, None)], "a long, d long")
    assert tuple(df.select(*interest_amounts(F.col("a"), F.col("d"))).first()) == (None, None, None)


def test_other_rates(spark):
    df = spark.createDataFrame([(36500, 100)], "a long, d long")
    assert tuple(df.select(*interest_amounts(F.col("a"), F.col("d"), Decimal("12.00"), Decimal("18"))).first()) == (
        1200,
        216,
        1416,
    )


def test_rates_finer_than_a_basis_point_are_rejected():
    assert basis_points("10.25") == 1025
    with pytest.raises(ValueError):
        basis_points("10.255")


def test_days_late(spark):
    import datetime as dt

    d = dt.date
    df = spark.createDataFrame(
        [(d(2024, 1, 10), d(2024, 1, 5)), (d(2024, 1, 10), d(2024, 3, 1)), (None, d(2024, 1, 1)), (d(2024, 1, 1), None)],
        "due date, rec date",
    )
    assert [r[0] for r in df.select(days_late(F.col("due"), F.col("rec"))).collect()] == [0, 51, None, None]


def test_large_values_take_the_exact_path(spark):
    # made-up extreme amounts around and beyond the 64-bit fast path
    cases = [(10**12, 583), (10**12 + 1, 583), (-(10**13), 3000), (9 * 10**14, 900), (2**40, 10**6 + 1), (10**15, -3_000_000)]
    df = spark.createDataFrame(cases, "a long, d long")
    i, g, t = interest_amounts(F.col("a"), F.col("d"))

    def rnd(n, d):
        q = (2 * abs(n) + d) // (2 * d)
        return -q if n < 0 else q

    for r in df.select("a", "d", i.alias("i"), g.alias("g"), t.alias("t")).collect():
        x = r.a * r.d
        assert (r.i, r.g, r.t) == (rnd(x * 1025, 3650000), rnd(x * 1845000, 36500000000), rnd(x * 12095000, 36500000000))


def test_products_beyond_64_bits_stay_exact(spark):
    # made-up amounts whose product with the days does not fit 64-bit integers
    df = spark.createDataFrame([(9 * 10**18, 1000), (-(9 * 10**18), 3), (1234567890123, 3_000_000)], "a long, d long")
    i, g, t = interest_amounts(F.col("a"), F.col("d"))
    got = [tuple(r) for r in df.select(i, g).collect()]

    def rnd(n, d):
        q = (2 * abs(n) + d) // (2 * d)
        return -q if n < 0 else q

    for (a, d), (gi, gg) in zip([(9 * 10**18, 1000), (-(9 * 10**18), 3), (1234567890123, 3_000_000)], got):
        assert gi == rnd(a * d * 1025, 3650000) and gg == rnd(a * d * 1845000, 36500000000)


def _model(a, d, rate_bp, gst_bp):
    def rnd(n, den):
        q = (2 * abs(n) + den) // (2 * den)
        return -q if n < 0 else q

    x = a * d
    return (
        rnd(x * rate_bp, 3650000),
        rnd(x * rate_bp * gst_bp, 36500000000),
        rnd(x * rate_bp * (10000 + gst_bp), 36500000000),
    )


def test_rounding_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = st.lists(
        st.tuples(st.integers(-(10**14), 10**14), st.integers(-3_600_000, 3_600_000)), min_size=1, max_size=200
    )
    rates = st.sampled_from([("10.25", "18"), ("12.00", "18"), ("18.00", "5"), ("0.01", "0")])

    @settings(max_examples=15, deadline=None)
    @given(pairs, rates)
    def check(rows, rate):
        df = spark.createDataFrame(rows, "a long, d long")
        i, g, t = interest_amounts(F.col("a"), F.col("d"), rate[0], rate[1])
        got = [tuple(r) for r in df.select(i, g, t).collect()]
        r_bp, g_bp = basis_points(rate[0]), basis_points(rate[1])
        assert got == [_model(a, d, r_bp, g_bp) for a, d in rows]

    check()
