"""The blocked running operator equals a sequential walk, whatever the block count."""

import random
import time

import pytest
from pyspark.sql import functions as F

from arrears.operators import running
from arrears.operators.running import running_balance
from arrears.operators.runtime import stored


def _walk(rows):
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    for g, rs in groups.items():
        rs.sort(key=lambda r: (r[2] is not None, r[2], r[0]))
        bal, prev, broken = None, None, False
        for i, (rid, _, k, opening, amount) in enumerate(rs):
            if i == 0:
                bal, broken = opening, opening is None
            elif broken or prev is None:
                bal, broken = None, True
            else:
                bal -= prev
            out[rid] = (i + 1, prev if i else None, bal)
            prev = amount
    return out


@pytest.mark.parametrize("blocks", [1, 2, 5, 17])
def test_blocks_do_not_change_results(spark, blocks):
    rng = random.Random(blocks)
    rows = []
    for rid in range(400):
        # one hot group holding most rows, a NULL group, and small groups
        g = "hot" if rng.random() < 0.6 else rng.choice([None, "a", "b", "c"])
        k = None if rng.random() < 0.05 else rng.randrange(50)
        opening = None if rng.random() < 0.02 else rng.randrange(1000)
        amount = None if rng.random() < 0.01 else rng.randrange(-5, 20)
        rows.append((rid, g, k, opening, amount))
    df = spark.createDataFrame(rows, "rid long, g string, k long, opening long, amount long")
    got = running_balance(df, [F.col("g")], ["k", "rid"], opening="opening", amount="amount", blocks=blocks)
    result = {r.rid: (r.position, r.previous_amount, r.balance) for r in got.collect()}
    assert result == _walk(rows)


@pytest.mark.parametrize("blocks", [3, 11])
def test_collated_groups_across_blocks(spark, blocks):
    rng = random.Random(40 + blocks)
    spellings = ["Hot Name", "HOT NAME", "hot name", "Other", "OTHER", None]
    rows = []
    for rid in range(300):
        g = rng.choice(spellings)
        rows.append((rid, g, rng.randrange(40), rng.randrange(500), rng.randrange(1, 9)))
    df = spark.createDataFrame(rows, "rid long, g string, k long, opening long, amount long")
    got = running_balance(
        df, [F.collate(F.col("g"), "UNICODE_CI_AI")], ["k", "rid"], opening="opening", amount="amount", blocks=blocks
    )
    result = {r.rid: (r.position, r.previous_amount, r.balance) for r in got.collect()}
    folded = [(rid, g.lower() if g is not None else None, k, o, a) for rid, g, k, o, a in rows]
    assert result == _walk(folded)


@pytest.mark.parametrize("group_rows", [20, 10_000])
def test_large_groups_are_walked_in_blocks_and_small_ones_whole(spark, monkeypatch, group_rows):
    monkeypatch.setattr(running, "GROUP_ROWS", group_rows)
    rows = [(rid, "hot" if rid % 2 else f"g{rid % 60}", rid * 7 % 31, rid, None if rid == 77 else rid % 9) for rid in range(400)]
    df = spark.createDataFrame(rows, "rid long, g string, k long, opening long, amount long")
    got = running_balance(df, [F.col("g")], ["k", "rid"], opening="opening", amount="amount")
    assert {r.rid: (r.position, r.previous_amount, r.balance) for r in got.collect()} == _walk(rows)
    # Small groups need one shuffle, and no carries from other blocks.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert ("Join" in plan) == (group_rows == 20)


def test_storing_rows_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        return set(disk.getAllFiles().mkString("\n").split("\n"))

    before = files()
    rows = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("g")).count())
    deadline = time.time() + 20
    while (left := {f for f in files() - before if "shuffle_" in f}) and time.time() < deadline:
        time.sleep(0.1)
    assert not left
    assert rows.count() == 10
