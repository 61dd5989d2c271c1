"""Running balances of a ledger in which every unapplied advance pairs with every stage.

Such a ledger has stages × advances rows, far more than its tables. Sorting
or storing them to walk the balances would cost disk in proportion, so only
the tables are sorted here, and each row's place and balance follow from sums:

- A *day* is the stages of one name and due date. In the ledger's order it
  is one block of rows per advance (a row per stage), with the payments made
  against those stages standing between the blocks.
- The rows and amounts before a ledger row are those of earlier days, of
  earlier blocks, of earlier payments of the day, and of the stages before it
  in its own block. Each of these is a running sum over a small table.

The rows are then made where they are used, in tasks of about equal size, and
are never shuffled. Where no order is asked for, each stage's rows are made from
the stage itself, and only the columns in use are read and shuffled. They can
follow the report's order, which differs from the balances' order in one point:
a payment without a receipt counts first for the balance but is shown with the
report's date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.ledger import LEDGER_COLUMNS
from arrears.operators.running import running_balance
from arrears.operators.runtime import materialize, stored

# Ledger rows made from one stored item, and by one task.
ITEM_ROWS = 100_000
TASK_ROWS = 1_000_000

_STAGE = ["schedule_id", "stage_name", "total_paid_amount", "booking_id", "payment_schedule_id"]
_KEY = ["key", "key_date", "key_allocation", "key_stage"]
_PAYMENT = ["allocation_id", "amount", "receipt_id", "received_date", "customer_receipt_type"]
_RESULT = ["position", "previous_amount", "balance"]
_BASE = ["stages", "start", "name_start", "day_spent", "day_missing", "opening", "day_previous"]


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _zero(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0).cast("long"))


def _ranked(advances: DataFrame, shown: Column) -> DataFrame:
    """Advances numbered from 1 in ledger order, with the sums over those before (few rows: one window).

    ``turn`` is their number in the report's order.
    """
    order = Window.orderBy(F.col("received_date").asc_nulls_first(), F.col("allocation_id").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("amount").isNull().cast("long")
    return advances.select(
        *_PAYMENT,
        F.row_number().over(order).cast("long").alias("rank"),
        _zero(F.sum("amount").over(before)).alias("adv_spent"),
        _zero(F.sum(missing).over(before)).alias("adv_missing"),
        F.lag("amount").over(order).alias("adv_previous"),
        F.row_number().over(Window.orderBy(shown.asc_nulls_first(), F.col("allocation_id").asc_nulls_first())).cast("long").alias("turn"),
    )


def _count_advances_before(paid: DataFrame, dates: DataFrame, ranked: DataFrame, date: Column, name: str) -> DataFrame:
    """Add to each payment the number of advances before it by ``date`` and allocation id.

    The advances are counted per date, a table of one row per calendar day. ``dates``
    has every ``received_date`` that a payment may have, so payments are read only once.
    """
    no_receipt = ranked.select(F.lit(None).cast("date").alias("received_date"))
    dates = dates.select("received_date").unionByName(no_receipt).select(date.alias("_date")).distinct()
    dates = dates.withColumn("id", F.lit(None).cast("long"))
    both = dates.unionByName(ranked.select(date.alias("_date"), F.col("allocation_id").alias("id")))
    days = both.groupBy("_date").agg(F.collect_list("id").alias("_same"))
    earlier = Window.orderBy(F.col("_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_date", "_same", _zero(F.sum(F.size("_same")).over(earlier)).alias("_earlier"))
    same_day = F.size(F.filter("_same", lambda a: a < F.col("allocation_id")))
    counted = paid.join(F.broadcast(days), date.eqNullSafe(F.col("_date")))
    return counted.select(*paid.columns, (F.col("_earlier") + same_day).cast("long").alias(name))


def fan_out_balances(
    stages: DataFrame, dated: DataFrame, advances: DataFrame, receipts: DataFrame, name: str, missing_date: Column | None = None
) -> DataFrame:
    """Every ledger row with ``position``, ``previous_amount`` and ``balance``.

    ``dated`` are the applied allocations and ``advances`` the unapplied ones (at
    least one, few enough to broadcast), both with their ``receipts``. ``name`` is the
    stages' column that groups and orders the balances. With ``missing_date``, the date shown where a receipt is missing,
    partitions and their rows follow the report's order, and ``row_number`` counts them.
    """
    ordered = missing_date is not None
    shown = F.coalesce("received_date", missing_date) if ordered else F.col("received_date")
    zero = F.lit(0).cast("long")
    ranked = materialize(_ranked(advances, shown))
    totals = ranked.agg(
        F.count(F.lit(1)), F.sum("amount"), F.sum(F.col("amount").isNull().cast("long")), F.max_by(F.struct("amount"), "rank")
    ).first()
    n, adv_sum, adv_nulls, adv_last = totals[0], totals[1] or 0, totals[2], totals[3].amount

    # Stages with the number of their day and their place in it.
    tagged = stages.select("*", F.monotonically_increasing_id().alias("_tag"), zero.alias("_zero"))
    placed = running_balance(tagged, [F.col(name), F.col("due_date")], ["schedule_id"], opening="_tag", amount="_zero")
    placed = stored(
        placed.select(*stages.columns, F.col("balance").alias("day"), F.col("position").alias("place"))
    )

    # Payments with the number of advances before them, walked between one advance and the next.
    paid = dated.join(placed, F.col("object_id") == F.col("schedule_id"))
    paid = paid.select(*_STAGE, "due_date", *_PAYMENT, "day", zero.alias("_zero"))
    paid = _count_advances_before(paid, receipts, ranked, F.col("received_date"), "slot")
    paid = _count_advances_before(paid, receipts, ranked, shown, "turn") if ordered else paid.withColumn("turn", F.col("slot"))
    paid = running_balance(
        paid, [F.col("day"), F.col("slot")], ["received_date", "allocation_id", "schedule_id"], opening="_zero", amount="amount"
    )
    slots = paid.groupBy("day", "slot").agg(
        F.count(F.lit(1)).alias("rows"),
        _zero(F.sum("amount")).alias("sum"),
        F.sum(F.col("amount").isNull().cast("long")).alias("nulls"),
        F.min_by(F.struct(F.col("total_paid_amount").alias("v")), "position").alias("first"),
        F.max_by(F.struct(F.col("amount").alias("v")), "position").alias("last"),
    )
    in_day = Window.partitionBy("day").orderBy("slot")  # at most one row per advance
    slots = stored(
        slots.select(
            "*",
            *[F.sum(c).over(in_day).alias(f"{c}_upto") for c in ("rows", "sum", "nulls")],
            F.lead("slot").over(in_day).alias("next"),
        )
    )

    days = stored(_days(placed, slots, name, n, adv_sum, adv_nulls, adv_last))
    total = days.agg(F.max(F.col("start") + F.col("day_rows"))).first()[0] or 0
    cores = stages.sparkSession.sparkContext.defaultParallelism
    task_rows = min(TASK_ROWS, max(ITEM_ROWS, -(-total // cores)))

    payments = _payments(paid, slots, days, ranked)
    tasks = total // task_rows + 1
    if not ordered:
        pairs = _pairs(placed, _runs(slots, days, n), days, ranked, max(1, task_rows // n), tasks)
        return pairs.unionByName(payments.select(*LEDGER_COLUMNS, *_RESULT))

    items = _blocks(placed, slots, days, ranked, n).unionByName(_payment_items(payments, shown), allowMissingColumns=True)
    items = items.repartitionByRange(tasks, *[F.col(k).asc_nulls_first() for k in _KEY])
    items = materialize(items.withColumn("task", F.spark_partition_id()))
    made = F.aggregate("runs", zero, lambda a, run: a + run["high"] - run["low"] + 1) * F.size("seats")
    sizes = items.groupBy("task").agg(F.sum(F.when(F.col("own").isNull(), made).otherwise(1)).alias("_made"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    begins = materialize(sizes.select("task", _zero(F.sum("_made").over(earlier)).alias("begin")))
    rows = _expand(items.join(F.broadcast(begins), "task"), ranked, "begin")
    rows = rows.sortWithinPartitions("sequence", shown, "allocation_id", "schedule_id")
    # The generated ids count a partition's rows from a multiple of 2^33.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    return rows.select(*LEDGER_COLUMNS, *_RESULT, (F.col("begin") + place + 1).alias("row_number"))


def _days(placed: DataFrame, slots: DataFrame, name: str, n: int, adv_sum: int, adv_nulls: int, adv_last: int | None) -> DataFrame:
    """Per day its size, the ledger rows before it, and what its name's balance has met before it."""
    own = placed.groupBy("day").agg(
        F.count(F.lit(1)).alias("stages"),
        F.first(name).alias("_name"),
        F.first("due_date").alias("due_date"),
        F.min_by(F.struct(F.col("total_paid_amount").alias("v")), "place").alias("first_stage"),
    )
    payments = slots.groupBy("day").agg(
        F.sum("rows").alias("payments"),
        F.sum("sum").alias("sum"),
        F.sum("nulls").alias("nulls"),
        F.min("slot").alias("first_slot"),
        F.max(F.when(F.col("slot") == 0, F.col("first"))).alias("first_payment"),
        F.max(F.when(F.col("slot") == n, F.col("last"))).alias("last_payment"),
    )
    stages = F.col("stages")
    days = own.join(payments, "day", "left").select(
        "day",
        "due_date",
        "stages",
        "_name",
        _zero("payments").alias("payments"),
        F.coalesce("first_slot", F.lit(n)).cast("long").alias("first_slot"),
        (stages * n + _zero("payments")).alias("day_rows"),
        (stages * F.lit(adv_sum).cast("long") + _zero("sum")).alias("_sum"),
        (stages * adv_nulls + _zero("nulls")).alias("_nulls"),
        F.coalesce("first_payment", "first_stage").alias("_first"),
        F.coalesce("last_payment", F.struct(F.lit(adv_last).cast("long").alias("v"))).alias("_last"),
        F.lit(0).cast("long").alias("_zero"),
    )
    walked = running_balance(days, [F.lit(0)], ["_name", "due_date"], opening="_zero", amount="day_rows")
    # One row per due date of the name.
    order = Window.partitionBy("_name").orderBy(F.col("due_date").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Blocks of an item: one where stages or payments are many, so that these can spread over tasks.
    many = F.greatest("stages", "payments") > ITEM_ROWS
    return walked.select(
        "day",
        "due_date",
        "stages",
        "first_slot",
        "day_rows",
        (-F.col("balance")).alias("start"),
        (-F.first("balance").over(upto)).alias("name_start"),
        _zero(F.sum("_sum").over(before)).alias("day_spent"),
        _zero(F.sum("_nulls").over(before)).alias("day_missing"),
        F.first("_first").over(upto)["v"].alias("opening"),
        F.lag("_last").over(order)["v"].alias("day_previous"),
        F.when(many, F.lit(1)).otherwise(F.greatest(F.lit(1), _div(F.lit(ITEM_ROWS), stages))).cast("long").alias("blocks"),
    )


def _runs(slots: DataFrame, days: DataFrame, n: int) -> DataFrame:
    """Per day the ranges of advances without a payment between them, and the payments before each range."""
    none = F.lit(0).cast("long")
    after = slots.where(F.col("slot") < n).select(
        "day", (F.col("slot") + 1).alias("from"), F.coalesce("next", F.lit(n)).cast("long").alias("to"), "rows_upto", "sum_upto", "nulls_upto", "last"
    )
    first = days.where("first_slot > 0").select(
        "day", F.lit(1).cast("long").alias("from"), F.col("first_slot").alias("to"),
        none.alias("rows_upto"), none.alias("sum_upto"), none.alias("nulls_upto"), F.lit(None).cast("struct<v:bigint>").alias("last"),
    )
    return after.unionByName(first)


def _pairs(placed: DataFrame, runs: DataFrame, days: DataFrame, ranked: DataFrame, seats: int, tasks: int) -> DataFrame:
    """The ledger row of every stage with every advance, in no order.

    ``seats`` stages of a day share one copy of its runs, so a day with many stages spreads over tasks.
    """
    run = F.struct("from", "to", "rows_upto", "sum_upto", "nulls_upto", "last")
    known = runs.groupBy("day").agg(F.collect_list(run).alias("runs")).join(days.select("day", *_BASE), "day")
    shares = F.sequence(F.lit(0).cast("long"), _div(F.col("stages") - 1, F.lit(seats)))
    known = known.select("*", F.explode(shares).alias("share")).repartition(tasks, "day", "share")
    stages = placed.withColumn("share", _div(F.col("place") - 1, F.lit(seats))).repartition(tasks, "day", "share")
    rows = stages.join(known, ["day", "share"]).withColumn("run", F.explode("runs")).drop("runs")
    rows = rows.withColumn("rank", F.explode(F.sequence("run.from", "run.to"))).join(F.broadcast(ranked), "rank")
    made = _paired(F.col("place"), {c: F.col(c) for c in _BASE})
    return rows.select(*LEDGER_COLUMNS, *[made[c].alias(c) for c in _RESULT])


def _blocks(placed: DataFrame, slots: DataFrame, days: DataFrame, ranked: DataFrame, n: int) -> DataFrame:
    """Items of about ``ITEM_ROWS`` ledger rows: stages of a day with a range of advances.

    Their runs are consecutive in the report too.
    """
    size = F.col("blocks")
    runs = _runs(slots, days, n).join(days.select("day", "blocks"), "day")
    # Ranges of advances that the report shows in the ledger's order: one, or a few around the report's date.
    shift = F.col("turn") - F.col("rank")
    shifts = ranked.groupBy(shift.alias("shift")).agg(F.min("rank").alias("_low"), F.max("rank").alias("_high"))
    runs = runs.join(F.broadcast(shifts), (F.col("_low") <= F.col("to")) & (F.col("_high") >= F.col("from")))
    low, high = F.greatest("_low", "from") + F.col("shift"), F.least("_high", "to") + F.col("shift")
    runs = runs.withColumns({"low": low, "high": high})
    runs = runs.select("*", F.explode(F.sequence(_div(F.col("low") - 1, size), _div(F.col("high") - 1, size))).alias("part"))
    run = F.struct(
        "from",
        (F.greatest(F.col("low"), F.col("part") * size + 1) - F.col("shift")).alias("low"),
        (F.least(F.col("high"), (F.col("part") + 1) * size) - F.col("shift")).alias("high"),
        "rows_upto",
        "sum_upto",
        "nulls_upto",
        "last",
    )
    parts = runs.groupBy("day", "part").agg(F.collect_list(run).alias("runs"))
    share = _div(F.col("place") - 1, F.lit(ITEM_ROWS))
    seats = placed.groupBy("day", share.alias("share")).agg(F.collect_list(F.struct(*_STAGE, "place")).alias("seats"))
    key = (F.col("start") + F.col("part") * size * F.col("stages") + F.col("share") * ITEM_ROWS + 1) * 2
    return parts.join(days, "day").join(seats, "day").select(
        key.alias("key"), "due_date", "runs", "seats",
        F.struct(*_BASE).alias("base"),
    )


def _payments(paid: DataFrame, slots: DataFrame, days: DataFrame, ranked: DataFrame) -> DataFrame:
    """The ledger row of every payment, with its ``sequence`` in the report."""
    upto = ranked.select(
        F.col("rank").alias("slot"),
        (F.col("adv_spent") + _zero("amount")).alias("spent"),
        (F.col("adv_missing") + F.col("amount").isNull().cast("long")).alias("missing"),
        F.struct(F.col("amount").alias("v")).alias("advance"),
    )
    sums = slots.select("day", "slot", *[(F.col(f"{c}_upto") - F.col(c)).alias(f"{c}_before") for c in ("rows", "sum", "nulls")])
    known = sums.join(days.drop("due_date"), "day").join(F.broadcast(upto), "slot", "left")
    p = paid.join(known, ["day", "slot"])
    stages, slot = F.col("stages"), F.col("slot")
    number = F.col("start") + slot * stages + F.col("rows_before") + F.col("position")
    missing = F.col("day_missing") + stages * _zero("missing") + F.col("nulls_before")
    spent = F.col("day_spent") + stages * _zero("spent") + F.col("sum_before")
    previous = F.when(F.col("position") > 1, F.col("previous_amount")).when(slot > 0, F.col("advance.v")).otherwise(F.col("day_previous"))
    return p.select(
        *_STAGE,
        "due_date",
        *_PAYMENT,
        (number - F.col("name_start")).alias("position"),
        previous.alias("previous_amount"),
        F.when(missing == 0, F.col("opening") - spent + F.col("balance")).alias("balance"),
        # In the report a payment follows the block of the advance before it.
        ((F.col("start") + F.col("turn") * stages) * 2 + 1).alias("sequence"),
        "turn",
        "start",
        "stages",
        "blocks",
    )


def _payment_items(payments: DataFrame, shown: Column) -> DataFrame:
    """An item per payment."""
    stages, blocks, sequence = F.col("stages"), F.col("blocks"), F.col("sequence")
    part = _div(F.greatest(F.col("turn"), F.lit(1)) - 1, blocks)
    alone = blocks == 1
    return payments.select(
        F.when(alone, sequence).otherwise((F.col("start") + part * blocks * stages + 1) * 2).alias("key"),
        F.when(alone, shown).alias("key_date"),
        F.when(alone, F.col("allocation_id")).alias("key_allocation"),
        F.when(alone, F.col("schedule_id")).alias("key_stage"),
        "due_date",
        F.array(F.struct(*_STAGE, F.lit(0).cast("long").alias("place"))).alias("seats"),
        F.struct(*_PAYMENT, *_RESULT, "sequence").alias("own"),
    )


def _paired(place: Column, base: dict[str, Column]) -> dict[str, Column]:
    """Position, previous amount and balance of the stage at ``place`` of its day with the advance ``rank`` of a ``run``."""
    rank, stages = F.col("rank"), base["stages"]
    number = base["start"] + (rank - 1) * stages + F.col("run.rows_upto") + place
    spent = base["day_spent"] + stages * F.col("adv_spent") + F.col("run.sum_upto") + (place - 1) * _zero("amount")
    missing = (
        base["day_missing"]
        + stages * F.col("adv_missing")
        + F.col("run.nulls_upto")
        + (place - 1) * F.col("amount").isNull().cast("long")
    )
    previous = (
        F.when(place > 1, F.col("amount"))
        .when((rank == F.col("run.from")) & F.col("run.last").isNotNull(), F.col("run.last.v"))
        .when(rank > 1, F.col("adv_previous"))
        .otherwise(base["day_previous"])
    )
    return {
        "position": number - base["name_start"],
        "previous_amount": previous,
        "balance": F.when(missing == 0, base["opening"] - spent),
    }


def _expand(items: DataFrame, ranked: DataFrame, *keep: str) -> DataFrame:
    """The ledger rows of each item, with their ``sequence`` in the report."""
    runs = items.select(*keep, "due_date", "seats", "base", "own", F.explode_outer("runs").alias("run"))
    ranks = F.coalesce(F.sequence("run.low", "run.high"), F.array(F.lit(0).cast("long")))
    blocks = runs.select("*", F.explode(ranks).alias("rank")).join(F.broadcast(ranked), "rank", "left")
    rows = blocks.select("*", F.explode("seats").alias("seat"))

    place, base = F.col("seat.place"), {c: F.col(f"base.{c}") for c in _BASE}
    made = {
        **{c: F.col(c) for c in _PAYMENT},
        **_paired(place, base),
        "sequence": (base["start"] + (F.col("turn") - 1) * base["stages"] + place) * 2,
    }
    values = {c: F.when(F.col("own").isNotNull(), F.col(f"own.{c}")).otherwise(v).alias(c) for c, v in made.items()}
    values |= {c: F.col(f"seat.{c}").alias(c) for c in _STAGE} | {"due_date": F.col("due_date")}
    return rows.select(*[values[c] for c in [*LEDGER_COLUMNS, *_RESULT, "sequence"]], *keep)
