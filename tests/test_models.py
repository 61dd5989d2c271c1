import datetime as dt
import os

from arrears.plans import models
from arrears.sources import read_ledger
from tests.ledgers import ledger


def test_receipt_types_beat_the_majority_class(spark, data_dir):
    _, _, receipts = read_ledger(spark, os.path.join(data_dir, "sf0.01"))
    accuracy, majority = models.receipt_type_accuracy(receipts)
    assert accuracy > majority + 0.05


def test_receipt_types_fill_every_missing_type(spark, data_dir):
    _, _, receipts = read_ledger(spark, os.path.join(data_dir, "sf0.001"))
    filled = models.receipt_types(receipts)
    missing = receipts.where("customer_receipt_type IS NULL OR trim(customer_receipt_type) = ''").count()
    assert filled.count() == missing
    assert filled.where("predicted_type IS NULL OR confidence <= 0 OR confidence > 1").count() == 0


def test_risk_model_ranks_unseen_stages_better_than_chance(spark, data_dir):
    tables = read_ledger(spark, os.path.join(data_dir, "sf0.01"))
    assert models.risk_auc(*tables) > 0.55


def test_later_payments_do_not_change_what_a_stage_knew(spark):
    day = dt.date
    stages = [(1, "A", day(2024, 1, 1), 100, 7), (2, "B", day(2024, 6, 1), 100, 7), (3, "C", day(2024, 12, 1), 100, 7)]
    paid = [(11, "Invoice", 50, 1, 21), (12, "Invoice", 50, 2, 22)]

    def known(second_payment):
        receipts = [(21, day(2024, 3, 1), "Loan", 7), (22, second_payment, "Loan", 7)]
        rows = models.stage_features(*ledger(spark, stages, paid, receipts)).collect()
        return {r.schedule_id: (r.booking_paid_stages, r.booking_late_share) for r in rows}

    assert known(day(2024, 9, 1)) == {1: (0, 0.5), 2: (1, 1.0), 3: (2, 1.0)}
    assert known(day(2025, 1, 1)) == {1: (0, 0.5), 2: (1, 1.0), 3: (1, 1.0)}
    assert known(day(2024, 5, 1)) == {1: (0, 0.5), 2: (1, 1.0), 3: (2, 0.5)}


def test_risk_scores_cover_open_stages(spark, data_dir):
    tables = read_ledger(spark, os.path.join(data_dir, "sf0.001"))
    scores = models.late_payment_risk(*tables)
    feats = models.stage_features(*tables)
    assert scores.count() == feats.where("label IS NULL").count()
    assert scores.where("late_probability < 0 OR late_probability > 1").count() == 0


def test_the_fit_reads_finished_features(spark, data_dir):
    """Fitting passes over the features many times; they aren't put together anew each time."""
    scored = models.late_payment_risk(*read_ledger(spark, os.path.join(data_dir, "sf0.001")))
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan
