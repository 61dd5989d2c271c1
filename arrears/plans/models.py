"""Learned fills and scores with Spark ML, trained and applied on the cluster.

``receipt_types`` fills missing receipt types from how the money came in
(mode of payment, bank, and the words of the transaction details), learning
from the receipts whose type is recorded. ``late_payment_risk`` learns from
paid stages whether a stage tends to be paid late and scores every stage
that has no payment yet.

Both use hashed text and one-hot features with logistic regression, so the
model size is fixed by the feature dimension, not by the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.runtime import stored
from arrears.plans.summaries import booking_report_with_plan

TEXT_FEATURES = 1 << 14

# A stage counts as paid late when a payment came this many days after it fell due.
LATE_DAYS = 30


def _clean(c: str):
    cleaned = F.lower(F.trim(F.col(c)))
    return F.when(cleaned != "", cleaned).otherwise(F.lit("(none)"))


def receipt_features(receipts: DataFrame) -> DataFrame:
    return receipts.select(
        "id",
        _clean("mode_of_pay").alias("mode"),
        _clean("bank_name").alias("bank"),
        F.coalesce(F.col("transaction_details"), F.lit("")).alias("details"),
        F.log1p(F.greatest(F.coalesce(F.col("amount"), F.lit(0)), F.lit(0)).cast("double")).alias("log_amount"),
        (F.coalesce(F.col("advance_amount"), F.lit(0)) > 0).cast("double").alias("is_advance"),
        (F.coalesce(F.col("milestone_amount"), F.lit(0)) > 0).cast("double").alias("is_milestone"),
        F.when(F.trim(F.col("customer_receipt_type")) != "", F.lower(F.trim(F.col("customer_receipt_type")))).alias("label_text"),
    )


def receipt_type_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip"),
            StringIndexer(inputCols=["mode", "bank"], outputCols=["mode_i", "bank_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["mode_i", "bank_i"], outputCols=["mode_v", "bank_v"], handleInvalid="keep"),
            RegexTokenizer(inputCol="details", outputCol="words", pattern="[^A-Za-z]+", minTokenLength=2),
            HashingTF(inputCol="words", outputCol="words_v", numFeatures=TEXT_FEATURES),
            VectorAssembler(
                inputCols=["mode_v", "bank_v", "words_v", "log_amount", "is_advance", "is_milestone"],
                outputCol="features",
            ),
            LogisticRegression(maxIter=40, regParam=0.001, family="multinomial"),
        ]
    )


def fit_receipt_types(receipts: DataFrame) -> PipelineModel:
    typed = receipt_features(receipts).where(F.col("label_text").isNotNull())
    return receipt_type_pipeline().fit(typed)


def _labels(model: PipelineModel) -> list[str]:
    return model.stages[0].labelsArray[0]


def receipt_types(receipts: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """(receipt_id, predicted_type, confidence) for every receipt with no recorded type.

    Types are predicted in lower case, since the source mixes letter cases.
    """
    model = model or fit_receipt_types(receipts)
    missing = receipt_features(receipts).where(F.col("label_text").isNull())
    scored = _apply_features(model, missing)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=_labels(model))
    return to_text.transform(scored).select(
        F.col("id").alias("receipt_id"),
        "predicted_type",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def _apply_features(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Run every stage but the label indexer, which needs the label column."""
    out = df
    for stage in model.stages[1:]:
        out = stage.transform(out)
    return out


def receipt_type_accuracy(receipts: DataFrame, seed: int = 7) -> tuple[float, float]:
    """(held-out accuracy, share of the most common type) on a random 80/20 split of typed receipts."""
    typed = receipt_features(receipts).where(F.col("label_text").isNotNull())
    train, test = typed.randomSplit([0.8, 0.2], seed)
    model = receipt_type_pipeline().fit(train)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    top = test.groupBy("label_text").count().agg(F.max("count") / F.sum("count")).first()[0]
    return float(acc), float(top)


def _known_before_due(stages: DataFrame, key: str, prefix: str) -> DataFrame:
    """Add how stages sharing ``key`` had been paid by the day before each stage fell due.

    Payments are first added up by day, so the running totals of even the
    busiest plan span a few thousand rows.
    """
    paid = stages.where(F.col("label").isNotNull() & ~F.col("_hidden"))
    nothing = F.lit(0.0)
    days = (
        paid.select(key, F.col("_known").alias("_day"), F.col("label").alias("_late"), "_delay", F.lit(1.0).alias("_paid"))
        .unionByName(stages.select(key, F.col("due_date").alias("_day"), nothing.alias("_late"), nothing.alias("_delay"), nothing.alias("_paid")))
        .groupBy(F.col(key).alias("_key"), "_day")
        .agg(*[F.sum(c).alias(c) for c in ["_late", "_delay", "_paid"]])
    )
    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("_key", "_day", *[F.coalesce(F.sum(c).over(before), nothing).alias(f"{c}_sum") for c in ["_late", "_delay", "_paid"]])
    # A stage's own payment, if it came early, is taken out again.
    own = (F.col("label").isNotNull() & ~F.col("_hidden") & (F.col("_known") < F.col("due_date"))).cast("double")
    own = F.coalesce(own, nothing)
    others = F.coalesce(F.col("_paid_sum"), nothing) - own
    late = F.coalesce(F.col("_late_sum"), nothing) - own * F.coalesce("label", nothing)
    delay = F.coalesce(F.col("_delay_sum"), nothing) - own * F.coalesce("_delay", nothing)
    return stages.join(known, (F.col(key) == F.col("_key")) & (F.col("due_date") == F.col("_day")), "left").select(
        *stages.columns,
        F.when(others > 0, late / others).otherwise(F.lit(0.5)).alias(f"{prefix}_late_share"),
        F.when(others > 0, delay / others).otherwise(nothing).alias(f"{prefix}_mean_log_delay"),
        others.alias(f"{prefix}_paid_stages"),
    )


def stage_features(
    schedule: DataFrame, allocations: DataFrame, receipts: DataFrame, as_of=None, hidden: Column | None = None
) -> DataFrame:
    """One row per stage: plan features, what was known of its booking and plan when it fell due, and its label.

    ``label`` is 1 when any payment reached the stage ``LATE_DAYS`` or more days
    after its due date, 0 otherwise, and NULL for stages with no dated payment.
    Only payments received before a stage's due date feed its features, and none
    of stages for which ``hidden``, a condition on ``schedule_id``, holds.
    """
    rows = booking_report_with_plan(schedule, allocations, receipts, as_of=as_of)
    per_stage = rows.where(F.col("allocation_id").isNotNull() & F.col("date_difference").isNotNull()).groupBy(
        "schedule_id"
    ).agg(
        F.max((F.col("date_difference") >= LATE_DAYS).cast("double")).alias("label"),
        F.log1p(F.max("date_difference").cast("double")).alias("_delay"),
        F.max("received_date").alias("_known"),
    )
    stages = schedule.select(
        F.col("id").alias("schedule_id"),
        "booking_id",
        "due_date",
        F.coalesce(F.col("stage"), F.lit("(none)")).alias("stage_code"),
        F.coalesce(F.col("payment_schedule_id").cast("string"), F.lit("(none)")).alias("plan"),
        F.coalesce(F.col("percent"), F.lit(0)).cast("double").alias("percent"),
        F.log1p(F.greatest(F.coalesce(F.col("total_amount"), F.lit(0)), F.lit(0)).cast("double")).alias("log_amount"),
        F.coalesce(F.month("due_date"), F.lit(0)).cast("double").alias("due_month"),
        F.coalesce(F.year("due_date"), F.lit(0)).cast("double").alias("due_year"),
    ).join(per_stage, "schedule_id", "left").withColumn("_hidden", F.lit(False) if hidden is None else hidden)
    return _known_before_due(_known_before_due(stages, "booking_id", "booking"), "plan", "plan").drop("_delay", "_known", "_hidden")


def risk_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["stage_code", "plan"], outputCols=["stage_i", "plan_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["stage_i", "plan_i"], outputCols=["stage_v", "plan_v"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=[
                    "stage_v",
                    "plan_v",
                    "percent",
                    "log_amount",
                    "due_month",
                    "due_year",
                    "booking_late_share",
                    "booking_mean_log_delay",
                    "booking_paid_stages",
                    "plan_late_share",
                    "plan_mean_log_delay",
                ],
                outputCol="features",
            ),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    )


def late_payment_risk(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame, as_of=None) -> DataFrame:
    """(schedule_id, booking_id, due_date, late_probability) for every stage with no dated payment yet."""
    feats = stored(stage_features(schedule, allocations, receipts, as_of))  # each pass of the fit reads them
    model = risk_pipeline().fit(feats.where(F.col("label").isNotNull()))
    open_stages = feats.where(F.col("label").isNull())
    return model.transform(open_stages).select(
        "schedule_id",
        "booking_id",
        "due_date",
        vector_to_array("probability")[1].alias("late_probability"),
    )


def risk_auc(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame, seed: int = 3) -> float:
    """Area under the ROC curve for a fifth of the stages, whose payments no feature and no fit has seen."""
    held = F.pmod(F.xxhash64("schedule_id", F.lit(seed)), F.lit(5)) == 0
    paid = stage_features(schedule, allocations, receipts, hidden=held).where(F.col("label").isNotNull())
    model = risk_pipeline().fit(paid.where(~held))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(paid.where(held)))
