"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before it wrote. A run with a name can be
started again after a failure and continues at the stage that failed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm import exact, packing, rule_classifier, simhash
from arrears.llm.queries import MIX_EPOCHS, SIMHASH, documents, mixed_sources, quality_model, vocabulary
from arrears.operators.runtime import output_root
from arrears.sinks.versioned import current_version, publish, read_current

REJECT_BELOW = 0.5  # quality score


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier finds likelier bad than good."""
    scores = rule_classifier.scored(docs, quality_model(docs, sf_dir), score_col="_score")
    return scores.where(F.col("_score") >= REJECT_BELOW).drop("_score")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.without_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_copies(docs, **SIMHASH)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources come near their weights; scarce ones are repeated."""
    return mixed_sources(docs, MIX_EPOCHS).drop("mix_epoch")


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of the chosen documents into sequences."""
    return packing.pack_sequences(docs, vocabulary())


STAGES = [
    ("quality classifier", good_documents),
    ("exact deduplication", distinct_documents),
    ("near deduplication", dissimilar_documents),
    ("source mix", mixed_documents),
    ("sequence packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str, run_name: str | None = None) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again.

    With a ``run_name``, stages that an earlier run of that name has finished
    are read instead of repeated. That needs the setting ``arrears.output.dir``,
    so that both runs look in the same folder.
    """
    folder = f"{output_root(spark)}/corpus-{run_name or uuid.uuid4().hex}"
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        table = f"{folder}/{name.replace(' ', '-')}"
        if current_version(spark, table) is None:
            publish(stage(spark, docs, sf_dir), table)
        docs = read_current(spark, table)
    return docs
