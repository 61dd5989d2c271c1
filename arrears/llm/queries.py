"""Corpus jobs: each reads the tables of a folder and returns one operator's full result.

The folder holds ``documents.parquet`` (doc_id, text, lang, source) and, for
the quality classifier, ``labels.parquet`` (doc_id, quality). Tokenising jobs
find their vocabulary in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm import (
    decontamination,
    exact,
    language_id,
    licenses,
    mixing,
    outliers,
    packing,
    repeats,
    rule_classifier,
    sharding,
    simhash,
    vectors,
    whitening,
)
from arrears.llm import hard_negatives as hard_negative_mining

SHARDS = 40
SIMHASH = {"shingle": 4, "max_bits": 4}
GOOD_QUALITY = 0.7

# Sources by domain, and the weights of domains and languages that aren't 1.
DOMAINS = {
    "web": ("src0", "src1", "src2", "src3", "src4", "src5", "src6", "src7"),
    "reference": ("src8", "src9", "src10", "src11", "src12", "src13"),
}
OTHER_DOMAIN = "books"
MIX = {("web",): 3.0, ("reference",): 3.0, ("books",): 4.0, ("web", "en"): 2.0, ("reference", "en"): 2.0, ("books", "en"): 2.0}
MIX_SHARE, MIX_EPOCHS, MIX_SEED = 0.9, 3, 17


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """Documents kept from all training: CRC-32 of the id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def domain(source: Column) -> Column:
    known = [F.when(source.isin(*sources), F.lit(name)) for name, sources in DOMAINS.items()]
    return F.coalesce(*known, F.lit(OTHER_DOMAIN))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, for parallel reading in training."""
    placed = sharding.balanced_shards(documents(spark, folder), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048."""
    packed = packing.pack_sequences(documents(spark, folder), vocabulary())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements found in documents, to settle what may be used."""
    docs = documents(spark, folder)
    return licenses.license_matches(docs, licenses.statement_templates(docs))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's statistics and whether they are usual for its language and source."""
    judged = outliers.quality_rules(documents(spark, folder))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(documents(spark, folder), **SIMHASH)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by its text alone."""
    docs = documents(spark, folder)
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_id.predicted_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages of 20 words and more that stand earlier in the corpus."""
    return repeats.remove_repeats(documents(spark, folder))


def quality_model(docs: DataFrame, folder: str) -> rule_classifier.RuleModel:
    """The classifier learned from the folder's labels, held-out documents apart."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet")
    return rule_classifier.train(docs, labels.where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good text."""
    docs = documents(spark, folder)
    scores = rule_classifier.scored(docs.select("doc_id", "text"), quality_model(docs, folder))
    good = (F.col("score") >= GOOD_QUALITY).cast("int")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", good.alias("predicted"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and which one stays."""
    return exact.exact_groups(documents(spark, folder))


def mixed_sources(docs: DataFrame, epochs: int) -> DataFrame:
    levels = [domain(F.col("source")), F.col("lang"), F.col("source")]
    return mixing.mix_to_weights(docs, levels, MIX, budget_share=MIX_SHARE, epochs=epochs, seed=MIX_SEED)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mix by domain, language and source, once for each epoch they are used in."""
    chosen = mixed_sources(documents(spark, folder), MIX_EPOCHS)
    return chosen.select("doc_id", "mix_epoch", domain(F.col("source")).alias("domain"), "lang", "source", mixing.word_tokens(F.col("text")).alias("words"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words that stand in benchmark items, and which items those are."""
    leaks = decontamination.leaked_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding and its nearest of the same label, near ones of other labels.

    Every seventh row carries the next label, as a share of wrong labels that
    mining has to live with.
    """
    vec_id, label = F.col("vec_id"), F.col("label")
    noisy = F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label)
    rows = embeddings(spark, folder).select("vec_id", noisy.alias("label"), vectors.whole_numbers(F.col("embedding"), 256).alias("x"))
    return hard_negative_mining.mine_hard_negatives(rows, vec_id % 50 == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's coordinates on the 32 strongest components, scaled to variance 1."""
    x = vectors.whole_numbers(F.col("embedding"), 64, 1_000_000)
    return whitening.whitened(embeddings(spark, folder).select("vec_id", x.alias("x")))
