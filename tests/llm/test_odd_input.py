"""Every operator and pipeline stage takes odd and empty tables, and columns named like its own."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from arrears.llm import exact, language_id, licenses, mixing, outliers, packing, repeats, rule_classifier, sharding, simhash
from arrears.llm.queries import mixed_sources, vocabulary
from tests.llm.corpora import CLASHES, SCHEMA, clashing, odd_docs, odd_rows


def languages(docs):
    model = language_id.train(docs)
    return docs.select("doc_id", language_id.predicted_language(F.col("text"), model).alias("found"))


def scores(docs):
    labels = docs.select("doc_id", (F.length("text") > 200).cast("int").alias("quality"))
    return rule_classifier.scored(docs.select("doc_id", "text"), rule_classifier.train(docs, labels))


ONE_ROW_EACH = {
    "shards": lambda d: sharding.balanced_shards(d, 7),
    "rules": outliers.quality_rules,
    "simhash": lambda d: simhash.near_duplicate_groups(d, shingle=4, max_bits=4),
    "languages": languages,
    "repeats": repeats.remove_repeats,
    "scores": scores,
    "exact": exact.exact_groups,
}
OTHERS = {
    "licenses": lambda d: licenses.license_matches(d, licenses.statement_templates(d)),
    "packing": lambda d: packing.pack_sequences(d, vocabulary()),
    "mixing": lambda d: mixed_sources(d, epochs=2),
    "without copies": exact.without_copies,
    "without near copies": lambda d: simhash.without_near_copies(d, shingle=4, max_bits=4),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_one_row_for_each_odd_document(spark, name):
    rows = ONE_ROW_EACH[name](clashing(odd_docs(spark))).select("doc_id").collect()
    assert Counter(r[0] for r in rows) == Counter(r[0] for r in odd_rows())


@pytest.mark.parametrize("name", OTHERS)
def test_odd_documents(spark, name):
    assert {r[0] for r in OTHERS[name](clashing(odd_docs(spark))).select("doc_id").collect()} <= {r[0] for r in odd_rows()}


@pytest.mark.parametrize("name", [*ONE_ROW_EACH, *OTHERS])
def test_empty_table(spark, name):
    assert (ONE_ROW_EACH | OTHERS)[name](spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = odd_docs(spark)
    docs.write.parquet(os.path.join(path, "documents.parquet"))
    labels = docs.select("doc_id", (F.length("text") > 60).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(os.path.join(path, "labels.parquet"))
    return path


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES)), ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, folder, stage):
    run = corpus_pipeline.STAGES[stage][1]
    docs = clashing(odd_docs(spark))
    result = run(spark, docs, folder)
    if stage < len(corpus_pipeline.STAGES) - 1:
        assert result.columns == docs.columns
        assert all(r[name] == docs.first()[name] for r in result.collect() for name in CLASHES)
    else:
        assert result.count() >= docs.count()
    assert run(spark, spark.createDataFrame([], SCHEMA), folder).collect() == []


def test_pipeline_runs_through(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
    assert not packed.isEmpty()


def test_pipeline_continues_at_the_stage_that_failed(spark, monkeypatch):
    docs = odd_docs(spark).where("doc_id < 5")
    ran = []

    def stage(name):
        def run(spark, docs, folder):
            ran.append(name)
            if len(ran) == 2:
                raise OSError("lost connection")
            return docs.where(F.col("doc_id") != int(name))

        return name, run

    monkeypatch.setattr(corpus_pipeline, "documents", lambda spark, folder: docs)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("1"), stage("2"), stage("3")])
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, "", run_name="nightly")
    assert {r.doc_id for r in corpus_pipeline.run(spark, "", run_name="nightly").collect()} == {0, 4}
    assert ran == ["1", "2", "2", "3"]
