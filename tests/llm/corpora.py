"""Small invented corpora for the tests of corpus jobs."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that share names with what the operators add.
CLASHES = {"score": "7", "kept": "'x'", "size": "-1", "n_words": "5", "key": "'k'", "fp": "3", "row": "0", "id": "'i'", "distance": "0.5"}
WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll lagoon marsh north ocean prairie quarry ridge shore tundra".split()


def sentence(chance: random.Random, n: int) -> str:
    return " ".join(chance.choice(WORDS) + str(chance.randrange(9)) for _ in range(n))


def odd_rows(seed: int = 1) -> list[tuple]:
    """NULLs in every column, empty and blank texts, copies, near copies, repeated rows and ids, and a long text."""
    chance = random.Random(seed)
    base = [sentence(chance, chance.randrange(1, 90)) for _ in range(25)]
    shared = sentence(chance, 30)
    texts = [*base, base[3], base[3].replace(" ", "\n"), f"{base[5]} tail", f"{shared} {base[6]}", f"{base[7]} {shared}", f"{shared} {shared}"]
    texts += [None, "", " \t\n", "é", "Ünïcode wörds " * 12, "!!! ###", "x" * 5000, sentence(chance, 6000)]
    rows = [(i, t, ["en", "fr", None][i % 3], ["src0", "src9", None, "new"][i % 4], len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[2], rows[2], (4, sentence(chance, 25), "en", "src0", None), (None, base[8], None, None, None), (None, None, None, None, None)]
    return rows


def odd_docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(odd_rows(), SCHEMA)


def clashing(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("*", *[f"{value} AS {name}" for name, value in CLASHES.items()])
