"""Leaked benchmark items compared with a search of every window in every document."""

import hashlib
import random
import re
from collections import Counter

import pytest

from arrears.llm import queries
from arrears.llm.decontamination import leaked_items
from tests.llm.corpora import SCHEMA, clashing, odd_rows, sentence

ITEMS = "item_id long, text string"


def split_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def windows(text):
    ws = split_words(text)
    n = min(10, len(ws))
    return {tuple(ws[i : i + n]) for i in range(len(ws) - n + 1)} if ws else set()


def searched(docs, items):
    """(id, words, hit words, items found) of each document, by comparing all windows."""
    held = [(str(i), windows(t)) for i, t in items]
    found = []
    for doc_id, text in docs:
        ws = split_words(text)
        hit, names = set(), set()
        for n in range(1, 11):
            for at in range(len(ws) - n + 1):
                window = tuple(ws[at : at + n])
                owners = {name for name, own in held if window in own}
                if owners:
                    hit |= set(range(at, at + n))
                    names |= owners
        found.append((doc_id, len(ws), len(hit), tuple(sorted(names - {"None"}))))
    return Counter(found)


def corpus():
    """Documents with whole, cut, joined, repeated and re-spelled items among invented text."""
    chance = random.Random(21)
    items = [(i, sentence(chance, chance.randrange(11, 40))) for i in range(12)]
    common = sentence(chance, 14)  # a passage that many items share
    items += [(100 + i, f"{sentence(chance, 3)} {common}") for i in range(6)]
    items += [(7, items[3][1]), (20, "Short item"), (21, "fjord"), (22, sentence(chance, 10)), (23, sentence(chance, 9)), (24, "a a a a a a a a a a a a a a")]
    items += [(None, sentence(chance, 12)), (25, None), (26, " !? "), (27, "Été ÉTÉ ñandú")]
    texts = [t for _, t, *_ in odd_rows() if len(t or "") < 6000]
    for _, text in items:
        ws = (text or "").split()
        cut = chance.randrange(max(1, len(ws) - 9))
        before, after = sentence(chance, chance.randrange(30)), sentence(chance, chance.randrange(30))
        texts += [f"{before} {text} {after}", f"{before}\n{' '.join(ws[cut : cut + 10]).upper()}!{after}", " - ".join(ws[cut : cut + 9])]
    texts += [f"{items[0][1]} {items[0][1]}", " ".join(t for _, t in items if t), "a " * 30, "short, ITEM", "été été ñandú", "Été ÉTÉ ñandú", common, common]
    return list(enumerate(texts)), items


def test_every_leaked_window_is_found(spark):
    docs, items = corpus()
    docs += [docs[40], (None, docs[41][1])]
    rows = [(i, t, None, None, None) for i, t in docs]
    found = leaked_items(clashing(spark.createDataFrame(rows, SCHEMA)), spark.createDataFrame(items, ITEMS)).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == searched(docs, items)


def test_spans_cover_the_hit_words(spark):
    docs, items = corpus()
    frame = spark.createDataFrame([(i, t, None, None, None) for i, t in docs], SCHEMA)
    for r in leaked_items(frame, spark.createDataFrame(items, ITEMS)).collect():
        assert len({at for s in r.spans for at in range(s.start, s.end)}) == r.n_hit


@pytest.mark.parametrize("n_docs", [0, 2])
def test_empty_tables(spark, n_docs):
    docs = spark.createDataFrame([(i, "some words", None, None, None) for i in range(n_docs)], SCHEMA)
    for items in ([], [(1, None)]):
        rows = leaked_items(docs, spark.createDataFrame(items, ITEMS)).collect()
        assert [(r.n_words, r.n_hit, r.spans, r["items"]) for r in rows] == [(2, 0, [], [])] * n_docs


def test_query_digests(spark, tmp_path):
    words = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, f"so {words}", None, None, None), (2, None, None, None, None)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, words), (9, words), (3, "none")], ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = sorted(tuple(r) for r in queries.benchmark_leaks(spark, str(tmp_path)).collect())
    digest = {ids: hashlib.sha256(ids.encode()).hexdigest() for ids in ("", "10,9")}
    assert rows == [(1, 12, 11, 2, digest["10,9"], True), (2, 0, 0, 0, digest[""], False)]
