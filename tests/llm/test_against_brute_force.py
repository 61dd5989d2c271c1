"""Operators compared with direct, quadratic or row-by-row computations on small corpora."""

import hashlib
import random
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from arrears.llm import exact, language_id, licenses, mixing, outliers, packing, repeats, rule_classifier, sharding, simhash, text_stats
from arrears.llm.queries import domain, vocabulary
from tests.llm.corpora import SCHEMA, odd_docs, odd_rows, sentence

LAST = 2**63 - 1


def named(doc_id):
    return LAST if doc_id is None else doc_id


def test_shards_are_contiguous_and_balanced(spark):
    rows = sharding.balanced_shards(odd_docs(spark).where("length(text) < 1000 OR text IS NULL"), 5).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    share = sum(r.size for r in rows) / 5
    assert all(abs(sum(r.size for r in s) - share) <= max(r.size for r in rows) for s in shards.values())
    texts = Counter((len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for _, t, *_ in odd_rows() if len(t or "") < 1000)
    assert Counter((r.size, r.text_crc32) for r in rows) == texts


def exact_expected():
    groups = defaultdict(list)
    for i, text, *_ in odd_rows():
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), named(i)))
    return Counter((i, min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g), len(groups)


def test_exact_groups_with_and_without_colliding_keys(spark):
    expected, n_texts = exact_expected()
    for index in ({}, {"key_bits": 3, "capacity": 2, "max_depth": 4}):
        rows = exact.exact_groups(odd_docs(spark), **index).collect()
        assert Counter((named(r.doc_id), named(r.keep_id), r.group_size, r.text_sha256) for r in rows) == expected
        assert exact.without_copies(odd_docs(spark), **index).count() == n_texts


def test_each_bucket_has_one_owner_and_chains_its_keys(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id % 700) AS text").repartition(5)
    records = exact.build_index(docs, key_bits=6, capacity=4, max_depth=5).records
    owners = records.select("bucket", "key", "link", F.input_file_name().alias("file")).toPandas()
    assert len(owners) == 700 and owners.bucket.nunique() > 10
    assert (owners.groupby("bucket").file.nunique() == 1).all()
    assert all(sorted(links) == list(range(1, len(links) + 1)) for _, links in owners.groupby("key").link)


def test_buckets_split_until_they_fit(spark):
    keys = spark.range(4000).select(F.xxhash64("id").alias("key"))
    directory, depth = exact.bucket_directory(keys, capacity=300, max_depth=10)
    loads = keys.join(directory, exact.slot(F.col("key"), depth) == F.col("slot")).groupBy("bucket").count().collect()
    assert sum(r["count"] for r in loads) == 4000
    assert max(r["count"] for r in loads) <= 300
    assert 14 <= len(loads) <= 32


def slow_simhash(text, width=4):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, close):
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if group[a] != group[b] and close(a, b):
                old, new = group[a], group[b]
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_simhash_groups(spark):
    rows = simhash.near_duplicate_groups(odd_docs(spark), shingle=4, max_bits=4).collect()
    prints = [(i, slow_simhash(t)) for i, t, *_ in odd_rows()]
    group = components({p for _, p in prints}, lambda a, b: (a ^ b).bit_count() <= 4)
    first = {}
    for i, p in prints:
        if i is not None:
            first[group[p]] = min(i, first.get(group[p], i))
    assert Counter((r.doc_id, r.fp % 2**64, r.component_id) for r in rows) == Counter((i, p, first.get(group[p])) for i, p in prints)


def test_crowded_blocks_lose_no_link(spark):
    chance = random.Random(4)
    centre = chance.getrandbits(63)
    values = {centre ^ sum(1 << chance.randrange(62) for _ in range(chance.randrange(5))) for _ in range(300)}
    values |= {chance.getrandbits(63) for _ in range(100)}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"), 4, piece=20).collect()
    assert all((r.u ^ r.v).bit_count() <= 4 for r in links)
    linked = {frozenset((r.u, r.v)) for r in links}
    sets = []
    for group in (components(values, lambda a, b: (a ^ b).bit_count() <= 4), components(values, lambda a, b: frozenset((a, b)) in linked)):
        members = defaultdict(set)
        for v, g in group.items():
            members[g].add(v)
        sets.append({frozenset(m) for m in members.values()})
    assert sets[0] == sets[1]


def without_repeats(rows: list[tuple]) -> Counter:
    """What is left of (id, text) rows when every window of 20 words is compared with all earlier ones."""
    rows = [(named(i), (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in rows:
        for at in range(len(words) - 19):
            key = tuple(words[at : at + 20])
            first[key] = min(first.get(key, (LAST + 1, 0)), (i, at))
    expected = Counter()
    for i, words in rows:
        gone = {at + j for at in range(len(words) - 19) if first[tuple(words[at : at + 20])] < (i, at) for j in range(20)}
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone)
        expected[i, len(words), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    return expected


def test_repeated_passages(spark):
    found = repeats.remove_repeats(odd_docs(spark)).collect()
    assert Counter((named(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in found) == without_repeats([r[:2] for r in odd_rows()])


def test_passages_cut_and_joined_anywhere(spark):
    """Pieces of a few sources in any order and length, with changed words, and texts that repeat a short cycle."""
    chance = random.Random(8)
    sources = [sentence(chance, 200).split() for _ in range(4)] + [(sentence(chance, n).split() * 200)[:200] for n in (1, 2, 7, 19, 23)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(chance.randrange(1, 5)):
            source, at = chance.choice(sources), chance.randrange(190)
            words += source[at : at + chance.randrange(5, 90)]
        for _ in range(chance.randrange(3)):
            words[chance.randrange(len(words))] = f"changed{chance.randrange(5)}"
        rows.append((chance.choice([i, i, i, i // 2, None]), " ".join(words)))
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((named(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in found) == without_repeats(rows)


def test_tokens_come_back_from_packed_sequences(spark):
    tokenizer = Tokenizer.from_file(vocabulary().replace(".tiktoken", ".json"))
    docs = odd_docs(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    pieces = packing.pack_sequences(docs, vocabulary(), length=256, group=20).collect()
    sequences, lengths = defaultdict(list), Counter()
    for p in pieces:
        own = ids[p.doc_id][p.start : p.start + p.length]
        assert zlib.crc32(struct.pack(f"<{len(own)}I", *own)) == p.ids_crc32
        sequences[p.sequence_id].append((p.offset, p.length))
        lengths[p.doc_id] += p.length
    assert lengths == {i: len(x) for i, x in ids.items()}
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
        assert sum(n for _, n in placed) <= 256
    assert len(sequences) <= -(-sum(lengths.values()) // 256) + 1


def test_tokens_of_white_space_of_any_length(monkeypatch):
    encoding = packing.encoder(vocabulary())
    reference = Tokenizer.from_file(vocabulary().replace(".tiktoken", ".json"))
    texts = [" " * 1_100_000, "a\n" + "\n" * 1_100_000 + "b", "a" + "\u3000 " * 600_000 + "<|endoftext|> b"]
    for text in texts:
        assert packing.token_ids(text, encoding) == reference.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(packing, "_LONG_SPACE", re.compile(r"[^\S\x1c-\x1f]{3,}"))
    chance = random.Random(8)
    for _ in range(3000):
        text = "".join(chance.choices([" ", "  ", "\n", "\t", "\x1c", "\u3000", "a", "B9", "'s", "!", "<|endoftext|>", "é"], k=chance.randrange(30)))
        assert packing.token_ids(text, encoding) == reference.encode(text, add_special_tokens=False).ids


def test_islands_close_sequences_that_best_fit_leaves_open(spark):
    chance = random.Random(2)
    sizes = []
    for _ in range(40):  # forty full sequences, each cut into four pieces
        cuts = sorted(chance.sample(range(1, 1000), 3))
        sizes += [b - a for a, b in zip([0, *cuts], [*cuts, 1000])]
    best_fit = packing.Packing(sizes, 1000)
    best_fit.best_fit(range(len(sizes)))
    assert best_fit.excess() > 0
    pieces = spark.createDataFrame([(g, g * 1000 + i, n) for g in range(2) for i, n in enumerate(sizes)], "group long, row long, length long")
    packed = packing.packed_groups(pieces, 1000).collect()
    assert sorted((p.row, p.length) for p in packed) == [(g * 1000 + i, n) for g in range(2) for i, n in enumerate(sizes)]
    filled = Counter()
    for p in packed:
        filled[p.group, p.bin] += p.length
    assert max(filled.values()) <= 1000
    assert len(filled) <= 2 * 41


def test_license_containment(spark):
    chance = random.Random(3)
    notice = licenses.STATEMENTS[2][1]
    changed = notice.replace("hereby", "now")  # breaks 3 of 16 shingles: containment 13 / 16
    broken = changed.replace("charge", "cost")  # breaks 5 more
    texts = [sentence(chance, 70) + ". " + notice.upper() + "! " + sentence(chance, 9), changed, broken, "Released under the MIT License", None]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = licenses.license_matches(docs, licenses.statement_templates(docs)).collect()
    assert {(r.doc_id, r.license, r.first_word, r.containment) for r in found} == {
        (0, "MIT", 70, 1.0),
        (1, "MIT", 3, 13 / 16),
        (3, "MIT", 0, 1.0),
    }


def test_statements_of_fewer_words_than_a_shingle(spark):
    chance = random.Random(10)
    texts = [f"{sentence(chance, 40)}.\nAll rights reserved.\n{sentence(chance, 40)}", "all rights reserved", "All rights are reserved.", "Draft", "A draft, all rights"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    templates = licenses.statement_templates(docs).unionAll(spark.createDataFrame([("none", "Draft")], "license string, text string"))
    found = licenses.license_matches(docs, templates).collect()
    assert {(r.doc_id, r.template, r.first_word, r.containment) for r in found} == {
        (0, "All rights reserved.", 40, 1.0),
        (1, "All rights reserved.", 0, 1.0),
        (3, "Draft", 0, 1.0),
        (4, "Draft", 1, 1.0),
    }


def test_short_statements_beside_long_ones(spark):
    chance = random.Random(9)
    short = [text for _, text in licenses.STATEMENTS if len(text.split()) <= 5]
    long = [text for _, text in licenses.STATEMENTS if len(text.split()) >= 20]
    # Every place that a pair can have in a window.
    texts = [(f"{sentence(chance, at)} {a} {b}", {a, b}) for x in short for y in long for a, b in ((x, y), (y, x)) for at in range(1, 25)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, (t, _) in enumerate(texts)], SCHEMA)
    found = defaultdict(set)
    for r in licenses.license_matches(docs, licenses.statement_templates(docs)).collect():
        found[r.doc_id].add(r.template)
    assert [i for i, (_, held) in enumerate(texts) if found[i] != held] == []


def test_words_lose_surrounding_marks_only(spark):
    texts = ["--a-b.. c\n\n(d!) - - é's --", "... ", "x" + "-" * 300_000 + "y - z", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    found = {r[0]: r[1] for r in docs.select("id", licenses.words(F.col("text"))).collect()}
    assert found == {0: ["a-b", "c", "d", "é's"], 1: [], 2: ["x" + "-" * 300_000 + "y", "z"], 3: None}


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="ab# \n\tÉ", max_size=60))
def test_text_statistics(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(line.strip()) and line in lines[:i] for i, line in enumerate(lines))
    stats = dict(zip(text_stats.STATS, text_stats.describe(text.encode())))
    assert stats["n_words"] == len(words)
    assert stats["word_chars"] == sum(map(len, words))
    assert stats["n_symbols"] == text.count("#")
    assert stats["n_dup_lines"] == repeated
    assert stats["n_repeat_words"] == len(covered)


def mixed_quality(n=400):
    """Invented clean texts and, every fifth, texts full of symbols or capitals."""
    chance = random.Random(5)
    rows = []
    for i in range(n):
        text = sentence(chance, chance.randrange(60, 300))
        junk = i % 5 == 0
        text = (text.replace(" ", " ### ") if i % 2 else text.upper() + "!") if junk else text
        rows.append((i, text, ["en", "fr"][i % 2], "src0", None))
    return rows


def test_outliers_are_junk_and_clean_text_stays(spark):
    kept = {r.doc_id: r.kept for r in outliers.quality_rules(spark.createDataFrame(mixed_quality(), SCHEMA)).collect()}
    assert all(kept[i] == (i % 5 != 0) for i in kept)


def test_core_is_the_tightest_of_all_subsets(spark):
    """The nine of twelve texts with the smallest determinant, found by trying all subsets, are kept."""
    chance = random.Random(14)
    texts = [sentence(chance, 200) for _ in range(12)]
    texts[:3] = [t.upper().replace(" ", " ## ", 60 + 20 * i) for i, t in enumerate(texts[:3])]
    judged = outliers.quality_rules(spark.createDataFrame([(i, t, "en", "src0", None) for i, t in enumerate(texts)], SCHEMA))
    stats = {r.doc_id: r for r in judged.collect()}
    x = np.array([[s.word_chars / s.n_words, s.n_symbols / s.word_chars, s.n_capitals / s.word_chars] for _, s in sorted(stats.items())])
    floor = np.diag([0.2, 0.02, 0.02]) ** 2
    best = min(combinations(range(12), 9), key=lambda chosen: np.linalg.det(np.cov(x[list(chosen)].T, bias=True) + floor))
    assert {i for i, s in stats.items() if s.kept} == set(best) == set(range(3, 12))


def test_rules_learn_quality(spark):
    docs = spark.createDataFrame(mixed_quality(), SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    model = rule_classifier.train(docs, labels.where("doc_id % 4 != 2"))
    held = rule_classifier.scored(docs.where("doc_id % 4 = 2"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 5 != 0) for r in held]) > 0.97
    assert len(model.rules) < 60


def test_languages_by_their_letters(spark):
    chance = random.Random(6)
    alphabets = {"aa": "abcdefgh", "bb": "hijklmno", "cc": "opqrstuv"}
    rows = []
    for i in range(450):
        lang = ["aa", "bb", "cc"][i % 3]
        words = ("".join(chance.choices(alphabets[lang], k=chance.randrange(2, 8))) for _ in range(chance.randrange(3, 60)))
        rows.append((i, " ".join(words), lang, None, None))
    docs = spark.createDataFrame([*rows, (900, "12 34 !", "aa", None, None)], SCHEMA)
    model = language_id.train(docs.where("doc_id % 4 != 2"))
    found = docs.select("doc_id", "lang", language_id.predicted_language(F.col("text"), model).alias("p")).collect()
    assert next(r.p for r in found if r.doc_id == 900) == ("und", 0.0, False)
    assert np.mean([r.p.lang == r.lang for r in found if r.doc_id % 4 == 2]) > 0.97


def test_no_language_is_left_out_of_training(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_ROWS", 120)
    chance = random.Random(11)
    alphabets = {"aa": "abcd", "bb": "efgh", "cc": "ijkl", "dd": "mnop", "ee": "qrst", "ff": "uvwx"}

    def text(lang, n):
        return " ".join("".join(chance.choices(alphabets[lang], k=5)) for _ in range(n))

    # Ordered by language; the last one has long texts only.
    rows = [(i, text(lang, 5000 if lang == "ff" else 30), lang, None, None) for i, lang in enumerate(sorted([*alphabets] * 60))]
    model = language_id.train(spark.createDataFrame(rows, SCHEMA))
    found = {lang: model.languages[model.confidence(language_id.subwords(text(lang, 30))[None])[0].argmax()] for lang in alphabets}
    assert found == {lang: lang for lang in alphabets}


def test_shortages_go_to_siblings_before_ancestors():
    supply = {("a", "x"): 10.0, ("a", "y"): 500.0, ("b", "x"): 1000.0}
    assert mixing.leaf_budgets(200, supply, {}) == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100}
    assert mixing.leaf_budgets(1200, supply, {}) == {("a", "x"): 10, ("a", "y"): 500, ("b", "x"): 690}
    assert mixing.leaf_budgets(200, supply, {("a",): 0}) == {("a", "x"): 0, ("a", "y"): 0, ("b", "x"): 200}
    assert sum(mixing.leaf_budgets(5000, supply, {("b",): 3}).values()) == 1510


def test_budgets_of_many_leaves():
    """A hundred thousand leaves are settled at once; every one gets the same share or all it has."""
    supply = {(f"d{i % 10}", f"l{i % 70}", f"s{i}"): float(i % 1000 + 1) for i in range(100_000)}
    budgets = mixing.leaf_budgets(0.5 * sum(supply.values()), supply, {})
    assert abs(sum(budgets.values()) / sum(supply.values()) - 0.5) < 1e-9
    for branch in (("d3", "l3"), ("d9", "l69")):
        own = {p: b for p, b in budgets.items() if p[:2] == branch}
        most = max(own.values())
        assert all(abs(b - min(most, supply[p])) < 1e-6 for p, b in own.items())


def test_pipeline_mix_reaches_its_weights_beside_a_dominant_source(spark):
    chance = random.Random(12)
    sources = ["src0"] * 10 + [f"src{i}" for i in range(1, 20)]  # src0 holds a third of all words
    docs = spark.createDataFrame([(i, sentence(chance, 10), "en", sources[i % 29], None) for i in range(5800)], SCHEMA)
    mixed = corpus_pipeline.mixed_documents(spark, docs, "")
    assert mixed.columns == docs.columns
    words = {r[0]: r[1] for r in mixed.groupBy(domain(F.col("source"))).agg(F.sum(mixing.word_tokens(F.col("text")))).collect()}
    shares = {name: round(n / sum(words.values()), 2) for name, n in words.items()}
    assert shares == {"web": 0.3, "reference": 0.3, "books": 0.4}


def test_leaves_meet_their_budgets(spark):
    chance = random.Random(7)
    rows = [(i, sentence(chance, 10), ["en", "fr"][i % 10 == 0], "src0", None) for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    chosen = mixing.mix_to_weights(docs, [F.col("lang")], {("fr",): 1.0, ("en",): 3.0}, budget_share=0.8, epochs=3, seed=1)
    taken = Counter((r.lang, r.mix_epoch) for r in chosen.collect())
    assert taken == {("en", 0): 1200, ("fr", 0): 200, ("fr", 1): 200}
