"""Find benchmark items in documents by winnowed fingerprints.

Ten consecutive words of an item count as leaked when a document has them in
the same order; an item of fewer words leaks as a whole. Every run of
``GRAM`` words is hashed, and of the hashes inside each window of ten words
only the lowest is kept. Equal windows keep equal hashes, so a shared window
always shares a fingerprint, while far fewer hashes than words have to meet.

A shared fingerprint only says where to look: it is extended to every window
it can stem from, and those are compared as a whole.

Texts are compared word by word, lower-cased in A-Z. Words are runs of
ASCII letters and digits and of all characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.shared_tables import saved

WINDOW = 10
GRAM = 5
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text in order; none for NULL."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, _BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _fits(length: Column | int) -> Column:
    """Windows of ``length`` words in which one fingerprint can be the lowest."""
    length = F.lit(length) if isinstance(length, int) else length
    return length - F.least(length, F.lit(GRAM)) + 1


def _fingerprints(ws: Column, length: int) -> Column:
    """(length, at, print): the lowest hash of each window of ``length`` words, once for successive windows that share it."""
    gram = min(GRAM, length)
    fits = length - gram + 1

    def hashed(i: Column) -> Column:
        return F.xxhash64(*[F.get(ws, i + j) for j in range(gram)])

    def changes(lowest: Column) -> Column:
        def new(low: Column, i: Column) -> Column:
            # In repetitive text equal hashes follow each other for longer than one of them can be the lowest.
            return (i == 0) | (F.get(lowest, i - 1) != low) | (F.get(lowest, i - fits) == low)

        kept = F.transform(
            lowest, lambda low, i: F.when(new(low, i), F.struct(F.lit(length).alias("length"), i.alias("at"), low.alias("print")))
        )
        return F.filter(kept, lambda p: p.isNotNull())

    def lowest(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - fits + 1), lambda i: F.array_min(F.slice(hashes, i, fits)))

    hashes = F.transform(F.sequence(F.lit(0), F.size(ws) - gram), hashed)
    return F.when(F.size(ws) >= length, _with(_with(hashes, lowest), changes)).otherwise(
        F.array().cast("array<struct<length:int,at:int,print:bigint>>")
    )


def _window_keys(ws: Column, length: Column) -> Column:
    """A key of each window of ``length`` words, in order."""
    starts = F.sequence(F.lit(0), F.size(ws) - length)
    return F.transform(starts, lambda start: F.sha2(F.concat_ws(" ", F.slice(ws, start + 1, length)), 256))


def _covered(spans: Column) -> Column:
    """Words covered by sorted (start, end) spans."""

    def add(done: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(done["end"], span["start"]), F.lit(0))
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), (done["n"] + new).alias("n"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda done: done["n"].cast("long"))


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document: id, n_words, n_hit, spans and items.

    ``spans`` lists the (start, end) word places of leaked windows in order,
    ``n_hit`` counts the words they cover, and ``items`` holds the ids of the
    items they belong to, as sorted strings. Both lists are empty for a clean
    document. NULL, empty and wordless texts have no words. Repeated
    documents and NULL ids stay as rows of their own. Items with equal ids
    count once; those without an id are found but not listed. An empty
    benchmark leaves every document clean.
    """
    items = saved(
        benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("ws"))
        .where(F.size("ws") > 0)
        .withColumn("length", F.least(F.size("ws"), F.lit(WINDOW))),
        "benchmark-items",
    )
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())  # at most WINDOW values
    own_prints = [F.when(F.col("length") == n, _fingerprints(F.col("ws"), n)) for n in lengths]
    no_prints = F.array().cast("array<struct<length:int,at:int,print:bigint>>")
    prints = saved(items.select(F.inline(F.coalesce(*own_prints, no_prints))).select("length", "print").distinct(), "benchmark-prints")

    # Windows of the same items share one set, so that a passage of many items is looked up once.
    keys = items.select("item", F.explode(_window_keys(F.col("ws"), F.col("length"))).alias("key"))
    holders = keys.groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("holders"))
    holders = saved(holders.withColumn("item_set", F.sha2(F.to_json("holders"), 256)), "benchmark-windows")
    members = saved(holders.select("item_set", F.explode("holders").alias("item")).distinct(), "benchmark-sets")

    def described(ws: Column) -> Column:
        # A first entry of its own, so that every document leaves a row.
        own = F.array(F.struct(F.lit(0).alias("length"), F.lit(0).alias("at"), F.col("row").alias("print")))
        return F.struct(ws.alias("ws"), F.concat(own, *[_fingerprints(ws, n) for n in lengths]).alias("prints"))

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The outer form keeps Spark from computing the fingerprints once more to filter empty arrays.
    printed = numbered.select("row", "id", _with(words(F.col("text")), described).alias("d")).select("row", "id", "d.ws", F.inline_outer("d.prints"))
    # Only these few words around a fingerprint are looked at again, never the text.
    near = F.slice("ws", F.col("at") + 1, F.col("length") + _fits(F.col("length")) - 1)
    placed = printed.select("row", "id", F.size("ws").cast("long").alias("n_words"), "length", "at", "print", F.concat_ws(" ", near).alias("near"))
    met = placed.join(prints.withColumn("known", F.lit(True)), ["length", "print"], "left").where("known OR length = 0")
    rows = saved(met.select("row", "id", "n_words", "length", "at", F.when(F.col("known"), F.col("near")).alias("near")), "fingerprint-hits")

    keys = rows.where("length > 0").select("row", "length", "at", F.posexplode(_window_keys(F.split("near", " "), F.col("length"))).alias("i", "key"))
    leaks = saved(keys.join(holders.select("key", "item_set"), "key").select("row", "length", (F.col("at") + F.col("i")).alias("start"), "item_set"), "leaked-windows")
    spans = leaks.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans")
    )
    named = leaks.select("row", "item_set").distinct().join(members, "item_set").groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    result = rows.where("length = 0").select("row", "id", "n_words").join(spans, "row", "left").join(named, "row", "left")
    spans_or_none = F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>"))
    return result.select(F.col("id").alias(id_col), "n_words", spans_or_none.alias("spans"), F.coalesce("items", F.array().cast("array<string>")).alias("items")).select(
        id_col, "n_words", _covered(F.col("spans")).alias("n_hit"), "spans", "items"
    )
