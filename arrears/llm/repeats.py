"""Remove passages that already occur earlier in the corpus.

A passage is a window of ``WINDOW`` words. Documents are factored against all
earlier text, as in relative Lempel-Ziv parsing, and what the factors cover is
removed.

- Texts are cut into phrases where their own words say so: each window picks
  the run of ``BLOCK`` words with the smallest hash in it, and the neighbouring
  windows that pick the same block form a phrase. Equal passages are therefore
  cut alike, wherever they stand.
- All phrases of the corpus, indexed by block, are the reference. A phrase
  that stands earlier belongs to a factor as a whole, and a factor grows over
  as many such phrases as follow each other.
- Where a factor begins or ends, the passage goes on into a phrase that is new
  only in part. Such a phrase shares its block with different phrases, and
  its windows are compared one by one.

So most of a repeated passage takes one comparison for about eight words, and
still no window is missed. Whole copies are settled by a 128-bit digest first,
and only the first text of a group of copies is cut into phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from arrears.llm.shared_tables import saved

WINDOW = 20
BLOCK = 6
_EMPTY_SHA = hashlib.sha256(b"").hexdigest()
_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BYTES = np.array([xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
_SLICE = 1 << 20


@cache
def _powers(odd: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    up, down = np.full(size, odd, np.uint64), np.full(size, pow(odd, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, odd: np.uint64) -> np.ndarray:
    """Hash of the values from each start up to its end; equal spans have equal hashes wherever they stand."""
    up, down = _powers(int(odd), 1 << len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    total = (sums[ends] - sums[starts]) * down[starts]
    total = (total ^ (total >> np.uint64(32))) * _ODD[0]
    return total ^ (total >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word of a text whose words are joined by one space; about ``_SLICE`` bytes are worked on at once."""
    found, at = [], 0
    while at < len(text):
        end = text.find(b" ", at + _SLICE)
        end = len(text) if end < 0 else end
        part = np.frombuffer(text, np.uint8, end - at, at)
        gaps = np.flatnonzero(part == ord(" "))
        found.append(span_hashes(_BYTES[part], np.append(0, gaps + 1), np.append(gaps, len(part)), _ODD[1]))
        at = end + 1
    return np.concatenate(found)


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, from the words' hashes."""
    n = len(hashes) - width + 1
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * _ODD[0] + hashes[i : i + n]
    return total ^ (total >> np.uint64(29))


def phrases(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(block, hash of all words, first window, number of windows) of each phrase of a text with a window."""
    blocks = run_hashes(hashes, BLOCK)
    inside = sliding_window_view(blocks, WINDOW - BLOCK + 1)
    chosen = inside.argmin(axis=1) + np.arange(len(inside))
    edges = np.concatenate([[0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1, [len(chosen)]])
    starts, sizes = edges[:-1], edges[1:] - edges[:-1]
    return blocks[chosen[starts]], span_hashes(hashes, starts, starts + sizes + WINDOW - 1, _ODD[1]), starts, sizes


def window_keys(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """96-bit keys of the windows that start at the given words, as a 64-bit and a 32-bit part."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * _ODD[1]
    first = span_hashes(hashes, at, at + WINDOW, _ODD[0])
    second = span_hashes(mixed ^ (mixed >> np.uint64(30)), at, at + WINDOW, _ODD[1])
    return first.view(np.int64), (second >> np.uint64(32)).astype(np.uint32).view(np.int32)


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Which keys already stand earlier in the same document."""
    seen = np.ones(len(keys), bool)
    seen[np.unique(keys, return_index=True)[1]] = False
    return seen


def kept_words(words: list[bytes], starts: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The words outside all factors, each given by its first window and number of windows."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + sizes + WINDOW - 1, -1)
    return [w for w, covered in zip(words, np.cumsum(edges)[:-1]) if not covered]


_TEXT = "content binary, n_words long, sha256 string, packed binary"
_PHRASES = "blocks array<long>, phrases array<long>, starts array<int>, sizes array<int>, again array<boolean>"
_ENDS = "row long, first long, packed binary, starts array<int>, sizes array<int>, keys array<long>, more array<int>, at array<int>"


def _texts(texts: pd.Series) -> pd.DataFrame:
    pack = zstandard.ZstdCompressor(level=3).compress
    rows = []
    for text in texts:
        words = (text or b"").split()
        joined = b" ".join(words)
        rows.append((xxh3_128_digest(joined), len(words), hashlib.sha256(joined).hexdigest(), pack(joined) if len(words) >= WINDOW else None))
    return pd.DataFrame(rows, columns=["content", "n_words", "sha256", "packed"])


def _phrases(texts: pd.Series) -> pd.DataFrame:
    rows, unpack = [], zstandard.ZstdDecompressor().decompress
    for text in texts:
        blocks, found, starts, sizes = phrases(word_hashes(unpack(text)))
        rows.append((blocks.view(np.int64), found.view(np.int64), starts.astype(np.int32), sizes.astype(np.int32), seen_before(found)))
    return pd.DataFrame(rows, columns=["blocks", "phrases", "starts", "sizes", "again"])


def _factor_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keys of all windows in phrases at factor ends. Those that repeat in their own document join its factors."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows = []
        for row, first, packed, starts, sizes, known in zip(*(batch[c] for c in ("row", "first", "packed", "starts", "sizes", "known"))):
            known = known.astype(bool)
            order = np.argsort(starts[~known])
            open_starts, open_sizes = starts[~known][order], sizes[~known][order]
            passed = np.cumsum(open_sizes) - open_sizes
            at = np.repeat(open_starts - passed, open_sizes) + np.arange(open_sizes.sum())
            keys, more = window_keys(word_hashes(unpack(packed)), at) if len(at) else (at, at)
            seen = seen_before(keys)
            starts = np.concatenate([starts[known], at[seen]])
            sizes = np.concatenate([sizes[known], np.ones(seen.sum(), np.int64)])
            found = (starts, sizes, keys[~seen], more[~seen], at[~seen])
            rows.append((row, first, packed, *found))
        yield pd.DataFrame(rows, columns=["row", "first", "packed", "starts", "sizes", "keys", "more", "at"])


def _without_factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows = []
        for row, packed, starts, sizes, earlier in zip(*(batch[c] for c in ("row", "packed", "starts", "sizes", "earlier"))):
            words = unpack(packed).split(b" ")
            if earlier is not None:
                starts, sizes = np.concatenate([starts, earlier]), np.concatenate([sizes, np.ones(len(earlier), np.int64)])
            kept = kept_words(words, starts, sizes)
            rows.append((row, len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        yield pd.DataFrame(rows, columns=["row", "n_removed", "kept_sha256"])


def _factor_spans(texts: DataFrame) -> DataFrame:
    """Per text the phrases that stand earlier (``known``) and those at factor ends, from its phrases."""
    phrase = texts.select("row", "first", F.inline(F.arrays_zip("blocks", "phrases", "starts", "sizes", "again")))
    shared = phrase.groupBy("blocks").agg(
        F.min("first").alias("earliest"),
        F.max("first").alias("latest"),
        (F.min("phrases") != F.max("phrases")).alias("differs"),
        F.max("again").alias("repeats"),
    )
    shared = shared.where((F.col("earliest") < F.col("latest")) | F.col("differs") | F.col("repeats"))
    # Joined from tables, a very common block or phrase can be split over tasks.
    shared = saved(shared.select("blocks", "earliest", "differs"), "repeats-blocks")
    known = F.col("again") | (~F.col("differs") & (F.col("earliest") < F.col("first")))
    met = phrase.join(shared, "blocks").withColumn("known", known).where(F.col("known") | F.col("differs"))
    met = saved(met.select("row", "first", "blocks", "phrases", "starts", "sizes", "known"), "repeats-phrases")

    unsure = met.where(~F.col("known"))
    places = unsure.groupBy("blocks", "phrases").agg(F.min("first").alias("origin"), F.max("first").alias("latest"))
    places = saved(places.where(F.col("origin") < F.col("latest")).drop("latest"), "repeats-origins")
    decided = unsure.join(places, ["blocks", "phrases"], "left").withColumn("known", F.coalesce(F.col("origin") < F.col("first"), F.lit(False)))
    spans = met.where("known").unionByName(decided.drop("origin"))
    spans = spans.groupBy("row", "first").agg(F.collect_list(F.struct("starts", "sizes", "known")).alias("s"))
    return spans.select("row", "first", "s.starts", "s.sizes", "s.known")


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_removed and kept_sha256 of the kept words joined by spaces.

    Earlier means a smaller id, or the same document and an earlier word.
    Documents with a NULL id come after all others. Rows that repeat an id
    stand at the same place, so neither loses words to the other. NULL, empty
    and short texts lose nothing.
    """
    order = F.coalesce(F.col(id_col), F.lit(2**63 - 1))
    text = F.pandas_udf(_texts, _TEXT)(F.col(text_col).cast("binary"))
    read = docs.select(F.col(id_col), order.alias("place"), F.monotonically_increasing_id().alias("row"), text.alias("t"))
    texts = saved(read.select(id_col, "place", "row", "t.*"), "repeats-texts")

    origin = F.min(F.struct(F.col("place").alias("first"), "row")).alias("origin")
    originals = saved(texts.where("packed IS NOT NULL").groupBy("content").agg(origin).select("content", "origin.*"), "repeats-originals")
    packed = texts.select("row", "packed")
    cut = originals.select("row", "first").join(packed, "row").select("row", "first", F.pandas_udf(_phrases, _PHRASES)("packed").alias("p"))
    spans = _factor_spans(saved(cut.select("row", "first", "p.*"), "repeats-cut"))

    ends = saved(spans.join(packed, "row").select("row", "first", "packed", "starts", "sizes", "known").mapInPandas(_factor_ends, _ENDS), "repeats-ends")
    window = ends.select("row", "first", F.inline(F.arrays_zip("keys", "more", "at")))
    earliest = window.groupBy("keys", "more").agg(F.min("first").alias("earliest"), F.max("first").alias("latest"))
    earliest = saved(earliest.where(F.col("earliest") < F.col("latest")).drop("latest"), "repeats-windows")
    earlier = window.join(earliest, ["keys", "more"]).where(F.col("earliest") < F.col("first"))
    earlier = earlier.groupBy("row").agg(F.collect_list("at").alias("earlier"))
    factored = ends.select("row", "packed", "starts", "sizes").join(earlier, "row", "left")
    factored = factored.where(F.col("earlier").isNotNull() | (F.size("starts") > 0))
    left = factored.mapInPandas(_without_factors, "row long, n_removed long, kept_sha256 string")

    known = saved(originals.join(left, "row", "left").drop("row"), "repeats-left")
    whole_copy = F.col("place") > F.col("first")
    return texts.select(id_col, "place", "content", "n_words", "sha256").join(known, "content", "left").select(
        id_col,
        "n_words",
        F.when(whole_copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(whole_copy, F.lit(_EMPTY_SHA)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
    )
