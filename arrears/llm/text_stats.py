"""Per-document text statistics, computed over whole texts in Arrow batches.

Words are runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\x0c\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MARKS = b"!?;:\"'()[]{}=_~^/\\@+"
_DIGITS = b"0123456789"

STATS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_marks",
    "n_digits",
    "n_lines",
)
STATS_SCHEMA = ", ".join(f"{name} long" for name in STATS)


def _amount(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def repeated_words(hashes: np.ndarray, width: int = 3) -> int:
    """Words lying in a window of ``width`` words that occurs at least twice."""
    n = len(hashes) - width + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for i in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(len(hashes), bool)
    for i in range(width):
        covered[i : i + n] |= found
    return int(covered.sum())


def describe(text: bytes | None) -> tuple[int, ...]:
    """The ``STATS`` of one text; all zero when it is NULL or has no word."""
    text = text or b""
    words = text.split()
    if not words:
        return (0,) * len(STATS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    return (
        len(words),
        len(text.translate(None, _SPACES + _CONTINUATION)),
        _amount(text, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
        _amount(text, _CAPITALS),
        _amount(text, _MARKS),
        _amount(text, _DIGITS),
        len(lines),
    )


def _describe_all(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([describe(t) for t in texts], columns=list(STATS), dtype="int64")


def text_stats(text: Column) -> Column:
    """A struct of ``STATS`` for a string column."""
    return F.pandas_udf(_describe_all, STATS_SCHEMA)(text.cast("binary"))
