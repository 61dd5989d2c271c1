"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (runs of two to
four bytes that don't span words), followed by a linear softmax, both trained
by stochastic gradient descent in numpy. Because both layers are linear, the
model is stored as one score per subword and language. Confidence is
calibrated on held-back texts by a temperature, and the confidence that all
but ``MISSED`` of the right answers there reach becomes the bound below which
an answer is rejected.

The model is fitted on up to ``PER_LANGUAGE`` texts of each language. Where
there are so many languages that this would exceed ``MAX_ROWS``, all have an
equal part of that bound. Training and prediction read whole texts.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PER_LANGUAGE = 500
MAX_ROWS, MAX_LANGUAGES = 20_000, 1_000
BUCKETS, DIMENSIONS = 1 << 13, 16
EPOCHS, BATCH, RATE = 12, 32, 2.0
MISSED = 0.005
UNKNOWN = "und"
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))  # other ASCII characters part words


def subwords(text: str) -> np.ndarray:
    """Share of each hashed subword in a text."""
    letters = np.frombuffer(f" {text.lower()} ".encode().translate(_LETTERS), np.uint8).astype(np.uint32)
    space = letters == 32
    counts = np.zeros(BUCKETS)
    rolled, whole = letters, np.ones(len(letters), bool)
    for width in (2, 3, 4):
        rolled = rolled[:-1] * np.uint32(0x01000193) + letters[width - 1 :]
        if width > 2:
            whole = whole[:-1] & ~space[width - 2 : -1]
        else:
            whole = ~(space[:-1] & space[1:])
        mixed = (rolled[whole] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        counts += np.bincount(mixed, minlength=BUCKETS)
    return counts / max(counts.sum(), 1)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    scores: np.ndarray  # one row per subword bucket, the last for the bias
    temperature: float
    least_confidence: float

    def confidence(self, shares: np.ndarray) -> np.ndarray:
        """Probability of each language for rows of subword shares."""
        return _softmax((shares @ self.scores[:-1] + self.scores[-1]) / self.temperature)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(x: np.ndarray, labels: list[str], seed: int = 0) -> LanguageModel:
    """Train on rows of subword shares, of which every fifth is held back for calibration.

    No language is held back whole. Without any row, the model knows no
    language and answers ``UNKNOWN``.
    """
    if not labels:
        return LanguageModel((UNKNOWN,), np.zeros((BUCKETS + 1, 1)), 1.0, 1.0)
    languages = tuple(sorted(set(labels)))
    y = np.array([languages.index(label) for label in labels])
    chance = np.random.default_rng(seed)
    held = chance.permutation(len(y)) % 5 == 0 if len(y) >= 50 else np.zeros(len(y), bool)
    held[np.unique(y, return_index=True)[1]] = False
    embed = chance.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    weight = (len(y) / np.bincount(y, minlength=len(languages)) / len(languages)).astype(np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        order = chance.permutation(np.flatnonzero(~held))
        for rows in np.array_split(order, max(1, len(order) // BATCH)):
            hidden = x[rows] @ embed
            error = _softmax(hidden @ out + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error *= weight[y[rows]][:, None] / len(rows)
            back = error @ out.T
            out -= rate * hidden.T @ error
            bias -= rate * error.sum(axis=0)
            embed -= rate * BUCKETS / 64 * (x[rows].T @ back)
    scores = np.vstack([embed @ out, bias]).astype(np.float64)
    check = held if held.any() else ~held
    z, truth = x[check] @ scores[:-1] + scores[-1], y[check]

    def loss(t: float) -> float:
        return -np.log(_softmax(z / t)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = min((0.25, 0.5, 1.0, 2.0, 4.0, 8.0), key=loss)
    p = _softmax(z / temperature)
    right = p.max(axis=1)[p.argmax(axis=1) == truth]
    return LanguageModel(languages, scores, temperature, float(np.quantile(right, MISSED)) if len(right) else 0.0)


def _packed_shares(text: Column) -> Column:
    """Subword shares as compressed 32-bit floats, which are small for texts of any length."""

    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: zlib.compress(subwords(t).astype(np.float32).tobytes(), 1))

    return F.pandas_udf(pack, "binary")(text)


def train(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Fit on a hashed draw of rows whose label and text are not NULL, even over languages."""
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    usable = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    usable = usable.select(F.col(label_col).alias("lang"), F.col(text_col).alias("text"), place.alias("place"))
    sizes = usable.groupBy("lang").agg(F.count("*"), F.min("place")).limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not sizes:
        return fit(np.zeros((0, BUCKETS), np.float32), [])
    each = min(PER_LANGUAGE, MAX_ROWS // len(sizes))
    # About twice the rows needed are ranked, and always a language's first, so none is left out.
    bound = F.create_map(*[F.lit(v) for name, n, first in sizes for v in (name, max(2 * each / n, first))])
    near = usable.where(F.col("place") <= F.element_at(bound, F.col("lang")))
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
    rows = ranked.where(F.col("rank") <= each).select("lang", "rank", _packed_shares(F.col("text")).alias("shares")).collect()
    rows.sort(key=lambda r: (r["lang"], r["rank"]))
    x = np.empty((len(rows), BUCKETS), np.float32)
    for i, r in enumerate(rows):
        x[i] = np.frombuffer(zlib.decompress(r["shares"]), np.float32)
    return fit(x, [r["lang"] for r in rows])


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct of the likeliest ``lang``, its ``score`` and whether it is ``accepted``.

    A text that is NULL or has no letter is ``UNKNOWN`` with score 0.
    """

    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if text is None or not any(map(str.isalpha, text)):
                rows.append((UNKNOWN, 0.0, False))
                continue
            p = model.confidence(subwords(text)[None])[0]
            best = int(p.argmax())
            rows.append((model.languages[best], float(p[best]), bool(p[best] >= model.least_confidence)))
        return pd.DataFrame(rows, columns=["lang", "score", "accepted"])

    return F.pandas_udf(predict, "lang string, score double, accepted boolean")(text)
