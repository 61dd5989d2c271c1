"""Embedding columns as whole numbers, and Arrow batches of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 2.0**40  # entries beyond it would overflow the sums of whole tables


def whole_numbers(vector: Column, scale: float, shift: int = 0) -> Column:
    """``floor(scale * entry) + shift`` of every entry as longs.

    NULL for a NULL vector and for one with an entry that is NULL, not finite
    or larger than ``LARGEST`` after scaling.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))  # NaN is above every number
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x).cast("long") + shift))


def filled(vector: Column, size: int) -> Column:
    """``vector`` brought to ``size`` entries with zeros at its end."""
    return F.concat(vector, F.array_repeat(F.lit(0).cast("long"), size - F.size(vector)))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column of equally long vectors as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)
