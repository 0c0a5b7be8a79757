"""Helpers shared by the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_complete(vector: str) -> Column:
    """Whether a vector is there and none of its entries is null, infinite or not a number."""
    odd = F.exists(vector, lambda c: F.coalesce(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(True)))
    return F.coalesce(~odd, F.lit(False))


def fixed_point(vector: str, scale: int, offset: int = 0) -> Column:
    """The entries as whole numbers: ``floor(scale * entry) + offset``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))) + F.lit(offset))


def usual_length(df: DataFrame, vector: str) -> int:
    """The number of entries that most vectors have; the larger number if two are as common, 0 without vectors."""
    sizes = df.filter(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("size")).count()
    found = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return found["size"] if found else 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of an Arrow list column, all of ``length`` entries, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)
