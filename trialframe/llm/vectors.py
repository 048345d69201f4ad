"""Reading embedding columns: which vectors take part, and batches of them as matrices."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def dimension(rows: DataFrame, vector: str) -> int:
    """The most common length of a vector; 0 if there is none."""
    found = (rows.filter(F.size(vector) > 0).groupBy(F.size(vector).alias("d")).count()
             .orderBy(F.desc("count"), "d").first())
    return found[0] if found else 0


def usable(rows: DataFrame, vector: str, size: int) -> DataFrame:
    """Rows whose vector has ``size`` finite components, not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.filter((F.size(vector) == size) & ~odd & F.exists(vector, lambda x: x != 0))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column without nulls as a (rows, size) matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
