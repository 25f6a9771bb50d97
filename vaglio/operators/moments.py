"""Sums over all rows that describe many columns at once, as matrices of a size fixed by the columns."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_sums(df: DataFrame, values: list[str]) -> np.ndarray:
    """The sum of ``x * y`` over all rows for every two of the SQL expressions ``values``, which are never NULL.

    Every task adds the products of its rows to one matrix, and the matrices are added up in a tree.
    """
    size = len(values)
    rows = df.select(array_to_vector(F.expr(f"array({', '.join(values)})")).alias("values"))
    if not size or rows.isEmpty():
        return np.zeros((size, size))
    return RowMatrix(MLUtils.convertVectorColumnsFromML(rows, "values")).computeGramianMatrix().toArray()
