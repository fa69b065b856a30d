"""Vectors as whole numbers of small steps, so that sums and products are exact
and come out alike whatever order tasks finish in."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def steps(vector: Column, per_unit: int, limit: int = 1 << 52) -> Column:
    """Every entry as ``floor(per_unit * entry)``, an array of long. Null for a
    null vector and for one with an entry that is null, not finite or has
    ``limit`` steps or more."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * per_unit < limit, F.lit(False)))
    # NaN counts as larger than any number, so it is not usable either
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * per_unit)))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column whose rows are equally long, as a two-dimensional array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
