"""Vectors turned into whole numbers, so that sums and comparisons are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 1024
LARGEST = 2**27


def takes_part(vector: str, scale: int = SCALE) -> Column:
    """Whether a vector has components, all finite, and none too large for exact sums of products.

    The bound on a scaled component is :data:`LARGEST`: squares of such numbers, summed
    over 64 components, still fit a 64-bit integer.
    """
    fine = F.forall(F.col(vector), lambda v: F.coalesce(F.abs(v.cast("double") * scale) < LARGEST, F.lit(False)))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def whole(vectors: pa.Array, scale: int = SCALE) -> np.ndarray:
    """Each component x as floor(scale * x), a row per vector; the vectors have one length."""
    flat = np.asarray(vectors.flatten()).astype(np.float64)
    return np.floor(scale * flat).astype(np.int64).reshape(len(vectors), -1)
