"""Reproducible random draws derived from a seed and row identity.

A draw is a hash of the seed and the identifying columns, so the same seed
gives the same value on any partitioning, retry or executor.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform01(seed: int, *cols) -> Column:
    """A value in [0, 1) that is a pure function of seed and the columns."""
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)
