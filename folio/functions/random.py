"""Reproducible per-row randomness.

A seed is not enough for reproducible sampling in Spark: ``randomSplit`` and
``sample`` depend on how rows are partitioned.  Here every random decision is a
hash of (seed, stage salt, row id), so it depends on nothing else and survives
repartitioning, retries and lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 53
_MASK = (1 << _BITS) - 1
_SCALE = float(1 << _BITS)


def hashed_uniform(seed: int | Column, salt: str, *ids: Column | str) -> Column:
    """A uniform double in (0, 1) determined by seed, salt and the id columns.

    ``seed`` may be a column (of int seeds) to draw for several seeds in one pass.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in ids]
    seed_col = seed.cast("int") if isinstance(seed, Column) else F.lit(int(seed))
    h = F.xxhash64(seed_col, F.lit(salt), *cols)
    return (h.bitwiseAND(F.lit(_MASK)).cast("double") + 0.5) / F.lit(_SCALE)
