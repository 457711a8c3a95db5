"""Deterministic surrogate keys shared by dimensions and the fact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paymart.config import NOT_INFORMED

_LONG_MIN = -(2**63)


def null_default(col: Column | str, default: str = NOT_INFORMED) -> Column:
    """Cast a key input to string and replace null by a sentinel."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(default))


def surrogate_key(*cols: Column | str) -> Column:
    """Non-negative 64-bit key: the absolute value of xxHash64 (seed 42) of the inputs.

    The inputs are hashed in the given order and must already be non-null
    strings (see :func:`null_default`), because the hash skips nulls and
    depends on the input type.  Dimensions and the fact call this with the
    same expressions, so a key never needs a lookup join.  The single hash
    value whose absolute value overflows is folded onto the largest long.
    """
    h = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.when(h == F.lit(_LONG_MIN), F.lit(2**63 - 1)).otherwise(F.abs(h))
