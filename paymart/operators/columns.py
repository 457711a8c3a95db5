"""Column contracts: typed casts and ordered, renamed projections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cast_contract(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to their contract types; a value that does not convert becomes null.

    ``try_cast`` keeps the result independent of the session's ANSI setting,
    so bad values can be counted afterwards instead of failing the job.
    """
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def project_contract(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Keep exactly ``columns`` (output name -> input column), in the given order."""
    return df.select(*[F.col(src).alias(dst) for dst, src in columns.items()])
