"""Set operations: appending extracts and stacking the two roles of a row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_extracts(*dfs: DataFrame) -> DataFrame:
    """Append frames by column name, keeping repeated rows (bag semantics).

    A column missing from any input is an error, because silently filling it
    with nulls would hide a broken delivery.
    """
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Set union by column name."""
    return union_extracts(*dfs).distinct()


def stack_roles(
    df: DataFrame,
    roles: Mapping[str, Mapping[str, str]],
    keep: Sequence[str] = (),
    role_col: str = "role",
) -> DataFrame:
    """Turn one row with per-role columns into one row per role, in one scan.

    ``roles`` maps a role label to ``{output column: input column}``; every
    role must produce the same output columns.  Columns in ``keep`` (such as
    measures) are repeated on each role's row.  The stack is a single
    ``inline(array(struct ...))`` generator, so the input is read once
    instead of once per role as a ``UNION ALL`` would.
    """
    outputs = None
    structs = []
    for label, mapping in roles.items():
        names = list(mapping.keys())
        if outputs is None:
            outputs = names
        elif names != outputs:
            raise ValueError("every role must produce the same columns in the same order")
        fields = [F.lit(label).alias(role_col)]
        fields += [F.col(src).alias(dst) for dst, src in mapping.items()]
        fields += [F.col(k).alias(k) for k in keep]
        structs.append(F.struct(*fields))
    return df.select(F.inline(F.array(*structs)))
