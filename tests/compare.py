"""Result comparison between Spark rows and DuckDB rows."""

from __future__ import annotations

import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("val", v)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((t, round(v, 6) if t == "num" and v is not None and not math.isnan(v) else v) for t, v in row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    """Rows equal as multisets (or in order), numbers within a relative 1e-9."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} rows"
    if not ordered:
        left = sorted(left, key=lambda r: repr(_key(r)))
        right = sorted(right, key=lambda r: repr(_key(r)))
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} vs {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"row {i} col {j}: {a} != {b}"
