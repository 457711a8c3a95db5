"""Age banding by an ordered list of case-sensitive regular-expression rules."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.config import AGE_NOT_INFORMED


def _found(label: Column, pattern: str) -> Column:
    """Whether the pattern occurs in the label; one of letters, digits and spaces only is searched as plain text, which is faster."""
    start, text = pattern.startswith("^"), pattern.removeprefix("^")
    if not re.fullmatch(r"[\w ]+", text):
        return label.rlike(pattern)
    return label.startswith(text) if start else label.contains(text)


def age_band(
    col: Column | str, rules: Sequence[tuple[str, str]], default: str = AGE_NOT_INFORMED
) -> Column:
    """Band of the first rule whose pattern occurs anywhere in the label.

    ``rules`` is an ordered sequence of ``(pattern, band)``.  Matching is a
    case-sensitive regular-expression search; no match or a null label gives
    ``default``.  The rules fold into one ``CASE WHEN`` expression, so banding
    runs inside generated code with no join and no Python worker.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(default)
    for pattern, band in reversed(list(rules)):
        expr = F.when(_found(c, pattern), F.lit(band)).otherwise(expr)
    return expr


def age_band_rule_sets(rules_df: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """Read every rule set of the age-band rule table, each in ``rule_order``.

    The table is fixed configuration, a handful of rows per set that become
    one expression; repeated rows are copies and are dropped.
    """
    rows = rules_df.select("rule_set", "rule_order", "pattern", "band").distinct().orderBy("rule_set", "rule_order").collect()
    sets: dict[str, list] = {}
    for r in rows:
        sets.setdefault(r["rule_set"], []).append(r)
    out = {}
    for name, rules in sets.items():
        orders = [r["rule_order"] for r in rules]
        if len(set(orders)) != len(orders):
            raise ValueError(f"age-band rule set {name!r} has conflicting rules for one order")
        out[name] = [(r["pattern"], r["band"]) for r in rules]
    return out


def age_band_rules(rules_df: DataFrame, rule_set: str) -> list[tuple[str, str]]:
    """Read one rule set of the age-band rule table, in ``rule_order``."""
    return age_band_rule_sets(rules_df.where(F.col("rule_set") == rule_set)).get(rule_set, [])
