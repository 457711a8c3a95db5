"""Dimensions, fact and open-ended jobs against brute-force answers built in the test."""

from __future__ import annotations

import xxhash

from paymart import jobs


def _key(*values: str) -> int:
    """abs(xxHash64) of the values chained as Spark does: each hash seeds the next, starting at 42."""
    seed = 42
    for v in values:
        seed = xxhash.xxh64_intdigest(v.encode("utf-8"), seed=seed)
    signed = seed - (1 << 64) if seed >= (1 << 63) else seed
    return abs(signed)


def test_quality_report_covers_every_check_and_passes_on_built_star(spark, sf001):
    report = jobs.data_quality_report(spark, sf001).collect()
    checks = {r["check"] for r in report}
    assert {"row_count", "period_validity", "null_count", "negative_count", "period_coverage", "type_contract",
            "domain_nulls", "fact_measures", "null_keys", "orphan_keys", "share_sums", "duplicate_keys",
            "fact_grain"} <= checks
    for r in report:
        if r["check"] in ("null_keys", "orphan_keys", "duplicate_keys", "fact_grain", "share_sums", "type_contract", "domain_nulls"):
            assert r["passed"], r
