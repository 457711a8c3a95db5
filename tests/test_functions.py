"""Edge cases of the column functions and generic operators, on rows built here."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paymart.functions import age_band, normalize_category, parse_count, parse_locale_amount, period_month, period_quarter, period_year
from paymart.operators.ranking import top_k_with_other
from paymart.operators.windows import cumulative_share, dense_rank_desc, share_of_total, top_n_per_group
from paymart.plans import star as star_plan

CODED = [("até 19", "<20"), ("20 e 29", "20–29"), ("30 e 39", "30–39"), ("40 e 49", "40–49"), ("50 e 59", "50–59"), ("^60", "60+")]
DOCUMENTED = CODED + [("mais de 60", "60+")]


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_amount_parsing_examples(spark):
    cases = {
        "1.234,56": Decimal("1234.56"),
        "1 234,5": Decimal("1234.50"),
        "1234": Decimal("1234.00"),
        "-10,00": Decimal("-10.00"),
        "0,005": Decimal("0.01"),
        "-0,005": Decimal("-0.01"),
        "1234.56": Decimal("123456.00"),
        " 1.234,56\t": Decimal("1234.56"),
        "": None,
        "n/d": None,
        "abc": None,
        "1,2,3": None,
        "R$ 10,00": None,
        "1 234,56": None,
        "12345678901234567,00": None,
        "1e5": None,
        None: None,
    }
    got = _one_col(spark, list(cases), parse_locale_amount)
    assert dict(zip(cases, got)) == cases


def test_count_parsing_examples(spark):
    cases = {"123": 123, " 42 ": 42, "123.0": 123, "-4": -4, "+7": 7, "0": 0, "": None, "abc": None,
             "12.": None, ".5": None, "1,0": None, "99999999999999999999": None, None: None}
    got = _one_col(spark, list(cases), parse_count)
    assert dict(zip(cases, got)) == cases


def test_category_normalization_examples(spark):
    cases = {
        None: "NOT INFORMED", "": "NOT INFORMED", "   ": "NOT INFORMED", "Não informado": "NOT INFORMED",
        "nao informado": "NOT INFORMED", "NÃO INFORMADO": "NOT INFORMED", "Não disponível": "NOT AVAILABLE",
        "Nao disponivel": "NOT AVAILABLE", "Não se aplica": "NOT APPLICABLE", "nao se aplica": "NOT APPLICABLE",
        " sul ": "SUL", "Nao disponível": "NAO DISPONÍVEL", "\tsul": "\tSUL", "chave": "CHAVE",
    }
    got = _one_col(spark, list(cases), normalize_category)
    assert dict(zip(cases, got)) == cases


def test_age_bands_under_both_rule_sets(spark):
    cases = {
        "até 19 anos": ("<20", "<20"),
        "entre 30 e 39 anos": ("30–39", "30–39"),
        "mais de 60 anos": ("Not informed", "60+"),
        "60 anos ou mais": ("60+", "60+"),
        "ate 19 anos": ("Not informed", "Not informed"),
        "ATÉ 19 ANOS": ("Not informed", "Not informed"),
        "ENTRE 20 E 29 ANOS": ("Not informed", "Not informed"),
        "ate\u0301 19 anos": ("Not informed", "Not informed"),  # decomposed accent
        "Não se aplica": ("Not informed", "Not informed"),
        "": ("Not informed", "Not informed"),
        None: ("Not informed", "Not informed"),
    }
    coded = _one_col(spark, list(cases), lambda c: age_band(c, CODED))
    documented = _one_col(spark, list(cases), lambda c: age_band(c, DOCUMENTED))
    assert dict(zip(cases, zip(coded, documented))) == cases


def test_period_parts(spark):
    df = spark.createDataFrame([(p,) for p in ["202303", "202304", "202312", "202313", "202304.0", "2024-05"]], "p string")
    got = {r[0]: tuple(r[1:]) for r in df.select("p", period_year("p"), period_month("p"), period_quarter("p")).collect()}
    assert got == {
        "202303": (2023, 3, 1), "202304": (2023, 4, 2), "202312": (2023, 12, 4),
        "202313": (2023, 13, 5), "202304.0": (2023, 4, 2), "2024-05": (2024, 0, 0),
    }


def _silver_rows(spark, rows):
    schema = ", ".join(
        f"{c} {'decimal(18,2)' if c == 'amount' else 'bigint' if c == 'txn_count' else 'string'}" for c in star_plan.ATTRIBUTE_COLUMNS + ("amount", "txn_count")
    )
    return spark.createDataFrame(rows, schema)


def test_party_null_type_and_roles(spark):
    base = ["202301", None, "30–39", "PF", "30–39", "SUL", "SUL", "P2P", "X", "CHAVE"]
    rows = [tuple(base) + (Decimal("1.00"), 1), tuple(base) + (None, 2)]
    silver = _silver_rows(spark, rows)
    dims = star_plan.build_dimensions(star_plan.dimension_members(silver))
    party = {(r["party_type"], r["age_group"]): r["party_id"] for r in dims["dim_party"].collect()}
    assert set(party) == {(None, "30–39"), ("PF", "30–39")}
    regions = dims["dim_region"].collect()
    assert len(regions) == 2 and len({r["region_id"] for r in regions}) == 2
    fact = star_plan.fact_payments(silver).collect()
    assert len(fact) == 1
    assert fact[0]["amount"] == Decimal("1.00") and fact[0]["txn_count"] == 3
    assert fact[0]["payer_party_id"] == party[(None, "30–39")]


def test_fact_amount_overflow_fails(spark):
    base = ("202301", "PF", "<20", "PF", "<20", "SUL", "SUL", "P2P", "X", "CHAVE")
    big = Decimal("9999999999999999.99")
    silver = _silver_rows(spark, [base + (big, 1), base + (big, 1)])
    with pytest.raises(Exception):
        star_plan.fact_payments(silver).collect()


def test_shares_ranks_and_running_shares(spark):
    df = spark.createDataFrame([("g", "A", 50), ("g", "B", 25), ("g", "C", 25), ("z", "A", 0), ("z", "B", 0)], "g string, r string, v bigint")
    df = df.withColumn("t", F.sum("v").over(__import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("g")))
    df = df.withColumn("share", share_of_total("v", "t"))
    df = dense_rank_desc(df, ["g"], "v", "rank")
    df = cumulative_share(df, ["g"], "v", "t", ["r"], "cum")
    got = {(r["g"], r["r"]): (r["share"], r["rank"], r["cum"]) for r in df.collect()}
    assert got[("g", "A")] == (0.5, 1, 0.5)
    assert got[("g", "B")] == (0.25, 2, 0.75)
    assert got[("g", "C")] == (0.25, 2, 1.0)
    assert got[("z", "A")][0] == 0.0 and got[("z", "B")][2] == 0.0


def test_dense_rank_limit_keeps_ties(spark):
    df = spark.createDataFrame([("g", v) for v in [9, 8, 7, 6, 6, 5]], "g string, v bigint")
    assert top_n_per_group(df, ["g"], "v", 4).count() == 5


def test_top_k_with_other_keeps_totals(spark):
    df = spark.createDataFrame([("x", "A", 5), ("x", "B", 3), ("x", "C", 3), ("x", None, 1)], "grp string, cat string, v bigint")
    got = {(r["grp"], r["label"]): r["total"] for r in top_k_with_other(df, ["grp"], "cat", "v", 2, "label", "total").collect()}
    assert got == {("x", "A"): 5, ("x", "B"): 3, ("x", "Other"): 4}
