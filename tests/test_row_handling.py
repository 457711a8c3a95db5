"""How often each delivered row is moved and each of its texts is read, which decides the cost of large deliveries."""

from __future__ import annotations

import contextlib
import io

from paymart.config import SOURCE_COLUMNS
from paymart.plans import lineage, quality, silver, star
from paymart.sources.warehouse import Warehouse

RULES = [("até 19", "<20"), ("^60", "60+"), ("[78]0", "60+")]


def raw_rows(spark):
    """Delivered rows made up for the test: one repeated, one blank, one of another month."""
    row = ("202301", "PF", "PJ", " sul ", "norte", "até 19 anos", "60 ou mais", "dict", "p2p", "Não Informado", "1.234,56", "3")
    blank = ("202301", *[None] * 11)
    return spark.createDataFrame([row, row, blank, ("202302", *row[1:])], ", ".join(f"{c} string" for c in SOURCE_COLUMNS))


def plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def test_the_fact_is_shuffled_once_and_keeps_its_rows(spark):
    rows = silver.clean_rows(raw_rows(spark), RULES)
    fact = star.monthly_fact(rows)
    assert plan(fact).count("Exchange") == 1
    assert sorted(fact.collect(), key=str) == sorted(star.fact_payments(rows).collect(), key=str)


def test_the_lineage_is_shuffled_once_by_month(spark):
    text = plan(lineage.fact_sources([("a.csv", raw_rows(spark)), ("b.csv", raw_rows(spark))], RULES))
    assert text.count("Exchange") == 1 and "hashpartitioning(period_id" in text


def test_each_label_is_trimmed_once(spark):
    assert plan(silver.clean_rows(raw_rows(spark), RULES)).count("upper(") == 5


def test_month_texts_are_judged_after_grouping(spark):
    measured = quality.measured(silver.clean_rows(raw_rows(spark), RULES))
    by_month = [line for line in plan(measured).splitlines() if "Aggregate(keys=[period" in line]
    assert by_month and not any("RLIKE" in line for line in by_month)
    row = measured.first()
    assert (row["rows"], row["first_period"], row["last_period"], row["bad_month"], row["null_amount"]) == (4, "202301", "202302", 0, 1)


def test_stored_tables_are_compressed_well(spark, tmp_path):
    stored = Warehouse(spark, str(tmp_path), prefix="packed_").publish(raw_rows(spark), "bronze", "rows")
    assert stored.count() == 4 and all(name.endswith(".zstd.parquet") for name in stored.inputFiles())
