"""Raw extracts: every column is read as text, exactly as delivered.

Reading as text keeps the landed layer faithful: a schema-inferring reader
would turn ``2.500`` into the double 2.5 and lose the thousands separator,
so typing is left to the cleaning step.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.config import SOURCE_COLUMNS

#: How delivered CSV files are written: with a header, quotes doubled inside quoted values, white space as it is.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

@dataclass(frozen=True)
class ExtractSpec:
    """One delivered extract as listed in the manifest."""

    name: str
    table_name: str
    file_name: str
    first_period: str
    last_period: str
    delimiter: str
    landed_at: object


def require_columns(df: DataFrame, columns=SOURCE_COLUMNS, what: str = "extract") -> DataFrame:
    """Fail when any required column is missing; matching is by name."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")
    return df


def as_text(df: DataFrame) -> DataFrame:
    """Cast every column to string, keeping names and order."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def read_extract(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    delimiter: str = ",",
) -> DataFrame:
    """Read one extract with every column as text.

    ``fmt`` is ``parquet`` or ``csv``; ``path`` may be a folder of files.
    Every CSV file has a header, which must name the same columns in all of
    them.  Quoted values may hold separators, quotes (doubled) and line
    breaks, so a file is read by one task: deliver large extracts as many
    files.  Outer white space is kept and an empty field is null.
    """
    if fmt == "csv":
        options = {**CSV_FORMAT, "sep": delimiter, "enforceSchema": False, "multiLine": True}
        df = spark.read.options(**options).csv(path)
        return df.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])
    return as_text(spark.read.format(fmt).load(path))


def read_manifest(spark: SparkSession, data_dir: str) -> list[ExtractSpec]:
    """Read the extract manifest of a data folder, one row per delivery, oldest landing first."""
    rows = spark.read.parquet(os.path.join(data_dir, "extract_manifest.parquet")).orderBy("landed_at", "extract_name").collect()
    return [
        ExtractSpec(
            r["extract_name"],
            r["table_name"],
            r["file_name"],
            r["first_period"],
            r["last_period"],
            r["delimiter"],
            r["landed_at"],
        )
        for r in rows
    ]


def read_extracts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Every extract of the manifest, as text, keyed by extract name.

    With ``fmt="parquet"`` each extract is the table the manifest names
    (``<table_name>.parquet``); with ``fmt="csv"`` it is the delivered file
    (``file_name``) read with the manifest's delimiter.
    """
    out: dict[str, DataFrame] = {}
    for spec in read_manifest(spark, data_dir):
        if fmt == "csv":
            df = read_extract(spark, os.path.join(data_dir, spec.file_name), fmt="csv", delimiter=spec.delimiter)
        else:
            df = read_extract(spark, os.path.join(data_dir, spec.table_name + "." + fmt), fmt=fmt)
        out[spec.name] = require_columns(df, what=f"extract {spec.name!r}")
    return out
