"""A catalog of stored columns: type, nulls, distinct values and range."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField


def _has_range(field: StructField) -> bool:
    """Keys are hashes, so their range says nothing."""
    return not field.name.endswith("_id")


def _kind(field: StructField) -> str:
    """The type in which a column's values are compared; whole numbers of all sizes share one."""
    return "bigint" if isinstance(field.dataType, IntegralType) else field.dataType.simpleString()


def column_catalog(tables: Mapping[str, DataFrame], versions: Mapping[str, str]) -> DataFrame:
    """One row per column of each table, with the version of the table that it describes.

    Distinct values are exact.  The values of all columns of one type are
    stacked and counted in one grouping, which each task does for its own rows
    first, so a common value crosses the network once per task; a second
    grouping adds the values of a column up.  Values keep their type, so text
    is ordered by code points and numbers by size, and only the smallest and
    largest are written out.  An empty table has its columns, with zeros and
    no range.
    """
    stacked, columns = defaultdict(list), []
    for name, df in tables.items():
        values = defaultdict(list)
        for field in df.schema.fields:
            kind = _kind(field)
            values[kind].append(F.struct(F.lit(len(columns)).alias("column"), F.col(f"`{field.name}`").cast(kind).alias("value")))
            columns.append((len(columns), name, field.name, field.dataType.simpleString(), _has_range(field), versions[name]))
        for kind, structs in values.items():
            stacked[kind].append(df.select(F.inline(F.array(*structs))))
    figures = [
        reduce(DataFrame.unionAll, parts).groupBy("column", "value").agg(F.count(F.lit(1)).alias("copies")).groupBy("column").agg(
            F.sum("copies").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("copies"))).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.min("value").cast("string").alias("smallest"),
            F.max("value").cast("string").alias("largest"),
        )
        for parts in stacked.values()
    ]
    spark = next(iter(tables.values())).sparkSession
    known = spark.createDataFrame(columns, "column int, table_name string, column_name string, data_type string, has_range boolean, version string")
    return known.join(reduce(DataFrame.unionAll, figures), "column", "left").select(
        "table_name",
        "column_name",
        "data_type",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values")],
        F.when(F.col("has_range"), F.col("smallest")).alias("min_value"),
        F.when(F.col("has_range"), F.col("largest")).alias("max_value"),
        "version",
    )
