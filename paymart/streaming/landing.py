"""Land extract files continuously, exactly once, with resumable progress.

Each extract is a file stream over the folder where its files arrive.
Every micro-batch checks the arriving files for the twelve source columns,
then writes its rows under a folder named by the batch id in overwrite
mode.  The stream's checkpoint records which files each batch id took, so
a batch replayed after a stop rewrites the same folder: no row is lost or
landed twice.  The landed table is the union of the batch folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.config import NOTE_COLUMN, SOURCE_COLUMNS
from paymart.sources.extracts import require_columns

LANDED_COLUMNS = list(SOURCE_COLUMNS) + [NOTE_COLUMN]
TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LANDED_COLUMNS])

# Self-describing formats, whose columns a stream can match by name.
STREAM_FORMATS = ("parquet", "orc", "json")


def _is_table_folder(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(target)
    return bool(found) and all(f.isDirectory() for f in found)


def extract_stream(spark: SparkSession, folder: str, file_glob: str, fmt: str = "parquet") -> DataFrame:
    """Rows of the extract files matching ``file_glob`` in ``folder``, as they arrive, as text.

    What matches may also be a folder, as tables of many files are stored.

    Columns are matched by name, so deliveries may order them differently.
    A CSV stream would map columns by position, so CSV deliveries are landed
    with the batch reader instead.
    """
    if fmt not in STREAM_FORMATS:
        raise ValueError(f"streaming landing reads {', '.join(STREAM_FORMATS)} files, not {fmt!r}")
    arriving = spark.readStream.format(fmt).schema(TEXT_SCHEMA)
    return (
        (arriving.load(f"{folder}/{file_glob}") if _is_table_folder(spark, f"{folder}/{file_glob}") else arriving.option("pathGlobFilter", file_glob).load(folder))
        .withColumn("_file", F.input_file_name())
    )


def _check_files(spark: SparkSession, batch: DataFrame, fmt: str) -> None:
    files = [r["_file"] for r in batch.select("_file").distinct().collect()]
    for f in files:
        require_columns(spark.read.format(fmt).load(f), SOURCE_COLUMNS, what=f"arriving file {f}")


def land_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
):
    """Start landing one extract's files into ``target``; returns the running query.

    Uses an available-now trigger: every file present is landed, then the
    query stops; the next start picks up only files not yet landed.
    """
    stream = extract_stream(spark, folder, file_glob, fmt)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _check_files(spark, batch, fmt)
        (
            batch.select(*LANDED_COLUMNS)
            .write.mode("overwrite")
            .parquet(f"{target}/batch_id={batch_id}")
        )

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """All landed rows of one extract (every batch folder), as text."""
    schema = T.StructType(TEXT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(target).select(*LANDED_COLUMNS)


def land_all(
    spark: SparkSession,
    folder: str,
    extracts: Sequence[tuple[str, str]],
    root: str,
    checkpoint_root: str,
) -> DataFrame:
    """Land every extract ``(name, file glob)`` until caught up; return the tagged landed rows."""
    queries = []
    for name, glob in extracts:
        queries.append(land_stream(spark, folder, glob, f"{root}/{name}", f"{checkpoint_root}/{name}"))
    for q in queries:
        q.awaitTermination()
    parts = [read_landed(spark, f"{root}/{name}").select(F.lit(name).alias("extract"), *LANDED_COLUMNS) for name, _ in extracts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
