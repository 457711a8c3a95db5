"""Stored tables: one catalog namespace and folder per layer.

Every write makes a new version of its table in a folder of its own, which
counts once it is complete.  So jobs may write and read the same table at the
same time, a frame goes on reading the version it was made from, and a job
restarted after a stop ends like an uninterrupted run.  Old versions are left
to the storage's own rules.  The session catalog has a view of each table's
latest version.  A snapshot names versions that belong together; readers of
one go on seeing all of them, whatever is written meanwhile.
"""

from __future__ import annotations

import hashlib
import os
import re
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CATALOG = threading.Lock()
SNAPSHOTS = "snapshots"


class SchemaMismatchError(RuntimeError):
    """Raised when a write would change the schema of a table that forbids it."""


class Warehouse:
    """Layered table store rooted at ``root`` (a shared folder on a cluster)."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.fmt = fmt
        self._written: dict[tuple[str, str], str] = {}

    def namespace(self, layer: str) -> str:
        """Create the layer's catalog namespace when missing and return its name."""
        db = self.prefix + layer
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", db):
            raise ValueError(f"bad namespace name {db!r}")
        location = f"{self.root}/{layer}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
        return db

    def _files(self, path: str):
        """The Hadoop file system that holds ``path``, and ``path`` for it."""
        context = self.spark.sparkContext
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(context._jsc.hadoopConfiguration()), target

    def path(self, layer: str, name: str) -> str | None:
        """Folder of the version this object wrote, or else of the latest complete one; None without any."""
        own = self._written.get((layer, name))
        if own:
            return own
        files, folder = self._files(f"{self.root}/{layer}/{name}")
        versions = sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []
        for version in reversed(versions):
            path = f"{self.root}/{layer}/{name}/{version}"
            if files.exists(self._files(f"{path}/_SUCCESS")[1]):
                return path
        return None

    def exists(self, layer: str, name: str) -> bool:
        return self.path(layer, name) is not None

    def has_folder(self, name: str) -> bool:
        files, folder = self._files(f"{self.root}/{name}")
        return files.exists(folder)

    def new_folder(self, kind: str) -> str:
        """A folder name that no other job uses; later names sort behind earlier ones."""
        return f"{self.root}/{kind}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def publish(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        replace_schema: bool = True,
        partition_by: list[str] | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Replace the table's rows (and schema when allowed); return it read back.

        With ``replace_schema=False`` an existing table with another schema
        is left untouched and the write is refused.  A partitioned table is
        clustered by its partitions first, so each gets few files; large
        partitions are still split.  ``clustered`` says that ``df`` already is.
        """
        db = self.namespace(layer)
        if not replace_schema and self.exists(layer, name):
            stored = self.table(layer, name).schema
            if [(f.name, f.dataType) for f in stored] != [(f.name, f.dataType) for f in df.schema]:
                raise SchemaMismatchError(
                    f"{layer}.{name} has schema {stored.simpleString()}, "
                    f"refusing to write {df.schema.simpleString()}"
                )
        target = self.new_folder(f"{layer}/{name}")
        if partition_by and not clustered:
            df = df.hint("rebalance", *[F.col(c) for c in partition_by])
        df.write.format(self.fmt).option("compression", "zstd").partitionBy(*partition_by or []).save(target)
        self._written[layer, name] = target
        with _CATALOG:
            self.spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS SELECT * FROM {self.fmt}.`{target}`")
        return self.table(layer, name)

    def save_snapshot(self, label: str) -> None:
        """Make the versions this object wrote the latest snapshot of ``label``, all at once."""
        rows = [(layer, name, path) for (layer, name), path in sorted(self._written.items())]
        written = self.spark.createDataFrame(rows, "layer string, name string, path string")
        written.coalesce(1).write.parquet(self.new_folder(f"{SNAPSHOTS}/{label}"))

    def snapshot(self, label: str) -> Warehouse | None:
        """This warehouse with the tables of the latest snapshot of ``label``; None without any."""
        path = self.path(SNAPSHOTS, label)
        if path is None:
            return None
        pinned = Warehouse(self.spark, self.root, self.prefix, self.fmt)
        pinned._written = {(row["layer"], row["name"]): row["path"] for row in self.spark.read.parquet(path).collect()}
        return pinned

    def table(self, layer: str, name: str) -> DataFrame:
        """Read a stored table from its files."""
        path = self.path(layer, name)
        if path is None:
            raise FileNotFoundError(f"{layer}.{name} has no complete version under {self.root}")
        return self.spark.read.format(self.fmt).load(path)


def warehouse_for(spark: SparkSession, data_dir: str, root: str | None = None) -> Warehouse:
    """Warehouse for the jobs run over one input folder.

    The root defaults to a folder under the session's ``spark.sql.warehouse.dir``
    (the cluster's shared table location); each input folder gets its own
    sub-folder and namespace prefix so builds over different inputs never
    overwrite each other.
    """
    # An address such as scheme://bucket/folder is absolute already.
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:10]
    if root is None:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/paymart_{digest}"
    return Warehouse(spark, root, prefix=f"pm{digest}_")
