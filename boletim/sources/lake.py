"""Layered lake tables addressed by path: ``<root>/<layer>/<name>``.

Writes replace the whole table. A table of plain files has two folders,
``a`` and ``b``: a write goes to the one that is not current, and a mark with
the number of the version, set at its end, makes it the current one. A write
that fails or stops leaves the last complete table as it was. Several tables
can be written first and then marked together. The format defaults to
Parquet; a table format with safe writes of its own (``delta`` with its
package on the classpath) passes through. Executors write the files in
parallel; nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"

PLAIN_FORMATS = ("parquet", "orc", "json", "csv", "avro", "text")
FOLDERS = ("a", "b")
VERSION = "_version_"


class Lake:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] | None = None,
    ) -> str:
        """Replace the table with ``df``; returns its path."""
        return overwrite_path(df, self.path(layer, name), self.fmt, partition_by)

    def stage(self, df: DataFrame, layer: str, name: str) -> Callable[[], None]:
        """Write the next version of the table without replacing it yet; the
        returned function does that. Only for plain files; a table format
        replaces the table at once."""
        if self.fmt not in PLAIN_FORMATS:
            self.overwrite(df, layer, name)
            return lambda: None
        return stage_path(df.write.format(self.fmt), self.spark, self.path(layer, name))

    def read(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame:
        return read_path(self.spark, self.path(layer, name), self.fmt, schema)


def _current(spark: SparkSession, path: str) -> tuple[str | None, int]:
    """The folder of the last complete write, if there is one, and its
    number. Folders without a number have the mark that Spark sets."""
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    found = []
    for folder in FOLDERS:
        marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{folder}/_*")
        for status in marks.getFileSystem(conf).globStatus(marks) or []:
            name = status.getPath().getName()
            if name.startswith(VERSION):
                found.append((int(name.removeprefix(VERSION)), 0, folder))
            elif name == "_SUCCESS":
                found.append((0, status.getModificationTime(), folder))
    number, _, folder = max(found, default=(0, 0, None))
    return folder, number


def current_path(spark: SparkSession, path: str) -> str:
    """Where the files of the table's current version are."""
    folder, _ = _current(spark, path)
    return f"{path}/{folder}" if folder else path


def next_path(spark: SparkSession, path: str) -> tuple[str, Callable[[], None]]:
    """Where to write the table's next version, and a function that makes it
    the current one once it is complete."""
    folder, number = _current(spark, path)
    spare = f"{path}/{FOLDERS[folder == FOLDERS[0]]}"

    def commit() -> None:
        mark = spark._jvm.org.apache.hadoop.fs.Path(f"{spare}/{VERSION}{number + 1}")
        mark.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(mark).close()

    return spare, commit


def stage_path(writer: DataFrameWriter, spark: SparkSession, path: str) -> Callable[[], None]:
    """Let ``writer`` write the next version of the table at ``path``."""
    spare, commit = next_path(spark, path)
    # All files of the version before last must go, in partitioned tables too.
    writer.mode("overwrite").option("partitionOverwriteMode", "static").save(spare)
    return commit


def overwrite_path(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> str:
    """Replace the table at ``path`` with ``df``, which may read that table.
    Until the write is complete, the table stays as it was."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt not in PLAIN_FORMATS:
        writer.save(path)
        return path
    stage_path(writer, df.sparkSession, path)()
    return path


def read_path(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """The current version of the table at ``path``. A partitioned table
    without rows has no files that tell its columns; it needs a ``schema``."""
    plain = fmt in PLAIN_FORMATS
    reader = spark.read.schema(schema) if plain and schema else spark.read
    return reader.format(fmt).load(current_path(spark, path) if plain else path)
