"""Readers for the raw tables as exported by the school systems.

Raw tables are Parquet files named ``<root>/<name>.parquet``. Every job
reads them through :func:`read_table`, so column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The three catalog sheets, which the silver step cleans.
SHEET_TABLES = ("cursos", "disciplinas", "turmas")
# The four native exports, which the silver step promotes unchanged.
NATIVE_TABLES = ("turma_avaliacoes", "matricula_notas", "matricula_aulas", "matricula_disciplinas")
# The two database seeds.
SEED_TABLES = ("alunos", "matriculas")
ALL_TABLES = SHEET_TABLES + NATIVE_TABLES + SEED_TABLES


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, root: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """One raw table by name."""
    return spark.read.parquet(table_path(root, name, suffix))


class RawTables:
    """Lazy accessor for the raw tables under one root: ``raw.alunos``."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root
        self.suffix = suffix

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name, self.suffix)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.suffix)
