"""Running text functions over Arrow batches."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# White space that separates words; other Unicode spaces belong to words.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bytes of text that a function gets at a time, unless one text has more.
CALL_BYTES = 4 << 20

_PACKAGE = Path(__file__).resolve().parents[1]
_SHIPPED = "_boletim_shipped"


def ship_library(spark: SparkSession) -> None:
    """Sends this package to the executors, once for each Spark context, so
    that their Python workers can import it without an installation."""
    sc = spark.sparkContext
    if _PACKAGE.is_dir() and not getattr(sc, _SHIPPED, False):
        folder = Path(tempfile.mkdtemp(prefix="run-")).resolve()
        sc.addPyFile(shutil.make_archive(str(folder / _PACKAGE.name), "zip", _PACKAGE.parent, _PACKAGE.name))
        setattr(sc, _SHIPPED, True)


def by_size(batch: pa.RecordBatch, column: int, most: int = CALL_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts with about ``most`` bytes of text in
    ``column``, however unequal the texts are."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))) if len(part) else []
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    text: str,
    keep: Sequence[str],
    added: str,
    make: Callable[[], Callable[[list[str | None]], list[pa.Array]]],
) -> DataFrame:
    """The ``keep`` columns of ``df`` and the columns that a function makes
    from the column ``text``.

    ``added`` is the DDL of the new columns. ``make`` is called once in each
    task and returns a function from a list of texts to one Arrow array for
    each new column; it gets parts of about ``CALL_BYTES``. A kept column that has the name of a new one (in any
    letter case) is replaced by it. Every input row gives one output row."""
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [c for c in keep if c.lower() not in names]
    rows = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_text_"))
    ship_library(df.sparkSession)
    schema = StructType([*rows.schema.fields[:-1], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in (part for whole in batches for part in by_size(whole, whole.num_columns - 1)):
            made = work(batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=schema.names)

    return rows.mapInArrow(run, schema)
