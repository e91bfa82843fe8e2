"""Incremental refresh of the gold grade table.

The gold table keeps, beside ``nota`` and ``situacao``, the exact totals
of each group and the number of the last batch added to it. A new batch of grades is reduced to totals per group, added to
the stored totals of the groups it touches, and only those groups are
upserted; every other group keeps its stored values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.operators import enrollments as enr
from boletim.operators import status
from boletim.sources import upsert

KEYS = status.GROUP_KEYS
BATCH = "lote"


def merge_grade_batch(
    spark: SparkSession,
    path: str,
    grades: DataFrame,
    catalog: DataFrame,
    buckets: int = upsert.DEFAULT_BUCKETS,
    bucket_width: int | None = None,
    batch_id: int | None = None,
) -> None:
    """Add a batch of grade rows to the gold table at ``path`` (created
    when absent), rewriting only the groups the batch touches.
    ``bucket_width`` buckets the table by ranges of enrollment id.

    With ``batch_id``, which must grow from batch to batch, sending a batch
    again changes nothing, also when its first run stopped halfway: groups
    that already hold it are left as they are. Without it every call adds."""
    bucket = upsert.bucket_column(KEYS, buckets, bucket_width)
    batch = status.grade_totals(grades, catalog)
    upsert.finish_pending(spark, path)  # the totals to add to must be complete
    stored = upsert.read_current(spark, path)
    if stored is None:
        combined = batch
    else:
        # The bucket semi-join prunes untouched buckets; of the others, only
        # groups with a row of the batch are written again.
        touched_buckets = batch.select(bucket.alias(upsert.BUCKET)).distinct()
        in_buckets = stored.join(touched_buckets, upsert.BUCKET, "left_semi")
        both = in_buckets.select(*KEYS, *status.GRADE_TOTALS, BATCH, F.lit(False).alias("_new")).unionByName(
            batch.withColumns({BATCH: F.lit(None).cast("long"), "_new": F.lit(True)})
        )
        # Rows of sorted ids shrink so much in a shuffle that Spark would merge
        # its partitions into a few huge tasks; a given number of them is kept.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        sums = [F.sum(c).alias(c) for c in status.GRADE_TOTALS]
        groups = both.repartition(tasks, *KEYS).groupBy(*KEYS).agg(*sums, F.max(BATCH).alias(BATCH), F.max("_new").alias("_new"))
        done = F.coalesce(F.col(BATCH) >= F.lit(batch_id).cast("long"), F.lit(False))
        combined = groups.where(F.col("_new") & ~done)
    rows = status.grade_status_from_totals(combined, keep_totals=True)
    upsert.upsert(spark, path, rows.withColumn(BATCH, F.lit(batch_id).cast("long")), KEYS, buckets, bucket_width)


def merge_enrollment_versions(
    spark: SparkSession,
    path: str,
    changes: DataFrame,
    buckets: int = upsert.DEFAULT_BUCKETS,
) -> None:
    """Merge enrollment rows into the current-enrollments table at
    ``path`` (created when absent): per enrollment id the newest version
    wins, so an older or repeated row never replaces a stored one. Only
    the buckets of the ids in ``changes`` are read and rewritten."""
    keys = ["id_matricula"]
    newest = enr.latest_versions(changes)
    upsert.finish_pending(spark, path)  # the totals to add to must be complete
    stored = upsert.read_current(spark, path)
    if stored is not None:
        touched_buckets = newest.select(upsert.bucket_of(keys, buckets).alias(upsert.BUCKET)).distinct()
        candidates = (
            stored.join(touched_buckets, upsert.BUCKET, "left_semi")
            .join(newest.select("id_matricula"), "id_matricula", "left_semi")
            .select(*enr.ENROLLMENT_COLUMNS)
        )
        newest = enr.latest_versions(candidates.unionByName(newest))
    upsert.upsert(spark, path, newest, keys, buckets)


def read_grade_gold(spark: SparkSession, path: str) -> DataFrame:
    return upsert.read_table(spark, path).select(*KEYS, "nota", "situacao")
