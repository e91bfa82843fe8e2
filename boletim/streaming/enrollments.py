"""Current-enrollments table kept up to date from a stream of changes.

The state store keeps, per enrollment id, the newest version seen so far
(``max`` over the version struct, NULL lowest), so a version arriving after
a newer one never wins and repeats change nothing. Changed ids are
upserted into the table after each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boletim.operators.enrollments import ENROLLMENT_COLUMNS, VERSION_ORDER
from boletim.sources import upsert


def enrollments_latest_stream(
    spark: SparkSession,
    changes: DataFrame,
    target: str,
    checkpoint: str,
    buckets: int = upsert.DEFAULT_BUCKETS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start merging the streaming enrollment ``changes`` into ``target``."""
    version = F.struct(*[F.col(c) for c in VERSION_ORDER])
    newest = (
        changes.where(F.col("id_matricula").isNotNull())
        .groupBy("id_matricula")
        .agg(F.max(version).alias("_v"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("id_matricula", *[F.col(f"_v.{c}").alias(c) for c in VERSION_ORDER]).select(
            *ENROLLMENT_COLUMNS
        )
        upsert.upsert(batch.sparkSession, target, rows, ["id_matricula"], buckets)

    return (
        newest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(merge)
        .start()
    )
