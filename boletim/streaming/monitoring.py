"""Attendance load monitoring over the record stream.

``attendance_daily_counts_stream`` counts records per subject and entry
day with no lateness bound: every record counts, however late. The counts
live in the state store and changed cells are upserted after each batch.

``attendance_watermark_stream`` counts records per subject and lesson
week, keyed by lesson date. A week is final once the watermark (the
latest lesson date seen minus the lateness bound) passes its end; it is
then appended once, and records for a finalised week are discarded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boletim.sources import upsert

DAILY_KEYS = ["id_disciplina", "dia"]
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> object:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def attendance_daily_counts_stream(
    spark: SparkSession,
    lessons: DataFrame,
    target: str,
    checkpoint: str,
    buckets: int = 16,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start counting records per (subject, UTC entry day) into ``target``.
    The map-side partial count collapses the hot subject before the
    state store shuffle."""
    flag = F.col("presente").cast("boolean")
    counts = (
        lessons.select(
            "id_disciplina",
            utc_day(F.col("registrado_em")).alias("dia"),
            F.when(flag, 1).otherwise(0).alias("_p"),
        )
        .groupBy(*DAILY_KEYS)
        .agg(F.count(F.lit(1)).alias("registros"), F.sum("_p").cast("long").alias("presencas"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert.upsert(batch.sparkSession, target, batch, DAILY_KEYS, buckets)

    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(merge)
        .start()
    )


def attendance_watermark_stream(
    spark: SparkSession,
    lessons: DataFrame,
    target: str,
    checkpoint: str,
    lateness: str = "14 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start appending finalised weekly counts per subject to ``target``
    (Parquet). Weeks start on Monday: the epoch fell on a Thursday, so the
    weekly windows are shifted by four days. Lesson days stand for midnight
    UTC, whatever the session's time zone is, since windows count from there."""
    flag = F.col("presente").cast("boolean")
    week = F.window(F.col("_lesson"), "7 days", "7 days", "4 days")
    counts = (
        lessons.withColumn("_lesson", F.timestamp_seconds(F.unix_date(F.col("data_aula").cast("date")).cast("long") * 86400))
        .withWatermark("_lesson", lateness)
        .groupBy("id_disciplina", week.alias("_w"))
        .agg(F.count(flag).alias("registros"), F.count(F.when(flag, 1)).alias("presencas"))
        .select(
            "id_disciplina",
            F.date_from_unix_date((F.unix_seconds("_w.start") / 86400).cast("int")).alias("semana"),
            "registros",
            "presencas",
            F.when(F.col("registros") > 0, F.col("presencas") / F.col("registros")).alias("taxa"),
        )
    )
    return (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
