"""Risk that a running enrollment ends as a dropout.

The model learns from the past: on several earlier dates, what was known then
about each enrollment that was running, and how it has ended since. It then
scores the enrollments that run today by what is known today. Nothing entered
after a date is used for that date, so later records do not change a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.config import shared_dir
from boletim.functions.dates import as_of_date
from boletim.operators.changes import known_on
from boletim.operators.enrollments import DROPOUT, latest_versions
from boletim.operators.joins import left_join_keyed
from boletim.operators.status import valid_grade

# Days between the dates to learn from, and how many there are.
STEP_DAYS = 120
STEPS = 6
# Attendance in this many last days counts on its own.
RECENT_DAYS = 28
# One enrollment in so many is kept out of the training, to measure it.
HELD_OUT = 5

FEATURES = ["dias", "idade", "aulas", "presenca", "presenca_recente", "dias_sem_presenca", "notas", "media"]


def _on_each_day(facts: DataFrame, entered: str, days: list[dt.date]) -> DataFrame:
    """Every row once for each of the days on which it was known."""
    known = F.array(*[F.when(known_on(entered, day), F.lit(day)) for day in days])
    return facts.where("id_matricula is not null").withColumn("dia", F.explode(F.array_compact(known)))


def examples(enrollments: DataFrame, grades: DataFrame, lessons: DataFrame, students: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One row per enrollment and date (``dia``) on which it was running: its
    ``FEATURES`` as known then, and ``evadiu``, whether it has ended as a
    dropout by ``as_of``, null while it has not ended."""
    today = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    days = [today - dt.timedelta(STEP_DAYS * i) for i in range(STEPS + 1)]
    ended = F.coalesce(F.trim("situacao"), F.lit("")) != ""
    by_today = latest_versions(enrollments.where(ended & (F.col("data_situacao") <= today))).select("id_matricula", (F.col("situacao") == DROPOUT).cast("double").alias("evadiu"))
    begun = enrollments.where("id_matricula is not null").groupBy("id_matricula").agg(
        F.min(F.struct(F.coalesce("data_situacao", F.lit(dt.date.max)), "data_matricula", "id_aluno")).alias("primeira"),
        F.min(F.when(ended, F.col("data_situacao"))).alias("fim"),
    )
    running = begun.select("id_matricula", "primeira.data_matricula", "primeira.id_aluno", "fim", F.explode(F.array(*map(F.lit, days))).alias("dia")).where(
        "data_matricula <= dia and (fim is null or fim > dia)"
    )
    there = F.col("presente").cast("boolean")
    recent = F.col("data_aula") > F.date_sub("dia", RECENT_DAYS)
    attended = _on_each_day(lessons, "registrado_em", days).groupBy("id_matricula", "dia").agg(
        F.count(there).alias("aulas"),
        F.avg(there.cast("double")).alias("presenca"),
        F.avg(F.when(recent, there.cast("double"))).alias("presenca_recente"),
        F.max(F.when(there, F.col("data_aula"))).alias("ultima"),
    )
    marks = _on_each_day(grades, "lancado_em", days).where(valid_grade(F.col("nota")) & F.col("nota").between(0, 10)).groupBy("id_matricula", "dia").agg(
        F.count("*").alias("notas"), F.avg("nota").alias("media")
    )
    born = students.select("id", "data_nascimento")
    rows = running.join(attended, ["id_matricula", "dia"], "left").join(marks, ["id_matricula", "dia"], "left").join(by_today, "id_matricula", "left")
    elapsed = F.datediff("dia", "data_matricula").cast("double")
    values = {
        "dias": F.least(elapsed, F.lit(2000.0)),  # some start dates are decades too early
        "idade": F.coalesce(F.floor(F.datediff("dia", "data_nascimento") / 365.25).cast("double"), F.lit(30.0)),
        "aulas": F.log1p(F.coalesce("aulas", F.lit(0))),
        "presenca": F.coalesce("presenca", F.lit(0.0)),
        "presenca_recente": F.coalesce("presenca_recente", F.lit(0.0)),
        "dias_sem_presenca": F.log1p(F.least(F.coalesce(F.greatest(F.datediff("dia", "ultima"), F.lit(0)), elapsed), F.lit(2000.0))),
        "notas": F.log1p(F.coalesce("notas", F.lit(0))),
        "media": F.coalesce("media", F.lit(0.0)),
    }
    return left_join_keyed(rows, born, "id_aluno", "id").select("id_matricula", "dia", "evadiu", *[values[c].cast("double").alias(c) for c in FEATURES])


def train(labelled: DataFrame) -> PipelineModel:
    """A classifier of ``evadiu`` by ``FEATURES``, trained by all executors."""
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="valores"), LogisticRegression(featuresCol="valores", labelCol="evadiu", regParam=0.001)]
    return Pipeline(stages=steps).fit(labelled)


def dropout_risk(enrollments: DataFrame, grades: DataFrame, lessons: DataFrame, students: DataFrame, as_of: str | dt.date) -> tuple[DataFrame, DataFrame]:
    """``risco``, from 0 to 1, for each enrollment running on ``as_of``, and
    how well the model does on enrollments that it was not trained on: their
    number, how many dropped out, the share that it gets right, the share that
    the more frequent answer would get right, and the area under the ROC curve."""
    shared_dir(enrollments.sparkSession)
    rows = examples(enrollments, grades, lessons, students, as_of).checkpoint()
    labelled, kept_out = rows.where("evadiu is not null"), F.crc32(F.col("id_matricula").cast("string").cast("binary")) % HELD_OUT == 0
    if labelled.where(~kept_out).isEmpty():
        raise ValueError(f"no enrollment has ended by {as_of}, so there is nothing to learn from")
    model = train(labelled.where(~kept_out))
    tested = model.transform(labelled.where(kept_out))
    area = BinaryClassificationEvaluator(labelCol="evadiu").evaluate(tested) if tested.select("evadiu").distinct().count() == 2 else None
    share = F.avg("evadiu")
    quality = tested.agg(
        F.count("*").alias("exemplos"),
        F.sum("evadiu").cast("long").alias("evadidas"),
        F.avg((F.col("prediction") == F.col("evadiu")).cast("double")).alias("acertos"),
        F.greatest(share, 1 - share).alias("acertos_sem_modelo"),
        F.lit(area).cast("double").alias("area_roc"),
    )
    scores = model.transform(rows.where((F.col("dia") == as_of_date(as_of)) & F.col("evadiu").isNull()))
    return scores.select("id_matricula", vector_to_array("probability")[1].alias("risco")), quality
