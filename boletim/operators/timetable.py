"""Exam days for the subjects of the running term."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.config import shared_dir
from boletim.operators.joins import BROADCAST_ROW_LIMIT, checked, row_count_at_most, sized_broadcast


def subjects_taken(registrations: DataFrame, enrollments: DataFrame, classes: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Each student with each subject taken in a class that runs on ``as_of``,
    once, whatever the status of the enrollment."""
    day = F.lit(str(as_of)).cast("date")
    running = classes.where((F.col("data_inicio") <= day) & (day <= F.col("data_fim"))).select("id_turma").distinct()
    students = enrollments.where("id_aluno is not null").join(sized_broadcast(running), "id_turma", "left_semi").select("id_matricula", "id_aluno").distinct()
    taken = registrations.where("id_disciplina is not null").select("id_matricula", "id_disciplina").distinct()
    return taken.join(students, "id_matricula").select("id_aluno", "id_disciplina").distinct()


def _stored(days: DataFrame, path: str) -> DataFrame:
    """``days`` written to ``path`` and read back. Spark then estimates its size
    from the files. A checkpoint keeps the estimate of the joins it came from,
    and with one checkpoint joined into the next, that number doubles its
    digits at every move until the driver cannot hold it."""
    days.write.parquet(path)
    return days.sparkSession.read.schema(days.schema).parquet(path)


def _first_days(clashing: DataFrame) -> DataFrame:
    """A day of its own for every subject, those with the most clashes first.
    Subjects are numbered among those with as many clashes, after all with more."""
    before = Window.orderBy(F.desc("conflitos")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = clashing.groupBy("conflitos").count()
    offsets = sizes.select("conflitos", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("antes"))
    place = F.row_number().over(Window.partitionBy("conflitos").orderBy("id_disciplina"))
    return clashing.join(offsets, "conflitos").select("id_disciplina", (F.col("antes") + place).alias("dia"))


def _moved(days: DataFrame, clashes: DataFrame, small: bool) -> DataFrame:
    """``days`` after each subject has moved to the first day on which none of
    its clashing subjects has its exam, if that is earlier than its own. Of
    clashing subjects that want the same day, the one with the earlier exam
    goes first and the others wait."""
    others = checked(days.select(F.col("id_disciplina").alias("b"), F.col("dia").alias("dia_b")), small)
    busy = clashes.join(others, "b").groupBy(F.col("a").alias("id_disciplina")).agg(F.collect_set("dia_b").alias("dias"))
    free = F.array_min(F.array_except(F.sequence(F.lit(1).cast("long"), F.size("dias") + F.lit(1).cast("long")), "dias"))
    wishes = days.select("id_disciplina", "dia").join(busy, "id_disciplina").select("id_disciplina", "dia", free.alias("quer")).where("quer < dia")
    mine = checked(wishes.select(F.col("id_disciplina").alias("a"), F.col("dia").alias("dia_a"), "quer"), small)
    theirs = checked(wishes.select(F.col("id_disciplina").alias("b"), F.col("dia").alias("dia_b"), "quer"), small)
    wait = clashes.join(mine, "a").join(theirs, ["b", "quer"]).where("dia_b < dia_a").select(F.col("a").alias("id_disciplina")).distinct()
    granted = wishes.join(wait, "id_disciplina", "left_anti").select("id_disciplina", "quer")
    return days.select("id_disciplina", "dia").join(granted, "id_disciplina", "left").select(
        "id_disciplina", F.coalesce("quer", "dia").alias("dia"), F.col("quer").isNotNull().alias("mudou")
    )


def exam_timetable(taken: DataFrame) -> DataFrame:
    """An exam day (``dia``, from 1) for each subject of ``taken``, distinct
    pairs of ``id_aluno`` and ``id_disciplina``, so that no student has two
    exams on one day; with the number of students who take the subject
    (``alunos``) and of subjects that share a student with it (``conflitos``).

    All subjects start on days of their own and move to earlier free days, many
    at a time, until none can. Then every day up to the last is in use: a
    subject stays only where all earlier days hold one it clashes with. No
    subject ends later than its first day, nor than one day after as many days
    as it has clashes, so the last day is at most the largest k for which k
    subjects clash with k - 1 others or more.

    Students are gone once their pairs of subjects are counted; each move works
    on the clashes, at most the square of the catalog. Runs jobs when called;
    the days after each move stay in the shared folder."""
    folder = f"{shared_dir(taken.sparkSession)}/exam_days/{uuid.uuid4().hex}"
    taken = taken.checkpoint()
    sets = taken.groupBy("id_aluno").agg(F.collect_set("id_disciplina").alias("todas"))
    pairs = sets.select("todas", F.explode("todas").alias("a")).select("a", F.explode("todas").alias("b"))
    clashes = pairs.where("a <> b").distinct().checkpoint()
    clashing = clashes.groupBy(F.col("a").alias("id_disciplina")).agg(F.count("*").alias("conflitos"))
    days = _stored(_first_days(clashing), f"{folder}/0")
    small = row_count_at_most(days, BROADCAST_ROW_LIMIT)
    moves, moving = 0, True
    while moving:
        moves += 1
        days = _stored(_moved(days, clashes, small), f"{folder}/{moves}")
        moving = not days.where("mudou").isEmpty()
    zero = F.lit(0).cast("long")
    return (
        taken.groupBy("id_disciplina").agg(F.count("*").alias("alunos"))
        .join(clashing, "id_disciplina", "left")
        .join(days.select("id_disciplina", "dia"), "id_disciplina", "left")
        .select("id_disciplina", F.coalesce("dia", zero + 1).alias("dia"), "alunos", F.coalesce("conflitos", zero).alias("conflitos"))
    )


def subject_clashes_sql(as_of: str) -> str:
    """Students and clashes of each subject, for DuckDB. Which days the exams
    fall on is not fixed."""
    return f"""WITH taken AS (
  SELECT DISTINCT m.id_aluno, r.id_disciplina FROM matriculas m JOIN matricula_disciplinas r USING (id_matricula)
  WHERE m.id_aluno IS NOT NULL AND r.id_disciplina IS NOT NULL AND m.id_turma IN (
    SELECT id_turma FROM turmas WHERE DATE '{as_of}' BETWEEN TRY_CAST(data_inicio AS DATE) AND TRY_CAST(data_fim AS DATE))
)
SELECT a.id_disciplina, count(DISTINCT a.id_aluno) AS alunos, count(DISTINCT b.id_disciplina) AS conflitos
FROM taken a LEFT JOIN taken b ON a.id_aluno = b.id_aluno AND a.id_disciplina <> b.id_disciplina GROUP BY 1"""
