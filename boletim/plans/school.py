"""The school's tables under one raw root, typed and cleaned as in silver.

Each accessor builds a lazy DataFrame; nothing is read until a job runs.
The sheet transforms are applied in-flight so that reports can run
straight from the raw exports with the same meaning as the silver tables.
Dimensions (catalog, classes, calendar) are built and size-checked once
per instance and reused by every join that needs them.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession

from boletim.operators import outcome as outcome_ops
from boletim.operators import sheets
from boletim.operators import status
from boletim.operators.joins import checked, counts_at_most
from boletim.sources.tables import RawTables


class School:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = RawTables(spark, root)

    # silver-equivalent dimensions
    def courses(self) -> DataFrame:
        return sheets.clean_courses(self.raw.cursos)

    def subjects(self) -> DataFrame:
        return sheets.clean_subjects(self.raw.disciplinas)

    @functools.cached_property
    def _small(self) -> dict[str, bool]:
        """Which dimensions may be broadcast. Cleaning changes neither row
        counts nor join keys, so the counts run on the raw ids alone, with
        the same left joins that build the catalog and the calendar."""
        course_ids = self.raw.cursos.select("id_curso")
        class_ids = self.raw.turmas.select("id_turma")
        return counts_at_most(
            {
                "courses": course_ids,
                "classes": class_ids,
                "catalog": self.raw.disciplinas.select("id_curso").join(course_ids, "id_curso", "left"),
                "calendar": self.raw.turma_avaliacoes.select("id_turma").join(class_ids, "id_turma", "left"),
            }
        )

    def classes(self) -> DataFrame:
        return self._classes

    @functools.cached_property
    def _classes(self) -> DataFrame:
        return checked(sheets.clean_classes(self.raw.turmas), self._small["classes"])

    def students(self) -> DataFrame:
        return sheets.typed_students(self.raw.alunos)

    def catalog(self) -> DataFrame:
        return self._catalog

    @functools.cached_property
    def _catalog(self) -> DataFrame:
        courses = checked(self.courses(), self._small["courses"])
        return checked(status.subject_catalog(self.subjects(), courses), self._small["catalog"])

    def calendar(self) -> DataFrame:
        return self._calendar

    @functools.cached_property
    def _calendar(self) -> DataFrame:
        return checked(
            outcome_ops.assessment_calendar(self.raw.turma_avaliacoes, self.classes()),
            self._small["calendar"],
        )

    # facts, as exported
    def grades(self) -> DataFrame:
        return self.raw.matricula_notas

    def lessons(self) -> DataFrame:
        return self.raw.matricula_aulas

    def enrollments(self) -> DataFrame:
        return self.raw.matriculas

    def registrations(self) -> DataFrame:
        return self.raw.matricula_disciplinas

    def assessments(self) -> DataFrame:
        return self.raw.turma_avaliacoes

    # gold
    def grade_status(self) -> DataFrame:
        return status.grade_status(self.grades(), self.catalog())

    def attendance_status(self) -> DataFrame:
        return status.attendance_status(self.lessons(), self.catalog())

    def paired_status(self) -> DataFrame:
        return status.paired_status(self.grade_status(), self.attendance_status())

    def verdicts(self) -> DataFrame:
        return status.subject_verdict(self.grade_status(), self.attendance_status())

    def outcome(self, as_of: str | dt.date | None = None) -> DataFrame:
        return outcome_ops.enrollment_outcome(
            self.verdicts(), self.calendar(), self.students(), as_of
        )

    def outcome_by_enrollment(self, as_of: str | dt.date | None = None) -> DataFrame:
        return outcome_ops.enrollment_outcome_by_enrollment(
            self.verdicts(), self.enrollments(), self.classes(), self.students(), as_of
        )
